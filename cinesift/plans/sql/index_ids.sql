-- Dense indexes of users and movies by first appearance in the clean feed.
WITH present AS (
    SELECT * FROM movie_ratings
    WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL
      AND trim(rating) <> '' AND lower(trim(rating)) <> 'nan'
), firsts AS (
    SELECT feed, userId, movieId, arg_min(rating, line_no) AS rating_text, min(line_no) AS line_no
    FROM present GROUP BY feed, userId, movieId
), clean AS (
    SELECT feed, userId, movieId, CAST(trim(rating_text) AS DOUBLE) AS rating, line_no
    FROM firsts
    WHERE regexp_full_match(trim(rating_text), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
), users AS (
    SELECT feed, userId, min(line_no) AS first_line FROM clean GROUP BY feed, userId
), items AS (
    SELECT movieId, min(line_no) AS first_line FROM clean GROUP BY movieId
)
SELECT 'user' AS kind, feed, userId AS id, row_number() OVER (ORDER BY first_line, feed, userId) - 1 AS idx
FROM users
UNION ALL
SELECT 'item', NULL, movieId, row_number() OVER (ORDER BY first_line, movieId) - 1 FROM items
