-- Clean movie ratings: drop missing values, keep the first row per
-- (feed, user, movie), then drop ratings that are not plain decimals.
WITH present AS (
    SELECT * FROM movie_ratings
    WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL
      AND trim(rating) <> '' AND lower(trim(rating)) <> 'nan'
), firsts AS (
    SELECT feed, userId, movieId, arg_min(rating, line_no) AS rating_text
    FROM present GROUP BY feed, userId, movieId
)
SELECT feed, userId, movieId, CAST(trim(rating_text) AS DOUBLE) AS rating
FROM firsts
WHERE regexp_full_match(trim(rating_text), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
