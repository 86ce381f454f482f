-- Rating statistics per catalog item through the cleaned links.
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
), links AS (
    SELECT movieId, tmdbId FROM movie_links
    WHERE movieId IS NOT NULL AND imdbId IS NOT NULL AND tmdbId IS NOT NULL
)
SELECT l.tmdbId AS item_id, avg(c.rating) AS avg_rating, count(*) AS rating_count,
       coalesce(stddev_samp(c.rating), 0.0) AS rating_std
FROM clean c JOIN links l USING (movieId)
GROUP BY l.tmdbId
