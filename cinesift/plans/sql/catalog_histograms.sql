-- Forty equal-width bins of five measures, empty bins included.
WITH ids AS (
    SELECT *, CASE WHEN regexp_full_match(trim(id), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                    AND CAST(trim(id) AS DOUBLE) = floor(CAST(trim(id) AS DOUBLE))
                   THEN CAST(CAST(trim(id) AS DOUBLE) AS BIGINT) END AS item_id
    FROM movie_catalog
), firsts AS (
    SELECT * FROM ids WHERE item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_no) = 1
), typed AS (
    SELECT item_id, line_no, title, overview, status, original_language, release_date, genres,
           production_companies,
           CASE WHEN regexp_full_match(trim(budget), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(budget) AS DOUBLE) END AS budget,
           CASE WHEN regexp_full_match(trim(revenue), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(revenue) AS DOUBLE) END AS revenue,
           CASE WHEN regexp_full_match(trim(runtime), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(runtime) AS DOUBLE) END AS runtime,
           CASE WHEN regexp_full_match(trim(popularity), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(popularity) AS DOUBLE) END AS popularity,
           CASE WHEN regexp_full_match(trim(vote_average), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(vote_average) AS DOUBLE) END AS vote_average,
           CASE WHEN regexp_full_match(trim(vote_count), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(vote_count) AS DOUBLE) END AS vote_count
    FROM firsts
), fills AS (
    SELECT median(runtime) AS m_runtime, median(popularity) AS m_pop, avg(vote_average) AS m_va FROM typed
), filled AS (
    SELECT t.item_id, t.line_no, t.title, t.overview, t.status,
           coalesce(t.original_language, 'en') AS original_language, t.release_date, t.genres,
           t.production_companies,
           coalesce(t.budget, 0.0) AS budget, coalesce(t.revenue, 0.0) AS revenue,
           coalesce(t.runtime, f.m_runtime) AS runtime, coalesce(t.popularity, f.m_pop) AS popularity,
           coalesce(t.vote_average, f.m_va) AS vote_average, coalesce(t.vote_count, 0.0) AS vote_count
    FROM typed t CROSS JOIN fills f
), shaped AS (
    SELECT item_id, title, overview,
           CASE WHEN overview IS NULL OR length(overview) <= 5 THEN 'No description.'
                ELSE regexp_replace(split_part(overview, '.', 1), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') || '.'
           END AS one_line,
           coalesce(regexp_extract_all(genres, '''name'': ''([^'']*)''', 1), []) AS genres_list,
           coalesce(regexp_extract_all(production_companies, '''name'': ''([^'']*)''', 1)[1:2], []) AS companies,
           original_language,
           coalesce(CAST(year(try_strptime(release_date, '%Y-%m-%d')) AS INTEGER), 0) AS year,
           runtime, popularity, budget, revenue, vote_average, vote_count, line_no AS src_order
    FROM filled WHERE status = 'Released'
), kept AS (
    SELECT * FROM shaped WHERE title IS NOT NULL AND overview IS NOT NULL AND vote_count >= 20
), score AS (
    SELECT avg(vote_average) AS c, quantile_cont(vote_count, 0.7) AS m FROM kept
), catalog AS (
    SELECT k.*, array_to_string(k.genres_list, '|') AS genres_str,
           k.vote_count / (k.vote_count + s.m) * k.vote_average + s.m / (k.vote_count + s.m) * s.c
               AS weighted_score
    FROM kept k CROSS JOIN score s
), present AS (
    SELECT * FROM movie_ratings
    WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL
      AND trim(rating) <> '' AND lower(trim(rating)) <> 'nan'
), rfirsts AS (
    SELECT feed, userId, movieId, arg_min(rating, line_no) AS rating_text
    FROM present GROUP BY feed, userId, movieId
), ratings AS (
    SELECT movieId, CAST(trim(rating_text) AS DOUBLE) AS rating FROM rfirsts
    WHERE regexp_full_match(trim(rating_text), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
), stats AS (
    SELECT l.tmdbId AS item_id, avg(r.rating) AS avg_rating, count(*) AS rating_count
    FROM ratings r JOIN movie_links l USING (movieId)
    WHERE l.imdbId IS NOT NULL AND l.tmdbId IS NOT NULL
    GROUP BY l.tmdbId
), master AS (
    SELECT c.*, c.genres_list AS genre_list, coalesce(s.avg_rating, c.vote_average) AS avg_rating,
           coalesce(s.rating_count, 0) AS rating_count
    FROM catalog c LEFT JOIN stats s USING (item_id)
), vals AS (
    SELECT 'vote_average' AS measure, vote_average AS value FROM master
    UNION ALL SELECT 'weighted_score', weighted_score FROM master
    UNION ALL SELECT 'runtime', runtime FROM master WHERE runtime > 30 AND runtime < 300
    UNION ALL SELECT 'log_vote_count', log10(vote_count) FROM master WHERE vote_count > 0
    UNION ALL SELECT 'log_popularity', log10(popularity) FROM master WHERE popularity > 0
), v AS (SELECT * FROM vals WHERE value IS NOT NULL AND NOT isnan(value)),
rng AS (
    SELECT measure,
           CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
           CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
    FROM v GROUP BY measure
), binned AS (
    SELECT v.measure, v.value, r.lo, (r.hi - r.lo) / 40 AS w,
           least(greatest(floor((v.value - r.lo) / ((r.hi - r.lo) / 40)), 0), 39) AS g
    FROM v JOIN rng r USING (measure)
), fixed AS (
    SELECT measure,
           CAST(least(greatest(CASE WHEN value < lo + g * w THEN g - 1
                                    WHEN g < 39 AND value >= lo + (g + 1) * w THEN g + 1
                                    ELSE g END, 0), 39) + 1 AS INTEGER) AS bin
    FROM binned
), counts AS (SELECT measure, bin, count(*) AS n FROM fixed GROUP BY ALL),
grid AS (
    SELECT measure, CAST(b AS INTEGER) AS bin, lo, hi, (hi - lo) / 40 AS w FROM rng, range(1, 41) t(b)
)
SELECT g.measure, g.bin, g.lo + (g.bin - 1) * g.w AS bin_lo,
       CASE WHEN g.bin = 40 THEN g.hi ELSE g.lo + g.bin * g.w END AS bin_hi, coalesce(c.n, 0) AS n
FROM grid g LEFT JOIN counts c USING (measure, bin)
