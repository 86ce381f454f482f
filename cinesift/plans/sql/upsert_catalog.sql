-- Field-wise merge of the update feed: each field takes its last supplying update.
WITH u AS (SELECT DISTINCT * FROM catalog_updates), latest AS (
    SELECT movieId,
        count(*) FILTER (WHERE list_contains(supplied, 'title')) AS s_title,
        arg_max_null(title, (ts, update_id)) FILTER (WHERE list_contains(supplied, 'title')) AS u_title,
        count(*) FILTER (WHERE list_contains(supplied, 'genres')) AS s_genres,
        arg_max_null(genres, (ts, update_id)) FILTER (WHERE list_contains(supplied, 'genres')) AS u_genres,
        count(*) FILTER (WHERE list_contains(supplied, 'overview')) AS s_overview,
        arg_max_null(overview, (ts, update_id)) FILTER (WHERE list_contains(supplied, 'overview')) AS u_overview,
        count(*) FILTER (WHERE list_contains(supplied, 'vote_average')) AS s_va,
        arg_max_null(vote_average, (ts, update_id)) FILTER (WHERE list_contains(supplied, 'vote_average')) AS u_va,
        count(*) FILTER (WHERE list_contains(supplied, 'vote_count')) AS s_vc,
        arg_max_null(vote_count, (ts, update_id)) FILTER (WHERE list_contains(supplied, 'vote_count')) AS u_vc,
        count(*) FILTER (WHERE list_contains(supplied, 'popularity')) AS s_pop,
        arg_max_null(popularity, (ts, update_id)) FILTER (WHERE list_contains(supplied, 'popularity')) AS u_pop,
        max(ts) AS updated_at
    FROM u GROUP BY movieId
)
SELECT coalesce(t.movieId, l.movieId) AS movieId,
    CASE WHEN l.s_title > 0 THEN l.u_title ELSE t.title END AS title,
    CASE WHEN l.s_genres > 0 THEN l.u_genres ELSE t.genres END AS genres,
    CASE WHEN l.s_overview > 0 THEN l.u_overview END AS overview,
    CASE WHEN l.s_va > 0 THEN l.u_va END AS vote_average,
    CASE WHEN l.s_vc > 0 THEN l.u_vc END AS vote_count,
    CASE WHEN l.s_pop > 0 THEN l.u_pop END AS popularity,
    l.updated_at
FROM movie_titles t FULL OUTER JOIN latest l ON t.movieId = l.movieId
