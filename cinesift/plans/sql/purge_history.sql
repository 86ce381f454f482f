-- Rows each valid purge deleted: the rows created since the previous purge.
WITH events AS (
    SELECT DISTINCT ON (event_id) * FROM activity_events ORDER BY event_id
), checked AS (
    SELECT *,
        CASE
            WHEN user_id IS NULL OR regexp_full_match(user_id, '[\s\p{Z}]*') THEN 'missing_user'
            WHEN op IS NULL OR op NOT IN ('watch', 'rate', 'add_pick', 'remove_pick', 'clear_picks', 'purge')
                THEN 'unknown_op'
            WHEN op IN ('watch', 'rate', 'add_pick', 'remove_pick')
                 AND (movie_id IS NULL OR regexp_full_match(movie_id, '[\s\p{Z}]*')) THEN 'missing_movie'
            WHEN op = 'rate' AND rating IS NULL THEN 'missing_rating'
            WHEN op = 'rate' AND (rating < 0.5 OR rating > 5.0 OR isnan(rating)) THEN 'rating_out_of_range'
        END AS reject_reason
    FROM events
), valid AS (
    SELECT event_id, ts, user_id, op, movie_id, title, rating FROM checked WHERE reject_reason IS NULL
), epoched AS (
    SELECT *,
        sum(CASE WHEN op = 'purge' THEN 1 ELSE 0 END) OVER (
            PARTITION BY user_id ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
        - CASE WHEN op = 'purge' THEN 1 ELSE 0 END AS epoch
    FROM valid WHERE op IN ('watch', 'rate', 'purge')
), acts AS (
    SELECT * FROM epoched WHERE op IN ('watch', 'rate')
), pairs AS (
    SELECT user_id, epoch, movie_id,
        arg_min(event_id, (ts, event_id)) AS first_id,
        arg_min(op, (ts, event_id)) AS first_op,
        arg_max(rating, (ts, event_id)) FILTER (WHERE op = 'rate') AS last_rating,
        arg_max(ts, (ts, event_id)) FILTER (WHERE op = 'rate') AS last_rated_at,
        count(*) FILTER (WHERE op = 'rate') AS n_rates
    FROM acts GROUP BY user_id, epoch, movie_id
), created AS (
    SELECT event_id AS row_id, user_id, epoch, movie_id, title, rating, ts AS watched_at FROM acts WHERE op = 'watch'
    UNION ALL
    SELECT first_id, user_id, epoch, movie_id, NULL, NULL, NULL FROM pairs WHERE first_op = 'rate'
), history_rows AS (
    SELECT c.row_id, c.user_id, c.epoch, c.movie_id, c.title,
        CASE WHEN c.row_id = p.first_id AND p.n_rates > 0 THEN p.last_rating ELSE c.rating END AS rating,
        c.watched_at,
        CASE WHEN c.row_id = p.first_id AND p.n_rates > 0 THEN p.last_rated_at END AS rated_at
    FROM created c JOIN pairs p USING (user_id, epoch, movie_id)
), purges AS (
    SELECT user_id, count(*) FILTER (WHERE op = 'purge') AS n_purges FROM epoched GROUP BY user_id
), state AS (
    SELECT h.row_id, h.user_id, h.movie_id, h.title, h.rating, h.watched_at, h.rated_at
    FROM history_rows h JOIN purges p ON h.user_id = p.user_id AND h.epoch = p.n_purges
), deleted AS (
    SELECT user_id, epoch, count(*) AS n FROM history_rows GROUP BY user_id, epoch
)
SELECT e.event_id, e.user_id, e.ts, coalesce(d.n, 0) AS deleted
FROM epoched e LEFT JOIN deleted d ON e.user_id = d.user_id AND e.epoch = d.epoch
WHERE e.op = 'purge'
