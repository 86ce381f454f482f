-- Reject reason of every distinct event (NULL when valid).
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
)
SELECT event_id, user_id, op, reject_reason FROM checked
