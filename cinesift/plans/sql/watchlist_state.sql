-- Current watchlists: adds after the movie's last remove and the user's last clear.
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
), clears AS (
    SELECT user_id, max((ts, event_id)) AS last_clear FROM valid WHERE op = 'clear_picks' GROUP BY user_id
), removes AS (
    SELECT user_id, movie_id, max((ts, event_id)) AS last_remove FROM valid WHERE op = 'remove_pick'
    GROUP BY user_id, movie_id
), live AS (
    SELECT a.user_id, a.movie_id, min((a.ts, a.event_id)) AS added
    FROM valid a
    LEFT JOIN clears c ON a.user_id = c.user_id
    LEFT JOIN removes r ON a.user_id = r.user_id AND a.movie_id = r.movie_id
    WHERE a.op = 'add_pick'
      AND (c.last_clear IS NULL OR (a.ts, a.event_id) > c.last_clear)
      AND (r.last_remove IS NULL OR (a.ts, a.event_id) > r.last_remove)
    GROUP BY a.user_id, a.movie_id
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY added) AS INTEGER) AS position,
       movie_id, added[1] AS added_at
FROM live
