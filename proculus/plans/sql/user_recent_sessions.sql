-- The ten sessions that each user was last active in.
WITH sessions AS (
    SELECT user_id, session_id, max(ts) AS last_activity, count(DISTINCT turn) AS turn_count FROM chat_messages GROUP BY ALL
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY last_activity DESC, session_id) AS INTEGER) AS recency_rank FROM sessions
)
SELECT user_id, session_id, recency_rank, last_activity, turn_count,
       TIMESTAMPTZ '2025-07-01 00:00:00+00' > last_activity + INTERVAL 24 HOURS AS is_expired
FROM ranked WHERE recency_rank <= 10
