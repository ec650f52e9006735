-- Each user's kinds of analysis in the order in which they first came up.
WITH firsts AS (
    SELECT user_id, analysis_type, min((ts, session_id, turn)) AS first FROM ({{message_insights}}) AS m
    WHERE analysis_type IS NOT NULL GROUP BY ALL
)
SELECT user_id, list(analysis_type ORDER BY first) AS preferred_analysis_types, CAST(count(*) AS INTEGER) AS type_count FROM firsts GROUP BY user_id
