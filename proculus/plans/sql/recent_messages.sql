-- The five latest messages of each session, oldest first, cut to 500 characters.
WITH latest AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY turn DESC) AS newest FROM (SELECT DISTINCT * FROM chat_messages) AS m
)
SELECT session_id, turn, CAST(row_number() OVER (PARTITION BY session_id ORDER BY turn) AS INTEGER) AS position, role, ts,
       substring(content, 1, 500) AS content
FROM latest WHERE newest <= 5
