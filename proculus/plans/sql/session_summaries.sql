-- Per chat session: message count, minutes elapsed, opening and closing text, summarise and rotate flags.
WITH msgs AS (
    SELECT DISTINCT * FROM chat_messages
), per_session AS (
    SELECT session_id,
           min(user_id) AS user_id,
           count(*) AS message_count,
           min(ts) AS first_ts,
           max(ts) AS last_ts,
           arg_min_null(content, turn) AS first_content,
           arg_max_null(content, turn) AS last_content
    FROM msgs
    GROUP BY session_id
)
SELECT session_id, user_id, message_count,
       round((epoch_us(last_ts) - epoch_us(first_ts)) / 60000000.0, 1) AS minutes_elapsed,
       substring(first_content, 1, 100) AS first_text,
       substring(last_content, 1, 100) AS last_text,
       message_count >= 20 AS needs_summary,
       message_count > 50 AS should_rotate
FROM per_session
