-- Analysis type, vendor focus and recommendation snippet of each assistant message.
WITH msgs AS (
    SELECT DISTINCT session_id, turn, user_id, ts, CASE WHEN content <> '' THEN content END AS c
    FROM chat_messages
    WHERE role = 'assistant'
)
SELECT session_id, turn, user_id, ts,
       CASE WHEN contains(lower(c), 'consolidation') OR contains(lower(c), 'consolidate') THEN 'consolidation'
            WHEN contains(lower(c), 'spend') THEN 'spend_analysis'
            WHEN contains(lower(c), 'inventory') OR contains(lower(c), 'reorder') THEN 'inventory'
       END AS analysis_type,
       CASE WHEN contains(lower(c), 'vendor') AND regexp_extract(c, 'VND-[0-9]+', 0) <> ''
            THEN regexp_extract(c, 'VND-[0-9]+', 0) END AS vendor_focus,
       CASE WHEN contains(lower(c), 'recommend') THEN substring(c, 1, 200) END AS snippet
FROM msgs
