-- What the assistant remembers of each session: the latest analysis and vendor, and all recommendations.
SELECT session_id, min(user_id) AS user_id, arg_max(analysis_type, turn) FILTER (WHERE analysis_type IS NOT NULL) AS current_analysis,
       arg_max(vendor_focus, turn) FILTER (WHERE vendor_focus IS NOT NULL) AS vendor_focus,
       coalesce(list(snippet ORDER BY turn) FILTER (WHERE snippet IS NOT NULL), []) AS snippets, CAST(count(snippet) AS INTEGER) AS insight_count
FROM ({{message_insights}}) AS m GROUP BY session_id
