-- The twenty largest country and category groups of vendors with active and blocked counts.
SELECT country, vendor_category,
       count(*) AS vendor_count,
       count(CASE WHEN is_active THEN 1 END) AS active_vendors,
       count(CASE WHEN purchasing_blocked OR payment_blocked THEN 1 END) AS blocked_vendors
FROM ({{vendors}}) AS v
GROUP BY country, vendor_category
ORDER BY vendor_count DESC, country NULLS LAST, vendor_category NULLS LAST
LIMIT 20
