-- The twenty vendors with the most positive USD spend in the spend mart.
SELECT vendor_id, vendor_name, vendor_category, vendor_country,
       CAST(sum(CAST(total_spend_usd AS DECIMAL(20, 2))) AS DOUBLE) AS total_spend_usd
FROM ({{spend_analytics}}) AS spend
WHERE total_spend_usd > 0
GROUP BY vendor_id, vendor_name, vendor_category, vendor_country
ORDER BY total_spend_usd DESC, vendor_id NULLS LAST, vendor_name NULLS LAST, vendor_category NULLS LAST,
         vendor_country NULLS LAST
LIMIT 20
