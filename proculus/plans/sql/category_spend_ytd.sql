-- The twenty pairs of material group and vendor with the most spend this year.
SELECT material_group, vendor_id, CAST(sum(CAST(total_spend_usd AS DECIMAL(20, 2))) AS DOUBLE) AS total_spend, count(*) AS transaction_count,
       avg(avg_po_value_usd) AS avg_price
FROM ({{spend_analytics}}) AS s WHERE spend_year = 2025 GROUP BY ALL
ORDER BY total_spend DESC NULLS LAST, material_group NULLS LAST, vendor_id NULLS LAST LIMIT 20
