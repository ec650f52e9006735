-- Spend, orders and on-time rate per month of the current year.
SELECT spend_year, spend_month_num, spend_month, round(sum(total_spend_usd), 2) AS total_spend_usd, CAST(sum(po_count) AS BIGINT) AS po_count,
       round(avg(on_time_delivery_pct), 2) AS avg_on_time_pct
FROM ({{spend_analytics}}) AS s WHERE spend_year = 2025 GROUP BY ALL ORDER BY spend_year, spend_month_num
