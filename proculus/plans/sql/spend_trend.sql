-- Positive USD spend per calendar year and month, with the month's short name, in time order.
SELECT spend_year AS year, spend_month_num AS month,
       strftime(make_date(spend_year, spend_month_num, 1), '%b') AS month_name,
       make_date(spend_year, spend_month_num, 1) AS month_start,
       CAST(sum(CAST(total_spend_usd AS DECIMAL(20, 2))) AS DOUBLE) AS total_spend_usd
FROM ({{spend_analytics}}) AS spend
WHERE total_spend_usd > 0
GROUP BY spend_year, spend_month_num
ORDER BY year, month
