-- Vendors and spend on both sides of the 80 % line.
SELECT spend_tier, count(*) AS vendor_count, round(sum(total_spend_usd), 2) AS total_spend_usd, round(max(cumulative_spend_pct), 2) AS max_cumulative_pct
FROM ({{spend_pareto}}) AS p GROUP BY ALL
