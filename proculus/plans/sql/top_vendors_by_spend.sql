-- The ten top vendors by spend with their rank and share of total spend.
SELECT vendor_id, vendor_name, vendor_category, vendor_country, round(total_spend_usd, 2) AS total_spend_usd,
       spend_rank, round(spend_pct_of_total, 2) AS spend_pct
FROM ({{spend_pareto}}) AS pareto
ORDER BY spend_rank, vendor_id
LIMIT 10
