-- Vendors with positive spend in Pareto rank order, marking those inside the rounded 80% line.
SELECT vendor_id, vendor_name, total_spend_usd, spend_pct_of_total, cumulative_spend_pct, spend_rank, spend_tier,
       coalesce(cumulative_spend_pct <= 80, false) AS is_top_80
FROM ({{spend_pareto}}) AS pareto
WHERE total_spend_usd > 0
ORDER BY spend_rank, vendor_id
