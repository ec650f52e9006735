-- Inspected vendors with too few accepted lots or too many defects.
SELECT vendor_id, vendor_name, vendor_category, country, total_inspection_lots, round(avg_defect_rate_pct, 4) AS defect_rate,
       round(lot_acceptance_rate_pct, 2) AS acceptance_rate_pct, vendor_score, vendor_tier
FROM ({{vendor_scorecard}}) AS v
WHERE total_inspection_lots > 0 AND (lot_acceptance_rate_pct < 80 OR avg_defect_rate_pct > 0.05)
ORDER BY acceptance_rate_pct, vendor_id
