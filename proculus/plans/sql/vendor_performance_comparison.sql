-- All vendors by score with delivery, quality and spend.
SELECT vendor_id, vendor_name, vendor_category, country, vendor_score, vendor_tier, round(on_time_delivery_pct, 2) AS on_time_pct,
       round(lot_acceptance_rate_pct, 2) AS quality_acceptance_pct, round(avg_defect_rate_pct, 4) AS defect_rate,
       round(total_spend_usd, 2) AS total_spend_usd
FROM ({{vendor_scorecard}}) AS v
