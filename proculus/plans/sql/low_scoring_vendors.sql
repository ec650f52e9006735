-- The ten vendors with the lowest scores below 70.
SELECT vendor_id, vendor_name, vendor_score, on_time_delivery_pct, lot_acceptance_rate_pct
FROM ({{vendor_scorecard}}) AS v WHERE vendor_score < 70 ORDER BY vendor_score, vendor_id LIMIT 10
