-- Vendors, mean score, delivery, quality and spend per tier.
SELECT vendor_tier, count(*) AS vendor_count, round(avg(vendor_score), 1) AS avg_score, round(avg(on_time_delivery_pct), 2) AS avg_on_time,
       round(avg(lot_acceptance_rate_pct), 2) AS avg_quality_acceptance, round(sum(total_spend_usd), 2) AS total_spend_usd
FROM ({{vendor_scorecard}}) AS v GROUP BY ALL
