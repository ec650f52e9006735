-- Headline figures of the dashboard: spend, vendors, stock at risk and cycle times.
SELECT (SELECT round(sum(total_spend_usd), 2) FROM ({{spend_analytics}}) AS s) AS total_spend_usd,
       (SELECT count(DISTINCT vendor_id) FROM ({{spend_analytics}}) AS s WHERE total_spend_usd > 0) AS vendor_count,
       count(*) AS stock_rows, count(*) FILTER (WHERE stockout_risk = 'CRITICAL') AS critical_count,
       count(*) FILTER (WHERE stockout_risk = 'HIGH') AS at_risk_count,
       (SELECT avg(avg_po_to_delivery_days) FROM ({{vendor_cycle_times}}) AS c) AS avg_cycle_days,
       (SELECT CAST(median(median_cycle_days) AS DOUBLE) FROM ({{vendor_cycle_times}}) AS c) AS median_of_medians
FROM ({{inventory_snapshot}}) AS i
