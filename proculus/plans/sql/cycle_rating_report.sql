-- Cycle-time rows, orders and late lines per speed rating.
SELECT cycle_time_rating, count(*) AS vendor_combinations, round(avg(avg_po_to_delivery_days), 1) AS avg_days, CAST(sum(po_count) AS BIGINT) AS total_pos,
       round(avg(on_time_delivery_pct), 2) AS avg_on_time_pct, CAST(sum(overdue_items) AS BIGINT) AS total_overdue
FROM ({{po_cycle_time}}) AS c GROUP BY ALL
