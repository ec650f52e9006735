-- Stock, value, idle time and turnover per activity and stock-out risk.
SELECT stock_activity_status, stockout_risk, count(*) AS row_count, sum(current_stock_qty) AS total_stock_qty,
       sum(estimated_stock_value) AS total_stock_value, avg(days_since_last_movement) AS avg_days_idle, avg(stock_turnover_ratio) AS avg_turnover
FROM ({{inventory_from_movements}}) AS i GROUP BY stock_activity_status, stockout_risk
ORDER BY CASE stockout_risk WHEN 'CRITICAL' THEN 1 WHEN 'HIGH' THEN 2 WHEN 'MEDIUM' THEN 3 WHEN 'LOW' THEN 4 ELSE 5 END, list_position(['ZERO/NEGATIVE', 'SLOW MOVING', 'MEDIUM MOVING', 'ACTIVE'], stock_activity_status)
