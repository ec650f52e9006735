-- Stock with its last movement, planned demand, inbound orders and delivery times, and what to do about it.
WITH moved AS (
    SELECT material_number, plant, max(posting_date) AS last_movement_date, sum(quantity) FILTER (WHERE direction = 'OUTBOUND') AS issued
    FROM ({{material_documents}}) AS d GROUP BY ALL
), demand AS (
    SELECT material_number, plant, sum(open_quantity) AS demand FROM ({{planned_orders}}) AS p GROUP BY ALL
), inbound AS (
    SELECT material_number, plant, sum(order_qty - coalesce(scheduled_qty, 0)) AS inbound FROM ({{purchase_orders}}) AS po
    WHERE delivery_status IN ('PENDING', 'OVERDUE') AND NOT is_fully_received GROUP BY ALL
), delivery AS (
    SELECT plant_code, min(est_delivery_days) AS least_days, avg(est_delivery_days) AS mean_days FROM ({{logistics_rates}}) AS r GROUP BY ALL
), joined AS (
    SELECT s.*, m.last_movement_date, coalesce(issued, 0) AS total_issued,
           CAST(DATE '2025-06-30' - m.last_movement_date AS INTEGER) AS idle, round(coalesce(demand, 0), 6) AS demand,
           round(coalesce(inbound, 0), 6) AS inbound, round(available_qty + coalesce(inbound, 0) - coalesce(demand, 0), 6) AS net,
           CAST(coalesce(least_days, 7) AS DOUBLE) AS least_days, coalesce(mean_days, 14) AS mean_days
    FROM ({{inventory_snapshot}}) AS s
    LEFT JOIN moved AS m USING (material_number, plant)
    LEFT JOIN demand AS d USING (material_number, plant)
    LEFT JOIN inbound AS i USING (material_number, plant)
    LEFT JOIN delivery AS l ON l.plant_code = s.plant
)
SELECT material_number, plant, storage_location, base_unit, available_qty, stockout_risk, last_movement_date, total_issued,
       idle AS days_since_last_movement,
       CASE WHEN idle > 180 THEN 'SLOW MOVING (>180 days)' WHEN idle > 90 THEN 'MEDIUM MOVING (90-180 days)'
            WHEN idle > 30 THEN 'ACTIVE (30-90 days)' ELSE 'FAST MOVING (<30 days)' END AS stock_aging_status,
       demand AS planned_demand_qty, inbound AS open_po_inbound_qty, net AS net_coverage_qty,
       CASE WHEN net >= 0 THEN 'COVERED' WHEN available_qty > 0 THEN 'PARTIALLY COVERED' ELSE 'NOT COVERED' END AS coverage_status,
       least_days AS min_replenishment_days, mean_days AS avg_replenishment_days,
       CASE WHEN total_issued > 0 AND idle > 0 THEN round(available_qty / (total_issued / idle), 1) END AS estimated_days_of_stock,
       CASE WHEN stockout_risk = 'CRITICAL' AND inbound = 0 THEN 'URGENT ACTION REQUIRED'
            WHEN stockout_risk = 'CRITICAL' THEN 'CRITICAL - SUPPLY INCOMING'
            WHEN stockout_risk = 'HIGH' AND inbound = 0 THEN 'HIGH RISK - NO SUPPLY' WHEN stockout_risk = 'HIGH' THEN 'HIGH RISK - MONITOR'
            WHEN stockout_risk = 'MEDIUM' THEN 'MEDIUM RISK' ELSE 'LOW RISK' END AS action_priority
FROM joined
