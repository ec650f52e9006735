-- Stock, demand and inbound orders per action and idle time.
SELECT action_priority, stock_aging_status, count(*) AS materials, round(sum(available_qty), 0) AS total_available,
       round(sum(planned_demand_qty), 0) AS total_demand, round(sum(open_po_inbound_qty), 0) AS total_inbound,
       count(*) FILTER (WHERE coverage_status = 'NOT COVERED') AS uncovered_materials
FROM ({{inventory_health}}) AS h GROUP BY ALL
