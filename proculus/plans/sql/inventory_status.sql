-- Stock rows with their risk, cover and idle time, most urgent first.
SELECT material_number, plant, storage_location, base_unit, total_stock_qty, h.available_qty, h.stockout_risk, avg_replenishment_days,
       open_po_inbound_qty, coverage_status, days_since_last_movement
FROM ({{inventory_health}}) AS h
LEFT JOIN (SELECT material_number, plant, storage_location, base_unit, total_stock_qty FROM ({{inventory_snapshot}}) AS x) AS s USING (material_number, plant, storage_location, base_unit)
WHERE h.stockout_risk IS NOT NULL
ORDER BY CASE h.stockout_risk WHEN 'CRITICAL' THEN 1 WHEN 'HIGH' THEN 2 WHEN 'MEDIUM' THEN 3 WHEN 'LOW' THEN 4 ELSE 5 END,
         days_since_last_movement DESC NULLS LAST, material_number NULLS LAST, plant NULLS LAST, storage_location NULLS LAST, base_unit NULLS LAST
