-- The twenty stock rows at risk that last for the fewest days.
SELECT material_number, plant, storage_location, base_unit, available_qty, stockout_risk, estimated_days_of_stock
FROM ({{inventory_health}}) AS h WHERE stockout_risk IN ('HIGH', 'CRITICAL')
ORDER BY estimated_days_of_stock NULLS LAST, material_number NULLS LAST, plant NULLS LAST, storage_location NULLS LAST, base_unit NULLS LAST LIMIT 20
