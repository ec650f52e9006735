-- Stock rows that need action now, least available stock first.
SELECT material_number, plant, storage_location, base_unit, available_qty, planned_demand_qty, open_po_inbound_qty, net_coverage_qty, action_priority
FROM ({{inventory_health}}) AS h
WHERE action_priority IN ('URGENT ACTION REQUIRED', 'CRITICAL - SUPPLY INCOMING', 'HIGH RISK - NO SUPPLY')
ORDER BY available_qty, material_number NULLS LAST, plant NULLS LAST, storage_location NULLS LAST, base_unit NULLS LAST
