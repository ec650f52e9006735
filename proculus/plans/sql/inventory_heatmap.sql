-- Stock-out risk of each stock row as a number.
SELECT material_number, plant, storage_location, base_unit, stockout_risk, 5 - CASE stockout_risk WHEN 'CRITICAL' THEN 1 WHEN 'HIGH' THEN 2 WHEN 'MEDIUM' THEN 3 WHEN 'LOW' THEN 4 ELSE 5 END AS risk_score
FROM ({{inventory_health}}) AS h WHERE stockout_risk IS NOT NULL ORDER BY material_number NULLS LAST, plant NULLS LAST, storage_location NULLS LAST, base_unit NULLS LAST
