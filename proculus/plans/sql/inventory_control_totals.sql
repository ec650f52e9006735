-- One row of control totals over the pivoted stock snapshot.
SELECT count(*) AS total_rows,
       count(DISTINCT material_number) AS distinct_materials,
       count(DISTINCT plant) AS distinct_plants,
       count(DISTINCT storage_location) AS distinct_locations,
       sum(unrestricted_qty) AS total_unrestricted,
       sum(quality_inspection_qty) AS total_quality,
       sum(blocked_qty) AS total_blocked,
       sum(total_stock_qty) AS total_stock
FROM ({{inventory_snapshot}}) AS inventory
