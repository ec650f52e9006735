-- Rows, materials, plants and dates of the tables derived from goods movements.
SELECT 'material_documents' AS table_name, count(*) AS row_count, count(DISTINCT material_number) AS distinct_materials,
       count(DISTINCT plant) AS distinct_plants, min(posting_date) AS earliest_date, max(posting_date) AS latest_date
FROM ({{material_documents}}) AS d
UNION ALL SELECT 'inventory_from_movements', count(*), count(DISTINCT material_number), count(DISTINCT plant), min(last_movement_date), max(last_movement_date)
FROM ({{inventory_from_movements}}) AS i
UNION ALL SELECT 'material_master', count(*), count(DISTINCT material_number), count(DISTINCT plant), min(first_seen_date), max(last_seen_date)
FROM ({{material_master}}) AS m
