-- Materials per plant and unit with their suppliers and uses, and the role that their mix of movements suggests.
WITH grouped AS (
    SELECT material_number, plant, base_unit, count(DISTINCT (material_doc, doc_year)) AS total_movements,
           min(posting_date) AS first_seen_date, max(posting_date) AS last_seen_date, count(DISTINCT vendor_id) AS supplier_count,
           count(DISTINCT cost_center) AS cost_center_count,
           count(*) FILTER (WHERE movement_type IN ('101', '102')) AS po_receipt_movements,
           count(*) FILTER (WHERE movement_type = '261') AS production_movements,
           count(*) FILTER (WHERE movement_type = '201') AS cost_center_movements,
           count(*) FILTER (WHERE movement_type = '551') AS scrap_movements,
           count(*) FILTER (WHERE movement_type IN ('601', '641')) AS finished
    FROM ({{material_documents}}) AS d GROUP BY ALL
)
SELECT * EXCLUDE (finished),
       CASE WHEN production_movements > 0 THEN CASE WHEN po_receipt_movements > 0 THEN 'RAW MATERIAL' ELSE 'PRODUCTION INPUT' END
            WHEN finished > 0 THEN 'FINISHED GOODS' WHEN cost_center_movements > 0 THEN 'CONSUMABLE' ELSE 'GENERAL' END
           AS derived_material_type
FROM grouped
