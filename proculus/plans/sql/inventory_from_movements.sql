-- Stock, receipts, issues, value, activity and stock-out risk of each stock place and cost centre, from goods movements.
WITH grouped AS (
    SELECT material_number, plant, storage_location, base_unit, cost_center,
           coalesce(sum(quantity) FILTER (WHERE direction = 'INBOUND'), 0) AS received,
           coalesce(sum(quantity) FILTER (WHERE direction = 'OUTBOUND'), 0) AS issued,
           coalesce(sum(quantity) FILTER (WHERE movement_type = '551'), 0) AS scrapped_qty,
           coalesce(sum(quantity) FILTER (WHERE movement_type IN ('101', '102')), 0) AS po_receipt_qty,
           coalesce(sum(quantity) FILTER (WHERE movement_type = '261'), 0) AS production_issue_qty,
           count(DISTINCT (material_doc, doc_year)) AS movement_count,
           min(posting_date) AS first_movement_date, max(posting_date) AS last_movement_date,
           CAST(DATE '2025-06-30' - max(posting_date) AS INTEGER) AS idle,
           count(DISTINCT vendor_id) AS distinct_vendors,
           round(avg(amount / quantity) FILTER (WHERE amount IS NOT NULL AND quantity <> 0), 2) AS avg_unit_value
    FROM ({{material_documents}}) AS d GROUP BY ALL
), stocked AS (
    SELECT *, round(received - issued, 6) AS stock FROM grouped
)
SELECT material_number, plant, storage_location, base_unit, cost_center, stock AS current_stock_qty, received AS total_received_qty,
       issued AS total_issued_qty, scrapped_qty, po_receipt_qty, production_issue_qty, movement_count, first_movement_date,
       last_movement_date, idle AS days_since_last_movement, distinct_vendors, avg_unit_value,
       round(stock * coalesce(avg_unit_value, 0), 2) AS estimated_stock_value,
       CASE WHEN stock <= 0 THEN 'ZERO/NEGATIVE' WHEN idle > 180 THEN 'SLOW MOVING' WHEN idle > 90 THEN 'MEDIUM MOVING'
            ELSE 'ACTIVE' END AS stock_activity_status,
       CASE WHEN stock <= 0 THEN 'CRITICAL' WHEN stock <= received * 0.1 THEN 'HIGH' WHEN stock <= received * 0.25 THEN 'MEDIUM'
            ELSE 'LOW' END AS stockout_risk,
       CASE WHEN stock > 0 THEN round(issued / stock, 2) END AS stock_turnover_ratio
FROM stocked
