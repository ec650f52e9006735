-- Planned orders per component with what is still open, how firm they are and when they start.
WITH once AS (
    SELECT *, row_number() OVER (PARTITION BY PlannedOrder, BOMItem ORDER BY Material NULLS LAST, Plant NULLS LAST,
           TotalQuantity NULLS LAST, GoodsReceiptQty NULLS LAST, FixedSupplier NULLS LAST, MaterialProcurementCategory NULLS LAST,
           PlannedOrderIsFirm NULLS LAST, PlannedOrderIsConvertible NULLS LAST, PlndOrderPlannedStartDate NULLS LAST,
           PlndOrderPlannedEndDate NULLS LAST) AS copy
    FROM planned_orders
), typed AS (
    SELECT CASE WHEN trim(PlannedOrder) <> '' THEN PlannedOrder END AS planned_order, CASE WHEN trim(BOMItem) <> '' THEN BOMItem END AS bom_item, CASE WHEN trim(Material) <> '' THEN Material END AS material_number,
           CASE WHEN trim(Plant) <> '' THEN Plant END AS plant, TRY_CAST(CASE WHEN trim(TotalQuantity) <> '' THEN TotalQuantity END AS DOUBLE) AS total_quantity,
           TRY_CAST(CASE WHEN trim(GoodsReceiptQty) <> '' THEN GoodsReceiptQty END AS DOUBLE) AS goods_receipt_qty, CASE WHEN trim(FixedSupplier) <> '' THEN FixedSupplier END AS fixed_supplier,
           CASE WHEN trim(MaterialProcurementCategory) <> '' THEN MaterialProcurementCategory END AS procurement_category,
           CASE WHEN PlannedOrderIsFirm THEN 'FIRM' WHEN PlannedOrderIsConvertible THEN 'CONVERTIBLE' ELSE 'PLANNED' END AS planning_status,
           DATE '1970-01-01' + CAST(floor(TRY_CAST(regexp_extract(trim(PlndOrderPlannedStartDate), '^/Date\((-?\d+)(?:[+-]\d{4})?\)/$', 1) AS BIGINT) / 86400000) AS INTEGER) AS planned_start_date,
           DATE '1970-01-01' + CAST(floor(TRY_CAST(regexp_extract(trim(PlndOrderPlannedEndDate), '^/Date\((-?\d+)(?:[+-]\d{4})?\)/$', 1) AS BIGINT) / 86400000) AS INTEGER) AS planned_end_date
    FROM once WHERE copy = 1
)
SELECT planned_order, bom_item, material_number, plant, total_quantity, goods_receipt_qty,
       total_quantity - coalesce(goods_receipt_qty, 0) AS open_quantity, fixed_supplier, procurement_category,
       CASE procurement_category WHEN 'E' THEN 'In-house Production' WHEN 'F' THEN 'External Procurement' WHEN 'X' THEN 'Both'
            ELSE coalesce(procurement_category, 'Unknown') END AS procurement_category_desc,
       planning_status, planned_start_date, planned_end_date,
       CAST(planned_end_date - planned_start_date AS INTEGER) AS planned_duration_days,
       CAST(planned_start_date - DATE '2025-06-30' AS INTEGER) AS days_until_start
FROM typed
