-- Stock per material, plant, storage location and unit, split by stock type, with a stock-out risk.
WITH rows_once AS (
    SELECT DISTINCT * FROM stock_positions
    WHERE trim(Material) <> '' AND trim(Plant) <> ''
), typed AS (
    SELECT
        CASE WHEN trim(Material) <> '' THEN Material END AS material_number,
        CASE WHEN trim(Plant) <> '' THEN Plant END AS plant,
        CASE WHEN trim(StorageLocation) <> '' THEN StorageLocation END AS storage_location,
        CASE WHEN trim(MaterialBaseUnit) <> '' THEN MaterialBaseUnit END AS base_unit,
        CASE WHEN trim(Batch) <> '' THEN Batch END AS batch,
        CASE WHEN trim(InventoryStockType) <> '' THEN InventoryStockType END AS stock_type,
        TRY_CAST(CASE WHEN trim(MatlWrhsStkQtyInMatlBaseUnit) <> '' THEN MatlWrhsStkQtyInMatlBaseUnit END
                 AS DECIMAL(28, 6)) AS qty
    FROM rows_once
), grouped AS (
    SELECT material_number, plant, storage_location, base_unit,
           COALESCE(SUM(CASE WHEN stock_type = '01' THEN qty END), 0) AS u,
           COALESCE(SUM(CASE WHEN stock_type = '02' THEN qty END), 0) AS qi,
           COALESCE(SUM(CASE WHEN stock_type = '03' THEN qty END), 0) AS b,
           SUM(qty) AS t,
           COUNT(CASE WHEN qty > 0 THEN 1 END) AS active_stock_types,
           COUNT(DISTINCT CASE WHEN qty > 0 THEN batch END) AS batch_count
    FROM typed
    GROUP BY material_number, plant, storage_location, base_unit
)
SELECT material_number, plant, storage_location, base_unit,
       CAST(u AS DOUBLE) AS unrestricted_qty,
       CAST(qi AS DOUBLE) AS quality_inspection_qty,
       CAST(b AS DOUBLE) AS blocked_qty,
       CAST(t AS DOUBLE) AS total_stock_qty,
       active_stock_types,
       batch_count,
       CAST(u + qi AS DOUBLE) AS available_qty,
       CASE WHEN u <= 0 THEN 'CRITICAL'
            WHEN u <= t * 0.2 THEN 'HIGH'
            WHEN u <= t * 0.5 THEN 'MEDIUM'
            ELSE 'LOW' END AS stockout_risk,
       qi > u AS quality_hold_exceeds_free
FROM grouped
