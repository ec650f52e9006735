-- Rows, unrestricted stock and total stock per stock-out risk level of the pivoted stock snapshot.
WITH rows_once AS (
    SELECT DISTINCT * FROM stock_positions
    WHERE trim(Material) <> '' AND trim(Plant) <> ''
), typed AS (
    SELECT
        CASE WHEN trim(Material) <> '' THEN Material END AS material_number,
        CASE WHEN trim(Plant) <> '' THEN Plant END AS plant,
        CASE WHEN trim(StorageLocation) <> '' THEN StorageLocation END AS storage_location,
        CASE WHEN trim(MaterialBaseUnit) <> '' THEN MaterialBaseUnit END AS base_unit,
        CASE WHEN trim(InventoryStockType) <> '' THEN InventoryStockType END AS stock_type,
        TRY_CAST(CASE WHEN trim(MatlWrhsStkQtyInMatlBaseUnit) <> '' THEN MatlWrhsStkQtyInMatlBaseUnit END
                 AS DECIMAL(28, 6)) AS qty
    FROM rows_once
), grouped AS (
    SELECT COALESCE(SUM(CASE WHEN stock_type = '01' THEN qty END), 0) AS u,
           SUM(qty) AS t
    FROM typed
    GROUP BY material_number, plant, storage_location, base_unit
), risk AS (
    SELECT u, t,
           CASE WHEN u <= 0 THEN 'CRITICAL'
                WHEN u <= t * 0.2 THEN 'HIGH'
                WHEN u <= t * 0.5 THEN 'MEDIUM'
                ELSE 'LOW' END AS stockout_risk
    FROM grouped
)
SELECT stockout_risk,
       COUNT(*) AS row_count,
       CAST(SUM(u) AS DOUBLE) AS total_unrestricted,
       CAST(SUM(t) AS DOUBLE) AS total_stock
FROM risk
GROUP BY stockout_risk
ORDER BY CASE stockout_risk WHEN 'CRITICAL' THEN 1 WHEN 'HIGH' THEN 2 WHEN 'MEDIUM' THEN 3 ELSE 4 END
