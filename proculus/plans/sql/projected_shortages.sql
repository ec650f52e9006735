-- For each ordered material and plant, the balance of every day with a change, by adding up all earlier changes.
WITH headers AS (
    SELECT SalesOrder, RequestedDeliveryDate FROM order_extracts
    WHERE Entity = 'sales_orders' AND trim(SalesOrder) <> ''
    QUALIFY row_number() OVER (
        PARTITION BY SalesOrder
        ORDER BY try_cast(regexp_extract(LastChangeDateTime, '\((-?\d+)', 1) AS BIGINT) DESC NULLS LAST, LastChangeDateTime NULLS LAST,
                 SalesOrderType NULLS LAST, SalesOrganization NULLS LAST, SoldToParty NULLS LAST, TransactionCurrency NULLS LAST,
                 TotalNetAmount NULLS LAST, CreationDate NULLS LAST, RequestedDeliveryDate NULLS LAST) = 1
), items AS (
    SELECT SalesOrder, SalesOrderItem, Material, OriginalPlant, RequestedQuantity, SalesDocumentRjcnReason FROM order_extracts
    WHERE Entity = 'sales_order_items'
    QUALIFY row_number() OVER (
        PARTITION BY SalesOrder, SalesOrderItem
        ORDER BY Material NULLS LAST, MaterialGroup NULLS LAST, OriginalPlant NULLS LAST, OrderQuantityUnit NULLS LAST,
                 RequestedQuantity NULLS LAST, ConfdDelivQtyInOrderQtyUnit NULLS LAST, NetAmount NULLS LAST,
                 SalesDocumentRjcnReason NULLS LAST) = 1
), delivered AS (
    SELECT SalesOrder, SalesOrderItem, sum(try_cast(DeliveredQtyInOrderQtyUnit AS DECIMAL(28, 6))) AS qty
    FROM (SELECT DISTINCT * FROM order_extracts WHERE Entity = 'sales_schedule_lines')
    GROUP BY ALL
), demand AS (
    SELECT Material AS material_number, OriginalPlant AS plant,
           greatest(DATE '2025-06-30', DATE '1970-01-01'
                    + (try_cast(regexp_extract(RequestedDeliveryDate, '\((-?\d+)', 1) AS BIGINT) // 86400000)::INT) AS day,
           try_cast(RequestedQuantity AS DECIMAL(28, 6)) - coalesce(qty, 0) AS demand
    FROM items JOIN headers USING (SalesOrder) LEFT JOIN delivered USING (SalesOrder, SalesOrderItem)
    WHERE coalesce(trim(SalesDocumentRjcnReason), '') = '' AND trim(Material) <> '' AND trim(OriginalPlant) <> ''
), receipts AS (
    SELECT DISTINCT * FROM planned_orders
    QUALIFY row_number() OVER (
        PARTITION BY PlannedOrder, BOMItem
        ORDER BY Material NULLS LAST, Plant NULLS LAST, TotalQuantity NULLS LAST, GoodsReceiptQty NULLS LAST) = 1
), changes AS (
    SELECT material_number, plant, day, 0 AS opening, 0 AS receipt, demand FROM demand WHERE demand > 0
    UNION ALL
    SELECT Material, Plant,
           greatest(DATE '2025-06-30', DATE '1970-01-01'
                    + (try_cast(regexp_extract(PlndOrderPlannedEndDate, '\((-?\d+)', 1) AS BIGINT) // 86400000)::INT),
           0, try_cast(TotalQuantity AS DECIMAL(28, 6)) - coalesce(try_cast(GoodsReceiptQty AS DECIMAL(28, 6)), 0) AS receipt, 0
    FROM receipts WHERE receipt > 0
    UNION ALL
    SELECT material_number, plant, DATE '2025-06-30', available_qty::DECIMAL(28, 6), 0, 0 FROM ({{inventory_snapshot}})
    UNION ALL
    SELECT DISTINCT material_number, plant, DATE '2025-06-30', 0, 0, 0 FROM demand
), wanted AS (
    SELECT c.* FROM changes AS c SEMI JOIN (SELECT * FROM demand WHERE demand > 0) USING (material_number, plant)
), balances AS (
    SELECT a.material_number, a.plant, a.day, round(sum(b.opening + b.receipt - b.demand), 3) AS balance
    FROM (SELECT DISTINCT material_number, plant, day FROM wanted) AS a
    JOIN wanted AS b ON a.material_number = b.material_number AND a.plant = b.plant AND b.day <= a.day
    GROUP BY ALL
), totals AS (
    SELECT material_number, plant, sum(opening)::DOUBLE AS opening_stock, sum(receipt)::DOUBLE AS total_receipts,
           sum(demand)::DOUBLE AS total_demand
    FROM wanted GROUP BY ALL
)
SELECT material_number, plant, opening_stock, total_receipts, total_demand, min(balance)::DOUBLE AS lowest_balance,
       min(day) FILTER (balance < 0) AS first_shortage_date,
       -(arg_min(balance, day) FILTER (balance < 0))::DOUBLE AS first_shortage_qty
FROM balances JOIN totals USING (material_number, plant)
GROUP BY ALL
