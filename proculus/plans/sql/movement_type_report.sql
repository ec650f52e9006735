-- Rows, materials, plants, quantity and amount per goods movement type of the conformed material documents.
WITH live AS (
    SELECT * FROM goods_movements WHERE GoodsMovementIsCancelled IS DISTINCT FROM TRUE
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY MaterialDocument, MaterialDocumentYear, MaterialDocumentItem
            ORDER BY ExtractedAt DESC NULLS LAST, Material NULLS LAST, Plant NULLS LAST,
                     StorageLocation NULLS LAST, MaterialBaseUnit NULLS LAST, GoodsMovementType NULLS LAST,
                     QuantityInBaseUnit NULLS LAST, GdsMvtExtAmtInCoCodeCrcy NULLS LAST,
                     CompanyCodeCurrency NULLS LAST, Supplier NULLS LAST, CostCenter NULLS LAST,
                     GoodsMovementIsCancelled NULLS LAST, PostingDate NULLS LAST, DocumentDate NULLS LAST,
                     CreatedByUser NULLS LAST) AS rn
        FROM live) AS ranked
    WHERE rn = 1
), typed AS (
    SELECT CASE WHEN trim(GoodsMovementType) <> '' THEN GoodsMovementType END AS movement_type,
           CASE WHEN trim(Material) <> '' THEN Material END AS material_number,
           CASE WHEN trim(Plant) <> '' THEN Plant END AS plant,
           TRY_CAST(CASE WHEN trim(QuantityInBaseUnit) <> '' THEN QuantityInBaseUnit END AS DOUBLE) AS quantity,
           TRY_CAST(CASE WHEN trim(GdsMvtExtAmtInCoCodeCrcy) <> '' THEN GdsMvtExtAmtInCoCodeCrcy END AS DOUBLE)
               AS amount
    FROM latest
)
SELECT movement_type,
       CASE WHEN movement_type IS NULL THEN 'Unknown'
            WHEN movement_type = '101' THEN 'GR for Purchase Order'
            WHEN movement_type = '102' THEN 'GR Reversal for PO'
            WHEN movement_type = '103' THEN 'GR into Blocked Stock'
            WHEN movement_type = '105' THEN 'GR Release from Blocked Stock'
            WHEN movement_type = '122' THEN 'Return Delivery to Vendor'
            WHEN movement_type = '201' THEN 'GI for Cost Center'
            WHEN movement_type = '261' THEN 'GI for Production Order'
            WHEN movement_type = '301' THEN 'Transfer Plant to Plant'
            WHEN movement_type = '311' THEN 'Transfer Storage Location'
            WHEN movement_type = '501' THEN 'Receipt without Reference'
            WHEN movement_type = '551' THEN 'Scrapping'
            WHEN movement_type = '601' THEN 'GI for Delivery (SD)'
            WHEN movement_type = '641' THEN 'Transfer Posting to Own Stock'
            ELSE movement_type END AS movement_description,
       CASE WHEN movement_type IN ('101', '103', '105', '501', '641') THEN 'INBOUND'
            WHEN movement_type IN ('102', '122', '201', '261', '551', '601') THEN 'OUTBOUND'
            WHEN movement_type IN ('301', '311') THEN 'TRANSFER'
            ELSE 'OTHER' END AS movement_direction,
       count(*) AS movement_count,
       count(DISTINCT material_number) AS distinct_materials,
       count(DISTINCT plant) AS distinct_plants,
       sum(quantity) AS total_quantity,
       sum(amount) AS total_amount
FROM typed
GROUP BY movement_type
ORDER BY movement_count DESC, movement_type NULLS LAST
