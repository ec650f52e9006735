-- Uncancelled goods-movement items, the latest extraction of each, with numbers and dates.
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
)
SELECT MaterialDocument AS material_doc, MaterialDocumentYear AS doc_year, MaterialDocumentItem AS doc_item,
       CASE WHEN trim(Material) <> '' THEN Material END AS material_number,
       CASE WHEN trim(Plant) <> '' THEN Plant END AS plant,
       CASE WHEN trim(StorageLocation) <> '' THEN StorageLocation END AS storage_location, CASE WHEN trim(CostCenter) <> '' THEN CostCenter END AS cost_center,
       CASE WHEN trim(Supplier) <> '' THEN Supplier END AS vendor_id,
       CASE WHEN trim(MaterialBaseUnit) <> '' THEN MaterialBaseUnit END AS base_unit,
       CASE WHEN trim(GoodsMovementType) <> '' THEN GoodsMovementType END AS movement_type,
       CASE WHEN GoodsMovementType IN ('101', '103', '105', '501', '641') THEN 'INBOUND'
            WHEN GoodsMovementType IN ('102', '122', '201', '261', '551', '601') THEN 'OUTBOUND' END AS direction,
       TRY_CAST(QuantityInBaseUnit AS DOUBLE) AS quantity,
       TRY_CAST(GdsMvtExtAmtInCoCodeCrcy AS DOUBLE) AS amount,
       CASE WHEN trim(CompanyCodeCurrency) <> '' THEN CompanyCodeCurrency END AS company_currency,
       DATE '1970-01-01' + CAST(floor(TRY_CAST(regexp_extract(trim(PostingDate), '^/Date\((-?\d+)(?:[+-]\d{4})?\)/$', 1) AS BIGINT) / 86400000) AS INTEGER) AS posting_date
FROM latest
