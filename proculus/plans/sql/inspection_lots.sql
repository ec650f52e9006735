-- Inspection lots with the shares of defects, scrap and returns, acceptance and a quality grade.
WITH once AS (
    SELECT *, row_number() OVER (PARTITION BY InspectionLot ORDER BY Material NULLS LAST, Plant NULLS LAST, Supplier NULLS LAST,
           InspectionLotType NULLS LAST, InspectionLotQuantity NULLS LAST, InspectionLotDefectiveQuantity NULLS LAST,
           InspLotQtyToScrap NULLS LAST, InspLotQtyReturnedToSupplier NULLS LAST, InspectionLotCreatedOn NULLS LAST,
           InspectionLotStartDate NULLS LAST, InspectionLotEndDate NULLS LAST, InspLotUsageDecisionValuation NULLS LAST,
           InspectionLotQualityScore NULLS LAST, InspectionLotUsageDecidedOn NULLS LAST, InspectionNumberOfDefects NULLS LAST) AS copy
    FROM inspection_lots WHERE trim(InspectionLot) <> ''
), typed AS (
    SELECT InspectionLot AS inspection_lot, CASE WHEN trim(InspectionLotType) <> '' THEN InspectionLotType END AS lot_type, CASE WHEN trim(Material) <> '' THEN Material END AS material_number,
           CASE WHEN trim(Plant) <> '' THEN Plant END AS plant, CASE WHEN trim(Supplier) <> '' THEN Supplier END AS vendor_id, TRY_CAST(CASE WHEN trim(InspectionLotQuantity) <> '' THEN InspectionLotQuantity END AS DOUBLE) AS lot_quantity,
           TRY_CAST(CASE WHEN trim(InspectionLotDefectiveQuantity) <> '' THEN InspectionLotDefectiveQuantity END AS DOUBLE) AS defective_quantity,
           TRY_CAST(CASE WHEN trim(InspLotQtyToScrap) <> '' THEN InspLotQtyToScrap END AS DOUBLE) AS scrap_quantity,
           TRY_CAST(CASE WHEN trim(InspLotQtyReturnedToSupplier) <> '' THEN InspLotQtyReturnedToSupplier END AS DOUBLE) AS returned_quantity,
           TRY_CAST(CASE WHEN trim(InspectionLotQualityScore) <> '' THEN InspectionLotQualityScore END AS DOUBLE) AS quality_score,
           CASE WHEN trim(InspLotUsageDecisionValuation) <> '' THEN InspLotUsageDecisionValuation END AS usage_decision_valuation,
           CAST(InspectionNumberOfDefects AS BIGINT) AS number_of_defects,
           DATE '1970-01-01' + CAST(floor(TRY_CAST(regexp_extract(trim(InspectionLotCreatedOn), '^/Date\((-?\d+)(?:[+-]\d{4})?\)/$', 1) AS BIGINT) / 86400000) AS INTEGER) AS lot_created_date,
           DATE '1970-01-01' + CAST(floor(TRY_CAST(regexp_extract(trim(InspectionLotStartDate), '^/Date\((-?\d+)(?:[+-]\d{4})?\)/$', 1) AS BIGINT) / 86400000) AS INTEGER) AS lot_start_date,
           DATE '1970-01-01' + CAST(floor(TRY_CAST(regexp_extract(trim(InspectionLotEndDate), '^/Date\((-?\d+)(?:[+-]\d{4})?\)/$', 1) AS BIGINT) / 86400000) AS INTEGER) AS lot_end_date,
           DATE '1970-01-01' + CAST(floor(TRY_CAST(regexp_extract(trim(InspectionLotUsageDecidedOn), '^/Date\((-?\d+)(?:[+-]\d{4})?\)/$', 1) AS BIGINT) / 86400000) AS INTEGER) AS usage_decided_date
    FROM once WHERE copy = 1
)
SELECT inspection_lot, lot_type, material_number, plant, vendor_id, lot_quantity, defective_quantity, scrap_quantity, returned_quantity,
       quality_score, usage_decision_valuation, coalesce(usage_decision_valuation = 'A', FALSE) AS is_accepted, number_of_defects,
       CASE WHEN lot_quantity > 0 THEN round(defective_quantity / lot_quantity * 100, 4) ELSE 0 END AS defect_rate_pct,
       CASE WHEN lot_quantity > 0 THEN round(scrap_quantity / lot_quantity * 100, 4) ELSE 0 END AS scrap_rate_pct,
       CASE WHEN lot_quantity > 0 THEN round(returned_quantity / lot_quantity * 100, 4) ELSE 0 END AS return_rate_pct,
       CASE WHEN quality_score >= 90 THEN 'EXCELLENT' WHEN quality_score >= 75 THEN 'GOOD' WHEN quality_score >= 50 THEN 'ACCEPTABLE'
            WHEN quality_score > 0 THEN 'POOR' ELSE 'NOT SCORED' END AS quality_grade,
       lot_created_date, lot_start_date, lot_end_date, usage_decided_date,
       CAST(lot_end_date - lot_start_date AS INTEGER) AS inspection_duration_days, CAST(year(lot_start_date) AS INTEGER) AS fiscal_year,
       CAST(month(lot_start_date) AS INTEGER) AS fiscal_month
FROM typed
