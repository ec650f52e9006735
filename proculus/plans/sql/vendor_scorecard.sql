-- Every vendor scored 0-100 from purchasing, quality and freight performance, with a tier.
WITH vendors AS ({{vendors}}),
po AS ({{purchase_orders}}),
usd AS (
    SELECT upper(target_currency) AS currency, max(exchange_rate) AS rate
    FROM fx_rates
    WHERE upper(base_currency) = 'USD' AND upper(target_currency) <> 'USD'
    GROUP BY 1
    UNION ALL SELECT 'USD', 1.0
), purchasing AS (
    SELECT po.vendor_id,
           count(DISTINCT po.po_number) AS total_pos,
           round(count(CASE WHEN po.is_fully_received THEN 1 END) * 100.0 / count(DISTINCT po.po_number), 2)
               AS on_time,
           round(count(CASE WHEN po.is_fully_invoiced THEN 1 END) * 100.0 / count(DISTINCT po.po_number), 2)
               AS invoice,
           CAST(round(sum(CAST(po.net_amount / coalesce(r.rate, (SELECT rate FROM usd WHERE currency = 'INR'))
                               AS DECIMAL(28, 10))), 2) AS DOUBLE) AS spend
    FROM po
    LEFT JOIN usd AS r ON r.currency = po.currency
    GROUP BY po.vendor_id
), lots AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY InspectionLot
            ORDER BY Material NULLS LAST, Plant NULLS LAST, Supplier NULLS LAST, InspectionLotType NULLS LAST,
                     InspectionLotQuantity NULLS LAST, InspectionLotDefectiveQuantity NULLS LAST,
                     InspLotQtyToScrap NULLS LAST, InspLotQtyReturnedToSupplier NULLS LAST,
                     InspectionLotCreatedOn NULLS LAST, InspectionLotStartDate NULLS LAST,
                     InspectionLotEndDate NULLS LAST, InspLotUsageDecisionValuation NULLS LAST,
                     InspectionLotQualityScore NULLS LAST, InspectionLotUsageDecidedOn NULLS LAST,
                     InspectionNumberOfDefects NULLS LAST) AS rn
        FROM inspection_lots) AS ranked
    WHERE rn = 1
), lot_rates AS (
    SELECT CASE WHEN trim(Supplier) <> '' THEN Supplier END AS vendor_id,
           CASE WHEN TRY_CAST(CASE WHEN trim(InspectionLotQuantity) <> '' THEN InspectionLotQuantity END AS DOUBLE) > 0
                THEN round(TRY_CAST(CASE WHEN trim(InspectionLotDefectiveQuantity) <> ''
                                         THEN InspectionLotDefectiveQuantity END AS DOUBLE)
                           / TRY_CAST(InspectionLotQuantity AS DOUBLE) * 100.0, 4)
                ELSE 0.0 END AS defect_rate_pct,
           coalesce(CASE WHEN trim(InspLotUsageDecisionValuation) <> '' THEN InspLotUsageDecisionValuation END = 'A',
                    false) AS is_accepted
    FROM lots
), quality AS (
    SELECT vendor_id, count(*) AS lots, round(avg(defect_rate_pct), 4) AS defect,
           round(count(CASE WHEN is_accepted THEN 1 END) * 100.0 / count(*), 2) AS acceptance
    FROM lot_rates
    WHERE vendor_id IS NOT NULL
    GROUP BY vendor_id
), latest_quotes AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY shipment_id, carrier, service
            ORDER BY TRY_CAST(trim(CASE WHEN trim(run_date) <> '' THEN run_date END) AS DATE) DESC NULLS LAST,
                     vendor_id NULLS LAST, plant_code NULLS LAST, rate_usd NULLS LAST, est_delivery_days NULLS LAST,
                     delivery_guaranteed NULLS LAST, run_date NULLS LAST) AS rn
        FROM (SELECT DISTINCT * FROM freight_quotes) AS q) AS ranked
    WHERE rn = 1
), freight AS (
    SELECT CASE WHEN trim(vendor_id) <> '' THEN vendor_id END AS vendor_id,
           count(DISTINCT CASE WHEN trim(carrier) <> '' THEN carrier END) AS carriers
    FROM latest_quotes
    GROUP BY 1
), planned AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY PlannedOrder, BOMItem
            ORDER BY Material NULLS LAST, Plant NULLS LAST, TotalQuantity NULLS LAST, GoodsReceiptQty NULLS LAST,
                     FixedSupplier NULLS LAST, MaterialProcurementCategory NULLS LAST,
                     PlannedOrderIsFirm NULLS LAST, PlannedOrderIsConvertible NULLS LAST,
                     PlndOrderPlannedStartDate NULLS LAST, PlndOrderPlannedEndDate NULLS LAST) AS rn
        FROM planned_orders) AS ranked
    WHERE rn = 1
), assigned AS (
    SELECT FixedSupplier AS vendor_id,
           count(DISTINCT CASE WHEN trim(PlannedOrder) <> '' THEN PlannedOrder END) AS planned
    FROM planned
    WHERE trim(FixedSupplier) <> ''
    GROUP BY 1
), scored AS (
    SELECT v.vendor_id, v.vendor_name, v.vendor_category, v.country, v.is_active,
           p.total_pos, p.on_time, p.invoice, p.spend, q.lots, q.defect, q.acceptance, f.carriers, a.planned,
           round(coalesce(p.on_time, 50.0) * 0.30 + coalesce(p.invoice, 50.0) * 0.20
                 + coalesce(q.acceptance, 50.0) * 0.25
                 + greatest(0.0, 100.0 - coalesce(q.defect * 100.0, 0.0)) * 0.15
                 + least(coalesce(f.carriers, 0) * 2.0, 10.0), 1) AS vendor_score
    FROM vendors AS v
    LEFT JOIN purchasing AS p ON p.vendor_id = v.vendor_id
    LEFT JOIN quality AS q ON q.vendor_id = v.vendor_id
    LEFT JOIN freight AS f ON f.vendor_id = v.vendor_id
    LEFT JOIN assigned AS a ON a.vendor_id = v.vendor_id
)
SELECT vendor_id, vendor_name, vendor_category, country, is_active,
       CAST(coalesce(total_pos, 0) AS BIGINT) AS total_pos,
       coalesce(on_time, 0.0) AS on_time_delivery_pct,
       coalesce(invoice, 0.0) AS invoice_accuracy_pct,
       coalesce(spend, 0.0) AS total_spend_usd,
       CAST(coalesce(lots, 0) AS BIGINT) AS total_inspection_lots,
       coalesce(defect, 0.0) AS avg_defect_rate_pct,
       coalesce(acceptance, 0.0) AS lot_acceptance_rate_pct,
       CAST(coalesce(carriers, 0) AS BIGINT) AS carrier_options,
       CAST(coalesce(planned, 0) AS BIGINT) AS assigned_planned_orders,
       vendor_score,
       CASE WHEN vendor_score >= 85 THEN 'STRATEGIC' WHEN vendor_score >= 70 THEN 'PREFERRED'
            WHEN vendor_score >= 50 THEN 'APPROVED' ELSE 'UNDER REVIEW' END AS vendor_tier
FROM scored
