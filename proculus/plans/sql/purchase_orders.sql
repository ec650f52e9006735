-- One typed row per purchase order item: current header, item, schedule roll-up and delivery status.
WITH headers AS (
    SELECT *,
           TRY_CAST(regexp_extract(trim(LastChangeDateTime), '^/Date\((-?\d+)(?:[+-]\d{4})?\)/$', 1) AS BIGINT)
               AS change_ms
    FROM po_headers
    WHERE trim(PurchaseOrder) <> '' AND trim(Supplier) <> ''
), current_headers AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY PurchaseOrder
            ORDER BY change_ms DESC NULLS LAST, PurchaseOrderType NULLS LAST, Supplier NULLS LAST,
                     CompanyCode NULLS LAST, PurchasingOrganization NULLS LAST, PurchasingGroup NULLS LAST,
                     DocumentCurrency NULLS LAST, PaymentTerms NULLS LAST, IncotermsClassification NULLS LAST,
                     AddressCountry NULLS LAST, AddressCityName NULLS LAST, PurchasingProcessingStatus NULLS LAST,
                     CreationDate NULLS LAST, PurchaseOrderDate NULLS LAST, LastChangeDateTime NULLS LAST) AS rn
        FROM headers) AS ranked
    WHERE rn = 1
), item_flags AS (
    SELECT PurchaseOrder, PurchaseOrderItem,
           max(IsCompletelyDelivered) AS received, max(IsFinallyInvoiced) AS invoiced
    FROM po_lines
    GROUP BY PurchaseOrder, PurchaseOrderItem
), first_items AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY PurchaseOrder, PurchaseOrderItem
            ORDER BY Material NULLS LAST, MaterialGroup NULLS LAST, Plant NULLS LAST, StorageLocation NULLS LAST,
                     OrderQuantity NULLS LAST, PurchaseOrderQuantityUnit NULLS LAST, NetPriceAmount NULLS LAST,
                     NetPriceQuantity NULLS LAST, IsCompletelyDelivered NULLS LAST, IsFinallyInvoiced NULLS LAST,
                     PurchaseOrderItemText NULLS LAST) AS rn
        FROM po_lines) AS ranked
    WHERE rn = 1
), items AS (
    SELECT CASE WHEN trim(i.PurchaseOrder) <> '' THEN i.PurchaseOrder END AS po_number,
           CASE WHEN trim(i.PurchaseOrderItem) <> '' THEN i.PurchaseOrderItem END AS po_item,
           CASE WHEN trim(Material) <> '' THEN Material END AS material_number,
           CASE WHEN trim(MaterialGroup) <> '' THEN MaterialGroup END AS material_group,
           CASE WHEN trim(Plant) <> '' THEN Plant END AS plant,
           TRY_CAST(CASE WHEN trim(OrderQuantity) <> '' THEN OrderQuantity END AS DOUBLE) AS order_qty,
           TRY_CAST(CASE WHEN trim(NetPriceAmount) <> '' THEN NetPriceAmount END AS DOUBLE) AS net_price,
           TRY_CAST(CASE WHEN trim(NetPriceQuantity) <> '' THEN NetPriceQuantity END AS DOUBLE) AS net_price_qty,
           f.received AS is_fully_received,
           f.invoiced AS is_fully_invoiced
    FROM first_items AS i
    JOIN item_flags AS f
      ON f.PurchaseOrder IS NOT DISTINCT FROM i.PurchaseOrder
     AND f.PurchaseOrderItem IS NOT DISTINCT FROM i.PurchaseOrderItem
), hdr AS (
    SELECT PurchaseOrder AS po_number,
           Supplier AS vendor_id,
           CASE WHEN trim(CompanyCode) <> '' THEN CompanyCode END AS company_code,
           CASE WHEN trim(PurchasingOrganization) <> '' THEN PurchasingOrganization END AS purchasing_org,
           upper(CASE WHEN trim(DocumentCurrency) <> '' THEN DocumentCurrency END) AS currency,
           CASE WHEN trim(PaymentTerms) <> '' THEN PaymentTerms END AS payment_terms,
           CASE WHEN trim(IncotermsClassification) <> '' THEN IncotermsClassification END AS incoterms,
           CASE WHEN trim(AddressCountry) <> '' THEN AddressCountry END AS supplier_country,
           DATE '1970-01-01' + CAST(floor(TRY_CAST(regexp_extract(trim(CreationDate),
               '^/Date\((-?\d+)(?:[+-]\d{4})?\)/$', 1) AS BIGINT) / 86400000) AS INTEGER) AS po_creation_date,
           DATE '1970-01-01' + CAST(floor(TRY_CAST(regexp_extract(trim(PurchaseOrderDate),
               '^/Date\((-?\d+)(?:[+-]\d{4})?\)/$', 1) AS BIGINT) / 86400000) AS INTEGER) AS po_date
    FROM current_headers
), schedule AS (
    SELECT CASE WHEN trim(PurchasingDocument) <> '' THEN PurchasingDocument END AS po_number,
           CASE WHEN trim(PurchasingDocumentItem) <> '' THEN PurchasingDocumentItem END AS po_item,
           min(DATE '1970-01-01' + CAST(floor(TRY_CAST(regexp_extract(trim(ScheduleLineDeliveryDate),
               '^/Date\((-?\d+)(?:[+-]\d{4})?\)/$', 1) AS BIGINT) / 86400000) AS INTEGER))
               AS scheduled_delivery_date,
           CAST(sum(TRY_CAST(CASE WHEN trim(ScheduleLineOrderQuantity) <> '' THEN ScheduleLineOrderQuantity END
                             AS DECIMAL(28, 6))) AS DOUBLE) AS scheduled_qty,
           CAST(sum(TRY_CAST(CASE WHEN trim(ScheduleLineCommittedQuantity) <> ''
                                  THEN ScheduleLineCommittedQuantity END AS DECIMAL(28, 6))) AS DOUBLE)
               AS committed_qty
    FROM (SELECT DISTINCT * FROM po_schedule_lines) AS s
    GROUP BY 1, 2
)
SELECT i.po_number, i.po_item, h.vendor_id, h.company_code, h.purchasing_org, h.currency, h.payment_terms,
       h.incoterms, h.supplier_country, h.po_creation_date, h.po_date, i.material_number, i.material_group,
       i.plant, i.order_qty, i.net_price, i.net_price_qty,
       i.order_qty * i.net_price AS net_amount,
       round(i.order_qty * i.net_price, 2) AS line_total_amount,
       i.is_fully_received, i.is_fully_invoiced, s.scheduled_delivery_date, s.scheduled_qty, s.committed_qty,
       CAST(s.scheduled_delivery_date - h.po_date AS INTEGER) AS po_to_scheduled_days,
       CASE WHEN i.is_fully_received IS NULL THEN 'UNKNOWN'
            WHEN i.is_fully_received THEN 'COMPLETED'
            WHEN s.scheduled_delivery_date < DATE '2025-06-30' THEN 'OVERDUE'
            ELSE 'PENDING' END AS delivery_status
FROM items AS i
JOIN hdr AS h ON h.po_number = i.po_number
LEFT JOIN schedule AS s ON s.po_number = i.po_number AND s.po_item = i.po_item
