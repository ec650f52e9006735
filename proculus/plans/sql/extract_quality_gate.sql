-- Rows checked and failed per purchasing extract and rule.
WITH vendor_ids AS (SELECT Supplier AS id FROM supplier_accounts UNION SELECT vendor_id FROM vendor_feed),
checks AS (
    SELECT 'po_headers' AS table_name, unnest(['NO VENDOR', 'UNKNOWN VENDOR', 'BAD CREATION DATE', 'UNKNOWN CURRENCY']) AS rule,
           unnest([coalesce(trim(Supplier), '') = '',
                   coalesce(trim(Supplier), '') <> '' AND NOT EXISTS (SELECT 1 FROM vendor_ids WHERE id = Supplier),
                   NOT coalesce(regexp_matches(trim(CreationDate), '^/Date\((-?\d+)(?:[+-]\d{4})?\)/$'), false),
                   coalesce(trim(DocumentCurrency), '') = '' OR (upper(DocumentCurrency) <> 'USD' AND NOT EXISTS (
                       SELECT 1 FROM fx_rates WHERE upper(base_currency) = 'USD' AND upper(target_currency) = upper(DocumentCurrency)))]) AS fails
    FROM po_headers
    UNION ALL
    SELECT 'po_lines', unnest(['NO HEADER', 'BAD QUANTITY']),
           unnest([NOT EXISTS (SELECT 1 FROM po_headers AS h WHERE h.PurchaseOrder = l.PurchaseOrder), NOT coalesce(TRY_CAST(OrderQuantity AS DOUBLE) > 0, false)])
    FROM po_lines AS l
    UNION ALL
    SELECT 'po_schedule_lines', 'NO LINE', NOT EXISTS (
        SELECT 1 FROM po_lines AS l WHERE l.PurchaseOrder = s.PurchasingDocument AND l.PurchaseOrderItem = s.PurchasingDocumentItem)
    FROM po_schedule_lines AS s
    UNION ALL
    SELECT 'inspection_lots', 'UNKNOWN VENDOR', coalesce(trim(Supplier), '') <> '' AND NOT EXISTS (SELECT 1 FROM vendor_ids WHERE id = Supplier)
    FROM inspection_lots
)
SELECT table_name, rule, count(*) AS rows_checked, count(CASE WHEN fails THEN 1 END) AS rows_failed
FROM checks GROUP BY table_name, rule
