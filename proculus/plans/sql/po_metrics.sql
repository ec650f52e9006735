-- The twenty vendors with the most purchase orders, with lines and mean PO value.
SELECT vendor_id, vendor_name,
       CAST(sum(po_count) AS BIGINT) AS po_count,
       CAST(sum(line_item_count) AS BIGINT) AS line_item_count,
       round(avg(avg_po_value_usd), 2) AS avg_po_value_usd
FROM ({{spend_analytics}}) AS spend
WHERE avg_po_value_usd > 0
GROUP BY vendor_id, vendor_name
ORDER BY po_count DESC, line_item_count DESC, vendor_id, vendor_name
LIMIT 20
