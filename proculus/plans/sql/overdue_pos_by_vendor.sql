-- Vendors by overdue purchase-order lines, most overdue first.
SELECT vendor_name, vendor_country, vendor_category,
       CAST(sum(overdue_items) AS BIGINT) AS total_overdue,
       CAST(sum(po_count) AS BIGINT) AS total_pos,
       round(avg(on_time_delivery_pct), 2) AS avg_on_time_pct
FROM ({{spend_analytics}}) AS spend
GROUP BY vendor_name, vendor_country, vendor_category
HAVING sum(overdue_items) > 0
ORDER BY total_overdue DESC, vendor_name NULLS LAST, vendor_country NULLS LAST, vendor_category NULLS LAST
