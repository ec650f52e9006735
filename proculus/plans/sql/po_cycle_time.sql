-- Purchase-order cycle days per vendor, material group, company, plant, purchasing organisation and PO terms.
WITH lines AS (
    SELECT po.*, v.vendor_name AS v_name, v.vendor_category AS v_category, v.country AS v_country,
           po.po_to_scheduled_days AS d
    FROM ({{purchase_orders}}) AS po
    LEFT JOIN ({{vendors}}) AS v ON v.vendor_id = po.vendor_id
    WHERE po.po_to_scheduled_days IS NOT NULL
), grouped AS (
    SELECT vendor_id,
           coalesce(v_name, vendor_id) AS vendor_name,
           coalesce(v_category, 'Unknown') AS vendor_category,
           coalesce(v_country, supplier_country) AS vendor_country,
           material_group, company_code, plant, purchasing_org, payment_terms,
           count(DISTINCT po_number) AS po_count,
           count(*) AS line_item_count,
           round(avg(d), 1) AS avg_po_to_delivery_days,
           CAST(min(d) AS INTEGER) AS min_cycle_days,
           CAST(max(d) AS INTEGER) AS max_cycle_days,
           round(quantile_cont(d, 0.5), 1) AS median_cycle_days,
           round(quantile_cont(d, 0.9), 1) AS p90_cycle_days,
           count(CASE WHEN delivery_status = 'COMPLETED' THEN 1 END) AS completed_items,
           count(CASE WHEN delivery_status = 'OVERDUE' THEN 1 END) AS overdue_items,
           count(CASE WHEN delivery_status = 'PENDING' THEN 1 END) AS pending_items,
           count(CASE WHEN is_fully_received THEN 1 END) AS received,
           count(CASE WHEN d <= 7 THEN 1 END) AS within_7_days,
           count(CASE WHEN d BETWEEN 8 AND 14 THEN 1 END) AS within_8_14_days,
           count(CASE WHEN d BETWEEN 15 AND 30 THEN 1 END) AS within_15_30_days,
           count(CASE WHEN d > 30 THEN 1 END) AS over_30_days
    FROM lines
    GROUP BY ALL
)
SELECT vendor_id, vendor_name, vendor_category, vendor_country, material_group, company_code, plant,
       purchasing_org, payment_terms, po_count, line_item_count, avg_po_to_delivery_days, min_cycle_days,
       max_cycle_days, median_cycle_days, p90_cycle_days, completed_items, overdue_items, pending_items,
       round(overdue_items * 100.0 / line_item_count, 2) AS overdue_rate_pct,
       round(received * 100.0 / po_count, 2) AS on_time_delivery_pct,
       within_7_days, within_8_14_days, within_15_30_days, over_30_days,
       CASE WHEN avg_po_to_delivery_days <= 7 THEN 'FAST' WHEN avg_po_to_delivery_days <= 14 THEN 'STANDARD'
            WHEN avg_po_to_delivery_days <= 30 THEN 'SLOW' ELSE 'CRITICAL' END AS cycle_time_rating
FROM grouped
