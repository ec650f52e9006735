-- Order cycle times with a rating of their mean, fastest first.
SELECT vendor_id, vendor_name, vendor_category, vendor_country, material_group, company_code, plant, purchasing_org, payment_terms,
       avg_po_to_delivery_days, median_cycle_days, min_cycle_days, max_cycle_days, p90_cycle_days, on_time_delivery_pct, overdue_rate_pct,
       CASE WHEN avg_po_to_delivery_days <= 7 THEN 'Excellent' WHEN avg_po_to_delivery_days <= 14 THEN 'Good'
            WHEN avg_po_to_delivery_days <= 30 THEN 'Fair' ELSE 'Poor' END AS dashboard_rating, po_count, line_item_count
FROM ({{po_cycle_time}}) AS c WHERE avg_po_to_delivery_days >= 0
