-- One row of control totals over the conformed purchase-order lines.
SELECT count(*) AS total_lines,
       count(DISTINCT po_number) AS distinct_pos,
       count(DISTINCT vendor_id) AS distinct_vendors,
       count(DISTINCT material_group) AS distinct_material_groups,
       count(DISTINCT plant) AS distinct_plants,
       count(DISTINCT currency) AS distinct_currencies,
       min(po_date) AS earliest_po_date,
       max(po_date) AS latest_po_date,
       CAST(round(sum(CAST(line_total_amount AS DECIMAL(28, 2))), 2) AS DOUBLE) AS total_spend,
       count(CASE WHEN is_fully_received THEN 1 END) AS fully_received_lines,
       count(CASE WHEN is_fully_invoiced THEN 1 END) AS fully_invoiced_lines,
       count(CASE WHEN delivery_status = 'OVERDUE' THEN 1 END) AS overdue_lines,
       count(CASE WHEN delivery_status = 'PENDING' THEN 1 END) AS pending_lines,
       count(CASE WHEN vendor_id IS NULL THEN 1 END) AS blank_vendor_lines
FROM ({{purchase_orders}}) AS po
