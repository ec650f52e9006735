-- Planned orders per plant, category and status by how soon they start.
SELECT plant, procurement_category_desc, planning_status,
       CASE WHEN days_until_start < 0 THEN 'OVERDUE' WHEN days_until_start <= 7 THEN 'THIS WEEK' WHEN days_until_start <= 30 THEN 'THIS MONTH'
            WHEN days_until_start <= 90 THEN 'THIS QUARTER' ELSE 'FUTURE' END AS urgency_bucket,
       count(DISTINCT planned_order) AS planned_orders, count(DISTINCT material_number) AS distinct_materials,
       round(sum(total_quantity), 0) AS total_quantity, round(sum(open_quantity), 0) AS total_open_quantity,
       count(DISTINCT fixed_supplier) AS assigned_suppliers
FROM ({{planned_orders}}) AS p GROUP BY ALL
