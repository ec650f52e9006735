-- Purchase-order spend in local currency and USD per vendor, terms, material group, organisation, plant,
-- currency and creation month, with delivery counts.  Amounts are summed as exact decimals.  {{name}} stands for the query in name.sql.
WITH po AS ({{purchase_orders}}),
vendors AS ({{vendors}}),
usd AS (
    SELECT upper(target_currency) AS currency, max(exchange_rate) AS rate
    FROM fx_rates
    WHERE upper(base_currency) = 'USD' AND upper(target_currency) <> 'USD'
    GROUP BY 1
    UNION ALL SELECT 'USD', 1.0
), lines AS (
    SELECT po.*, v.vendor_name AS v_name, v.vendor_category AS v_category, v.country AS v_country,
           v.payment_terms AS v_terms,
           po.net_amount / coalesce(r.rate, (SELECT rate FROM usd WHERE currency = 'INR')) AS usd_amount
    FROM po
    LEFT JOIN vendors AS v ON v.vendor_id = po.vendor_id
    LEFT JOIN usd AS r ON r.currency = po.currency
    WHERE po.po_creation_date IS NOT NULL AND po.vendor_id IS NOT NULL
)
SELECT vendor_id,
       coalesce(v_name, vendor_id) AS vendor_name,
       coalesce(v_category, 'Unknown') AS vendor_category,
       coalesce(v_country, supplier_country) AS vendor_country,
       coalesce(v_terms, payment_terms) AS payment_terms,
       material_group, company_code, purchasing_org, plant,
       currency AS original_currency,
       CAST(date_trunc('month', po_creation_date) AS DATE) AS spend_month,
       CAST(year(date_trunc('month', po_creation_date)) AS INTEGER) AS spend_year,
       CAST(month(date_trunc('month', po_creation_date)) AS INTEGER) AS spend_month_num,
       count(DISTINCT po_number) AS po_count,
       count(*) AS line_item_count,
       CAST(round(sum(CAST(net_amount AS DECIMAL(28, 10))), 2) AS DOUBLE) AS total_spend_original_currency,
       CAST(round(sum(CAST(usd_amount AS DECIMAL(28, 10))), 2) AS DOUBLE) AS total_spend_usd,
       round(avg(usd_amount), 2) AS avg_po_value_usd,
       count(CASE WHEN is_fully_received THEN 1 END) AS fully_received_pos,
       count(CASE WHEN is_fully_invoiced THEN 1 END) AS fully_invoiced_pos,
       round(count(CASE WHEN is_fully_received THEN 1 END) * 100.0 / count(DISTINCT po_number), 2)
           AS on_time_delivery_pct,
       count(CASE WHEN delivery_status = 'COMPLETED' THEN 1 END) AS completed_items,
       count(CASE WHEN delivery_status = 'OVERDUE' THEN 1 END) AS overdue_items,
       count(CASE WHEN delivery_status = 'PENDING' THEN 1 END) AS pending_items
FROM lines
GROUP BY ALL
