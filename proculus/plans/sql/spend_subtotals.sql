-- Spend, orders and lines for every combination of vendor, material group and month, with all subtotals.
WITH usd AS (
    SELECT upper(target_currency) AS currency, max(exchange_rate) AS rate
    FROM fx_rates WHERE upper(base_currency) = 'USD' AND upper(target_currency) <> 'USD' GROUP BY 1
    UNION ALL SELECT 'USD', 1.0
), lines AS (
    SELECT po.*, CAST(date_trunc('month', po_creation_date) AS DATE) AS spend_month,
           net_amount / coalesce(r.rate, (SELECT rate FROM usd WHERE currency = 'INR')) AS usd_amount
    FROM ({{purchase_orders}}) AS po LEFT JOIN usd AS r ON r.currency = po.currency
    WHERE po_creation_date IS NOT NULL AND vendor_id IS NOT NULL
)
SELECT vendor_id, material_group, spend_month, grouping(vendor_id) = 1 AS all_vendors, grouping(material_group) = 1 AS all_groups,
       grouping(spend_month) = 1 AS all_months, count(DISTINCT po_number) AS po_count, count(*) AS line_count,
       CAST(round(sum(CAST(usd_amount AS DECIMAL(28, 10))), 2) AS DOUBLE) AS total_spend_usd
FROM lines
GROUP BY CUBE (vendor_id, material_group, spend_month)
