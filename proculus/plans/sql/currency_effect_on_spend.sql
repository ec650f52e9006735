-- Value of orders in USD at the rate of their day and at today's, per company, currency and month.
WITH rates AS (
    SELECT upper(trim(target_currency)) AS currency, rate_date, max(exchange_rate) AS rate
    FROM fx_rates WHERE upper(trim(base_currency)) = 'USD' AND upper(trim(target_currency)) <> 'USD' GROUP BY ALL
), lines AS (
    SELECT company_code, currency, po_date, net_amount,
           CASE WHEN currency = 'USD' OR currency IN (SELECT currency FROM rates) THEN currency ELSE 'INR' END AS priced_in
    FROM ({{purchase_orders}}) AS po WHERE po_date IS NOT NULL AND net_amount IS NOT NULL
), keys AS (
    SELECT DISTINCT priced_in, po_date AS day FROM lines UNION SELECT DISTINCT priced_in, DATE '2025-06-30' FROM lines
), priced AS (
    SELECT priced_in, day, CASE WHEN priced_in = 'USD' THEN 1 ELSE coalesce(
        (SELECT arg_max(rate, rate_date) FROM rates WHERE currency = priced_in AND rate_date <= day),
        (SELECT arg_min(rate, rate_date) FROM rates WHERE currency = priced_in)) END AS rate
    FROM keys
)
SELECT company_code, currency, CAST(date_trunc('month', po_date) AS DATE) AS order_month,
       round(sum(net_amount), 2) AS original_amount,
       round(sum(net_amount / a.rate), 2) AS usd_at_order_date,
       round(sum(net_amount / b.rate), 2) AS usd_at_as_of,
       round(sum(net_amount / b.rate) - sum(net_amount / a.rate), 2) AS currency_effect_usd
FROM lines
JOIN priced AS a ON a.priced_in = lines.priced_in AND a.day = po_date
JOIN priced AS b ON b.priced_in = lines.priced_in AND b.day = DATE '2025-06-30'
GROUP BY ALL
