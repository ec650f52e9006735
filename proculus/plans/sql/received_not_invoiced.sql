-- Lines received in full but not finally invoiced, summed per company, vendor and currency, in local currency and USD.
WITH lines AS ({{purchase_orders}}), rates AS (
    SELECT upper(trim(target_currency)) AS currency, max(exchange_rate) AS rate
    FROM fx_rates
    WHERE upper(trim(base_currency)) = 'USD'
    GROUP BY 1
), owed AS (
    SELECT company_code, vendor_id, currency, count(DISTINCT po_number) AS po_count, count(*) AS line_count,
           sum(line_total_amount::DECIMAL(28, 2))::DOUBLE AS accrual_amount, min(po_date) AS oldest_po_date
    FROM lines
    WHERE is_fully_received AND is_fully_invoiced IS DISTINCT FROM true
    GROUP BY ALL
)
SELECT company_code, vendor_id, owed.currency, po_count, line_count, accrual_amount,
       round(accrual_amount / CASE WHEN owed.currency = 'USD' THEN 1
                                   ELSE coalesce(rate, (SELECT rate FROM rates WHERE currency = 'INR')) END, 2) AS accrual_usd,
       oldest_po_date
FROM owed LEFT JOIN rates USING (currency)
