-- Per material of several vendors: the best qualified one, the spend elsewhere, and what its price would change.
WITH usd AS (
    SELECT upper(target_currency) AS currency, max(exchange_rate) AS rate
    FROM fx_rates WHERE upper(base_currency) = 'USD' AND upper(target_currency) <> 'USD' GROUP BY 1
    UNION ALL SELECT 'USD', 1.0
), supplied AS (
    SELECT material_number, vendor_id, sum(order_qty) AS qty,
           sum(order_qty * net_price / net_price_qty / coalesce(r.rate, (SELECT rate FROM usd WHERE currency = 'INR'))) AS cost
    FROM ({{purchase_orders}}) AS po LEFT JOIN usd AS r ON r.currency = po.currency
    WHERE material_number IS NOT NULL AND order_qty > 0 AND net_price > 0 AND net_price_qty > 0
    GROUP BY ALL
), best AS (
    SELECT s.* FROM supplied AS s JOIN ({{vendors}}) AS v USING (vendor_id) JOIN ({{vendor_scorecard}}) AS c USING (vendor_id)
    WHERE v.is_active AND NOT v.is_deleted AND NOT v.purchasing_blocked AND c.vendor_tier <> 'UNDER REVIEW'
    QUALIFY row_number() OVER (PARTITION BY material_number ORDER BY c.vendor_score DESC, round(cost, 6) DESC, vendor_id) = 1
)
SELECT s.material_number, count(*) AS vendor_count, round(sum(s.cost), 2) AS total_cost_usd, any_value(b.vendor_id) AS best_vendor_id,
       CASE WHEN any_value(b.vendor_id) IS NOT NULL THEN round(coalesce(sum(s.cost) FILTER (s.vendor_id <> b.vendor_id), 0), 2) END AS movable_usd,
       round(sum(s.qty * b.cost / b.qty - s.cost) FILTER (s.vendor_id <> b.vendor_id), 2) AS price_effect_usd
FROM supplied AS s LEFT JOIN best AS b ON b.material_number = s.material_number
GROUP BY s.material_number HAVING count(*) > 1
