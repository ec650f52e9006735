-- Spend per vendor and material group by whether the vendor, another one or nobody had a valid info record for the material.
WITH usd AS (
    SELECT upper(target_currency) AS currency, max(exchange_rate) AS rate
    FROM fx_rates WHERE upper(base_currency) = 'USD' AND upper(target_currency) <> 'USD' GROUP BY 1
    UNION ALL SELECT 'USD', 1.0
), records AS (
    SELECT Supplier, Material,
           TRY_CAST(regexp_extract(trim(AvailabilityStartDate), '^/Date\((-?\d+)(?:[+-]\d{4})?\)/$', 1) AS BIGINT) AS first_ms,
           TRY_CAST(regexp_extract(trim(AvailabilityEndDate), '^/Date\((-?\d+)(?:[+-]\d{4})?\)/$', 1) AS BIGINT) AS last_ms
    FROM maintenance_extracts
    WHERE Entity = 'info_records' AND trim(Supplier) <> '' AND trim(Material) <> '' AND IsDeleted IS DISTINCT FROM true
), lines AS (
    SELECT row_number() OVER () AS line, vendor_id, material_group, material_number, epoch_ms(CAST(po_date AS TIMESTAMP)) AS day_ms,
           net_amount / coalesce(r.rate, (SELECT rate FROM usd WHERE currency = 'INR')) AS usd_amount
    FROM ({{purchase_orders}}) AS po LEFT JOIN usd AS r ON r.currency = po.currency
    WHERE material_number IS NOT NULL AND po_date IS NOT NULL AND net_amount IS NOT NULL
), sources AS (
    SELECT line, any_value(l.vendor_id) AS vendor_id, any_value(material_group) AS material_group, any_value(usd_amount) AS usd_amount,
           coalesce(bool_or(r.Supplier = l.vendor_id), false) AS own, count(r.Supplier) > 0 AS any_vendor
    FROM lines AS l LEFT JOIN records AS r ON r.Material = l.material_number
         AND day_ms + 86399999 >= coalesce(first_ms, day_ms) AND day_ms <= coalesce(last_ms, day_ms)
    GROUP BY line
)
SELECT vendor_id, material_group,
       round(coalesce(sum(usd_amount) FILTER (own), 0), 2) AS covered_usd,
       round(coalesce(sum(usd_amount) FILTER (any_vendor AND NOT own), 0), 2) AS bypassed_usd,
       round(coalesce(sum(usd_amount) FILTER (NOT any_vendor), 0), 2) AS no_source_usd,
       count(*) FILTER (any_vendor AND NOT own) AS bypassed_lines
FROM sources GROUP BY vendor_id, material_group
