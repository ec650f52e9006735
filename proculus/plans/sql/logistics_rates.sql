-- The latest freight quote per shipment, carrier and service, typed.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY shipment_id, carrier, service
            ORDER BY TRY_CAST(trim(CASE WHEN trim(run_date) <> '' THEN run_date END) AS DATE) DESC NULLS LAST,
                     vendor_id NULLS LAST, plant_code NULLS LAST, rate_usd NULLS LAST, est_delivery_days NULLS LAST,
                     delivery_guaranteed NULLS LAST, run_date NULLS LAST) AS rn
        FROM (SELECT DISTINCT * FROM freight_quotes) AS q) AS ranked
    WHERE rn = 1
)
SELECT CAST(shipment_id AS BIGINT) AS shipment_id,
       CASE WHEN trim(carrier) <> '' THEN carrier END AS carrier,
       CASE WHEN trim(service) <> '' THEN service END AS service,
       CASE WHEN trim(vendor_id) <> '' THEN vendor_id END AS vendor_id,
       CASE WHEN trim(plant_code) <> '' THEN plant_code END AS plant_code,
       TRY_CAST(CASE WHEN trim(rate_usd) <> '' THEN rate_usd END AS DOUBLE) AS rate_usd,
       TRY_CAST(trim(CASE WHEN trim(est_delivery_days) <> '' THEN est_delivery_days END) AS INTEGER)
           AS est_delivery_days,
       CASE lower(trim(delivery_guaranteed)) WHEN 'true' THEN true WHEN 'false' THEN false END AS delivery_guaranteed,
       TRY_CAST(trim(CASE WHEN trim(run_date) <> '' THEN run_date END) AS DATE) AS run_date
FROM latest
