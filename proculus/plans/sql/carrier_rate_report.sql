-- Per carrier and service: shipments quoted, plants served, mean and range of the USD rate, mean quoted days
-- and the share of guaranteed quotes, over the latest quote per shipment.
SELECT carrier, service,
       count(DISTINCT shipment_id) AS shipments,
       count(DISTINCT plant_code) AS plants,
       round(avg(rate_usd), 2) AS avg_rate_usd,
       min(rate_usd) AS min_rate_usd,
       max(rate_usd) AS max_rate_usd,
       round(avg(est_delivery_days), 1) AS avg_delivery_days,
       round(count(CASE WHEN delivery_guaranteed THEN 1 END) * 100.0 / count(*), 2) AS guaranteed_pct
FROM ({{logistics_rates}}) AS rates
GROUP BY carrier, service
ORDER BY shipments DESC, carrier NULLS LAST, service NULLS LAST
