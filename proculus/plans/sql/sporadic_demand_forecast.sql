-- Croston's forecast of monthly demand for materials needed in at most half of the months since their first demand.
WITH RECURSIVE months AS (
    SELECT material_number, plant, CAST(date_trunc('month', posting_date) AS DATE) AS month,
           sum(quantity) AS qty
    FROM ({{material_documents}}) AS d
    WHERE movement_type IN ('201', '261', '601') AND quantity > 0 AND posting_date <= DATE '2025-06-30'
    GROUP BY ALL
), numbered AS (
    SELECT *, year(month) * 12 + month(month) AS at,
           row_number() OVER (PARTITION BY material_number, plant ORDER BY month) AS n,
           count(*) OVER (PARTITION BY material_number, plant) AS months,
           first_value(month) OVER (PARTITION BY material_number, plant ORDER BY month) AS first_month
    FROM months
), smoothed AS (
    SELECT b.material_number, b.plant, b.n, b.months, b.month, b.at, b.first_month,
           a.qty + 0.1::DOUBLE * (b.qty - a.qty) AS size, CAST(b.at - a.at AS DOUBLE) AS gap
    FROM numbered AS a JOIN numbered AS b
      ON a.material_number IS NOT DISTINCT FROM b.material_number AND a.plant IS NOT DISTINCT FROM b.plant AND a.n = 1 AND b.n = 2
    UNION ALL
    SELECT x.material_number, x.plant, x.n, x.months, x.month, x.at, x.first_month,
           s.size + 0.1::DOUBLE * (x.qty - s.size), s.gap + 0.1::DOUBLE * (x.at - s.at - s.gap)
    FROM smoothed AS s JOIN numbered AS x
      ON x.material_number IS NOT DISTINCT FROM s.material_number AND x.plant IS NOT DISTINCT FROM s.plant AND x.n = s.n + 1
)
SELECT material_number, plant, months AS demand_months, month AS last_demand_month, size AS demand_size, gap AS demand_interval,
       size / gap AS monthly_forecast
FROM smoothed
WHERE n = months AND 2 * months <= 2025 * 12 + 6 - (year(first_month) * 12 + month(first_month)) + 1
