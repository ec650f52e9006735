-- Vendors, spend, mean on-time rate and share of spend per Pareto spend tier.
WITH tiers AS (
    SELECT spend_tier,
           count(DISTINCT vendor_id) AS vendor_count,
           sum(CAST(total_spend_usd AS DECIMAL(20, 2))) AS total,
           round(avg(coalesce(avg_on_time_delivery_pct, 0.0)), 2) AS avg_on_time_delivery_pct
    FROM ({{spend_pareto}}) AS pareto
    WHERE total_spend_usd > 0
    GROUP BY spend_tier
)
SELECT spend_tier, vendor_count, CAST(total AS DOUBLE) AS total_spend_usd, avg_on_time_delivery_pct,
       CASE WHEN (SELECT sum(total) FROM tiers) <> 0
            THEN round(CAST(total AS DOUBLE) * 100.0 / CAST((SELECT sum(total) FROM tiers) AS DOUBLE), 2)
       END AS percentage
FROM tiers
ORDER BY spend_tier
