-- USD spend and share of the grand total per material group, over every spend-mart row.
WITH groups AS (
    SELECT material_group, sum(CAST(total_spend_usd AS DECIMAL(20, 2))) AS total
    FROM ({{spend_analytics}}) AS spend
    GROUP BY material_group
)
SELECT material_group, CAST(total AS DOUBLE) AS total_spend_usd,
       CASE WHEN (SELECT sum(total) FROM groups) > 0
            THEN round(CAST(total AS DOUBLE) * 100.0 / CAST((SELECT sum(total) FROM groups) AS DOUBLE), 2)
            ELSE 0.0 END AS percentage
FROM groups
