-- Vendors ranked by total USD spend with share, cumulative share and the 80% spend tier.
WITH spend AS ({{spend_analytics}}),
per_vendor AS (
    SELECT vendor_id,
           max(vendor_name) AS vendor_name,
           max(vendor_category) AS vendor_category,
           max(vendor_country) AS vendor_country,
           sum(CAST(total_spend_usd AS DECIMAL(20, 2))) AS spend,
           sum(po_count) AS total_pos,
           sum(line_item_count) AS total_line_items,
           round(avg(on_time_delivery_pct), 2) AS avg_on_time_delivery_pct
    FROM spend
    GROUP BY vendor_id
), ranked AS (
    SELECT *,
           rank() OVER (ORDER BY spend DESC) AS spend_rank,
           sum(spend) OVER (ORDER BY spend DESC, vendor_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               AS running,
           sum(spend) OVER () AS grand
    FROM per_vendor
)
SELECT vendor_id, vendor_name, vendor_category, vendor_country,
       CAST(spend_rank AS INTEGER) AS spend_rank,
       CAST(spend AS DOUBLE) AS total_spend_usd,
       CAST(total_pos AS BIGINT) AS total_pos,
       CAST(total_line_items AS BIGINT) AS total_line_items,
       avg_on_time_delivery_pct,
       CASE WHEN grand <> 0 THEN round(CAST(spend AS DOUBLE) * 100.0 / CAST(grand AS DOUBLE), 2) END
           AS spend_pct_of_total,
       CASE WHEN grand <> 0 THEN round(CAST(running AS DOUBLE) * 100.0 / CAST(grand AS DOUBLE), 2) END
           AS cumulative_spend_pct,
       CASE WHEN grand <> 0 AND running <= grand * 0.80 THEN 'TOP 80%' ELSE 'TAIL SPEND' END AS spend_tier
FROM ranked
