-- Lots, vendors, defects and acceptance per quality grade.
SELECT quality_grade, count(*) AS lot_count, count(DISTINCT vendor_id) AS distinct_vendors, round(avg(defect_rate_pct), 4) AS avg_defect_rate_pct,
       round(avg(quality_score), 1) AS avg_quality_score, count(*) FILTER (WHERE is_accepted) AS accepted_lots,
       count(*) FILTER (WHERE NOT is_accepted) AS not_accepted_lots, round(count(*) FILTER (WHERE is_accepted) * 100.0 / count(*), 2) AS acceptance_rate_pct
FROM ({{inspection_lots}}) AS l GROUP BY ALL
