-- The twenty groups of inspection lots with the most defects.
SELECT vendor_id, material_number, plant, quality_grade, count(*) AS lot_count, round(avg(defect_rate_pct), 4) AS avg_defect_rate_pct,
       round(avg(scrap_rate_pct), 4) AS avg_scrap_rate_pct, round(avg(return_rate_pct), 4) AS avg_return_rate_pct,
       round(avg(quality_score), 1) AS avg_quality_score, count(*) FILTER (WHERE is_accepted) AS accepted_lots
FROM ({{inspection_lots}}) AS l WHERE vendor_id IS NOT NULL GROUP BY ALL
ORDER BY avg_defect_rate_pct DESC NULLS LAST, lot_count DESC, vendor_id, material_number NULLS LAST, plant NULLS LAST, quality_grade LIMIT 20
