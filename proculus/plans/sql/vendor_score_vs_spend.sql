-- Each vendor's score beside its spend of all years.
WITH spend AS MATERIALIZED ({{spend_analytics}})
SELECT vendor_id, vendor_name, vendor_score,
       (SELECT round(sum(total_spend_usd), 2) FROM spend WHERE spend.vendor_id = v.vendor_id) AS ytd_spend
FROM ({{vendor_scorecard}}) AS v
