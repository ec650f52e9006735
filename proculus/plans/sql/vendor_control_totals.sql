-- One row of control totals over the merged vendors.
SELECT count(*) AS total_vendors, count(DISTINCT country) AS distinct_countries, count(DISTINCT vendor_category) AS distinct_categories,
       count(*) FILTER (WHERE is_active) AS active_vendors, count(*) FILTER (WHERE purchasing_blocked) AS purchasing_blocked_vendors,
       count(*) FILTER (WHERE payment_blocked) AS payment_blocked_vendors, count(quality_mgmt_system) AS with_quality_system,
       count(*) FILTER (WHERE vendor_id NOT IN (SELECT Supplier FROM supplier_accounts WHERE Supplier IS NOT NULL)) AS only_in_feed,
       count(*) FILTER (WHERE vendor_id NOT IN (SELECT vendor_id FROM vendor_feed WHERE vendor_id IS NOT NULL)) AS only_in_erp
FROM ({{vendors}}) AS v
