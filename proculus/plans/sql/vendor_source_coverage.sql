-- How many vendor ids the ERP master, the external feed and the PO headers know, and how they overlap.
WITH erp AS (
    SELECT DISTINCT Supplier AS vendor_id FROM supplier_accounts WHERE trim(Supplier) <> ''
), feed AS (
    SELECT DISTINCT vendor_id FROM vendor_feed WHERE trim(vendor_id) <> ''
), po AS (
    SELECT DISTINCT Supplier AS vendor_id FROM po_headers WHERE trim(Supplier) <> ''
)
SELECT
    (SELECT COUNT(*) FROM erp) AS erp_vendors,
    (SELECT COUNT(*) FROM feed) AS feed_vendors,
    (SELECT COUNT(*) FROM erp JOIN feed USING (vendor_id)) AS in_both,
    (SELECT COUNT(*) FROM erp WHERE vendor_id NOT IN (SELECT vendor_id FROM feed)) AS erp_only,
    (SELECT COUNT(*) FROM feed WHERE vendor_id NOT IN (SELECT vendor_id FROM erp)) AS feed_only,
    (SELECT COUNT(*) FROM po) AS po_vendors,
    (SELECT COUNT(*) FROM po
      WHERE vendor_id NOT IN (SELECT vendor_id FROM erp)
        AND vendor_id NOT IN (SELECT vendor_id FROM feed)) AS po_vendors_unknown
