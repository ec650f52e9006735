-- One vendor row per id known to the ERP supplier master or the external vendor feed, attributes by source.
WITH erp AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY Supplier
            ORDER BY SupplierName NULLS LAST, SupplierFullName NULLS LAST, DeletionIndicator NULLS LAST,
                     PaymentIsBlockedForSupplier NULLS LAST, PurchasingIsBlocked NULLS LAST,
                     PostingIsBlocked NULLS LAST, SuplrQualityManagementSystem NULLS LAST,
                     SuplrQltyInProcmtCertfnValidTo NULLS LAST, CreationDate NULLS LAST) AS rn
        FROM supplier_accounts
        WHERE trim(Supplier) <> '') AS ranked
    WHERE rn = 1
), feed AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY vendor_id
            ORDER BY vendor_name NULLS LAST, country NULLS LAST, city NULLS LAST, payment_terms NULLS LAST,
                     currency NULLS LAST, vendor_category NULLS LAST, is_active NULLS LAST,
                     created_date NULLS LAST) AS rn
        FROM vendor_feed
        WHERE trim(vendor_id) <> '') AS ranked
    WHERE rn = 1
)
SELECT coalesce(e.Supplier, f.vendor_id) AS vendor_id,
       coalesce(CASE WHEN trim(e.SupplierFullName) <> '' THEN e.SupplierFullName END,
                CASE WHEN trim(e.SupplierName) <> '' THEN e.SupplierName END,
                CASE WHEN trim(f.vendor_name) <> '' THEN f.vendor_name END) AS vendor_name,
       CASE WHEN trim(f.country) <> '' THEN f.country END AS country,
       CASE WHEN trim(f.city) <> '' THEN f.city END AS city,
       CASE WHEN trim(f.payment_terms) <> '' THEN f.payment_terms END AS payment_terms,
       upper(CASE WHEN trim(f.currency) <> '' THEN f.currency END) AS currency,
       CASE WHEN trim(f.vendor_category) <> '' THEN f.vendor_category END AS vendor_category,
       coalesce(CASE lower(trim(f.is_active)) WHEN 'true' THEN true WHEN 'false' THEN false END,
                NOT coalesce(e.DeletionIndicator, false)) AS is_active,
       coalesce(e.DeletionIndicator, false) AS is_deleted,
       coalesce(e.PaymentIsBlockedForSupplier, false) AS payment_blocked,
       coalesce(e.PurchasingIsBlocked, false) AS purchasing_blocked,
       coalesce(e.PostingIsBlocked, false) AS posting_blocked,
       CASE WHEN trim(e.SuplrQualityManagementSystem) <> '' THEN e.SuplrQualityManagementSystem END
           AS quality_mgmt_system,
       DATE '1970-01-01' + CAST(floor(TRY_CAST(regexp_extract(trim(e.SuplrQltyInProcmtCertfnValidTo),
           '^/Date\((-?\d+)(?:[+-]\d{4})?\)/$', 1) AS BIGINT) / 86400000) AS INTEGER) AS quality_cert_valid_to,
       DATE '1970-01-01' + CAST(floor(TRY_CAST(regexp_extract(trim(e.CreationDate),
           '^/Date\((-?\d+)(?:[+-]\d{4})?\)/$', 1) AS BIGINT) / 86400000) AS INTEGER) AS erp_creation_date,
       TRY_CAST(trim(CASE WHEN trim(f.created_date) <> '' THEN f.created_date END) AS DATE) AS created_date
FROM erp AS e
FULL OUTER JOIN feed AS f ON f.vendor_id = e.Supplier
