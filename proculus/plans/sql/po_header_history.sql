-- Versions of each order header: the time each applied and the fields that it changed.
WITH dated AS (
    SELECT *, TRY_CAST(regexp_extract(trim(LastChangeDateTime), '^/Date\((-?\d+)(?:[+-]\d{4})?\)/$', 1) AS BIGINT) AS ms
    FROM po_headers WHERE trim(PurchaseOrder) <> ''
), once AS (
    SELECT *, row_number() OVER (
        PARTITION BY PurchaseOrder, ms
        ORDER BY PurchaseOrderType NULLS LAST, Supplier NULLS LAST, CompanyCode NULLS LAST, PurchasingOrganization NULLS LAST,
                 PurchasingGroup NULLS LAST, DocumentCurrency NULLS LAST, PaymentTerms NULLS LAST, IncotermsClassification NULLS LAST,
                 AddressCountry NULLS LAST, AddressCityName NULLS LAST, PurchasingProcessingStatus NULLS LAST,
                 CreationDate NULLS LAST, PurchaseOrderDate NULLS LAST, LastChangeDateTime NULLS LAST) AS copy
    FROM dated WHERE ms IS NOT NULL
), changes AS (
    SELECT PurchaseOrder AS po_number, epoch_ms(ms) AS valid_from,
           CASE WHEN trim(Supplier) <> '' THEN Supplier END AS vendor_id,
           CASE WHEN trim(CompanyCode) <> '' THEN CompanyCode END AS company_code,
           CASE WHEN trim(PurchasingOrganization) <> '' THEN PurchasingOrganization END AS purchasing_org,
           CASE WHEN trim(PurchasingGroup) <> '' THEN PurchasingGroup END AS purchasing_group,
           upper(CASE WHEN trim(DocumentCurrency) <> '' THEN DocumentCurrency END) AS currency,
           CASE WHEN trim(PaymentTerms) <> '' THEN PaymentTerms END AS payment_terms,
           CASE WHEN trim(IncotermsClassification) <> '' THEN IncotermsClassification END AS incoterms,
           CASE WHEN trim(AddressCountry) <> '' THEN AddressCountry END AS supplier_country,
           DATE '1970-01-01' + CAST(floor(TRY_CAST(regexp_extract(trim(CreationDate), '^/Date\((-?\d+)(?:[+-]\d{4})?\)/$', 1) AS BIGINT) / 86400000) AS INTEGER) AS po_creation_date,
           DATE '1970-01-01' + CAST(floor(TRY_CAST(regexp_extract(trim(PurchaseOrderDate), '^/Date\((-?\d+)(?:[+-]\d{4})?\)/$', 1) AS BIGINT) / 86400000) AS INTEGER) AS po_date
    FROM once WHERE copy = 1
), compared AS (
    SELECT *, lag(valid_from) OVER w IS NOT NULL AND vendor_id IS NOT DISTINCT FROM lag(vendor_id) OVER w
         AND company_code IS NOT DISTINCT FROM lag(company_code) OVER w
         AND purchasing_org IS NOT DISTINCT FROM lag(purchasing_org) OVER w
         AND purchasing_group IS NOT DISTINCT FROM lag(purchasing_group) OVER w
         AND currency IS NOT DISTINCT FROM lag(currency) OVER w
         AND payment_terms IS NOT DISTINCT FROM lag(payment_terms) OVER w
         AND incoterms IS NOT DISTINCT FROM lag(incoterms) OVER w
         AND supplier_country IS NOT DISTINCT FROM lag(supplier_country) OVER w
         AND po_creation_date IS NOT DISTINCT FROM lag(po_creation_date) OVER w
         AND po_date IS NOT DISTINCT FROM lag(po_date) OVER w AS unchanged,
           CASE WHEN lag(valid_from) OVER w IS NULL THEN [] ELSE list_filter([
           CASE WHEN company_code IS DISTINCT FROM lag(company_code) OVER w THEN 'company_code' END,
           CASE WHEN currency IS DISTINCT FROM lag(currency) OVER w THEN 'currency' END,
           CASE WHEN incoterms IS DISTINCT FROM lag(incoterms) OVER w THEN 'incoterms' END,
           CASE WHEN payment_terms IS DISTINCT FROM lag(payment_terms) OVER w THEN 'payment_terms' END,
           CASE WHEN po_creation_date IS DISTINCT FROM lag(po_creation_date) OVER w THEN 'po_creation_date' END,
           CASE WHEN po_date IS DISTINCT FROM lag(po_date) OVER w THEN 'po_date' END,
           CASE WHEN purchasing_group IS DISTINCT FROM lag(purchasing_group) OVER w THEN 'purchasing_group' END,
           CASE WHEN purchasing_org IS DISTINCT FROM lag(purchasing_org) OVER w THEN 'purchasing_org' END,
           CASE WHEN supplier_country IS DISTINCT FROM lag(supplier_country) OVER w THEN 'supplier_country' END,
           CASE WHEN vendor_id IS DISTINCT FROM lag(vendor_id) OVER w THEN 'vendor_id' END], lambda x: x IS NOT NULL) END AS changed_fields
    FROM changes WINDOW w AS (PARTITION BY po_number ORDER BY valid_from)
)
SELECT po_number, vendor_id, company_code, purchasing_org, purchasing_group, currency, payment_terms, incoterms, supplier_country, po_creation_date, po_date, valid_from,
       lead(valid_from) OVER v AS valid_to, lead(valid_from) OVER v IS NULL AS is_current, changed_fields
FROM compared WHERE NOT unchanged WINDOW v AS (PARTITION BY po_number ORDER BY valid_from)
