"""Conformed (silver) tables: raw extracts to typed, deduplicated rows.

Each builder takes raw DataFrames and returns one lazy plan.  Shared rules:

* blank text (empty or only spaces) is NULL; numbers and dates parse with
  ``try_cast`` so a bad value becomes NULL;
* dedupe keeps one row per business key with an explicit order (latest
  change first where the extract has a change stamp, then the copy that sorts
  first by its raw columns, NULLs last), implemented as a map-side combinable
  aggregate (see ``operators.dedupe``);
* quantities that are summed are parsed as decimals so sums are exact and
  independent of partition order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proculus.functions.dates import odata_date_sql, odata_millis_sql
from proculus.functions.sqltext import blank_to_null_sql, ident, literal
from proculus.operators import Sql, keep_first


def _lit_date(as_of: dt.date | str) -> Column:
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def _date_sql(as_of: dt.date | str) -> str:
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    return f"DATE'{day.isoformat()}'"


def _b(c: str) -> str:
    """SQL text: column ``c`` with blank text as NULL."""
    return blank_to_null_sql(ident(c))


def _num(c: str, sql_type: str = "DOUBLE") -> str:
    """SQL text: column ``c`` parsed as a number, NULL when blank or unparsable."""
    return f"try_cast({_b(c)} AS {sql_type})"


def _dec_sql(c: str) -> str:
    return _num(c, "DECIMAL(28,6)")


def _parse_dec(c: str) -> Column:
    return F.expr(_dec_sql(c))


# --------------------------------------------------------------------------- purchasing

def purchase_order_headers(headers: DataFrame) -> DataFrame:
    """Current header per PO: needs a PO number and a vendor; latest change wins."""
    return typed_po_headers(latest_po_headers(headers.where(f"{_b('PurchaseOrder')} IS NOT NULL AND {_b('Supplier')} IS NOT NULL")))


def latest_po_headers(headers: DataFrame) -> DataFrame:
    """The raw header row with the latest change of each PO number."""
    return keep_first(headers, ["PurchaseOrder"], [Sql(f"-({odata_millis_sql('LastChangeDateTime')})")] + headers.columns)


def typed_po_headers(h: DataFrame) -> DataFrame:
    """Typed header columns of raw PO header rows."""
    return h.selectExpr(
        f"{_b('PurchaseOrder')} AS po_number",
        f"{_b('Supplier')} AS vendor_id",
        f"{_b('CompanyCode')} AS company_code",
        f"{_b('PurchasingOrganization')} AS purchasing_org",
        f"{_b('PurchasingGroup')} AS purchasing_group",
        f"upper({_b('DocumentCurrency')}) AS currency",
        f"{_b('PaymentTerms')} AS payment_terms",
        f"{_b('IncotermsClassification')} AS incoterms",
        f"{_b('AddressCountry')} AS supplier_country",
        f"{odata_date_sql('CreationDate')} AS po_creation_date",
        f"{odata_date_sql('PurchaseOrderDate')} AS po_date",
        f"timestamp_millis({odata_millis_sql('LastChangeDateTime')}) AS last_change_ts",
    )


def purchase_order_items(items: DataFrame) -> DataFrame:
    """One row per PO item; a flag is true if any copy says so, other fields from the first copy.

    Copies are ordered by their columns left to right.  The two flags and the
    item text come last and are not taken from the chosen copy (the flags are
    aggregated over all copies, the text is not kept), so two copies that tie
    on every earlier column give the same output whichever wins; the order
    therefore stops before them, and the long item text is never read.
    """
    ordered = [c for c in items.columns
               if c not in ("IsCompletelyDelivered", "IsFinallyInvoiced", "PurchaseOrderItemText")]
    it = keep_first(items.select(*ordered, "IsCompletelyDelivered", "IsFinallyInvoiced"),
                    ["PurchaseOrder", "PurchaseOrderItem"], ordered,
                    aggregates=[F.expr("max(IsCompletelyDelivered) AS _received"),
                                F.expr("max(IsFinallyInvoiced) AS _invoiced")])
    return it.selectExpr(
        f"{_b('PurchaseOrder')} AS po_number",
        f"{_b('PurchaseOrderItem')} AS po_item",
        f"{_b('Material')} AS material_number",
        f"{_b('MaterialGroup')} AS material_group",
        f"{_b('Plant')} AS plant",
        f"{_num('OrderQuantity')} AS order_qty",
        f"{_num('NetPriceAmount')} AS net_price",
        f"{_num('NetPriceQuantity')} AS net_price_qty",
        "_received AS is_fully_received",
        "_invoiced AS is_fully_invoiced",
    )


def purchase_order_schedules(schedule: DataFrame) -> DataFrame:
    """Schedule lines rolled up per PO item: earliest date, summed quantities (copies once)."""
    return (schedule.distinct()
            .selectExpr(f"{_b('PurchasingDocument')} AS po_number", f"{_b('PurchasingDocumentItem')} AS po_item",
                        f"{odata_date_sql('ScheduleLineDeliveryDate')} AS _date",
                        f"{_dec_sql('ScheduleLineOrderQuantity')} AS _qty",
                        f"{_dec_sql('ScheduleLineCommittedQuantity')} AS _committed")
            .groupBy("po_number", "po_item")
            .agg(F.expr("min(_date) AS scheduled_delivery_date"),
                 F.expr("CAST(sum(_qty) AS DOUBLE) AS scheduled_qty"),
                 F.expr("CAST(sum(_committed) AS DOUBLE) AS committed_qty")))


def delivery_status_sql(received: str, scheduled: str, as_of: dt.date | str) -> str:
    """SQL text: COMPLETED when received; OVERDUE when due before ``as_of``; PENDING; UNKNOWN with no flag."""
    return (f"CASE WHEN {received} IS NULL THEN 'UNKNOWN' WHEN {received} THEN 'COMPLETED' "
            f"WHEN {scheduled} < {_date_sql(as_of)} THEN 'OVERDUE' ELSE 'PENDING' END")


def purchase_orders(headers: DataFrame, items: DataFrame, schedule: DataFrame,
                    as_of: dt.date | str) -> DataFrame:
    """One typed row per PO item with header fields, schedule roll-up and delivery status."""
    h = purchase_order_headers(headers)
    it = purchase_order_items(items)
    sc = purchase_order_schedules(schedule)
    j = it.join(h, "po_number", "inner").join(sc, ["po_number", "po_item"], "left")
    return j.selectExpr(
        "po_number", "po_item", "vendor_id", "company_code", "purchasing_org", "currency", "payment_terms",
        "incoterms", "supplier_country", "po_creation_date", "po_date", "material_number", "material_group",
        "plant", "order_qty", "net_price", "net_price_qty",
        "order_qty * net_price AS net_amount",
        "round(order_qty * net_price, 2) AS line_total_amount",
        "is_fully_received", "is_fully_invoiced", "scheduled_delivery_date", "scheduled_qty", "committed_qty",
        "datediff(scheduled_delivery_date, po_date) AS po_to_scheduled_days",
        f"{delivery_status_sql('is_fully_received', 'scheduled_delivery_date', as_of)} AS delivery_status",
    )


# --------------------------------------------------------------------------- vendors

def vendors(suppliers: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge the ERP supplier master and the external feed into one row per vendor id.

    Name: ERP full name, ERP short name, feed name.  Location, terms, category
    and creation date come from the feed; flags from the ERP (absent = false).
    """
    erp = keep_first(suppliers.where(f"{_b('Supplier')} IS NOT NULL"), ["Supplier"])
    erp = erp.selectExpr(
        "Supplier AS vendor_id",
        f"coalesce({_b('SupplierFullName')}, {_b('SupplierName')}) AS _erp_name",
        "DeletionIndicator AS _deleted",
        "PaymentIsBlockedForSupplier AS _pay_block",
        "PurchasingIsBlocked AS _purch_block",
        "PostingIsBlocked AS _post_block",
        f"{_b('SuplrQualityManagementSystem')} AS quality_mgmt_system",
        f"{odata_date_sql('SuplrQltyInProcmtCertfnValidTo')} AS quality_cert_valid_to",
        f"{odata_date_sql('CreationDate')} AS erp_creation_date",
    )
    fd = keep_first(feed.where(f"{_b('vendor_id')} IS NOT NULL"), ["vendor_id"])
    active = "lower(trim(is_active))"
    fd = fd.selectExpr(
        "vendor_id",
        f"{_b('vendor_name')} AS _feed_name",
        f"{_b('country')} AS country",
        f"{_b('city')} AS city",
        f"{_b('payment_terms')} AS payment_terms",
        f"upper({_b('currency')}) AS currency",
        f"{_b('vendor_category')} AS vendor_category",
        f"CASE WHEN {active} = 'true' THEN true WHEN {active} = 'false' THEN false END AS _feed_active",
        f"try_cast(trim({_b('created_date')}) AS DATE) AS created_date",
    )
    return erp.join(fd, "vendor_id", "full").selectExpr(
        "vendor_id",
        "coalesce(_erp_name, _feed_name) AS vendor_name",
        "country", "city", "payment_terms", "currency", "vendor_category",
        "coalesce(_feed_active, NOT coalesce(_deleted, false)) AS is_active",
        "coalesce(_deleted, false) AS is_deleted",
        "coalesce(_pay_block, false) AS payment_blocked",
        "coalesce(_purch_block, false) AS purchasing_blocked",
        "coalesce(_post_block, false) AS posting_blocked",
        "quality_mgmt_system", "quality_cert_valid_to", "erp_creation_date", "created_date",
    )


def vendor_sources(suppliers: DataFrame, feed: DataFrame) -> DataFrame:
    """Which source knows each vendor id: one row per id with ``in_erp`` and ``in_feed`` flags."""
    erp = suppliers.selectExpr(f"{_b('Supplier')} AS vendor_id", "true AS in_erp").where("vendor_id IS NOT NULL")
    fd = feed.selectExpr(f"{_b('vendor_id')} AS vendor_id", "true AS in_feed").where("vendor_id IS NOT NULL")
    return (erp.distinct().join(fd.distinct(), "vendor_id", "full")
            .selectExpr("vendor_id", "coalesce(in_erp, false) AS in_erp", "coalesce(in_feed, false) AS in_feed"))


# --------------------------------------------------------------------------- materials

#: Goods movement type codes and their descriptions.
MOVEMENT_DESCRIPTIONS = {
    "101": "GR for Purchase Order",
    "102": "GR Reversal for PO",
    "103": "GR into Blocked Stock",
    "105": "GR Release from Blocked Stock",
    "122": "Return Delivery to Vendor",
    "201": "GI for Cost Center",
    "261": "GI for Production Order",
    "301": "Transfer Plant to Plant",
    "311": "Transfer Storage Location",
    "501": "Receipt without Reference",
    "551": "Scrapping",
    "601": "GI for Delivery (SD)",
    "641": "Transfer Posting to Own Stock",
}

#: Movement types by stock direction.
INBOUND_TYPES = ("101", "103", "105", "501", "641")
OUTBOUND_TYPES = ("102", "122", "201", "261", "551", "601")
TRANSFER_TYPES = ("301", "311")


def _in_list(values) -> str:
    return ", ".join(literal(v) for v in values)


def movement_direction_sql(movement_type: str) -> str:
    """SQL text: INBOUND, OUTBOUND, TRANSFER or OTHER by movement type."""
    return (f"CASE WHEN {movement_type} IN ({_in_list(INBOUND_TYPES)}) THEN 'INBOUND' "
            f"WHEN {movement_type} IN ({_in_list(OUTBOUND_TYPES)}) THEN 'OUTBOUND' "
            f"WHEN {movement_type} IN ({_in_list(TRANSFER_TYPES)}) THEN 'TRANSFER' ELSE 'OTHER' END")


def movement_description_sql(movement_type: str) -> str:
    """SQL text: the description of a movement type; unknown codes as themselves, NULL as 'Unknown'."""
    cases = " ".join(f"WHEN {literal(k)} THEN {literal(v)}" for k, v in MOVEMENT_DESCRIPTIONS.items())
    return (f"CASE WHEN {movement_type} IS NULL THEN 'Unknown' "
            f"ELSE CASE {movement_type} {cases} ELSE {movement_type} END END")


MATERIAL_DOCUMENT_KEYS = ("MaterialDocument", "MaterialDocumentYear", "MaterialDocumentItem")


def movement_preference_order(columns) -> list:
    """Order among copies of one document item: latest extraction, then first by raw columns."""
    return [Sql("-unix_micros(ExtractedAt)")] + list(columns)


def conform_movements(rows: DataFrame) -> DataFrame:
    """Typed material-document columns of raw (already deduplicated) movement rows."""
    mtype = _b("GoodsMovementType")
    posting = odata_date_sql("PostingDate")
    return rows.selectExpr(
        f"{_b('MaterialDocument')} AS material_doc",
        f"{_b('MaterialDocumentYear')} AS doc_year",
        f"{_b('MaterialDocumentItem')} AS doc_item",
        f"{_b('Material')} AS material_number",
        f"{_b('Plant')} AS plant",
        f"{_b('StorageLocation')} AS storage_location",
        f"{_b('MaterialBaseUnit')} AS base_unit",
        f"{mtype} AS movement_type",
        f"{movement_description_sql(mtype)} AS movement_description",
        f"{movement_direction_sql(mtype)} AS movement_direction",
        f"{_num('QuantityInBaseUnit')} AS quantity",
        f"{_num('GdsMvtExtAmtInCoCodeCrcy')} AS amount_company_currency",
        f"{_b('CompanyCodeCurrency')} AS company_currency",
        f"{_b('Supplier')} AS vendor_id",
        f"{_b('CostCenter')} AS cost_center",
        "GoodsMovementIsCancelled AS is_cancelled",
        f"{posting} AS posting_date",
        f"{odata_date_sql('DocumentDate')} AS document_date",
        f"year({posting}) AS posting_year",
        f"month({posting}) AS posting_month",
        f"{_b('CreatedByUser')} AS created_by",
    )


def material_documents(movements: DataFrame) -> DataFrame:
    """One row per uncancelled document item (latest extraction wins), typed and labelled."""
    live = movements.where("NOT coalesce(GoodsMovementIsCancelled, false)")
    best = keep_first(live, list(MATERIAL_DOCUMENT_KEYS), movement_preference_order(movements.columns))
    return conform_movements(best)


#: Header fields of a material document when items and headers arrive as separate extracts.
MOVEMENT_HEADER_FIELDS = ("PostingDate", "DocumentDate", "CreatedByUser")


def material_documents_from_parts(items: DataFrame, headers: DataFrame) -> DataFrame:
    """Material documents from separate item and header extracts, joined on document and year.

    Items are deduplicated as in ``material_documents`` (uncancelled, latest
    extraction per document, year and item); headers keep their latest
    extraction per document and year, so the join matches each item to at
    most one header.  Items without a header keep NULL header fields.
    """
    live = items.where("NOT coalesce(GoodsMovementIsCancelled, false)")
    best = keep_first(live, list(MATERIAL_DOCUMENT_KEYS), movement_preference_order(items.columns))
    doc_keys = ["MaterialDocument", "MaterialDocumentYear"]
    head = keep_first(headers, doc_keys, movement_preference_order(headers.columns))
    head = head.select(*doc_keys, *MOVEMENT_HEADER_FIELDS)
    return conform_movements(best.drop(*[c for c in MOVEMENT_HEADER_FIELDS if c in best.columns])
                             .join(head, doc_keys, "left"))


def inventory_snapshot(stock: DataFrame) -> DataFrame:
    """Stock per material, plant, location and unit with type split and stock-out risk."""
    s = stock.where(f"{_b('Material')} IS NOT NULL AND {_b('Plant')} IS NOT NULL").distinct()
    s = s.selectExpr(
        f"{_b('Material')} AS material_number",
        f"{_b('Plant')} AS plant",
        f"{_b('StorageLocation')} AS storage_location",
        f"{_b('MaterialBaseUnit')} AS base_unit",
        f"{_b('Batch')} AS batch",
        f"{_b('InventoryStockType')} AS stock_type",
        f"{_dec_sql('MatlWrhsStkQtyInMatlBaseUnit')} AS qty",
    )
    zero = "CAST(0 AS DECIMAL(28,6))"
    g = s.groupBy("material_number", "plant", "storage_location", "base_unit").agg(
        F.expr(f"coalesce(sum(CASE WHEN stock_type = '01' THEN qty END), {zero}) AS u"),
        F.expr(f"coalesce(sum(CASE WHEN stock_type = '02' THEN qty END), {zero}) AS qi"),
        F.expr(f"coalesce(sum(CASE WHEN stock_type = '03' THEN qty END), {zero}) AS b"),
        F.expr("sum(qty) AS t"),
        F.expr("count(CASE WHEN qty > 0 THEN 1 END) AS active_stock_types"),
        F.expr("count(DISTINCT CASE WHEN qty > 0 THEN batch END) AS batch_count"),
    )
    return g.selectExpr(
        "material_number", "plant", "storage_location", "base_unit",
        "CAST(u AS DOUBLE) AS unrestricted_qty",
        "CAST(qi AS DOUBLE) AS quality_inspection_qty",
        "CAST(b AS DOUBLE) AS blocked_qty",
        "CAST(t AS DOUBLE) AS total_stock_qty",
        "active_stock_types", "batch_count",
        "CAST(u + qi AS DOUBLE) AS available_qty",
        "CASE WHEN u <= 0 THEN 'CRITICAL' WHEN u <= t * 0.2 THEN 'HIGH' WHEN u <= t * 0.5 THEN 'MEDIUM' "
        "ELSE 'LOW' END AS stockout_risk",
        "qi > u AS quality_hold_exceeds_free",
    )


#: Movements of one material and plant up to which they are added up in one task.
BUSY = 100_000


def movements_by_group(docs: DataFrame, keys: Sequence[str], distinct: dict[str, Sequence[str]], aggregates: Sequence[Column],
                       busy: int = BUSY) -> DataFrame:
    """Aggregates of material documents per group; keys begin with material and plant.

    ``distinct`` names counts of different values of some columns, none of them NULL.  Rows travel once, to the task of
    their material and plant, and are counted there.  Where a material and plant have more than ``busy`` rows, these are
    spread over tasks by the values, which sends a copy of each row for every distinct count.
    """
    place = ["material_number", "plant"]
    many = docs.groupBy(*place).count().where(F.col("count") > busy).select(*[F.col(c).alias(f"_{c}") for c in place])
    same = F.expr(" AND ".join(f"{c} <=> _{c}" for c in place))
    sets = [F.expr(f"CAST(size(collect_set(CASE WHEN {' AND '.join(f'{c} IS NOT NULL' for c in cols)} THEN struct({', '.join(cols)}) END)) AS BIGINT) AS {name}")
            for name, cols in distinct.items()]
    spread = [F.expr(f"count(DISTINCT {', '.join(cols)}) AS {name}") for name, cols in distinct.items()]
    few = docs.join(F.broadcast(many), same, "left_anti").repartition(*place).groupBy(*keys).agg(*sets, *aggregates)
    return few.unionByName(docs.join(F.broadcast(many), same, "left_semi").groupBy(*keys).agg(*spread, *aggregates))


def inventory_from_movements(docs: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Stock, receipts, issues, value, activity and risk per material, plant, location, unit and cost centre."""
    q = "CAST(quantity AS DECIMAL(28,6))"
    zero = "CAST(0 AS DECIMAL(28,6))"
    d = "movement_direction"
    g = movements_by_group(docs, ["material_number", "plant", "storage_location", "base_unit", "cost_center"], {
        "movement_count": ["material_doc", "doc_year"],
        "distinct_vendors": ["vendor_id"],
    }, [
        F.expr(f"sum(CASE WHEN {d} = 'INBOUND' THEN {q} WHEN {d} = 'OUTBOUND' THEN -{q} ELSE {zero} END) AS stock"),
        F.expr(f"sum(CASE WHEN {d} = 'INBOUND' THEN {q} ELSE {zero} END) AS received"),
        F.expr(f"sum(CASE WHEN {d} = 'OUTBOUND' THEN {q} ELSE {zero} END) AS issued"),
        F.expr(f"sum(CASE WHEN movement_type = '551' THEN {q} ELSE {zero} END) AS scrapped"),
        F.expr(f"sum(CASE WHEN movement_type IN ('101', '102') THEN {q} ELSE {zero} END) AS po_receipt"),
        F.expr(f"sum(CASE WHEN movement_type = '261' THEN {q} ELSE {zero} END) AS production_issue"),
        F.expr("min(posting_date) AS first_movement_date"),
        F.expr("max(posting_date) AS last_movement_date"),
        F.expr("round(avg(CASE WHEN amount_company_currency IS NOT NULL AND quantity <> 0 "
               "THEN amount_company_currency / quantity END), 2) AS avg_unit_value"),
    ])
    idle = f"datediff({_date_sql(as_of)}, last_movement_date)"
    return g.selectExpr(
        "material_number", "plant", "storage_location", "base_unit", "cost_center",
        "CAST(stock AS DOUBLE) AS current_stock_qty",
        "CAST(received AS DOUBLE) AS total_received_qty",
        "CAST(issued AS DOUBLE) AS total_issued_qty",
        "CAST(scrapped AS DOUBLE) AS scrapped_qty",
        "CAST(po_receipt AS DOUBLE) AS po_receipt_qty",
        "CAST(production_issue AS DOUBLE) AS production_issue_qty",
        "movement_count", "first_movement_date", "last_movement_date",
        f"{idle} AS days_since_last_movement",
        "distinct_vendors", "avg_unit_value",
        "round(CAST(stock AS DOUBLE) * coalesce(avg_unit_value, 0.0D), 2) AS estimated_stock_value",
        f"CASE WHEN stock <= 0 THEN 'ZERO/NEGATIVE' WHEN {idle} > 180 THEN 'SLOW MOVING' "
        f"WHEN {idle} > 90 THEN 'MEDIUM MOVING' ELSE 'ACTIVE' END AS stock_activity_status",
        "CASE WHEN stock <= 0 THEN 'CRITICAL' WHEN stock <= received * 0.1 THEN 'HIGH' "
        "WHEN stock <= received * 0.25 THEN 'MEDIUM' ELSE 'LOW' END AS stockout_risk",
        "CASE WHEN stock > 0 THEN round(CAST(issued AS DOUBLE) / CAST(stock AS DOUBLE), 2) END "
        "AS stock_turnover_ratio",
    )


def material_master(docs: DataFrame) -> DataFrame:
    """Material dimension per material, plant and unit from movement history and its movement mix."""
    g = movements_by_group(docs, ["material_number", "plant", "base_unit"], {
        "total_movements": ["material_doc", "doc_year"],
        "supplier_count": ["vendor_id"],
        "cost_center_count": ["cost_center"],
    }, [
        F.expr("min(posting_date) AS first_seen_date"),
        F.expr("max(posting_date) AS last_seen_date"),
        F.expr("count(CASE WHEN movement_type IN ('101', '102') THEN 1 END) AS po_receipt_movements"),
        F.expr("count(CASE WHEN movement_type = '261' THEN 1 END) AS production_movements"),
        F.expr("count(CASE WHEN movement_type = '201' THEN 1 END) AS cost_center_movements"),
        F.expr("count(CASE WHEN movement_type = '551' THEN 1 END) AS scrap_movements"),
        F.expr("count(CASE WHEN movement_type IN ('601', '641') THEN 1 END) AS _finished_movements"),
    ])
    return g.selectExpr(
        "material_number", "plant", "base_unit", "total_movements", "first_seen_date", "last_seen_date",
        "supplier_count", "cost_center_count", "po_receipt_movements", "production_movements",
        "cost_center_movements", "scrap_movements",
        "CASE WHEN po_receipt_movements > 0 AND production_movements > 0 THEN 'RAW MATERIAL' "
        "WHEN production_movements > 0 THEN 'PRODUCTION INPUT' "
        "WHEN _finished_movements > 0 THEN 'FINISHED GOODS' "
        "WHEN cost_center_movements > 0 THEN 'CONSUMABLE' ELSE 'GENERAL' END AS derived_material_type")


# --------------------------------------------------------------------------- quality, freight, planning

def quality_grade_sql(score: str) -> str:
    """SQL text: EXCELLENT, GOOD, ACCEPTABLE, POOR or NOT SCORED by quality score."""
    return (f"CASE WHEN {score} >= 90 THEN 'EXCELLENT' WHEN {score} >= 75 THEN 'GOOD' "
            f"WHEN {score} >= 50 THEN 'ACCEPTABLE' WHEN {score} > 0 THEN 'POOR' ELSE 'NOT SCORED' END")


def _rate_pct_sql(num: str, qty: str) -> str:
    return f"CASE WHEN {qty} > 0 THEN round({num} / {qty} * 100.0D, 4) ELSE 0.0D END"


def _typed_lots(best: DataFrame, decided: str | None) -> DataFrame:
    """Typed lot columns; ``decided`` is SQL text true when the lot has a usage decision (None: always)."""
    qty = _num("InspectionLotQuantity")
    start = odata_date_sql("InspectionLotStartDate")
    end = odata_date_sql("InspectionLotEndDate")
    valuation = _b("InspLotUsageDecisionValuation")
    accepted = f"coalesce({valuation} = 'A', false)"
    grade = quality_grade_sql(_num("InspectionLotQualityScore"))
    if decided is not None:
        accepted = f"CASE WHEN {decided} THEN {accepted} END"
        grade = f"CASE WHEN {decided} THEN {grade} END"
    return best.selectExpr(
        f"{_b('InspectionLot')} AS inspection_lot",
        f"{_b('InspectionLotType')} AS lot_type",
        f"{_b('Material')} AS material_number",
        f"{_b('Plant')} AS plant",
        f"{_b('Supplier')} AS vendor_id",
        f"{qty} AS lot_quantity",
        f"{_num('InspectionLotDefectiveQuantity')} AS defective_quantity",
        f"{_num('InspLotQtyToScrap')} AS scrap_quantity",
        f"{_num('InspLotQtyReturnedToSupplier')} AS returned_quantity",
        f"{_num('InspectionLotQualityScore')} AS quality_score",
        f"{valuation} AS usage_decision_valuation",
        f"{accepted} AS is_accepted",
        f"try_cast(trim({_b('InspectionNumberOfDefects')}) AS BIGINT) AS number_of_defects",
        f"{_rate_pct_sql(_num('InspectionLotDefectiveQuantity'), qty)} AS defect_rate_pct",
        f"{_rate_pct_sql(_num('InspLotQtyToScrap'), qty)} AS scrap_rate_pct",
        f"{_rate_pct_sql(_num('InspLotQtyReturnedToSupplier'), qty)} AS return_rate_pct",
        f"{grade} AS quality_grade",
        f"{odata_date_sql('InspectionLotCreatedOn')} AS lot_created_date",
        f"{start} AS lot_start_date",
        f"{end} AS lot_end_date",
        f"{odata_date_sql('InspectionLotUsageDecidedOn')} AS usage_decided_date",
        f"datediff({end}, {start}) AS inspection_duration_days",
        f"year({start}) AS fiscal_year",
        f"month({start}) AS fiscal_month",
    )


def inspection_lots(lots: DataFrame) -> DataFrame:
    """One row per inspection lot with defect, scrap and return rates, acceptance and grade."""
    return _typed_lots(keep_first(lots, ["InspectionLot"]), None)


def inspection_lots_from_parts(lots: DataFrame, decisions: DataFrame, results: DataFrame) -> DataFrame:
    """Inspection lots from separate lot, usage-decision and result extracts.

    Each part keeps one row per lot (the first by its columns), and decisions
    and results are left-joined to the lots, so every join is one-to-one.  A
    lot with no decision row gets NULL acceptance and grade, not "rejected".
    """
    key = ["InspectionLot"]
    lot = keep_first(lots, key)
    dec = keep_first(decisions, key).withColumn("_decided", F.lit(True))
    res = keep_first(results, key)
    extra = [c for c in dec.columns if c in lot.columns and c not in key]
    joined = (lot.drop(*extra).join(dec, key, "left")
              .join(res.drop(*[c for c in res.columns if c in lot.columns and c not in key]), key, "left"))
    return _typed_lots(joined, "coalesce(_decided, false)")


def logistics_rates(quotes: DataFrame) -> DataFrame:
    """Latest quote per shipment, carrier and service, typed; same-day re-quotes by raw columns."""
    run = f"try_cast(trim({_b('run_date')}) AS DATE)"
    best = keep_first(quotes.distinct(), ["shipment_id", "carrier", "service"],
                      [Sql(f"-unix_date({run})")] + quotes.columns)
    guaranteed = "lower(trim(delivery_guaranteed))"
    return best.selectExpr(
        "CAST(shipment_id AS BIGINT) AS shipment_id",
        f"{_b('carrier')} AS carrier",
        f"{_b('service')} AS service",
        f"{_b('vendor_id')} AS vendor_id",
        f"{_b('plant_code')} AS plant_code",
        f"{_num('rate_usd')} AS rate_usd",
        f"try_cast(trim({_b('est_delivery_days')}) AS INT) AS est_delivery_days",
        f"CASE WHEN {guaranteed} = 'true' THEN true WHEN {guaranteed} = 'false' THEN false END AS delivery_guaranteed",
        f"{run} AS run_date",
    )


#: MRP procurement category codes.
PROCUREMENT_CATEGORIES = {"E": "In-house Production", "F": "External Procurement", "X": "Both"}


def planned_orders(orders: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One row per planned order and BOM item with open quantity, status, category and timing."""
    best = keep_first(orders, ["PlannedOrder", "BOMItem"])
    total = _num("TotalQuantity")
    received = _num("GoodsReceiptQty")
    category = _b("MaterialProcurementCategory")
    cases = " ".join(f"WHEN {literal(k)} THEN {literal(v)}" for k, v in PROCUREMENT_CATEGORIES.items())
    start = odata_date_sql("PlndOrderPlannedStartDate")
    end = odata_date_sql("PlndOrderPlannedEndDate")
    return best.selectExpr(
        f"{_b('PlannedOrder')} AS planned_order",
        f"{_b('BOMItem')} AS bom_item",
        f"{_b('Material')} AS material_number",
        f"{_b('Plant')} AS plant",
        f"{total} AS total_quantity",
        f"{received} AS goods_receipt_qty",
        f"{total} - coalesce({received}, 0.0D) AS open_quantity",
        f"{_b('FixedSupplier')} AS fixed_supplier",
        f"{category} AS procurement_category",
        f"CASE WHEN {category} IS NULL THEN 'Unknown' ELSE CASE {category} {cases} ELSE {category} END END "
        "AS procurement_category_desc",
        "CASE WHEN PlannedOrderIsFirm THEN 'FIRM' WHEN PlannedOrderIsConvertible THEN 'CONVERTIBLE' "
        "ELSE 'PLANNED' END AS planning_status",
        f"{start} AS planned_start_date",
        f"{end} AS planned_end_date",
        f"datediff({end}, {start}) AS planned_duration_days",
        f"datediff({start}, {_date_sql(as_of)}) AS days_until_start",
    )
