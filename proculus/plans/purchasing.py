"""Purchasing analyses over the order table: header history, spend subtotals, currency effects, bundling, contracts and choice of vendors."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proculus.functions import exact_sum
from proculus.functions.dates import odata_date_sql, odata_millis_sql
from proculus.operators import keep_first
from proculus.operators.fx import with_usd_rate, with_usd_rate_on
from proculus.plans.conform import _b, _date_sql, typed_po_headers
from proculus.plans.marts import po_lines_in_usd
from proculus.session import ensure_checkpoint_dir

#: Header fields whose changes make a new version.
HEADER_FIELDS = ("vendor_id", "company_code", "purchasing_org", "purchasing_group", "currency", "payment_terms", "incoterms",
                 "supplier_country", "po_creation_date", "po_date")


def header_history(headers: DataFrame) -> DataFrame:
    """Every version of each order header with the time it applied and the fields that it changed.

    A change that leaves all fields as they were opens no version, so an
    order's versions follow each other without gaps or overlaps.  Headers
    without a number or a readable change time are left out.
    """
    ms = odata_millis_sql("LastChangeDateTime")
    dated = headers.where(f"{_b('PurchaseOrder')} IS NOT NULL").withColumn("_ms", F.expr(ms)).where("_ms IS NOT NULL")
    changes = typed_po_headers(keep_first(dated, ["PurchaseOrder", "_ms"], headers.columns))
    in_order = Window.partitionBy("po_number").orderBy("last_change_ts")
    before = F.lag(F.struct(*HEADER_FIELDS)).over(in_order)
    differing = ", ".join(f"CASE WHEN NOT ({c} <=> _before.{c}) THEN '{c}' END" for c in sorted(HEADER_FIELDS))
    versions = changes.withColumn("_before", before).withColumn(
        "changed_fields", F.expr(f"CASE WHEN _before IS NULL THEN CAST(array() AS ARRAY<STRING>) ELSE array_compact(array({differing})) END"))
    opened = versions.where("_before IS NULL OR size(changed_fields) > 0").withColumn("valid_to", F.lead("last_change_ts").over(in_order))
    return opened.selectExpr("po_number", *HEADER_FIELDS, "last_change_ts AS valid_from", "valid_to", "valid_to IS NULL AS is_current", "changed_fields")


def spend_subtotals(po: DataFrame, fx: DataFrame) -> DataFrame:
    """USD spend, orders and lines by vendor, material group and month, with every subtotal and the grand total.

    An order has one vendor and one month but may have several groups.  So
    orders are counted once per group and once regardless of groups; both
    counts then add up over vendors and months, and no subtotal has to count
    distinct orders again.
    """
    lines = po_lines_in_usd(po.where("po_creation_date IS NOT NULL AND vendor_id IS NOT NULL"), fx)
    totals = lambda rows, n: [F.sum(n).alias("line_count"), F.sum("_usd").alias("_usd")]
    orders = lines.groupBy("vendor_id", F.expr("CAST(trunc(po_creation_date, 'MONTH') AS DATE) AS spend_month"), "po_number", "material_group").agg(
        F.count(F.lit(1)).alias("line_count"), exact_sum("usd_amount").alias("_usd"))

    def add_up(rows: DataFrame, by: list[str], sets: list[list[str]]) -> DataFrame:
        each = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("po_count"), *totals(rows, "line_count"))
        marks = [(F.grouping(c) == 1 if c in by else F.lit(True)).alias(name)
                 for c, name in (("vendor_id", "all_vendors"), ("material_group", "all_groups"), ("spend_month", "all_months"))]
        return each.groupingSets(sets, *by).agg(*marks, F.sum("po_count").alias("po_count"), *totals(each, "line_count"))

    by_group = add_up(orders, ["vendor_id", "material_group", "spend_month"],
                      [["vendor_id", "material_group", "spend_month"], ["vendor_id", "material_group"], ["material_group", "spend_month"], ["material_group"]])
    whole = orders.groupBy("vendor_id", "spend_month", "po_number").agg(*totals(orders, "line_count"))
    over_groups = add_up(whole, ["vendor_id", "spend_month"], [["vendor_id", "spend_month"], ["vendor_id"], ["spend_month"], []])
    return by_group.unionByName(over_groups.withColumn("material_group", F.lit(None).cast("string"))).selectExpr(
        "vendor_id", "material_group", "spend_month", "all_vendors", "all_groups", "all_months", "po_count", "line_count",
        "CAST(round(_usd, 2) AS DOUBLE) AS total_spend_usd")


def currency_effect(po: DataFrame, fx: DataFrame, as_of: dt.date | str) -> DataFrame:
    """What orders were worth in USD on their day, what they are worth at ``as_of``, and the difference.

    Lines are added up per company, currency and day before they meet the
    rates, so a currency that holds most orders is only as many rows as it has days.
    """
    days = (po.where("po_date IS NOT NULL AND net_amount IS NOT NULL").groupBy("company_code", "currency", "po_date")
            .agg(exact_sum("net_amount").cast("double").alias("_net")).withColumn("_as_of", F.expr(_date_sql(as_of))))
    priced = with_usd_rate_on(with_usd_rate_on(days, "currency", "po_date", fx, out="_then"), "currency", "_as_of", fx, out="_now")
    sums = priced.groupBy("company_code", "currency", F.expr("CAST(trunc(po_date, 'MONTH') AS DATE) AS order_month")).agg(
        exact_sum("_net").alias("_net"), exact_sum(F.expr("_net / _then")).alias("_then"), exact_sum(F.expr("_net / _now")).alias("_now"))
    money = lambda value, name: f"CAST(round({value}, 2) AS DOUBLE) AS {name}"
    return sums.selectExpr("company_code", "currency", "order_month", money("_net", "original_amount"), money("_then", "usd_at_order_date"),
                           money("_now", "usd_at_as_of"), money("_now - _then", "currency_effect_usd"))


def materials_ordered_together(po: DataFrame, *, least_orders: int = 5, least_share: float = 0.001) -> DataFrame:
    """Sets of materials that many orders share, one row per set and member, with how much the others foretell the member.

    A set counts if at least ``least_orders`` orders and the share
    ``least_share`` of all orders hold all of it.  ``confidence`` is the share
    of orders with ``with_materials`` that also have the member, ``lift`` how
    many times that exceeds the member's share of all orders.
    """
    ensure_checkpoint_dir(po.sparkSession)
    # Distinct before collecting, so that an order's repeated lines don't meet in one task.
    bought = po.where("po_number IS NOT NULL AND material_number IS NOT NULL").select("po_number", "material_number").distinct()
    baskets = bought.groupBy("po_number").agg(F.collect_list("material_number").alias("items")).select("items").checkpoint()
    n = baskets.count()
    least = max(least_orders, -(-n * least_share // 1))
    # Half an order less, so that rounding can't shut out a set that just reaches the least number.
    sets = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(n, 1))).fit(baskets).freqItemsets if n >= least else (
        baskets.limit(0).selectExpr("items", "0L AS freq"))
    found = sets.select(F.sort_array("items").alias("items"), "freq").checkpoint()
    members = found.where("size(items) > 1").selectExpr("items", "freq AS order_count", "explode(items) AS material_number").withColumn(
        "with_materials", F.expr("filter(items, x -> x <> material_number)"))
    # Every part of a frequent set is frequent too, so both joins find their row.
    others = found.selectExpr("items AS with_materials", "freq AS _others")
    alone = found.where("size(items) = 1").selectExpr("items[0] AS material_number", "freq AS _alone")
    return members.join(others, "with_materials").join(alone, "material_number").selectExpr(
        "with_materials", "material_number", "order_count", f"order_count / {n}D AS support", "order_count / _others AS confidence",
        f"(order_count / _others) / (_alone / {n}D) AS lift")


def _contract_periods(records: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``keys`` and ``name``: the periods in which at least one info record of the key is valid.

    Records are reduced to one per first day, and those that end no later than
    an earlier one are left out, so a list is never longer than the days on
    which records begin, however many records a material has.
    """
    days = records.groupBy(*keys, "_from").agg(F.max("_to").alias("_to"))
    before = F.max("_to").over(Window.partitionBy(*keys).orderBy("_from").rowsBetween(Window.unboundedPreceding, -1))
    return days.withColumn("_before", before).where("_before IS NULL OR _to > _before").groupBy(*keys).agg(
        F.collect_list(F.struct("_from", "_to")).alias(name))


def off_contract_spend(po: DataFrame, info_records: DataFrame, fx: DataFrame) -> DataFrame:
    """USD spend per vendor and material group: with the vendor's own info record, past another vendor's, or with none at all.

    ``info_records`` are raw rows.  A record counts on the days from its first
    to its last, open where a date is missing or unreadable.
    """
    live = info_records.where(f"{_b('Supplier')} IS NOT NULL AND {_b('Material')} IS NOT NULL AND NOT coalesce(IsDeleted, false)").selectExpr(
        "Supplier AS vendor_id", "Material AS material_number",
        f"coalesce({odata_date_sql('AvailabilityStartDate')}, DATE'0001-01-01') AS _from",
        f"coalesce({odata_date_sql('AvailabilityEndDate')}, DATE'9999-12-31') AS _to")
    lines = po.where("material_number IS NOT NULL AND po_date IS NOT NULL AND net_amount IS NOT NULL")
    # Added up by day first, so a material that most lines buy meets the records as few rows.
    days = po_lines_in_usd(lines, fx).groupBy("vendor_id", "material_group", "material_number", "po_date").agg(
        F.count(F.lit(1)).alias("_lines"), exact_sum("usd_amount").alias("_usd"))
    priced = (days.join(_contract_periods(live, ["vendor_id", "material_number"], "_own"), ["vendor_id", "material_number"], "left")
              .join(_contract_periods(live, ["material_number"], "_any"), "material_number", "left"))
    valid = lambda periods: f"coalesce(exists({periods}, p -> po_date BETWEEN p._from AND p._to), false)"
    source = f"CASE WHEN {valid('_own')} THEN 'covered' WHEN {valid('_any')} THEN 'bypassed' ELSE 'no_source' END"
    usd = lambda kind: F.expr(f"CAST(round(coalesce(sum(_usd) FILTER (WHERE _source = '{kind}'), 0), 2) AS DOUBLE) AS {kind}_usd")
    return priced.withColumn("_source", F.expr(source)).groupBy("vendor_id", "material_group").agg(
        usd("covered"), usd("bypassed"), usd("no_source"), F.expr("coalesce(sum(_lines) FILTER (WHERE _source = 'bypassed'), 0L) AS bypassed_lines"))


def consolidation_plan(po: DataFrame, vendors: DataFrame, scorecard: DataFrame, fx: DataFrame) -> DataFrame:
    """For each material that several vendors supply: the best of them, the spend to move there and what its prices would change.

    The best vendor has the highest score among those that may be bought from
    and aren't under review; then the one with the larger cost for the
    material, then the smallest id.  Without any the last three columns are NULL.
    """
    cost = with_usd_rate(po.where("material_number IS NOT NULL AND order_qty > 0 AND net_price > 0 AND net_price_qty > 0"), "currency", fx)
    # One row per material and vendor, so no later step meets the lines of a common material again.
    supplied = cost.groupBy("material_number", "vendor_id").agg(
        exact_sum(F.expr("order_qty * net_price / net_price_qty / usd_rate")).alias("_cost"), exact_sum("order_qty", 6).alias("_qty"))
    qualified = (vendors.where("is_active AND NOT is_deleted AND NOT purchasing_blocked").select("vendor_id")
                 .join(scorecard.where("vendor_tier <> 'UNDER REVIEW'").select("vendor_id", "vendor_score"), "vendor_id"))
    best = "min(struct(-vendor_score AS score, -_cost AS cost, vendor_id, _qty AS qty)) FILTER (WHERE vendor_score IS NOT NULL) AS _best"
    materials = supplied.join(qualified, "vendor_id", "left").groupBy("material_number").agg(
        F.count(F.lit(1)).alias("vendor_count"), F.expr("CAST(sum(_cost) AS DOUBLE) AS _cost"), F.expr("CAST(sum(_qty) AS DOUBLE) AS _qty"), F.expr(best))
    return materials.where("vendor_count > 1").withColumn("_movable", F.expr("_cost + CAST(_best.cost AS DOUBLE)")).selectExpr(
        "material_number", "vendor_count", "round(_cost, 2) AS total_cost_usd", "_best.vendor_id AS best_vendor_id", "round(_movable, 2) AS movable_usd",
        "round((_qty - CAST(_best.qty AS DOUBLE)) * (-CAST(_best.cost AS DOUBLE) / CAST(_best.qty AS DOUBLE)) - _movable, 2) AS price_effect_usd")
