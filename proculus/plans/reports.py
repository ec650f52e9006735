"""Control totals and summary reports read by people after each refresh.

Control totals are single global aggregates (partial per task, one final
merge).  Grouped reports aggregate first and sort the small result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proculus.functions import ordinal, severity_order
from proculus.operators import stack_metrics, top_k


def _sum_double(c: str):
    return F.sum(F.col(c).cast("decimal(28,6)")).cast("double")


# --------------------------------------------------------------------------- purchasing and vendors

def po_control_totals(po: DataFrame) -> DataFrame:
    """One row of control totals over the conformed PO lines."""
    st = F.col("delivery_status")
    return po.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.countDistinct("po_number").alias("distinct_pos"),
        F.countDistinct("vendor_id").alias("distinct_vendors"),
        F.countDistinct("material_group").alias("distinct_material_groups"),
        F.countDistinct("plant").alias("distinct_plants"),
        F.countDistinct("currency").alias("distinct_currencies"),
        F.min("po_date").alias("earliest_po_date"),
        F.max("po_date").alias("latest_po_date"),
        F.round(F.sum(F.col("line_total_amount").cast("decimal(28,2)")), 2).cast("double").alias("total_spend"),
        F.count(F.when(F.col("is_fully_received"), 1)).alias("fully_received_lines"),
        F.count(F.when(F.col("is_fully_invoiced"), 1)).alias("fully_invoiced_lines"),
        F.count(F.when(st == "OVERDUE", 1)).alias("overdue_lines"),
        F.count(F.when(st == "PENDING", 1)).alias("pending_lines"),
        F.count(F.when(F.col("vendor_id").isNull(), 1)).alias("blank_vendor_lines"),
    )


def vendor_control_totals(vendors: DataFrame, sources: DataFrame) -> DataFrame:
    """One row of control totals over the merged vendor table, with source coverage."""
    v = vendors.join(sources.select("vendor_id", "in_erp", "in_feed"), "vendor_id", "left")
    return v.agg(
        F.count(F.lit(1)).alias("total_vendors"),
        F.countDistinct("country").alias("distinct_countries"),
        F.countDistinct("vendor_category").alias("distinct_categories"),
        F.count(F.when(F.col("is_active"), 1)).alias("active_vendors"),
        F.count(F.when(F.col("purchasing_blocked"), 1)).alias("purchasing_blocked_vendors"),
        F.count(F.when(F.col("payment_blocked"), 1)).alias("payment_blocked_vendors"),
        F.count(F.col("quality_mgmt_system")).alias("with_quality_system"),
        F.count(F.when(~F.coalesce(F.col("in_erp"), F.lit(False)), 1)).alias("only_in_feed"),
        F.count(F.when(~F.coalesce(F.col("in_feed"), F.lit(False)), 1)).alias("only_in_erp"),
    )


def vendor_breakdown(vendors: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` largest country and category groups of vendors with active and blocked counts."""
    g = vendors.groupBy("country", "vendor_category").agg(
        F.count(F.lit(1)).alias("vendor_count"),
        F.count(F.when(F.col("is_active"), 1)).alias("active_vendors"),
        F.count(F.when(F.col("purchasing_blocked") | F.col("payment_blocked"), 1)).alias("blocked_vendors"))
    return top_k(g, [F.col("vendor_count").desc(), F.col("country").asc_nulls_last(),
                     F.col("vendor_category").asc_nulls_last()], n)


def vendor_source_coverage(suppliers: DataFrame, feed: DataFrame, headers: DataFrame) -> DataFrame:
    """Join probe: vendors in the ERP, in the feed, in both, and on POs without any master record."""
    def ids(df, col):
        c = F.col(col)
        return df.select(F.when(F.trim(c) != "", c).alias("vendor_id")).where("vendor_id IS NOT NULL").distinct()

    erp = ids(suppliers, "Supplier").withColumn("e", F.lit(1))
    fd = ids(feed, "vendor_id").withColumn("f", F.lit(1))
    po = ids(headers, "Supplier").withColumn("p", F.lit(1))
    j = erp.join(fd, "vendor_id", "full").join(po, "vendor_id", "full")
    e, f, p = F.col("e").isNotNull(), F.col("f").isNotNull(), F.col("p").isNotNull()
    return j.agg(
        F.count(F.when(e, 1)).alias("erp_vendors"),
        F.count(F.when(f, 1)).alias("feed_vendors"),
        F.count(F.when(e & f, 1)).alias("in_both"),
        F.count(F.when(e & ~f, 1)).alias("erp_only"),
        F.count(F.when(f & ~e, 1)).alias("feed_only"),
        F.count(F.when(p, 1)).alias("po_vendors"),
        F.count(F.when(p & ~e & ~f, 1)).alias("po_vendors_unknown"),
    )


# --------------------------------------------------------------------------- materials and stock

def material_tables_health(docs: DataFrame, inv_mov: DataFrame, master: DataFrame) -> DataFrame:
    """Rows, materials, plants and date range of the three movement-derived tables."""
    def health(name, df, earliest, latest):
        return df.agg(F.count(F.lit(1)).alias("row_count"),
                      F.countDistinct("material_number").alias("distinct_materials"),
                      F.countDistinct("plant").alias("distinct_plants"),
                      F.min(earliest).alias("earliest_date"),
                      F.max(latest).alias("latest_date")).select(F.lit(name).alias("table_name"), "*")

    return (health("material_documents", docs, "posting_date", "posting_date")
            .unionByName(health("inventory_from_movements", inv_mov, "last_movement_date", "last_movement_date"))
            .unionByName(health("material_master", master, "first_seen_date", "last_seen_date")))


#: Stock activity labels in report order.
ACTIVITY_ORDER = ("ZERO/NEGATIVE", "SLOW MOVING", "MEDIUM MOVING", "ACTIVE")


def stock_activity_report(inv_mov: DataFrame) -> DataFrame:
    """Rows, stock, value, idle days and turnover per activity status and stock-out risk."""
    g = inv_mov.groupBy("stock_activity_status", "stockout_risk").agg(
        F.count(F.lit(1)).alias("row_count"),
        _sum_double("current_stock_qty").alias("total_stock_qty"),
        F.sum(F.col("estimated_stock_value").cast("decimal(28,2)")).cast("double").alias("total_stock_value"),
        F.avg("days_since_last_movement").alias("avg_days_idle"),
        F.avg("stock_turnover_ratio").alias("avg_turnover"))
    return g.orderBy(severity_order("stockout_risk"), ordinal("stock_activity_status", ACTIVITY_ORDER),
                     F.col("stockout_risk").asc_nulls_last(), F.col("stock_activity_status").asc_nulls_last())


def movement_type_report(docs: DataFrame) -> DataFrame:
    """Rows, materials, plants, quantity and amount per movement type."""
    return (docs.groupBy("movement_type", "movement_description", "movement_direction").agg(
        F.count(F.lit(1)).alias("movement_count"),
        F.countDistinct("material_number").alias("distinct_materials"),
        F.countDistinct("plant").alias("distinct_plants"),
        _sum_double("quantity").alias("total_quantity"),
        _sum_double("amount_company_currency").alias("total_amount"))
        .orderBy(F.col("movement_count").desc(), F.col("movement_type").asc_nulls_last()))


def inventory_control_totals(snapshot: DataFrame) -> DataFrame:
    """One row of control totals over the pivoted stock snapshot."""
    return snapshot.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.countDistinct("material_number").alias("distinct_materials"),
        F.countDistinct("plant").alias("distinct_plants"),
        F.countDistinct("storage_location").alias("distinct_locations"),
        _sum_double("unrestricted_qty").alias("total_unrestricted"),
        _sum_double("quality_inspection_qty").alias("total_quality"),
        _sum_double("blocked_qty").alias("total_blocked"),
        _sum_double("total_stock_qty").alias("total_stock"))


def stockout_risk_report(snapshot: DataFrame) -> DataFrame:
    """Rows, unrestricted and total stock per stock-out risk level."""
    return (snapshot.groupBy("stockout_risk").agg(
        F.count(F.lit(1)).alias("row_count"),
        _sum_double("unrestricted_qty").alias("total_unrestricted"),
        _sum_double("total_stock_qty").alias("total_stock"))
        .orderBy(severity_order("stockout_risk"), F.col("stockout_risk").asc_nulls_last()))


#: Action priorities, most urgent first.
ACTION_ORDER = ("URGENT ACTION REQUIRED", "CRITICAL - SUPPLY INCOMING", "HIGH RISK - NO SUPPLY",
                "HIGH RISK - MONITOR", "MEDIUM RISK")


def inventory_action_report(health: DataFrame) -> DataFrame:
    """Stock rows, available stock, demand, inbound and uncovered rows per action and aging band."""
    g = health.groupBy("action_priority", "stock_aging_status").agg(
        F.count(F.lit(1)).alias("materials"),
        F.round(_sum_double("available_qty"), 0).alias("total_available"),
        F.round(_sum_double("planned_demand_qty"), 0).alias("total_demand"),
        F.round(_sum_double("open_po_inbound_qty"), 0).alias("total_inbound"),
        F.count(F.when(F.col("coverage_status") == "NOT COVERED", 1)).alias("uncovered_materials"))
    return g.orderBy(ordinal("action_priority", ACTION_ORDER), F.col("action_priority").asc_nulls_last(),
                     F.col("stock_aging_status").asc_nulls_last())


# --------------------------------------------------------------------------- quality and planning

def supplier_quality_report(lots: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` vendor, material, plant and grade groups with the highest mean defect rate."""
    keys = ["vendor_id", "material_number", "plant", "quality_grade"]
    g = lots.where(F.col("vendor_id").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lot_count"),
        F.round(F.avg("defect_rate_pct"), 4).alias("avg_defect_rate_pct"),
        F.round(F.avg("scrap_rate_pct"), 4).alias("avg_scrap_rate_pct"),
        F.round(F.avg("return_rate_pct"), 4).alias("avg_return_rate_pct"),
        F.round(F.avg("quality_score"), 1).alias("avg_quality_score"),
        F.count(F.when(F.col("is_accepted"), 1)).alias("accepted_lots"))
    return top_k(g, [F.col("avg_defect_rate_pct").desc_nulls_last(), F.col("lot_count").desc()]
                 + [F.col(k).asc_nulls_last() for k in keys], n)


def quality_grade_report(lots: DataFrame) -> DataFrame:
    """Lots, vendors, mean defect rate and score, accepted and rejected lots per quality grade."""
    g = lots.groupBy("quality_grade").agg(
        F.count(F.lit(1)).alias("lot_count"),
        F.countDistinct("vendor_id").alias("distinct_vendors"),
        F.round(F.avg("defect_rate_pct"), 4).alias("avg_defect_rate_pct"),
        F.round(F.avg("quality_score"), 1).alias("avg_quality_score"),
        F.count(F.when(F.col("is_accepted"), 1)).alias("accepted_lots"),
        F.count(F.when(~F.col("is_accepted"), 1)).alias("not_accepted_lots"))
    return g.select("*", F.round(F.col("accepted_lots") * 100.0 / F.col("lot_count"), 2)
                    .alias("acceptance_rate_pct")).orderBy("quality_grade")


#: Start-urgency buckets in report order.
URGENCY_ORDER = ("OVERDUE", "THIS WEEK", "THIS MONTH", "THIS QUARTER", "FUTURE")


def urgency_bucket(days: F.Column) -> F.Column:
    """OVERDUE (< 0 days), THIS WEEK (<= 7), THIS MONTH (<= 30), THIS QUARTER (<= 90), else FUTURE."""
    return (F.when(days < 0, F.lit("OVERDUE")).when(days <= 7, F.lit("THIS WEEK"))
            .when(days <= 30, F.lit("THIS MONTH")).when(days <= 90, F.lit("THIS QUARTER"))
            .otherwise(F.lit("FUTURE")))


def planned_order_urgency(planned: DataFrame) -> DataFrame:
    """Planned orders, materials, quantities and suppliers per plant, category, status and urgency."""
    g = (planned.withColumn("urgency_bucket", urgency_bucket(F.col("days_until_start")))
         .groupBy("plant", "procurement_category_desc", "planning_status", "urgency_bucket").agg(
        F.countDistinct("planned_order").alias("planned_orders"),
        F.countDistinct("material_number").alias("distinct_materials"),
        F.round(_sum_double("total_quantity"), 0).alias("total_quantity"),
        F.round(_sum_double("open_quantity"), 0).alias("total_open_quantity"),
        F.countDistinct("fixed_supplier").alias("assigned_suppliers")))
    return g.orderBy(ordinal("urgency_bucket", URGENCY_ORDER), F.col("total_open_quantity").desc_nulls_last(),
                     F.col("plant").asc_nulls_last(), F.col("procurement_category_desc").asc_nulls_last(),
                     F.col("planning_status").asc_nulls_last())


def carrier_rate_report(rates: DataFrame) -> DataFrame:
    """Per carrier and service over the latest quotes: shipments, plants, rate mean and range, days, guarantees.

    A grouped aggregate over the conformed freight rates (one partial row per
    task and carrier), for comparing carriers when choosing a freight offer.
    """
    g = rates.groupBy("carrier", "service").agg(
        F.expr("count(DISTINCT shipment_id) AS shipments"),
        F.expr("count(DISTINCT plant_code) AS plants"),
        F.expr("round(avg(rate_usd), 2) AS avg_rate_usd"),
        F.expr("min(rate_usd) AS min_rate_usd"),
        F.expr("max(rate_usd) AS max_rate_usd"),
        F.expr("round(avg(est_delivery_days), 1) AS avg_delivery_days"),
        F.expr("round(count(CASE WHEN delivery_guaranteed THEN 1 END) * 100.0 / count(1), 2) AS guaranteed_pct"))
    return g.orderBy(F.col("shipments").desc(), F.col("carrier").asc_nulls_last(), F.col("service").asc_nulls_last())


# --------------------------------------------------------------------------- mart reports

def spend_tier_report(pareto: DataFrame) -> DataFrame:
    """Vendors, spend and highest cumulative share per Pareto spend tier."""
    return (pareto.groupBy("spend_tier").agg(
        F.count(F.lit(1)).alias("vendor_count"),
        F.round(F.sum(F.col("total_spend_usd").cast("decimal(28,2)")), 2).cast("double").alias("total_spend_usd"),
        F.round(F.max("cumulative_spend_pct"), 2).alias("max_cumulative_pct"))
        .orderBy("spend_tier"))


def cycle_rating_report(cycle: DataFrame) -> DataFrame:
    """Rows, mean days, POs, on-time rate and overdue lines per speed rating."""
    return (cycle.groupBy("cycle_time_rating").agg(
        F.count(F.lit(1)).alias("vendor_combinations"),
        F.round(F.avg("avg_po_to_delivery_days"), 1).alias("avg_days"),
        F.sum("po_count").cast("bigint").alias("total_pos"),
        F.round(F.avg("on_time_delivery_pct"), 2).alias("avg_on_time_pct"),
        F.sum("overdue_items").cast("bigint").alias("total_overdue"))
        .orderBy(F.col("avg_days").asc_nulls_last(), "cycle_time_rating"))


def vendor_tier_report(scorecard: DataFrame) -> DataFrame:
    """Vendors, mean score, on-time rate, lot acceptance and spend per scorecard tier."""
    return (scorecard.groupBy("vendor_tier").agg(
        F.count(F.lit(1)).alias("vendor_count"),
        F.round(F.avg("vendor_score"), 1).alias("avg_score"),
        F.round(F.avg("on_time_delivery_pct"), 2).alias("avg_on_time"),
        F.round(F.avg("lot_acceptance_rate_pct"), 2).alias("avg_quality_acceptance"),
        F.round(F.sum(F.col("total_spend_usd").cast("decimal(28,2)")), 2).cast("double").alias("total_spend_usd"))
        .orderBy(F.col("avg_score").desc(), "vendor_tier"))


# --------------------------------------------------------------------------- table health (long form)

def _health_metrics(df: DataFrame, key: str, date_col: str | None, extra: dict) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("row_count"), F.countDistinct(key).alias("distinct_keys"),
            F.count(F.when(F.col(key).isNull(), 1)).alias("null_keys")]
    if date_col:
        aggs += [F.unix_date(F.min(date_col)).alias("earliest_date_days"),
                 F.unix_date(F.max(date_col)).alias("latest_date_days")]
    aggs += [expr.alias(name) for name, expr in extra.items()]
    return df.agg(*aggs)


def tables_health(tables: dict[str, tuple[DataFrame, str, str | None, dict]]) -> DataFrame:
    """Health measures of several tables as (table_name, metric, value) rows.

    Each entry is ``name -> (frame, key column, date column, {metric: aggregate})``;
    dates are reported as days since 1970-01-01 so every value is a number.
    """
    parts = [stack_metrics(name, _health_metrics(df, key, date_col, extra))
             for name, (df, key, date_col, extra) in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def operations_tables_health(lots: DataFrame, rates: DataFrame, production_items: DataFrame | None = None,
                             sales: DataFrame | None = None) -> DataFrame:
    """Seven health measures per conformed operations table, as (table_name, metric, value) rows."""
    tables = {
        "inspection_lots": (lots, "inspection_lot", "lot_start_date", {
            "accepted_lots": F.count(F.when(F.col("is_accepted"), 1)),
            "avg_defect_rate_pct": F.avg("defect_rate_pct")}),
        "logistics_rates": (rates, "shipment_id", "run_date", {
            "distinct_carriers": F.countDistinct("carrier"),
            "avg_rate_usd": F.avg("rate_usd")}),
    }
    if production_items is not None:
        tables["production_order_items"] = (production_items, "manufacturing_order", "planned_end_date", {
            "late_items": F.count(F.when(F.col("is_late"), 1)),
            "avg_completion_pct": F.avg("completion_pct")})
    if sales is not None:
        tables["sales_orders"] = (sales, "sales_order", "order_date", {
            "active_lines": F.count(F.when(F.col("is_active"), 1)),
            "avg_fulfillment_pct": F.avg("fulfillment_pct")})
    return tables_health(tables)


def maintenance_tables_health(planned: DataFrame, notifications: DataFrame | None = None,
                              order_lines: DataFrame | None = None, info: DataFrame | None = None) -> DataFrame:
    """Seven health measures per conformed maintenance, planned-order and info-record table."""
    tables = {
        "planned_orders": (planned, "planned_order", "planned_start_date", {
            "firm_orders": F.count(F.when(F.col("planning_status") == "FIRM", 1)),
            "total_open_quantity": F.sum("open_quantity")}),
    }
    if notifications is not None:
        tables["maintenance_notifications"] = (notifications, "notification", "creation_date", {
            "outages": F.count(F.when(F.col("is_breakdown"), 1)),
            "total_downtime": F.sum("downtime_duration")})
    if order_lines is not None:
        tables["maintenance_order_lines"] = (order_lines, "maintenance_order", "scheduled_start_date", {
            "completed_lines": F.count(F.when(F.col("line_status") == "COMPLETED", 1)),
            "total_required_qty": F.sum("required_quantity")})
    if info is not None:
        tables["info_records"] = (info, "info_record", "creation_date", {
            "active_records": F.count(F.when(F.col("is_active"), 1)),
            "regular_supplier_records": F.count(F.when(F.col("is_regular_supplier"), 1))})
    return tables_health(tables)
