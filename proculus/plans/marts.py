"""Marts (gold): spend, Pareto, cycle time, vendor scorecard and inventory health.

Every mart aggregates its facts before joining dimensions or other rollups
(one row per key on each side), so no join fans out, and money is summed as
decimals so totals are exact to the cent whatever the partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proculus.functions import exact_sum, pct
from proculus.operators import rank_and_running_total, with_usd_rate


def _lit_date(as_of: dt.date | str) -> Column:
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def _r2_sum(c: str | Column) -> Column:
    return F.round(exact_sum(c), 2).cast("double")


def po_lines_in_usd(po: DataFrame, fx: DataFrame) -> DataFrame:
    """PO lines with ``usd_amount`` = net amount ÷ the USD rate of the line's currency."""
    return with_usd_rate(po, "currency", fx).withColumn("usd_amount", F.col("net_amount") / F.col("usd_rate"))


def _vendor_dims(vendors: DataFrame) -> DataFrame:
    return vendors.select(
        "vendor_id",
        F.col("vendor_name").alias("_v_name"),
        F.col("vendor_category").alias("_v_category"),
        F.col("country").alias("_v_country"),
        F.col("payment_terms").alias("_v_terms"),
    )


# --------------------------------------------------------------------------- spend

SPEND_KEYS = ("vendor_id", "vendor_name", "vendor_category", "vendor_country", "payment_terms", "material_group",
              "company_code", "purchasing_org", "plant", "original_currency", "spend_month")


def spend_analytics(po: DataFrame, vendors: DataFrame, fx: DataFrame) -> DataFrame:
    """PO spend per vendor, terms, material group, organisation, plant, currency and creation month.

    Lines are first added up by their own columns, which spreads a hot vendor over many tasks, and only the sums are
    joined to the vendors.  Those columns but plant and material group are the order's, so an order counts in one sum.
    """
    lines = po.where(F.col("po_creation_date").isNotNull() & F.col("vendor_id").isNotNull())
    st = F.col("delivery_status")
    sums = po_lines_in_usd(lines, fx).groupBy(
        "vendor_id", "supplier_country", "payment_terms", "material_group", "company_code", "purchasing_org", "plant",
        F.col("currency").alias("original_currency"), F.trunc("po_creation_date", "month").alias("spend_month"),
    ).agg(
        F.countDistinct("po_number").alias("po_count"),
        F.count(F.lit(1)).alias("line_item_count"),
        exact_sum("net_amount").alias("_net"),
        exact_sum("usd_amount").alias("_usd"),
        F.count("usd_amount").alias("_usd_lines"),
        F.count(F.when(F.col("is_fully_received"), 1)).alias("fully_received_pos"),
        F.count(F.when(F.col("is_fully_invoiced"), 1)).alias("fully_invoiced_pos"),
        F.count(F.when(st == "COMPLETED", 1)).alias("completed_items"),
        F.count(F.when(st == "OVERDUE", 1)).alias("overdue_items"),
        F.count(F.when(st == "PENDING", 1)).alias("pending_items"),
    )
    keyed = sums.join(_vendor_dims(vendors), "vendor_id", "left").withColumns({
        "vendor_name": F.coalesce("_v_name", "vendor_id"),
        "vendor_category": F.coalesce(F.col("_v_category"), F.lit("Unknown")),
        "vendor_country": F.coalesce("_v_country", "supplier_country"),
        "payment_terms": F.coalesce("_v_terms", "payment_terms"),
    })
    counts = ("po_count", "line_item_count", "fully_received_pos", "fully_invoiced_pos", "completed_items",
              "overdue_items", "pending_items")
    g = keyed.groupBy(*SPEND_KEYS).agg(
        *[F.sum(c).alias(c) for c in counts],
        F.round(F.sum("_net"), 2).cast("double").alias("total_spend_original_currency"),
        F.round(F.sum("_usd"), 2).cast("double").alias("total_spend_usd"),
        F.round(F.try_divide(F.sum("_usd").cast("double"), F.sum("_usd_lines")), 2).alias("avg_po_value_usd"),
    )
    return g.select(
        *SPEND_KEYS,
        F.year("spend_month").alias("spend_year"),
        F.month("spend_month").alias("spend_month_num"),
        "po_count", "line_item_count", "total_spend_original_currency", "total_spend_usd", "avg_po_value_usd",
        "fully_received_pos", "fully_invoiced_pos",
        pct(F.col("fully_received_pos"), F.col("po_count")).alias("on_time_delivery_pct"),
        "completed_items", "overdue_items", "pending_items",
    )


def spend_pareto(spend: DataFrame, cutoff: float = 0.80) -> DataFrame:
    """Vendors ranked by USD spend with share, cumulative share and the 80% tier.

    The running total is computed by ``rank_and_running_total`` over ranges of
    the spend order, so no step sorts all vendors in one task.
    """
    per_vendor = spend.groupBy("vendor_id").agg(
        F.max("vendor_name").alias("vendor_name"),
        F.max("vendor_category").alias("vendor_category"),
        F.max("vendor_country").alias("vendor_country"),
        F.sum(F.col("total_spend_usd").cast("decimal(20,2)")).alias("spend"),
        F.sum("po_count").alias("total_pos"),
        F.sum("line_item_count").alias("total_line_items"),
        F.round(F.avg("on_time_delivery_pct"), 2).alias("avg_on_time_delivery_pct"),
    )
    ranked = rank_and_running_total(per_vendor, "spend", "vendor_id", rank_col="spend_rank",
                                    running_col="running", total_col="grand")
    grand, running, spend_col = F.col("grand"), F.col("running"), F.col("spend")
    usable = grand != 0
    share = F.when(usable, F.round(spend_col.cast("double") * 100.0 / grand.cast("double"), 2))
    cum = F.when(usable, F.round(running.cast("double") * 100.0 / grand.cast("double"), 2))
    # Exact decimal test of running / grand <= cutoff.
    top = F.when(usable & (running <= grand * F.lit(cutoff).cast("decimal(10,4)")), F.lit("TOP 80%")).otherwise(
        F.lit("TAIL SPEND"))
    return ranked.select(
        "vendor_id", "vendor_name", "vendor_category", "vendor_country", "spend_rank",
        spend_col.cast("double").alias("total_spend_usd"),
        F.col("total_pos").cast("bigint").alias("total_pos"),
        F.col("total_line_items").cast("bigint").alias("total_line_items"),
        "avg_on_time_delivery_pct",
        share.alias("spend_pct_of_total"),
        cum.alias("cumulative_spend_pct"),
        top.alias("spend_tier"),
    )


# --------------------------------------------------------------------------- cycle time

CYCLE_KEYS = ("vendor_id", "vendor_name", "vendor_category", "vendor_country", "material_group", "company_code",
              "plant", "purchasing_org", "payment_terms")


#: Copies of each vendor's row that its order lines are dealt over in a join.
VENDOR_COPIES = 16


def _cycle_lines(po: DataFrame, vendors: DataFrame) -> DataFrame:
    # Orders counted and percentiles taken per group need the lines themselves, so a hot vendor's lines are dealt over
    # several copies of its row instead.
    copies = _vendor_dims(vendors).withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(VENDOR_COPIES - 1))))
    lines = (po.where(F.col("po_to_scheduled_days").isNotNull())
             .withColumn("_copy", F.pmod(F.hash("po_number"), F.lit(VENDOR_COPIES)))
             .join(copies, ["vendor_id", "_copy"], "left"))
    return lines.select(
        "vendor_id",
        F.coalesce("_v_name", "vendor_id").alias("vendor_name"),
        F.coalesce(F.col("_v_category"), F.lit("Unknown")).alias("vendor_category"),
        F.coalesce("_v_country", "supplier_country").alias("vendor_country"),
        "material_group", "company_code", "plant", "purchasing_org", "payment_terms",
        "po_number", "is_fully_received", "delivery_status",
        F.col("po_to_scheduled_days").alias("d"),
    )


def cycle_rating(mean_days: Column) -> Column:
    """FAST, STANDARD, SLOW or CRITICAL on the rounded mean cycle days."""
    return (F.when(mean_days <= 7, F.lit("FAST")).when(mean_days <= 14, F.lit("STANDARD"))
            .when(mean_days <= 30, F.lit("SLOW")).otherwise(F.lit("CRITICAL")))


def po_cycle_time(po: DataFrame, vendors: DataFrame) -> DataFrame:
    """PO-to-delivery cycle days per vendor, material group, company, plant, organisation and terms.

    Median and 90th percentile are exact and interpolated; Spark's exact
    ``percentile`` keeps a value-to-count map per group, which stays small for
    whole days even when one group holds most lines.
    """
    d, st = F.col("d"), F.col("delivery_status")
    g = _cycle_lines(po, vendors).groupBy(*CYCLE_KEYS).agg(
        F.countDistinct("po_number").alias("po_count"),
        F.count(F.lit(1)).alias("line_item_count"),
        F.round(F.avg(d), 1).alias("avg_po_to_delivery_days"),
        F.min(d).alias("min_cycle_days"),
        F.max(d).alias("max_cycle_days"),
        F.percentile(d, F.array(F.lit(0.5), F.lit(0.9))).alias("_p"),
        F.count(F.when(st == "COMPLETED", 1)).alias("completed_items"),
        F.count(F.when(st == "OVERDUE", 1)).alias("overdue_items"),
        F.count(F.when(st == "PENDING", 1)).alias("pending_items"),
        F.count(F.when(F.col("is_fully_received"), 1)).alias("_received"),
        F.count(F.when(d <= 7, 1)).alias("within_7_days"),
        F.count(F.when((d >= 8) & (d <= 14), 1)).alias("within_8_14_days"),
        F.count(F.when((d >= 15) & (d <= 30), 1)).alias("within_15_30_days"),
        F.count(F.when(d > 30, 1)).alias("over_30_days"),
    )
    mean = F.col("avg_po_to_delivery_days")
    return g.select(
        *CYCLE_KEYS, "po_count", "line_item_count", "avg_po_to_delivery_days",
        F.col("min_cycle_days").cast("int").alias("min_cycle_days"),
        F.col("max_cycle_days").cast("int").alias("max_cycle_days"),
        F.round(F.col("_p")[0], 1).alias("median_cycle_days"),
        F.round(F.col("_p")[1], 1).alias("p90_cycle_days"),
        "completed_items", "overdue_items", "pending_items",
        pct(F.col("overdue_items"), F.col("line_item_count")).alias("overdue_rate_pct"),
        pct(F.col("_received"), F.col("po_count")).alias("on_time_delivery_pct"),
        "within_7_days", "within_8_14_days", "within_15_30_days", "over_30_days",
        cycle_rating(mean).alias("cycle_time_rating"),
    )


def po_cycle_time_approx(po: DataFrame, vendors: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile cycle days per cycle-time group.

    ``percentile_approx`` keeps a fixed-size sketch per group, so memory does
    not grow with the number of lines; ``accuracy`` 10,000 bounds the rank
    error at n / 10,000.
    """
    d = F.col("d")
    g = _cycle_lines(po, vendors).groupBy(*CYCLE_KEYS).agg(
        F.count(F.lit(1)).alias("line_item_count"),
        F.percentile_approx(d, [0.5, 0.9], accuracy).alias("_p"),
    )
    return g.select(*CYCLE_KEYS, "line_item_count",
                    F.col("_p")[0].cast("double").alias("median_cycle_days"),
                    F.col("_p")[1].cast("double").alias("p90_cycle_days"))


# --------------------------------------------------------------------------- vendor scorecard

def vendor_tier(score: Column) -> Column:
    """STRATEGIC, PREFERRED, APPROVED or UNDER REVIEW by composite score."""
    return (F.when(score >= 85, F.lit("STRATEGIC")).when(score >= 70, F.lit("PREFERRED"))
            .when(score >= 50, F.lit("APPROVED")).otherwise(F.lit("UNDER REVIEW")))


def vendor_scorecard(vendors: DataFrame, po: DataFrame, lots: DataFrame, rates: DataFrame, planned: DataFrame,
                     fx: DataFrame, defect_multiplier: float = 100.0) -> DataFrame:
    """Every vendor with purchasing, quality, freight and planning rollups, a 0-100 score and a tier.

    Score = 0.30 on-time + 0.20 invoice accuracy + 0.25 lot acceptance (each 50
    without data) + 0.15 max(0, 100 - ``defect_multiplier`` x mean defect %)
    + min(2 x carriers, 10), rounded to 1.
    """
    purchasing = po_lines_in_usd(po, fx).groupBy("vendor_id").agg(
        F.countDistinct("po_number").alias("total_pos"),
        F.count(F.when(F.col("is_fully_received"), 1)).alias("_received"),
        F.count(F.when(F.col("is_fully_invoiced"), 1)).alias("_invoiced"),
        _r2_sum("usd_amount").alias("_spend"),
    ).select("vendor_id", "total_pos",
             pct(F.col("_received"), F.col("total_pos")).alias("_on_time"),
             pct(F.col("_invoiced"), F.col("total_pos")).alias("_invoice"),
             "_spend")
    quality = lots.where(F.col("vendor_id").isNotNull()).groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("total_inspection_lots"),
        F.round(F.avg("defect_rate_pct"), 4).alias("_defect"),
        F.count(F.when(F.col("is_accepted"), 1)).alias("_accepted"),
    ).select("vendor_id", "total_inspection_lots", "_defect",
             pct(F.col("_accepted"), F.col("total_inspection_lots")).alias("_acceptance"))
    freight = rates.groupBy("vendor_id").agg(F.countDistinct("carrier").alias("_carriers"))
    planning = (planned.where(F.col("fixed_supplier").isNotNull())
                .groupBy(F.col("fixed_supplier").alias("vendor_id"))
                .agg(F.countDistinct("planned_order").alias("_planned")))
    j = (vendors.select("vendor_id", "vendor_name", "vendor_category", "country", "is_active")
         .join(purchasing, "vendor_id", "left").join(quality, "vendor_id", "left")
         .join(freight, "vendor_id", "left").join(planning, "vendor_id", "left"))
    zero = F.lit(0.0)
    score = F.round(
        F.coalesce("_on_time", F.lit(50.0)) * 0.30
        + F.coalesce("_invoice", F.lit(50.0)) * 0.20
        + F.coalesce("_acceptance", F.lit(50.0)) * 0.25
        + F.greatest(zero, F.lit(100.0) - F.coalesce(F.col("_defect") * defect_multiplier, zero)) * 0.15
        + F.least(F.coalesce(F.col("_carriers"), F.lit(0)) * 2.0, F.lit(10.0)), 1)
    scored = j.withColumn("vendor_score", score)
    return scored.select(
        "vendor_id", "vendor_name", "vendor_category", "country", "is_active",
        F.coalesce("total_pos", F.lit(0)).cast("bigint").alias("total_pos"),
        F.coalesce("_on_time", zero).alias("on_time_delivery_pct"),
        F.coalesce("_invoice", zero).alias("invoice_accuracy_pct"),
        F.coalesce("_spend", zero).alias("total_spend_usd"),
        F.coalesce("total_inspection_lots", F.lit(0)).cast("bigint").alias("total_inspection_lots"),
        F.coalesce("_defect", zero).alias("avg_defect_rate_pct"),
        F.coalesce("_acceptance", zero).alias("lot_acceptance_rate_pct"),
        F.coalesce("_carriers", F.lit(0)).cast("bigint").alias("carrier_options"),
        F.coalesce("_planned", F.lit(0)).cast("bigint").alias("assigned_planned_orders"),
        "vendor_score",
        vendor_tier(F.col("vendor_score")).alias("vendor_tier"),
    )


# --------------------------------------------------------------------------- inventory health

def stock_aging(idle: Column) -> Column:
    """Aging band by days since the last movement; never-moved stock reads as fast moving."""
    return (F.when(idle > 180, F.lit("SLOW MOVING (>180 days)"))
            .when(idle > 90, F.lit("MEDIUM MOVING (90-180 days)"))
            .when(idle > 30, F.lit("ACTIVE (30-90 days)"))
            .otherwise(F.lit("FAST MOVING (<30 days)")))


def inventory_health(stock: DataFrame, docs: DataFrame, planned: DataFrame, po: DataFrame, rates: DataFrame,
                     as_of: dt.date | str, default_min_days: float = 7.0,
                     default_avg_days: float = 14.0) -> DataFrame:
    """Each stock row with movement aging, planned demand, inbound POs, lead time, coverage and action.

    Movements, demand and inbound supply are rolled up per material and plant
    before the joins, and lead times per plant, so every join is one-to-one.
    Demand and inbound repeat on each storage location of a material and plant.
    """
    zero = F.lit(0.0)
    movement = docs.groupBy("material_number", "plant").agg(
        F.max("posting_date").alias("last_movement_date"),
        F.sum(F.when(F.col("movement_direction") == "OUTBOUND", F.col("quantity").cast("decimal(28,6)")))
        .alias("_issued"),
    )
    demand = planned.groupBy("material_number", "plant").agg(
        F.sum(F.col("open_quantity").cast("decimal(28,6)")).alias("_demand"))
    inbound = (po.where(F.col("delivery_status").isin("PENDING", "OVERDUE") & ~F.col("is_fully_received"))
               .groupBy("material_number", "plant")
               .agg(F.sum((F.col("order_qty") - F.coalesce(F.col("scheduled_qty"), zero)).cast("decimal(28,6)"))
                    .alias("_inbound")))
    lead = rates.groupBy(F.col("plant_code").alias("plant")).agg(
        F.min("est_delivery_days").cast("double").alias("_min_days"),
        F.avg("est_delivery_days").alias("_avg_days"))
    j = (stock.select("material_number", "plant", "storage_location", "base_unit", "available_qty", "stockout_risk")
         .join(movement, ["material_number", "plant"], "left")
         .join(demand, ["material_number", "plant"], "left")
         .join(inbound, ["material_number", "plant"], "left")
         .join(lead, "plant", "left"))
    available = F.col("available_qty")
    issued = F.coalesce(F.col("_issued").cast("double"), zero)
    idle = F.datediff(_lit_date(as_of), F.col("last_movement_date"))
    demand_q = F.coalesce(F.col("_demand").cast("double"), zero)
    inbound_q = F.coalesce(F.col("_inbound").cast("double"), zero)
    net = available + inbound_q - demand_q
    j = j.select(
        "material_number", "plant", "storage_location", "base_unit", "available_qty", "stockout_risk",
        "last_movement_date",
        issued.alias("total_issued"),
        idle.alias("days_since_last_movement"),
        demand_q.alias("planned_demand_qty"),
        inbound_q.alias("open_po_inbound_qty"),
        net.alias("net_coverage_qty"),
        F.coalesce(F.col("_min_days"), F.lit(default_min_days)).alias("min_replenishment_days"),
        F.coalesce(F.col("_avg_days"), F.lit(default_avg_days)).alias("avg_replenishment_days"),
    )
    idle_c, issued_c, inbound_c = F.col("days_since_last_movement"), F.col("total_issued"), F.col("open_po_inbound_qty")
    net_c, risk = F.col("net_coverage_qty"), F.col("stockout_risk")
    coverage = (F.when(net_c >= 0, F.lit("COVERED")).when(available > 0, F.lit("PARTIALLY COVERED"))
                .otherwise(F.lit("NOT COVERED")))
    days_of_stock = F.when((issued_c > 0) & (idle_c > 0),
                           F.round(available / (issued_c / idle_c.cast("double")), 1))
    action = (F.when((risk == "CRITICAL") & (inbound_c == 0), F.lit("URGENT ACTION REQUIRED"))
              .when(risk == "CRITICAL", F.lit("CRITICAL - SUPPLY INCOMING"))
              .when((risk == "HIGH") & (inbound_c == 0), F.lit("HIGH RISK - NO SUPPLY"))
              .when(risk == "HIGH", F.lit("HIGH RISK - MONITOR"))
              .when(risk == "MEDIUM", F.lit("MEDIUM RISK"))
              .otherwise(F.lit("LOW RISK")))
    return j.select(
        "material_number", "plant", "storage_location", "base_unit", "available_qty", "stockout_risk",
        "last_movement_date", "total_issued", "days_since_last_movement",
        stock_aging(idle_c).alias("stock_aging_status"),
        "planned_demand_qty", "open_po_inbound_qty", "net_coverage_qty",
        coverage.alias("coverage_status"),
        "min_replenishment_days", "avg_replenishment_days",
        days_of_stock.alias("estimated_days_of_stock"),
        action.alias("action_priority"),
    )
