"""Dashboard datasets over the marts, finished in Spark.

Each function returns a typed DataFrame; the caller decides what to collect.
Spend totals are summed as 2-place decimals, so they are exact to the cent.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proculus.functions import severity_order
from proculus.operators import null_safe_join, top_k, with_total

HEALTH_KEY = ("material_number", "plant", "storage_location", "base_unit")
CYCLE_KEY = ("vendor_id", "vendor_name", "vendor_category", "vendor_country", "material_group", "company_code",
             "plant", "purchasing_org", "payment_terms")


def _cents(c: str):
    return F.sum(F.col(c).cast("decimal(20,2)"))


def spend_by_vendor(spend: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` vendors with the most positive USD spend."""
    keys = ["vendor_id", "vendor_name", "vendor_category", "vendor_country"]
    g = (spend.where(F.col("total_spend_usd") > 0).groupBy(*keys)
         .agg(_cents("total_spend_usd").cast("double").alias("total_spend_usd")))
    return top_k(g, [F.col("total_spend_usd").desc()] + [F.col(k).asc_nulls_last() for k in keys], limit)


def spend_trend(spend: DataFrame) -> DataFrame:
    """Positive USD spend per calendar year and month, in time order."""
    g = (spend.where(F.col("total_spend_usd") > 0)
         .groupBy(F.col("spend_year").alias("year"), F.col("spend_month_num").alias("month"))
         .agg(_cents("total_spend_usd").cast("double").alias("total_spend_usd")))
    start = F.make_date("year", "month", F.lit(1))
    return g.select("year", "month", F.date_format(start, "MMM").alias("month_name"), start.alias("month_start"),
                    "total_spend_usd").orderBy("year", "month")


def spend_by_material_group(spend: DataFrame) -> DataFrame:
    """USD spend and share of total per material group, over all mart rows."""
    g = spend.groupBy("material_group").agg(_cents("total_spend_usd").alias("_total"))
    g = with_total(g, "_total", "_grand")
    share = F.when(F.col("_grand") > 0,
                   F.round(F.col("_total").cast("double") * 100.0 / F.col("_grand").cast("double"), 2)
                   ).otherwise(F.lit(0.0))
    return (g.select("material_group", F.col("_total").cast("double").alias("total_spend_usd"),
                     share.alias("percentage"))
            .orderBy(F.col("total_spend_usd").desc(), F.col("material_group").asc_nulls_last()))


def po_metrics(spend: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` vendors with the most purchase orders, with lines and mean PO value."""
    g = (spend.where(F.col("avg_po_value_usd") > 0).groupBy("vendor_id", "vendor_name")
         .agg(F.sum("po_count").cast("bigint").alias("po_count"),
              F.sum("line_item_count").cast("bigint").alias("line_item_count"),
              F.round(F.avg("avg_po_value_usd"), 2).alias("avg_po_value_usd")))
    return top_k(g, [F.col("po_count").desc(), F.col("line_item_count").desc(),
                     F.col("vendor_id").asc_nulls_last(), F.col("vendor_name").asc_nulls_last()], limit)


def pareto_vendors(pareto: DataFrame) -> DataFrame:
    """Vendors with positive spend in rank order, marking those within the rounded 80% line."""
    return (pareto.where(F.col("total_spend_usd") > 0)
            .select("vendor_id", "vendor_name", "total_spend_usd", "spend_pct_of_total", "cumulative_spend_pct",
                    "spend_rank", "spend_tier",
                    F.coalesce(F.col("cumulative_spend_pct") <= 80, F.lit(False)).alias("is_top_80"))
            .orderBy("spend_rank", "vendor_id"))


def vendor_tier_summary(pareto: DataFrame) -> DataFrame:
    """Vendors, spend, mean on-time rate and share of spend per Pareto tier."""
    g = (pareto.where(F.col("total_spend_usd") > 0).groupBy("spend_tier")
         .agg(F.countDistinct("vendor_id").alias("vendor_count"),
              _cents("total_spend_usd").alias("_total"),
              F.round(F.avg(F.coalesce(F.col("avg_on_time_delivery_pct"), F.lit(0.0))), 2)
              .alias("avg_on_time_delivery_pct")))
    g = with_total(g, "_total", "_grand")
    share = F.when(F.col("_grand") != 0,
                   F.round(F.col("_total").cast("double") * 100.0 / F.col("_grand").cast("double"), 2))
    return g.select("spend_tier", "vendor_count", F.col("_total").cast("double").alias("total_spend_usd"),
                    "avg_on_time_delivery_pct", share.alias("percentage")).orderBy("spend_tier")


def inventory_status(health: DataFrame, snapshot: DataFrame, risk: str | None = None) -> DataFrame:
    """Stock rows with a risk (optionally one level), most urgent first, then longest idle."""
    rows = health.where(F.col("stockout_risk").isNotNull())
    if risk is not None:
        rows = rows.where(F.col("stockout_risk") == risk)
    j = null_safe_join(rows, snapshot.select(*HEALTH_KEY, "total_stock_qty"), list(HEALTH_KEY), "left")
    return (j.select(*HEALTH_KEY, "total_stock_qty", "available_qty", "stockout_risk", "avg_replenishment_days",
                     "open_po_inbound_qty", "coverage_status", "days_since_last_movement")
            .orderBy(severity_order("stockout_risk"), F.col("days_since_last_movement").desc_nulls_last(),
                     *[F.col(k).asc_nulls_last() for k in HEALTH_KEY]))


def risk_score(risk) -> F.Column:
    """4 for CRITICAL, 3 HIGH, 2 MEDIUM, 1 LOW, else 0; both ``HIGH`` and ``HIGH_RISK`` spellings count."""
    return (F.when(risk == "CRITICAL", F.lit(4))
            .when(risk.isin("HIGH", "HIGH_RISK"), F.lit(3))
            .when(risk.isin("MEDIUM", "MEDIUM_RISK"), F.lit(2))
            .when(risk.isin("LOW", "LOW_RISK"), F.lit(1))
            .otherwise(F.lit(0)))


def inventory_heatmap(health: DataFrame) -> DataFrame:
    """A numeric stock-out risk score per stock row for a material-by-plant heat map."""
    return (health.where(F.col("stockout_risk").isNotNull())
            .select(*HEALTH_KEY, "stockout_risk", risk_score(F.col("stockout_risk")).alias("risk_score"))
            .orderBy(*[F.col(k).asc_nulls_last() for k in HEALTH_KEY]))


def dashboard_rating(mean_days) -> F.Column:
    """Excellent (<= 7 days), Good (<= 14), Fair (<= 30) or Poor."""
    return (F.when(mean_days <= 7, F.lit("Excellent")).when(mean_days <= 14, F.lit("Good"))
            .when(mean_days <= 30, F.lit("Fair")).otherwise(F.lit("Poor")))


def vendor_cycle_times(cycle: DataFrame) -> DataFrame:
    """Cycle-time rows with a non-negative mean, fastest first, with a dashboard rating."""
    mean = F.col("avg_po_to_delivery_days")
    return (cycle.where(mean >= 0)
            .select(*CYCLE_KEY, "avg_po_to_delivery_days", "median_cycle_days", "min_cycle_days", "max_cycle_days",
                    "p90_cycle_days", "on_time_delivery_pct", "overdue_rate_pct",
                    dashboard_rating(mean).alias("dashboard_rating"), "po_count", "line_item_count")
            .orderBy(mean.asc(), *[F.col(k).asc_nulls_last() for k in CYCLE_KEY]))


def delivery_buckets(cycle: DataFrame) -> DataFrame:
    """The four delivery-time buckets of each cycle-time row, largest total first."""
    total = F.col("within_7_days") + F.col("within_8_14_days") + F.col("within_15_30_days") + F.col("over_30_days")
    return (cycle.select("vendor_id", "vendor_name", "within_7_days", "within_8_14_days", "within_15_30_days",
                         "over_30_days", total.alias("_total"))
            .orderBy(F.col("_total").desc(), *[F.col(k).asc_nulls_last() for k in CYCLE_KEY if k in
                                              ("vendor_id", "vendor_name")])
            .drop("_total"))


def dashboard_kpis(spend: DataFrame, status: DataFrame, cycle_times: DataFrame) -> DataFrame:
    """One row of headline figures: spend, vendors with spend, stock at risk, cycle-time mean and median."""
    s = spend.agg(
        _cents("total_spend_usd").cast("double").alias("total_spend_usd"),
        F.countDistinct(F.when(F.col("total_spend_usd") > 0, F.col("vendor_id"))).alias("vendor_count"))
    r = F.col("stockout_risk")
    i = status.agg(F.count(F.lit(1)).alias("stock_rows"),
                   F.count(F.when(r == "CRITICAL", 1)).alias("critical_count"),
                   F.count(F.when(r.isin("HIGH", "HIGH_RISK"), 1)).alias("at_risk_count"))
    c = cycle_times.agg(F.avg("avg_po_to_delivery_days").alias("avg_cycle_days"),
                        F.percentile("median_cycle_days", 0.5).alias("median_of_medians"))
    k = F.lit(1)
    out = (s.withColumn("_k", k).join(F.broadcast(i.withColumn("_k", k)), "_k")
           .join(F.broadcast(c.withColumn("_k", k)), "_k"))
    return out.select("total_spend_usd", "vendor_count", "stock_rows", "critical_count", "at_risk_count",
                      "avg_cycle_days", F.col("median_of_medians").cast("double").alias("median_of_medians"))


#: Datasets per dashboard section.
SECTIONS = {
    "spend": ("spend_by_vendor", "spend_trend", "spend_by_material_group", "po_metrics"),
    "vendor_pareto": ("pareto_vendors", "vendor_tier_summary"),
    "inventory": ("inventory_status", "inventory_heatmap"),
    "manufacturing": ("production_metrics", "overdue_production"),
    "po_cycle": ("vendor_cycle_times", "delivery_buckets"),
}


def complete_dashboard(spark: SparkSession, datasets: dict[str, DataFrame], sections: Iterable[str] | None = None) -> DataFrame:
    """The chosen sections' datasets as (section, dataset, position, payload) rows.

    ``payload`` is one dataset row as JSON, NULL fields included; ``position`` increases in each
    dataset's row order.  Unknown section names, and datasets not supplied, are skipped.
    """
    chosen = list(SECTIONS) if sections is None else [s for s in sections if s in SECTIONS]
    parts = []
    for section in chosen:
        for name in SECTIONS[section]:
            df = datasets.get(name)
            if df is None:
                continue
            payload = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
            indexed = df.select(payload.alias("payload"), F.monotonically_increasing_id().alias("position"))
            parts.append(indexed.select(F.lit(section).alias("section"), F.lit(name).alias("dataset"),
                                        "position", "payload"))
    out = spark.createDataFrame([], "section string, dataset string, position bigint, payload string")
    for p in parts:
        out = out.unionByName(p)
    return out
