"""Standard business questions and the assistant's question templates, as queries over the marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proculus.operators import top_k

HEALTH_KEY = ("material_number", "plant", "storage_location", "base_unit")


def _year(as_of: dt.date | str) -> int:
    return (as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)).year


def top_vendors_by_spend(pareto: DataFrame, n: int = 10) -> DataFrame:
    """Who are our top vendors by spend, with rank and share of total spend?"""
    rows = pareto.select("vendor_id", "vendor_name", "vendor_category", "vendor_country",
                         F.round("total_spend_usd", 2).alias("total_spend_usd"), "spend_rank",
                         F.round("spend_pct_of_total", 2).alias("spend_pct"))
    return top_k(rows, [F.col("spend_rank").asc(), F.col("vendor_id").asc()], n)


def overdue_pos_by_vendor(spend: DataFrame) -> DataFrame:
    """Which vendors have the most overdue purchase-order lines?"""
    keys = ["vendor_name", "vendor_country", "vendor_category"]
    g = spend.groupBy(*keys).agg(
        F.sum("overdue_items").cast("bigint").alias("total_overdue"),
        F.sum("po_count").cast("bigint").alias("total_pos"),
        F.round(F.avg("on_time_delivery_pct"), 2).alias("avg_on_time_pct"))
    return (g.where(F.col("total_overdue") > 0)
            .orderBy(F.col("total_overdue").desc(), *[F.col(k).asc_nulls_last() for k in keys]))


#: Action classes that need attention now, most urgent first.
URGENT_ACTIONS = ("URGENT ACTION REQUIRED", "CRITICAL - SUPPLY INCOMING", "HIGH RISK - NO SUPPLY")


def critical_stock_materials(health: DataFrame) -> DataFrame:
    """Which stock rows need urgent action, least available stock first?"""
    return (health.where(F.col("action_priority").isin(*URGENT_ACTIONS))
            .select(*HEALTH_KEY, "available_qty", "planned_demand_qty", "open_po_inbound_qty", "net_coverage_qty",
                    "action_priority")
            .orderBy(F.col("available_qty").asc_nulls_last(), *[F.col(k).asc_nulls_last() for k in HEALTH_KEY]))


def vendor_performance_comparison(scorecard: DataFrame) -> DataFrame:
    """All vendors by composite score, with delivery, quality and spend figures."""
    return (scorecard.select(
        "vendor_id", "vendor_name", "vendor_category", "country", "vendor_score", "vendor_tier",
        F.round("on_time_delivery_pct", 2).alias("on_time_pct"),
        F.round("lot_acceptance_rate_pct", 2).alias("quality_acceptance_pct"),
        F.round("avg_defect_rate_pct", 4).alias("defect_rate"),
        F.round("total_spend_usd", 2).alias("total_spend_usd"))
        .orderBy(F.col("vendor_score").desc(), F.col("vendor_id").asc()))


def monthly_spend_trend(spend: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Spend, purchase orders and on-time rate per month of the ``as_of`` year."""
    return (spend.where(F.col("spend_year") == _year(as_of))
            .groupBy("spend_year", "spend_month_num", "spend_month")
            .agg(F.sum(F.col("total_spend_usd").cast("decimal(20,2)")).cast("double").alias("total_spend_usd"),
                 F.sum("po_count").cast("bigint").alias("po_count"),
                 F.round(F.avg("on_time_delivery_pct"), 2).alias("avg_on_time_pct"))
            .orderBy("spend_year", "spend_month_num"))


def quality_failing_vendors(scorecard: DataFrame, min_acceptance: float = 80.0,
                            max_defect: float = 0.05) -> DataFrame:
    """Which inspected vendors fail on lot acceptance or defect rate?"""
    return (scorecard.where((F.col("total_inspection_lots") > 0)
                            & ((F.col("lot_acceptance_rate_pct") < min_acceptance)
                               | (F.col("avg_defect_rate_pct") > max_defect)))
            .select("vendor_id", "vendor_name", "vendor_category", "country", "total_inspection_lots",
                    F.round("avg_defect_rate_pct", 4).alias("defect_rate"),
                    F.round("lot_acceptance_rate_pct", 2).alias("acceptance_rate_pct"),
                    "vendor_score", "vendor_tier")
            .orderBy(F.col("acceptance_rate_pct").asc(), F.col("vendor_id").asc()))


def low_scoring_vendors(scorecard: DataFrame, below: float = 70.0, n: int = 10) -> DataFrame:
    """The ``n`` lowest-scoring vendors under a score threshold."""
    rows = (scorecard.where(F.col("vendor_score") < below)
            .select("vendor_id", "vendor_name", "vendor_score", "on_time_delivery_pct", "lot_acceptance_rate_pct"))
    return top_k(rows, [F.col("vendor_score").asc(), F.col("vendor_id").asc()], n)


def category_spend_ytd(spend: DataFrame, as_of: dt.date | str, n: int = 20) -> DataFrame:
    """The ``n`` material group and vendor pairs with the most spend in the ``as_of`` year."""
    g = (spend.where(F.col("spend_year") == _year(as_of)).groupBy("material_group", "vendor_id")
         .agg(F.sum(F.col("total_spend_usd").cast("decimal(20,2)")).cast("double").alias("total_spend"),
              F.count(F.lit(1)).alias("transaction_count"),
              F.avg("avg_po_value_usd").alias("avg_price")))
    return top_k(g, [F.col("total_spend").desc(), F.col("material_group").asc_nulls_last(),
                     F.col("vendor_id").asc_nulls_last()], n)


def low_stock_by_days_of_supply(health: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` high- or critical-risk stock rows with the fewest estimated days of stock."""
    rows = (health.where(F.col("stockout_risk").isin("HIGH", "CRITICAL"))
            .select(*HEALTH_KEY, "available_qty", "stockout_risk", "estimated_days_of_stock"))
    return top_k(rows, [F.col("estimated_days_of_stock").asc_nulls_last()]
                 + [F.col(k).asc_nulls_last() for k in HEALTH_KEY], n)


def vendor_score_vs_spend(scorecard: DataFrame, spend: DataFrame) -> DataFrame:
    """Each vendor's composite score beside its total USD spend (NULL with no spend)."""
    per_vendor = spend.groupBy("vendor_id").agg(
        F.sum(F.col("total_spend_usd").cast("decimal(20,2)")).cast("double").alias("ytd_spend"))
    return (scorecard.select("vendor_id", "vendor_name", "vendor_score")
            .join(per_vendor, "vendor_id", "left")
            .select("vendor_id", "vendor_name", "vendor_score", "ytd_spend")
            .orderBy(F.col("ytd_spend").desc_nulls_last(), F.col("vendor_id").asc()))


def run_query(spark: SparkSession, sql: str, limit: int = 100) -> DataFrame:
    """A user's read-only SELECT over the registered marts, capped at ``limit`` rows.

    The text is wrapped as a subquery, so Spark's parser refuses anything but
    a query (DDL and DML do not parse inside ``FROM (...)``).  This is input
    hygiene, not an access-control boundary.
    """
    text = sql.strip().rstrip(";")
    return spark.sql(f"SELECT * FROM (\n{text}\n) AS user_query LIMIT {int(limit)}")


def budget_overrun(bva: DataFrame) -> DataFrame:
    """OVER BUDGET lines summed per cost centre and fiscal year with utilisation, largest variance first."""
    g = (bva.where(F.col("budget_status") == "OVER BUDGET").groupBy("cost_center", "fiscal_year")
         .agg(F.sum(F.col("budget_amount_usd").cast("decimal(28,2)")).alias("_budget"),
              F.sum(F.col("actual_amount_usd").cast("decimal(28,2)")).alias("_actual"),
              F.count(F.lit(1)).alias("over_budget_lines")))
    return g.select(
        "cost_center", "fiscal_year", "over_budget_lines",
        F.col("_budget").cast("double").alias("total_budget_usd"),
        F.col("_actual").cast("double").alias("total_actual_usd"),
        (F.col("_actual") - F.col("_budget")).cast("double").alias("total_variance_usd"),
        F.round(F.try_divide(F.col("_actual").cast("double") * 100.0,
                             F.when(F.col("_budget") != 0, F.abs(F.col("_budget").cast("double")))), 2)
        .alias("utilisation_pct"),
    ).orderBy(F.col("total_variance_usd").desc(), F.col("cost_center").asc_nulls_last(), "fiscal_year")


def supply_demand_gaps(mfg: DataFrame) -> DataFrame:
    """Material and plant rows where supply falls short of demand, worst balance first.

    The mart repeats stock, supply and demand for each order status; here each pair has one row.
    """
    return (mfg.where(F.col("supply_status") == "SUPPLY GAP")
            .select("material_number", "plant", "available_stock", "planned_supply", "open_demand",
                    "supply_balance", "stockout_risk", "supply_status").distinct()
            .orderBy(F.col("supply_balance").asc(), "material_number", "plant"))
