"""The question catalog the assistant answers from, and its rendering as retrieval documents.

Each standard question carries its wording, search keywords and one SQL
statement over the marts, under the names that ``jobs.run_query`` gives them.
The number of rows that the statement returns over the current marts stands
beside it, so the assistant can tell an empty answer from a missing one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proculus.plans.questions import URGENT_ACTIONS


class Question(NamedTuple):
    """A standard question; ``{year}`` in its SQL stands for the business year."""

    question_id: str
    question: str
    sql_text: str
    source_table: str
    keywords: str


STANDARD_QUESTIONS = (
    Question("top_vendors_by_spend", "Who are our top ten vendors by spend, with their rank and share of total spend?",
             "SELECT vendor_id, vendor_name, spend_rank, spend_pct_of_total FROM spend_pareto ORDER BY spend_rank, vendor_id LIMIT 10",
             "spend_pareto", "top vendors, spend, ranking, share, pareto"),
    Question("overdue_pos_by_vendor", "Which vendors have the most overdue purchase-order lines?",
             "SELECT vendor_id, sum(overdue_items) AS late_lines FROM spend_analytics GROUP BY vendor_id HAVING late_lines > 0 ORDER BY late_lines DESC, vendor_id",
             "spend_analytics", "overdue, late, purchase orders, vendors, delivery"),
    Question("critical_stock_materials", "Which stock rows need urgent action, least available stock first?",
             f"SELECT * FROM inventory_health WHERE action_priority IN {URGENT_ACTIONS} ORDER BY available_qty",
             "inventory_health", "stock-out, critical, inventory, urgent, coverage"),
    Question("vendor_performance_comparison", "How do all vendors compare by composite score, delivery, quality and spend?",
             "SELECT * FROM vendor_scorecard ORDER BY vendor_score DESC, vendor_id",
             "vendor_scorecard", "vendor score, scorecard, tier, performance, quality"),
    Question("monthly_spend_trend", "What did we spend per month this year?",
             "SELECT spend_month, sum(total_spend_usd) AS spend_usd FROM spend_analytics WHERE spend_year = {year} GROUP BY spend_month ORDER BY spend_month",
             "spend_analytics", "monthly, trend, spend, year to date"),
    Question("quality_failing_vendors", "Which inspected vendors fall short on lot acceptance or defect rate?",
             "SELECT vendor_id, vendor_name, lot_acceptance_rate_pct, avg_defect_rate_pct FROM vendor_scorecard "
             "WHERE total_inspection_lots > 0 AND (lot_acceptance_rate_pct < 80 OR avg_defect_rate_pct > 0.05) ORDER BY vendor_id",
             "vendor_scorecard", "quality, defects, inspection, acceptance, failing vendors"),
    Question("budget_overrun", "Which cost centres spend more than their budget this year?",
             "SELECT cost_center, round(sum(variance_usd), 2) AS overspend_usd FROM budget_vs_actuals "
             "WHERE budget_status = 'OVER BUDGET' AND fiscal_year = {year} GROUP BY cost_center ORDER BY overspend_usd DESC, cost_center",
             "budget_vs_actuals", "budget, overrun, cost centre, actuals, variance"),
    Question("supply_demand_gaps", "Where can neither stock nor planned supply cover customer demand?",
             "SELECT DISTINCT material_number, plant, supply_balance FROM manufacturing_analytics "
             "WHERE supply_status = 'SUPPLY GAP' ORDER BY supply_balance, material_number, plant",
             "manufacturing_analytics", "supply gap, demand, shortage, production, stock"),
)


class Mart(NamedTuple):
    """What the assistant has to know to choose and query a mart."""

    mart_name: str
    description: str
    key_columns: str
    example_questions: str
    keywords: str
    hints: str


MARTS = (
    Mart("spend_analytics", "Spend and delivery per vendor, month, material group and plant, in USD.", "vendor_id, spend_year, spend_month",
         "What did we spend per month? Which vendors deliver late?", "spend, purchase orders, vendors, months",
         "Add up rows for totals; shares and averages do not add up."),
    Mart("spend_pareto", "Vendors ranked by spend with running shares and the 80 % line.", "vendor_id",
         "Who are our largest vendors? How many vendors make up 80 % of spend?", "ranking, pareto, top vendors, concentration",
         "Ties share a rank, so order by vendor_id as well."),
    Mart("po_cycle_time", "Days from order to scheduled delivery per vendor: mean, median and late tail.", "vendor_id",
         "Which vendors are slow? How long does an order take?", "cycle time, lead time, delivery days",
         "Use the median for typical orders; a few late ones pull the mean up."),
    Mart("vendor_scorecard", "One score per vendor from delivery, quality, spend and logistics, with a tier.", "vendor_id",
         "Which vendors should we develop or replace?", "score, tier, performance, quality, defects",
         "A vendor without activity has a neutral score; look at its order count first."),
    Mart("inventory_health", "Stock with idle time, planned demand, inbound orders, cover and what to do.", "material_number, plant, storage_location, base_unit",
         "Which materials run out? What has not moved for months?", "stock, stock-out, reorder, idle stock, coverage",
         "Demand and inbound quantities repeat on each storage location; do not add them up."),
    Mart("manufacturing_analytics", "Production beside customer demand, stock, planned supply and quality.", "material_number, plant, order_status",
         "Where does supply fall short? Which production orders are overdue?", "production, demand, supply gap, overdue orders",
         "Demand and stock repeat on each order status; do not add them up."),
    Mart("budget_vs_actuals", "Budget lines with what was posted on them, the variance and a status.", "cost_center, gl_account, fiscal_period",
         "Which cost centres overspend? How much budget is left?", "budget, actuals, variance, cost centre",
         "budget_band has the bands in order; postings without a budget line are not here."),
)


def mart_catalog(marts: dict[str, DataFrame]) -> DataFrame:
    """One row per mart with what it holds, how to query it, and its columns and number of rows as they are now."""
    spark = next(iter(marts.values())).sparkSession
    known = [(*m, list(marts[m.mart_name].columns)) for m in MARTS if m.mart_name in marts]
    catalog = spark.createDataFrame(known, ", ".join(f"{c} string" for c in Mart._fields) + ", column_names array<string>")
    counts = reduce(DataFrame.unionByName, [df.agg(F.count(F.lit(1)).alias("row_count")).withColumn("mart_name", F.lit(name))
                                            for name, df in marts.items()])
    return catalog.join(counts, "mart_name").orderBy("mart_name")


def question_catalog(spark: SparkSession, as_of: dt.date | str, *, count_answers: bool = True) -> DataFrame:
    """One row per standard question, with ``answer_rows`` = rows its SQL returns.

    The marts that the questions name must be registered as views.  Without
    ``count_answers`` the catalog is text alone and reads no mart.
    """
    year = str(as_of)[:4]
    asked = [q._replace(sql_text=q.sql_text.replace("{year}", year)) for q in STANDARD_QUESTIONS]
    catalog = spark.createDataFrame(asked, ", ".join(f"{c} string" for c in Question._fields))
    if not count_answers:
        return catalog.orderBy("question_id")
    counts = " UNION ALL ".join(f"SELECT '{q.question_id}' AS question_id, count(*) AS answer_rows FROM ({q.sql_text})" for q in asked)
    return catalog.join(F.broadcast(spark.sql(counts)), "question_id").orderBy("question_id")


def knowledge_documents(catalog: DataFrame, fields: Sequence[str] | None = None,
                        separator: str = "---") -> DataFrame:
    """Each catalog row as one text document of ``Label: value`` lines ending in a separator line.

    The label is the field name in title case (``question_id`` -> ``Question Id``);
    NULL values render as empty text.
    """
    fields = list(fields) if fields is not None else list(catalog.columns)
    lines = [F.concat(F.lit(f.replace("_", " ").title() + ": "), F.coalesce(F.col(f).cast("string"), F.lit("")))
             for f in fields]
    doc = F.concat_ws("\n", *lines, F.lit(separator))
    key = fields[0]
    return catalog.select(F.col(key).cast("string").alias("doc_id"), doc.alias("document"))
