"""Runnable jobs: each takes a Spark session and a landing folder and returns a DataFrame.

These are the entry points a scheduler or a notebook calls.  Refresh jobs
write their table (a new version, then the catalog is re-pointed) and return
it as read back; every other job is a lazy query over the conformed tables and
marts of the same landing folder.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession

from proculus.plans import (
    conversations,
    dashboards,
    extract_checks,
    finance,
    knowledge,
    maintenance,
    marts,
    orders,
    profiling,
    purchasing,
    questions,
    reports,
    stock,
    vendor_matching,
)
from proculus.sources import ensure_layers, list_landing_files, list_layer_tables, read_extract, table_row_counts
from proculus.warehouse import Warehouse

#: Tables counted by the census: the warehouse extracts and the chat log.
CENSUS_TABLES = ("po_headers", "po_lines", "po_schedule_lines", "supplier_accounts", "vendor_feed", "fx_rates",
                 "freight_quotes", "stock_positions", "goods_movements", "inspection_lots", "planned_orders",
                 "chat_messages")

#: The moment chat recency is judged at: the day after the extracts' business date.
CHAT_AS_OF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def _wh(spark: SparkSession, landing: str) -> Warehouse:
    return Warehouse(spark, landing)


def _chat(spark: SparkSession, landing: str) -> DataFrame:
    return read_extract(spark, landing, "chat_messages")


# --------------------------------------------------------------------------- conformed tables

def purchase_orders_refresh(spark: SparkSession, landing: str) -> DataFrame:
    """Write ``silver.purchase_orders``: one typed row per PO item with delivery status."""
    wh = _wh(spark, landing)
    return wh.write("silver", "purchase_orders", wh.purchase_orders)


def vendors_refresh(spark: SparkSession, landing: str) -> DataFrame:
    """Write ``silver.vendors``: the ERP master and the external feed merged per vendor id."""
    wh = _wh(spark, landing)
    return wh.write("silver", "vendors", wh.vendors)


def material_documents_refresh(spark: SparkSession, landing: str) -> DataFrame:
    """Write ``silver.material_documents``: one row per uncancelled goods-movement item."""
    wh = _wh(spark, landing)
    return wh.write("silver", "material_documents", wh.material_documents)


def inventory_snapshot(spark: SparkSession, landing: str) -> DataFrame:
    """Write ``silver.inventory``: stock split by stock type per material, plant, location and unit."""
    wh = _wh(spark, landing)
    return wh.write("silver", "inventory", wh.inventory)


def inventory_from_movements(spark: SparkSession, landing: str) -> DataFrame:
    """Write ``silver.inventory_from_movements``: stock and activity derived from goods movements."""
    wh = _wh(spark, landing)
    return wh.write("silver", "inventory_from_movements", wh.inventory_from_movements)


def material_master(spark: SparkSession, landing: str) -> DataFrame:
    """Write ``silver.material_master``: a material dimension classified by movement mix."""
    wh = _wh(spark, landing)
    return wh.write("silver", "material_master", wh.material_master)


def inspection_lots_refresh(spark: SparkSession, landing: str) -> DataFrame:
    """Write ``silver.inspection_lots``: one row per lot with rates, acceptance and grade."""
    wh = _wh(spark, landing)
    return wh.write("silver", "inspection_lots", wh.inspection_lots)


def logistics_rates_refresh(spark: SparkSession, landing: str) -> DataFrame:
    """Write ``silver.logistics_rates``: the latest quote per shipment, carrier and service."""
    wh = _wh(spark, landing)
    return wh.write("silver", "logistics_rates", wh.logistics_rates)


def planned_orders_refresh(spark: SparkSession, landing: str) -> DataFrame:
    """Write ``silver.planned_orders``: one row per planned order and BOM item."""
    wh = _wh(spark, landing)
    return wh.write("silver", "planned_orders", wh.planned_orders)


# --------------------------------------------------------------------------- marts

def spend_analytics(spark: SparkSession, landing: str) -> DataFrame:
    """Write ``gold.spend_analytics``."""
    wh = _wh(spark, landing)
    return wh.write("gold", "spend_analytics", wh.spend_analytics)


def spend_pareto(spark: SparkSession, landing: str) -> DataFrame:
    """Write ``gold.spend_pareto``."""
    wh = _wh(spark, landing)
    return wh.write("gold", "spend_pareto", wh.spend_pareto)


def po_cycle_time(spark: SparkSession, landing: str) -> DataFrame:
    """Write ``gold.po_cycle_time``."""
    wh = _wh(spark, landing)
    return wh.write("gold", "po_cycle_time", wh.po_cycle_time)


def po_cycle_time_approx(spark: SparkSession, landing: str) -> DataFrame:
    """Approximate median and 90th-percentile cycle days per cycle-time group."""
    wh = _wh(spark, landing)
    return marts.po_cycle_time_approx(wh.purchase_orders, wh.vendors)


def vendor_scorecard(spark: SparkSession, landing: str) -> DataFrame:
    """Write ``gold.vendor_scorecard``."""
    wh = _wh(spark, landing)
    return wh.write("gold", "vendor_scorecard", wh.vendor_scorecard)


def inventory_health(spark: SparkSession, landing: str) -> DataFrame:
    """Write ``gold.inventory_health``."""
    wh = _wh(spark, landing)
    return wh.write("gold", "inventory_health", wh.inventory_health)


def full_warehouse_refresh(spark: SparkSession, landing: str) -> DataFrame:
    """Rebuild every conformed table and mart in dependency order; return the vendor Pareto mart."""
    return _wh(spark, landing).refresh()["spend_pareto"]


# --------------------------------------------------------------------------- dashboard datasets

def spend_by_vendor(spark: SparkSession, landing: str) -> DataFrame:
    return dashboards.spend_by_vendor(_wh(spark, landing).spend_analytics)


def spend_trend(spark: SparkSession, landing: str) -> DataFrame:
    return dashboards.spend_trend(_wh(spark, landing).spend_analytics)


def spend_by_material_group(spark: SparkSession, landing: str) -> DataFrame:
    return dashboards.spend_by_material_group(_wh(spark, landing).spend_analytics)


def po_metrics(spark: SparkSession, landing: str) -> DataFrame:
    return dashboards.po_metrics(_wh(spark, landing).spend_analytics)


def pareto_vendors(spark: SparkSession, landing: str) -> DataFrame:
    return dashboards.pareto_vendors(_wh(spark, landing).spend_pareto)


def vendor_tier_summary(spark: SparkSession, landing: str) -> DataFrame:
    return dashboards.vendor_tier_summary(_wh(spark, landing).spend_pareto)


def inventory_status(spark: SparkSession, landing: str, risk: str | None = None) -> DataFrame:
    wh = _wh(spark, landing)
    return dashboards.inventory_status(wh.inventory_health, wh.inventory, risk)


def inventory_heatmap(spark: SparkSession, landing: str) -> DataFrame:
    return dashboards.inventory_heatmap(_wh(spark, landing).inventory_health)


def vendor_cycle_times(spark: SparkSession, landing: str) -> DataFrame:
    return dashboards.vendor_cycle_times(_wh(spark, landing).po_cycle_time)


def delivery_buckets(spark: SparkSession, landing: str) -> DataFrame:
    return dashboards.delivery_buckets(_wh(spark, landing).po_cycle_time)


def dashboard_kpis(spark: SparkSession, landing: str) -> DataFrame:
    wh = _wh(spark, landing)
    status = dashboards.inventory_status(wh.inventory_health, wh.inventory)
    return dashboards.dashboard_kpis(wh.spend_analytics, status, dashboards.vendor_cycle_times(wh.po_cycle_time))


def dashboard_datasets(wh: Warehouse) -> dict[str, DataFrame]:
    """Every dashboard dataset of one warehouse, by name."""
    spend, pareto, cycle, health = wh.spend_analytics, wh.spend_pareto, wh.po_cycle_time, wh.inventory_health
    return {
        "spend_by_vendor": dashboards.spend_by_vendor(spend),
        "spend_trend": dashboards.spend_trend(spend),
        "spend_by_material_group": dashboards.spend_by_material_group(spend),
        "po_metrics": dashboards.po_metrics(spend),
        "pareto_vendors": dashboards.pareto_vendors(pareto),
        "vendor_tier_summary": dashboards.vendor_tier_summary(pareto),
        "inventory_status": dashboards.inventory_status(health, wh.inventory),
        "inventory_heatmap": dashboards.inventory_heatmap(health),
        "vendor_cycle_times": dashboards.vendor_cycle_times(cycle),
        "delivery_buckets": dashboards.delivery_buckets(cycle),
        "production_metrics": orders.production_metrics(wh.manufacturing_analytics),
        "overdue_production": orders.overdue_production(wh.manufacturing_analytics),
    }


def complete_dashboard(spark: SparkSession, landing: str, sections=None) -> DataFrame:
    """All (or the chosen) dashboard sections as named JSON payload rows.

    The purchase orders, vendors and marts behind the datasets are computed
    once and checkpointed, since several marts and datasets read each of them.
    """
    wh = _wh(spark, landing)
    wh.materialize("purchase_orders", "vendors", "spend_analytics", "spend_pareto", "po_cycle_time",
                   "inventory_health", "manufacturing_analytics")
    return dashboards.complete_dashboard(spark, dashboard_datasets(wh), sections)


# --------------------------------------------------------------------------- standard questions

def top_vendors_by_spend(spark: SparkSession, landing: str) -> DataFrame:
    return questions.top_vendors_by_spend(_wh(spark, landing).spend_pareto)


def overdue_pos_by_vendor(spark: SparkSession, landing: str) -> DataFrame:
    return questions.overdue_pos_by_vendor(_wh(spark, landing).spend_analytics)


def critical_stock_materials(spark: SparkSession, landing: str) -> DataFrame:
    return questions.critical_stock_materials(_wh(spark, landing).inventory_health)


def vendor_performance_comparison(spark: SparkSession, landing: str) -> DataFrame:
    return questions.vendor_performance_comparison(_wh(spark, landing).vendor_scorecard)


def monthly_spend_trend(spark: SparkSession, landing: str) -> DataFrame:
    wh = _wh(spark, landing)
    return questions.monthly_spend_trend(wh.spend_analytics, wh.as_of)


def quality_failing_vendors(spark: SparkSession, landing: str) -> DataFrame:
    return questions.quality_failing_vendors(_wh(spark, landing).vendor_scorecard)


def low_scoring_vendors(spark: SparkSession, landing: str) -> DataFrame:
    return questions.low_scoring_vendors(_wh(spark, landing).vendor_scorecard)


def category_spend_ytd(spark: SparkSession, landing: str) -> DataFrame:
    wh = _wh(spark, landing)
    return questions.category_spend_ytd(wh.spend_analytics, wh.as_of)


def low_stock_by_days_of_supply(spark: SparkSession, landing: str) -> DataFrame:
    return questions.low_stock_by_days_of_supply(_wh(spark, landing).inventory_health)


def vendor_score_vs_spend(spark: SparkSession, landing: str) -> DataFrame:
    wh = _wh(spark, landing)
    return questions.vendor_score_vs_spend(wh.vendor_scorecard, wh.spend_analytics)


#: What users may query, by table name.
QUERYABLE = ("purchase_orders", "vendors", "inventory", "inspection_lots", "planned_orders", "spend_analytics",
             "spend_pareto", "po_cycle_time", "vendor_scorecard", "inventory_health", "manufacturing_analytics",
             "budget_vs_actuals")


def register_marts(wh: Warehouse, sql: str) -> None:
    """Expose the marts and conformed tables that ``sql`` names as temporary views."""
    for name in QUERYABLE:
        if re.search(rf"\b{name}\b", sql, re.IGNORECASE):
            getattr(wh, name).createOrReplaceTempView(name)


#: The query the assistant runs when asked for its largest vendors.
SAMPLE_USER_QUERY = ("SELECT vendor_id, vendor_name, spend_rank, total_spend_usd FROM spend_pareto "
                     "WHERE spend_tier = 'TOP 80%' ORDER BY spend_rank, vendor_id")


def run_query(spark: SparkSession, landing: str, sql: str = SAMPLE_USER_QUERY, limit: int = 100) -> DataFrame:
    """A user's read-only SELECT over the marts, at most ``limit`` rows."""
    register_marts(_wh(spark, landing), sql)
    return questions.run_query(spark, sql, limit)


# --------------------------------------------------------------------------- reports and control totals

def po_control_totals(spark: SparkSession, landing: str) -> DataFrame:
    return reports.po_control_totals(_wh(spark, landing).purchase_orders)


def vendor_control_totals(spark: SparkSession, landing: str) -> DataFrame:
    wh = _wh(spark, landing)
    return reports.vendor_control_totals(wh.vendors, wh.vendor_sources)


def vendor_breakdown(spark: SparkSession, landing: str) -> DataFrame:
    return reports.vendor_breakdown(_wh(spark, landing).vendors)


def vendor_source_coverage(spark: SparkSession, landing: str) -> DataFrame:
    raw = _wh(spark, landing).raw
    return reports.vendor_source_coverage(raw.supplier_accounts, raw.vendor_feed, raw.po_headers)


def material_tables_health(spark: SparkSession, landing: str) -> DataFrame:
    wh = _wh(spark, landing)
    wh.materialize("material_documents")  # all three tables are built from it
    return reports.material_tables_health(wh.material_documents, wh.inventory_from_movements, wh.material_master)


def stock_activity_report(spark: SparkSession, landing: str) -> DataFrame:
    return reports.stock_activity_report(_wh(spark, landing).inventory_from_movements)


def movement_type_report(spark: SparkSession, landing: str) -> DataFrame:
    return reports.movement_type_report(_wh(spark, landing).material_documents)


def inventory_control_totals(spark: SparkSession, landing: str) -> DataFrame:
    return reports.inventory_control_totals(_wh(spark, landing).inventory)


def stockout_risk_report(spark: SparkSession, landing: str) -> DataFrame:
    return reports.stockout_risk_report(_wh(spark, landing).inventory)


def inventory_action_report(spark: SparkSession, landing: str) -> DataFrame:
    return reports.inventory_action_report(_wh(spark, landing).inventory_health)


def supplier_quality_report(spark: SparkSession, landing: str) -> DataFrame:
    return reports.supplier_quality_report(_wh(spark, landing).inspection_lots)


def quality_grade_report(spark: SparkSession, landing: str) -> DataFrame:
    return reports.quality_grade_report(_wh(spark, landing).inspection_lots)


def planned_order_urgency(spark: SparkSession, landing: str) -> DataFrame:
    return reports.planned_order_urgency(_wh(spark, landing).planned_orders)


def carrier_rate_report(spark: SparkSession, landing: str) -> DataFrame:
    return reports.carrier_rate_report(_wh(spark, landing).logistics_rates)


def spend_tier_report(spark: SparkSession, landing: str) -> DataFrame:
    return reports.spend_tier_report(_wh(spark, landing).spend_pareto)


def cycle_rating_report(spark: SparkSession, landing: str) -> DataFrame:
    return reports.cycle_rating_report(_wh(spark, landing).po_cycle_time)


def vendor_tier_report(spark: SparkSession, landing: str) -> DataFrame:
    return reports.vendor_tier_report(_wh(spark, landing).vendor_scorecard)


def operations_tables_health(spark: SparkSession, landing: str) -> DataFrame:
    wh = _wh(spark, landing)
    return reports.operations_tables_health(wh.inspection_lots, wh.logistics_rates, wh.production_order_items,
                                            wh.sales_orders_by_delivery)


def maintenance_tables_health(spark: SparkSession, landing: str) -> DataFrame:
    wh = _wh(spark, landing)
    return reports.maintenance_tables_health(wh.planned_orders, wh.maintenance_notifications, wh.maintenance_order_lines,
                                             wh.info_records)


# --------------------------------------------------------------------------- catalog and profiling

def table_census(spark: SparkSession, landing: str) -> DataFrame:
    """Row counts of every raw extract, largest first."""
    return table_row_counts({name: read_extract(spark, landing, name) for name in CENSUS_TABLES})


def describe_table(spark: SparkSession, landing: str, table: str = "po_lines") -> DataFrame:
    return profiling.describe_table(read_extract(spark, landing, table))


def column_statistics(spark: SparkSession, landing: str, table: str = "goods_movements") -> DataFrame:
    return profiling.column_statistics(read_extract(spark, landing, table))


def column_statistics_approx(spark: SparkSession, landing: str, table: str = "goods_movements") -> DataFrame:
    return profiling.column_statistics(read_extract(spark, landing, table), None, approx=True)


def detect_extract_kind(spark: SparkSession, landing: str, table: str = "goods_movements") -> DataFrame:
    return profiling.detect_extract_kind(read_extract(spark, landing, table))


def list_layer_tables_after_refresh(spark: SparkSession, landing: str, layer: str = "silver") -> DataFrame:
    """Run the full refresh, then list the tables of one layer."""
    _wh(spark, landing).refresh()
    return list_layer_tables(spark, layer)


def landing_file_listing(spark: SparkSession, landing: str) -> DataFrame:
    return list_landing_files(spark, landing)


def question_catalog(spark: SparkSession, landing: str, *, count_answers: bool = True) -> DataFrame:
    """The standard question catalog, with the row count of each question's answer over the current marts if asked."""
    wh = _wh(spark, landing)
    if count_answers:
        register_marts(wh, " ".join(q.source_table for q in knowledge.STANDARD_QUESTIONS))
    return knowledge.question_catalog(spark, wh.as_of, count_answers=count_answers)


def knowledge_documents(spark: SparkSession, landing: str) -> DataFrame:
    return knowledge.knowledge_documents(question_catalog(spark, landing))


# --------------------------------------------------------------------------- chat analytics

def message_insights(spark: SparkSession, landing: str) -> DataFrame:
    return conversations.message_insights(_chat(spark, landing))


def session_context(spark: SparkSession, landing: str) -> DataFrame:
    return conversations.session_context(conversations.message_insights(_chat(spark, landing)))


def recent_messages(spark: SparkSession, landing: str) -> DataFrame:
    return conversations.recent_messages(_chat(spark, landing))


def session_summaries(spark: SparkSession, landing: str) -> DataFrame:
    return conversations.session_summaries(_chat(spark, landing))


def user_recent_sessions(spark: SparkSession, landing: str) -> DataFrame:
    return conversations.user_recent_sessions(_chat(spark, landing), CHAT_AS_OF)


def user_preferences(spark: SparkSession, landing: str) -> DataFrame:
    return conversations.user_preferences(conversations.message_insights(_chat(spark, landing)))


# --------------------------------------------------------------------------- production, sales, finance and maintenance

def production_orders_refresh(spark: SparkSession, landing: str) -> DataFrame:
    """Write ``silver.production_orders``: one row per live production order with status and completion."""
    wh = _wh(spark, landing)
    return wh.write("silver", "production_orders", wh.production_orders)


def production_order_items_refresh(spark: SparkSession, landing: str) -> DataFrame:
    """Write ``silver.production_order_items``: production order items with yield and schedule variance."""
    wh = _wh(spark, landing)
    return wh.write("silver", "production_order_items", wh.production_order_items)


def sales_orders_refresh(spark: SparkSession, landing: str) -> DataFrame:
    """Write ``silver.sales_orders``: sales order items with fulfilment by confirmed quantity."""
    wh = _wh(spark, landing)
    return wh.write("silver", "sales_orders", wh.sales_orders)


def sales_orders_flat_refresh(spark: SparkSession, landing: str) -> DataFrame:
    """Write ``silver.sales_orders_by_delivery``: sales order items with fulfilment by delivered quantity."""
    wh = _wh(spark, landing)
    return wh.write("silver", "sales_orders_by_delivery", wh.sales_orders_by_delivery)


def budget_refresh(spark: SparkSession, landing: str) -> DataFrame:
    """Write ``silver.budget``: budget lines per month in USD."""
    wh = _wh(spark, landing)
    return wh.write("silver", "budget", wh.budget)


def journal_entries_refresh(spark: SparkSession, landing: str) -> DataFrame:
    """Write ``silver.journal_entries``: journal lines with signed amounts."""
    wh = _wh(spark, landing)
    return wh.write("silver", "journal_entries", wh.journal_entries)


def maintenance_notifications_refresh(spark: SparkSession, landing: str) -> DataFrame:
    """Write ``silver.maintenance_notifications``: notifications with downtime and priority level."""
    wh = _wh(spark, landing)
    return wh.write("silver", "maintenance_notifications", wh.maintenance_notifications)


def maintenance_orders_refresh(spark: SparkSession, landing: str) -> DataFrame:
    """Write ``silver.maintenance_orders``: maintenance orders with status and duration."""
    wh = _wh(spark, landing)
    return wh.write("silver", "maintenance_orders", wh.maintenance_orders)


def maintenance_order_lines_refresh(spark: SparkSession, landing: str) -> DataFrame:
    """Write ``silver.maintenance_order_lines``: operations and components with work and cost."""
    wh = _wh(spark, landing)
    return wh.write("silver", "maintenance_order_lines", wh.maintenance_order_lines)


def info_records_refresh(spark: SparkSession, landing: str) -> DataFrame:
    """Write ``silver.info_records``: purchasing info records with an active mark."""
    wh = _wh(spark, landing)
    return wh.write("silver", "info_records", wh.info_records)


def manufacturing_analytics(spark: SparkSession, landing: str) -> DataFrame:
    """Write ``gold.manufacturing_analytics``: supply against demand per material and plant."""
    wh = _wh(spark, landing)
    return wh.write("gold", "manufacturing_analytics", wh.manufacturing_analytics)


def budget_vs_actuals(spark: SparkSession, landing: str) -> DataFrame:
    """Write ``gold.budget_vs_actuals``: budget lines with actuals, variance and status."""
    wh = _wh(spark, landing)
    return wh.write("gold", "budget_vs_actuals", wh.budget_vs_actuals)


def production_metrics(spark: SparkSession, landing: str) -> DataFrame:
    return orders.production_metrics(_wh(spark, landing).manufacturing_analytics)


def overdue_production(spark: SparkSession, landing: str) -> DataFrame:
    return orders.overdue_production(_wh(spark, landing).manufacturing_analytics)


def supply_status_report(spark: SparkSession, landing: str) -> DataFrame:
    return orders.supply_status_report(_wh(spark, landing).manufacturing_analytics)


def supply_demand_gaps(spark: SparkSession, landing: str) -> DataFrame:
    return questions.supply_demand_gaps(_wh(spark, landing).manufacturing_analytics)


def budget_overrun(spark: SparkSession, landing: str) -> DataFrame:
    return questions.budget_overrun(_wh(spark, landing).budget_vs_actuals)


def budget_status_report(spark: SparkSession, landing: str) -> DataFrame:
    return finance.budget_status_report(_wh(spark, landing).budget_vs_actuals)


def budget_period_report(spark: SparkSession, landing: str) -> DataFrame:
    return finance.budget_period_report(_wh(spark, landing).budget)


def journal_control_totals(spark: SparkSession, landing: str) -> DataFrame:
    return finance.journal_control_totals(_wh(spark, landing).journal_entries)


def received_not_invoiced(spark: SparkSession, landing: str) -> DataFrame:
    """Month-end accruals for goods received but not finally invoiced."""
    wh = _wh(spark, landing)
    return finance.received_not_invoiced(wh.purchase_orders, wh.raw.fx_rates)


def production_status_report(spark: SparkSession, landing: str) -> DataFrame:
    return orders.production_status_report(_wh(spark, landing).production_orders)


def schedule_adherence_report(spark: SparkSession, landing: str) -> DataFrame:
    return orders.schedule_adherence_report(_wh(spark, landing).production_order_items)


def demand_signal_report(spark: SparkSession, landing: str) -> DataFrame:
    return orders.demand_signal_report(_wh(spark, landing).sales_orders_by_delivery)


def monthly_sales_report(spark: SparkSession, landing: str) -> DataFrame:
    return orders.monthly_sales_report(_wh(spark, landing).sales_orders)


def downtime_report(spark: SparkSession, landing: str) -> DataFrame:
    return maintenance.downtime_report(_wh(spark, landing).maintenance_notifications)


def maintenance_status_report(spark: SparkSession, landing: str) -> DataFrame:
    return maintenance.maintenance_status_report(_wh(spark, landing).maintenance_orders)


def info_record_coverage(spark: SparkSession, landing: str) -> DataFrame:
    return maintenance.info_record_coverage(_wh(spark, landing).info_records)


def duplicate_vendors(spark: SparkSession, landing: str) -> DataFrame:
    """Vendor ids that share a company name, with their joint spend."""
    wh = _wh(spark, landing)
    return vendor_matching.duplicate_vendors(wh.vendors, wh.spend_analytics)


def projected_shortages(spark: SparkSession, landing: str) -> DataFrame:
    """When stock of each ordered material runs out, given planned receipts and open customer orders."""
    wh = _wh(spark, landing)
    return orders.projected_shortages(wh.sales_orders_by_delivery, wh.inventory, wh.planned_orders, wh.as_of)


def mart_catalog(spark: SparkSession, landing: str) -> DataFrame:
    """What each mart holds and how to query it, for the assistant."""
    wh = _wh(spark, landing)
    return knowledge.mart_catalog({m.mart_name: getattr(wh, m.mart_name) for m in knowledge.MARTS})


# --------------------------------------------------------------------------- purchasing and stock analyses

def po_header_history(spark: SparkSession, landing: str) -> DataFrame:
    """Which terms of an order applied from when to when."""
    return purchasing.header_history(_wh(spark, landing).raw.po_headers)


def spend_subtotals(spark: SparkSession, landing: str) -> DataFrame:
    """Spend by vendor, material group and month with all subtotals."""
    wh = _wh(spark, landing)
    return purchasing.spend_subtotals(wh.purchase_orders, wh.raw.fx_rates)


def currency_effect_on_spend(spark: SparkSession, landing: str) -> DataFrame:
    """How exchange rates moved the USD value of orders since their day."""
    wh = _wh(spark, landing)
    return purchasing.currency_effect(wh.purchase_orders, wh.raw.fx_rates, wh.as_of)


def materials_ordered_together(spark: SparkSession, landing: str) -> DataFrame:
    """Materials that buyers could bundle in one contract."""
    return purchasing.materials_ordered_together(_wh(spark, landing).purchase_orders)


def off_contract_spend(spark: SparkSession, landing: str) -> DataFrame:
    """Spend that bypassed vendors with a valid info record for the material."""
    wh = _wh(spark, landing)
    return purchasing.off_contract_spend(wh.purchase_orders, wh.raw.info_records, wh.raw.fx_rates)


def vendor_consolidation_plan(spark: SparkSession, landing: str) -> DataFrame:
    """Which vendor to buy each material from, and what moving the spend there changes."""
    wh = _wh(spark, landing)
    wh.materialize("purchase_orders", "vendors")  # the scorecard reads both again
    return purchasing.consolidation_plan(wh.purchase_orders, wh.vendors, wh.vendor_scorecard, wh.raw.fx_rates)


def extract_quality_gate(spark: SparkSession, landing: str) -> DataFrame:
    """Write the rows of the purchasing extracts that fail a check to ``quarantine.failing_rows`` and count them by rule."""
    wh = _wh(spark, landing)
    ensure_layers(spark, ["quarantine"])
    failed = wh.write("quarantine", "failing_rows", extract_checks.failing_rows(wh.raw))
    return extract_checks.gate_report(wh.raw, failed)


def fifo_stock_value(spark: SparkSession, landing: str) -> DataFrame:
    """Stock value by first in, first out."""
    wh = _wh(spark, landing)
    return stock.fifo_stock_value(wh.material_documents, wh.as_of)


def sporadic_demand_forecast(spark: SparkSession, landing: str) -> DataFrame:
    """Monthly demand to expect of rarely used materials."""
    wh = _wh(spark, landing)
    return stock.sporadic_demand_forecast(wh.material_documents, wh.as_of)


def notification_resolution_curve(spark: SparkSession, landing: str) -> DataFrame:
    """Share of maintenance notifications still open after so many days."""
    wh = _wh(spark, landing)
    return maintenance.resolution_curve(wh.maintenance_notifications, wh.as_of)
