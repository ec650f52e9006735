"""Reference SQL, one file per result, written for DuckDB over the raw extracts registered as views.

Each file states independently what one job returns; the tests run it beside
the Spark job on the same tables and compare the rows.
"""

from __future__ import annotations

import re
from importlib import resources

#: Job name -> reference SQL file (without ``.sql``).
REFERENCE_SQL = {
    "carrier_rate_report": "carrier_rate_report",
    "category_spend_ytd": "category_spend_ytd",
    "critical_stock_materials": "critical_stock_materials",
    "currency_effect_on_spend": "currency_effect_on_spend",
    "cycle_rating_report": "cycle_rating_report",
    "dashboard_kpis": "dashboard_kpis",
    "delivery_buckets": "delivery_buckets",
    "extract_quality_gate": "extract_quality_gate",
    "fifo_stock_value": "fifo_stock_value",
    "inspection_lots_refresh": "inspection_lots",
    "inventory_action_report": "inventory_action_report",
    "inventory_control_totals": "inventory_control_totals",
    "inventory_from_movements": "inventory_from_movements",
    "inventory_health": "inventory_health",
    "inventory_heatmap": "inventory_heatmap",
    "inventory_snapshot": "inventory_snapshot",
    "inventory_status": "inventory_status",
    "logistics_rates_refresh": "logistics_rates",
    "low_scoring_vendors": "low_scoring_vendors",
    "low_stock_by_days_of_supply": "low_stock_by_days_of_supply",
    "material_master": "material_master",
    "material_tables_health": "material_tables_health",
    "message_insights": "message_insights",
    "monthly_spend_trend": "monthly_spend_trend",
    "movement_type_report": "movement_type_report",
    "notification_resolution_curve": "notification_resolution_curve",
    "off_contract_spend": "off_contract_spend",
    "overdue_pos_by_vendor": "overdue_pos_by_vendor",
    "pareto_vendors": "pareto_vendors",
    "planned_order_urgency": "planned_order_urgency",
    "planned_orders_refresh": "planned_orders",
    "po_control_totals": "po_control_totals",
    "po_cycle_time": "po_cycle_time",
    "po_header_history": "po_header_history",
    "po_metrics": "po_metrics",
    "projected_shortages": "projected_shortages",
    "purchase_orders_refresh": "purchase_orders",
    "quality_failing_vendors": "quality_failing_vendors",
    "quality_grade_report": "quality_grade_report",
    "received_not_invoiced": "received_not_invoiced",
    "recent_messages": "recent_messages",
    "session_context": "session_context",
    "session_summaries": "session_summaries",
    "spend_analytics": "spend_analytics",
    "spend_by_material_group": "spend_by_material_group",
    "spend_by_vendor": "spend_by_vendor",
    "spend_pareto": "spend_pareto",
    "spend_subtotals": "spend_subtotals",
    "spend_tier_report": "spend_tier_report",
    "spend_trend": "spend_trend",
    "sporadic_demand_forecast": "sporadic_demand_forecast",
    "stock_activity_report": "stock_activity_report",
    "stockout_risk_report": "stockout_risk_report",
    "supplier_quality_report": "supplier_quality_report",
    "table_census": "table_census",
    "top_vendors_by_spend": "top_vendors_by_spend",
    "user_preferences": "user_preferences",
    "user_recent_sessions": "user_recent_sessions",
    "vendor_breakdown": "vendor_breakdown",
    "vendor_consolidation_plan": "vendor_consolidation_plan",
    "vendor_control_totals": "vendor_control_totals",
    "vendor_cycle_times": "vendor_cycle_times",
    "vendor_performance_comparison": "vendor_performance_comparison",
    "vendor_score_vs_spend": "vendor_score_vs_spend",
    "vendor_scorecard": "vendor_scorecard",
    "vendor_source_coverage": "vendor_source_coverage",
    "vendor_tier_report": "vendor_tier_report",
    "vendor_tier_summary": "vendor_tier_summary",
    "vendors_refresh": "vendors",
}


def _body(name: str) -> str:
    """``<name>.sql`` without its comment lines, with its own ``{{...}}`` parts filled in."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return re.sub(r"\{\{(\w+)\}\}", lambda m: _body(m.group(1)), body)


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql`` in this folder; ``{{other}}`` inside it stands for the query in other.sql."""
    return _body(name)
