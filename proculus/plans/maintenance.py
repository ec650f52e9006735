"""Plant maintenance notifications and orders, and purchasing info records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proculus.functions.dates import odata_date_sql
from proculus.operators import keep_first, top_k
from proculus.plans.conform import _b, _date_sql, _num

#: Maintenance priority codes and their levels.
PRIORITIES = {"1": "VERY HIGH", "2": "HIGH", "3": "MEDIUM", "4": "LOW"}

#: System status codes of an order, most advanced first.
ORDER_STATUSES = {"CLSD": "CLOSED", "TECO": "TECO", "CNF": "CONFIRMED", "REL": "RELEASED", "CRTD": "CREATED"}

#: Of an order's lines: work that is technically complete is done, whatever else the text says.
LINE_STATUSES = {"TECO": "COMPLETED", "REL": "RELEASED", "CRTD": "CREATED", "CLSD": "CLOSED", "CNF": "CONFIRMED"}


def status_sql(codes: dict[str, str]) -> str:
    """SQL text: the status of the first code found in the system status text, else the text itself, else UNKNOWN."""
    text = f"upper({_b('SystemStatusText')})"
    return "CASE " + " ".join(f"WHEN contains({text}, '{c}') THEN '{s}'" for c, s in codes.items()) + f" ELSE coalesce({text}, 'UNKNOWN') END"


def maintenance_notifications(rows: DataFrame) -> DataFrame:
    """One row per notification that is not deleted, with downtime, days to resolve and a priority level."""
    live = rows.where(f"{_b('MaintenanceNotification')} IS NOT NULL AND NOT coalesce(IsDeleted, false)")
    levels = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in PRIORITIES.items())
    return keep_first(live, ["MaintenanceNotification"]).selectExpr(
        f"{_b('MaintenanceNotification')} AS notification",
        f"{_b('NotificationType')} AS notification_type",
        f"{_b('TechnicalObject')} AS technical_object",
        f"{_b('MaintenancePlant')} AS plant",
        f"CASE trim(MaintPriority) {levels} ELSE coalesce({_b('MaintPriorityDesc')}, 'UNCLASSIFIED') END AS priority_level",
        "coalesce(MaintenanceObjectIsDown, false) AS is_breakdown",
        f"{_num('MaintObjectDowntimeDuration')} AS downtime_duration",
        f"{_b('MaintObjDowntimeDurationUnit')} AS downtime_unit",
        f"{odata_date_sql('NotificationCreationDate')} AS creation_date",
        f"{odata_date_sql('NotificationCompletionDate')} AS completion_date",
    ).selectExpr("*", "datediff(completion_date, creation_date) AS resolution_days", "completion_date IS NOT NULL AS is_completed")


def maintenance_orders(rows: DataFrame) -> DataFrame:
    """One row per maintenance order with its status and scheduled duration."""
    best = keep_first(rows.where(f"{_b('MaintenanceOrder')} IS NOT NULL"), ["MaintenanceOrder"])
    return best.selectExpr(
        f"{_b('MaintenanceOrder')} AS maintenance_order",
        f"{_b('MaintenanceOrderType')} AS order_type",
        f"{_b('TechnicalObject')} AS technical_object",
        f"{_b('Equipment')} AS equipment",
        f"{_b('MaintenancePlant')} AS plant",
        f"{status_sql(ORDER_STATUSES)} AS order_status",
        f"{odata_date_sql('ScheduledBasicStartDate')} AS scheduled_start_date",
        f"{odata_date_sql('ScheduledBasicEndDate')} AS scheduled_end_date",
        f"{odata_date_sql('MaintOrderCreationDateTime')} AS creation_date",
    ).selectExpr("*", "datediff(scheduled_end_date, scheduled_start_date) AS scheduled_duration_days", "year(creation_date) AS creation_year")


def maintenance_order_lines(rows: DataFrame) -> DataFrame:
    """One row per order, operation and component that is not marked for deletion, with work and component cost."""
    live = rows.where(f"{_b('MaintenanceOrder')} IS NOT NULL AND NOT coalesce(IsMarkedForDeletion, false)")
    best = keep_first(live, ["MaintenanceOrder", "MaintenanceOrderOperation", "MaintenanceOrderComponent"])
    return best.selectExpr(
        f"{_b('MaintenanceOrder')} AS maintenance_order",
        f"{_b('MaintenanceOrderOperation')} AS operation",
        f"{_b('MaintenanceOrderComponent')} AS component",
        f"{_b('TechnicalObject')} AS technical_object",
        f"{_b('MaintenancePlant')} AS plant",
        f"{_b('Material')} AS material_number",
        f"{_b('Supplier')} AS vendor_id",
        f"{_num('MaintOrdOpCompRequiredQuantity')} AS required_quantity",
        f"{_num('MaintOrderOpComponentPrice')} AS component_price",
        f"round({_num('MaintOrdOpCompRequiredQuantity')} * {_num('MaintOrderOpComponentPrice')}, 2) AS component_cost",
        f"{_num('ActualWorkQuantity')} AS actual_work",
        f"upper({_b('Currency')}) AS currency",
        f"{status_sql(LINE_STATUSES)} AS line_status",
        f"{odata_date_sql('ScheduledBasicStartDate')} AS scheduled_start_date",
        f"{odata_date_sql('ScheduledBasicEndDate')} AS scheduled_end_date")


def info_records(rows: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One row per info record that is not deleted; active unless its availability ended before ``as_of``."""
    live = rows.where(f"{_b('PurchasingInfoRecord')} IS NOT NULL AND NOT coalesce(IsDeleted, false)")
    return keep_first(live, ["PurchasingInfoRecord"]).selectExpr(
        f"{_b('PurchasingInfoRecord')} AS info_record",
        f"{_b('Supplier')} AS vendor_id",
        f"{_b('Material')} AS material_number",
        f"{_b('MaterialGroup')} AS material_group",
        f"{_b('Manufacturer')} AS manufacturer",
        "coalesce(IsRegularSupplier, false) AS is_regular_supplier",
        f"{odata_date_sql('AvailabilityStartDate')} AS available_from",
        f"{odata_date_sql('AvailabilityEndDate')} AS available_to",
        f"{odata_date_sql('CreationDate')} AS creation_date",
    ).selectExpr("*", f"NOT coalesce(available_to < {_date_sql(as_of)}, false) AS is_active")


# --------------------------------------------------------------------------- reports

def downtime_report(notifications: DataFrame) -> DataFrame:
    """Notifications, outages, downtime, days to resolve, completed and open ones per plant, priority and unit."""
    return notifications.groupBy("plant", "priority_level", "downtime_unit").agg(
        F.expr("count(*) AS notifications"), F.expr("count_if(is_breakdown) AS outages"),
        F.expr("CAST(sum(CAST(downtime_duration AS DECIMAL(28,3))) AS DOUBLE) AS total_downtime"),
        F.expr("round(avg(resolution_days), 1) AS avg_resolution_days"),
        F.expr("count_if(is_completed) AS completed"), F.expr("count_if(NOT is_completed) AS open_notifications"),
    ).orderBy(F.desc_nulls_last("total_downtime"), "plant", "priority_level", "downtime_unit")


def maintenance_status_report(orders: DataFrame) -> DataFrame:
    """Orders, equipment, mean scheduled duration and years covered per status and plant."""
    return orders.groupBy("order_status", "plant").agg(
        F.expr("count(*) AS orders"), F.expr("count(DISTINCT equipment) AS equipment"),
        F.expr("round(avg(scheduled_duration_days), 1) AS avg_duration_days"),
        F.expr("min(creation_year) AS first_year"), F.expr("max(creation_year) AS last_year")).orderBy("order_status", "plant")


def info_record_coverage(records: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` vendor and material group pairs with the most info records."""
    pairs = records.groupBy("vendor_id", "material_group").agg(
        F.expr("count(*) AS info_records"), F.expr("count(DISTINCT material_number) AS materials"),
        F.expr("count_if(is_regular_supplier) AS regular_records"), F.expr("count_if(is_active) AS active_records"),
        F.expr("min(creation_date) AS first_created"), F.expr("max(creation_date) AS last_created"))
    return top_k(pairs, [F.desc("info_records"), F.asc_nulls_last("vendor_id"), F.asc_nulls_last("material_group")], n)


def resolution_curve(notifications: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Share of notifications still open after so many days, per priority level (Kaplan-Meier).

    Notifications that are open at ``as_of`` count as at risk for as long as
    they have been watched, so long-running ones are neither left out nor taken
    as resolved.  One row per level and day on which one was resolved.  All
    rows are first counted per level and day, so the running totals see a few
    thousand rows at most.
    """
    day = _date_sql(as_of)
    ended = f"coalesce(completion_date <= {day}, false)"
    watched = notifications.where(f"creation_date <= {day}").selectExpr(
        "upper(priority_level) AS priority_level", f"{ended} AS _ended",
        f"CASE WHEN {ended} THEN greatest(datediff(completion_date, creation_date), 0) ELSE datediff({day}, creation_date) END AS day")
    days = watched.groupBy("priority_level", "day").agg(F.expr("count(*) AS _left"), F.expr("count_if(_ended) AS resolved_count"))
    longest_first = Window.partitionBy("priority_level").orderBy(F.desc("day"))
    at_risk = days.withColumn("at_risk", F.sum("_left").over(longest_first)).where("resolved_count > 0")
    so_far = Window.partitionBy("priority_level").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return at_risk.select("priority_level", "day", "at_risk", "resolved_count",
                          F.product(F.expr("1 - resolved_count / at_risk")).over(so_far).alias("share_open"))
