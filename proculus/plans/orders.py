"""Production and sales orders, and the manufacturing mart that sets supply against demand.

Extract rows become typed rows, one per order or order item.  The mart adds
up production, demand, stock, planned supply and quality per material and
plant before it joins them, so no join multiplies rows and a material that
holds much of the data arrives as one partial sum per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proculus.functions.dates import odata_date_sql, odata_millis_sql
from proculus.functions.sqltext import ident
from proculus.operators import Sql, keep_first, top_k
from proculus.plans.conform import _b, _date_sql, _dec_sql, _num

#: Status flags of a production order, most advanced first, and the status each one stands for.
PRODUCTION_STATUSES = {
    "OrderIsClosed": "CLOSED",
    "OrderIsTechnicallyCompleted": "TECO",
    "OrderIsConfirmed": "CONFIRMED",
    "OrderIsDelivered": "DELIVERED",
    "OrderIsPartiallyDelivered": "PARTIALLY DELIVERED",
    "OrderIsReleased": "RELEASED",
    "OrderIsCreated": "CREATED",
}

#: Stock-out risks from mildest to worst.
RISKS = ("LOW", "MEDIUM", "HIGH", "CRITICAL")


def flag_sql(name: str) -> str:
    """SQL text: true when the ERP flag in column ``name`` is set (``X``)."""
    return f"coalesce(upper(trim({ident(name)})) = 'X', false)"


def share_sql(part: str, whole: str) -> str:
    """SQL text: ``part`` in percent of ``whole``, 0 where there is nothing to reach."""
    return f"CASE WHEN {whole} > 0 THEN round({part} / {whole} * 100, 2) ELSE 0.0D END"


def _status_sql(flags: dict[str, str]) -> str:
    return "CASE " + " ".join(f"WHEN {flag_sql(c)} THEN '{s}'" for c, s in flags.items()) + " ELSE 'UNKNOWN' END"


# --------------------------------------------------------------------------- production

def production_orders(headers: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One row per production order (latest change) that is not deleted, with status, completion and overdue mark."""
    best = keep_first(headers.where(f"{_b('ManufacturingOrder')} IS NOT NULL"), ["ManufacturingOrder"],
                      [Sql(f"-({odata_millis_sql('LastChangeDateTime')})")] + headers.columns)
    live = best.where(f"NOT {flag_sql('OrderIsDeleted')} AND NOT {flag_sql('OrderIsMarkedForDeletion')}")
    total, done = _num("TotalQuantity"), _num("MfgOrderConfirmedYieldQty")
    typed = live.selectExpr(
        f"{_b('ManufacturingOrder')} AS manufacturing_order",
        f"{_b('ManufacturingOrderType')} AS order_type",
        f"{_b('Material')} AS material_number",
        f"{_b('Plant')} AS plant",
        f"{total} AS total_quantity",
        f"{done} AS confirmed_yield_qty",
        f"{_num('MfgOrderPlannedScrapQty')} AS planned_scrap_qty",
        f"{_b('ProductionUnit')} AS production_unit",
        *[f"{flag_sql(c)} AS {'is_' + s.lower().replace(' ', '_')}" for c, s in PRODUCTION_STATUSES.items()],
        f"{flag_sql('OrderIsLocked')} AS is_locked",
        f"{_status_sql(PRODUCTION_STATUSES)} AS order_status",
        f"{share_sql(done, total)} AS completion_pct",
        f"{odata_date_sql('MfgOrderPlannedStartDate')} AS planned_start_date",
        f"{odata_date_sql('MfgOrderPlannedEndDate')} AS planned_end_date",
        f"{odata_date_sql('MfgOrderScheduledStartDate')} AS scheduled_start_date",
        f"{odata_date_sql('MfgOrderScheduledEndDate')} AS scheduled_end_date",
        f"{odata_date_sql('MfgOrderCreationDate')} AS creation_date",
    )
    return typed.selectExpr(
        "*",
        "datediff(scheduled_end_date, planned_end_date) AS schedule_vs_plan_days",
        f"datediff(planned_end_date, {_date_sql(as_of)}) AS days_until_planned_end",
        "datediff(planned_end_date, planned_start_date) AS planned_duration_days",
        f"coalesce(planned_end_date < {_date_sql(as_of)} AND NOT is_teco AND NOT is_closed, false) AS is_overdue",
    )


def production_order_items(items: DataFrame) -> DataFrame:
    """One row per production order item with completion, yield rate, days behind plan and a late flag."""
    best = keep_first(items.where(f"{_b('ManufacturingOrder')} IS NOT NULL"), ["ManufacturingOrder", "ManufacturingOrderItem"])
    planned = _num("MfgOrderItemPlannedTotalQty")
    steps = {c: s for c, s in PRODUCTION_STATUSES.items() if s != "PARTIALLY DELIVERED"}
    return best.selectExpr(
        f"{_b('ManufacturingOrder')} AS manufacturing_order",
        f"{_b('ManufacturingOrderItem')} AS order_item",
        f"{_b('Material')} AS material_number",
        f"{_b('Plant')} AS plant",
        f"{_b('WorkCenter')} AS work_center",
        f"{planned} AS planned_quantity",
        f"{_num('MfgOrderConfirmedYieldQty')} AS confirmed_yield_qty",
        f"{_num('MfgOrderItemGoodsReceiptQty')} AS goods_receipt_qty",
        f"{_status_sql(steps)} AS order_status",
        f"{share_sql(_num('MfgOrderConfirmedYieldQty'), planned)} AS completion_pct",
        f"{share_sql(_num('MfgOrderItemGoodsReceiptQty'), planned)} AS yield_rate_pct",
        f"{odata_date_sql('MfgOrderPlannedStartDate')} AS planned_start_date",
        f"{odata_date_sql('MfgOrderPlannedEndDate')} AS planned_end_date",
        f"{odata_date_sql('MfgOrderItemActualDeliveryDate')} AS actual_delivery_date",
    ).selectExpr("*", "datediff(actual_delivery_date, planned_end_date) AS schedule_variance_days",
                 "coalesce(actual_delivery_date > planned_end_date, false) AS is_late")


# --------------------------------------------------------------------------- sales

def _sales_lines(headers: DataFrame, items: DataFrame, schedules: DataFrame) -> DataFrame:
    """Current headers with their items (none: one row without item) and what the schedule lines delivered."""
    h = keep_first(headers.where(f"{_b('SalesOrder')} IS NOT NULL"), ["SalesOrder"],
                   [Sql(f"-({odata_millis_sql('LastChangeDateTime')})")] + headers.columns)
    h = h.selectExpr(
        f"{_b('SalesOrder')} AS sales_order",
        f"{_b('SalesOrderType')} AS order_type",
        f"{_b('SalesOrganization')} AS sales_org",
        f"{_b('SoldToParty')} AS customer_id",
        f"upper({_b('TransactionCurrency')}) AS currency",
        f"{_num('TotalNetAmount')} AS order_net_amount",
        f"{odata_date_sql('CreationDate')} AS order_date",
        f"{odata_date_sql('RequestedDeliveryDate')} AS requested_delivery_date")
    i = keep_first(items, ["SalesOrder", "SalesOrderItem"]).selectExpr(
        f"{_b('SalesOrder')} AS sales_order",
        f"{_b('SalesOrderItem')} AS sales_order_item",
        f"{_b('Material')} AS material_number",
        f"{_b('MaterialGroup')} AS material_group",
        f"{_b('OriginalPlant')} AS plant",
        f"{_b('OrderQuantityUnit')} AS qty_unit",
        f"{_num('RequestedQuantity')} AS requested_qty",
        f"{_num('ConfdDelivQtyInOrderQtyUnit')} AS confirmed_qty",
        f"{_num('NetAmount')} AS item_net_amount",
        f"{_b('SalesDocumentRjcnReason')} AS rejection_reason",
        f"{_b('SalesDocumentRjcnReason')} IS NULL AS is_active")
    s = (schedules.distinct()
         .selectExpr(f"{_b('SalesOrder')} AS sales_order", f"{_b('SalesOrderItem')} AS sales_order_item",
                     f"{_dec_sql('DeliveredQtyInOrderQtyUnit')} AS _qty",
                     f"{odata_date_sql('ConfirmedDeliveryDate')} AS _date")
         .groupBy("sales_order", "sales_order_item")
         .agg(F.expr("CAST(sum(_qty) AS DOUBLE) AS delivered_qty"), F.expr("max(_date) AS confirmed_delivery_date")))
    return h.join(i, "sales_order", "left").join(s, ["sales_order", "sales_order_item"], "left")


def _with_demand(lines: DataFrame, served: str) -> DataFrame:
    """Fulfilment and open demand by the quantity in column ``served``, and the parts of the order date."""
    return lines.selectExpr(
        "*",
        f"CASE WHEN sales_order_item IS NOT NULL THEN {share_sql(served, 'requested_qty')} END AS fulfillment_pct",
        f"requested_qty - coalesce({served}, 0.0D) AS open_demand_qty",
        "year(order_date) AS order_year", "month(order_date) AS order_month",
        "CAST(date_trunc('MONTH', order_date) AS DATE) AS order_month_date")


def sales_orders(headers: DataFrame, items: DataFrame, schedules: DataFrame) -> DataFrame:
    """One row per sales order item; fulfilment and open demand count what is confirmed. Orders without items stay."""
    return _with_demand(_sales_lines(headers, items, schedules), "confirmed_qty").drop("confirmed_delivery_date")


def sales_orders_by_delivery(headers: DataFrame, items: DataFrame, schedules: DataFrame) -> DataFrame:
    """One row per sales order item; fulfilment and open demand count what is delivered (nothing yet: 0), with days of delay promised."""
    lines = _sales_lines(headers, items, schedules).where("sales_order_item IS NOT NULL")
    return _with_demand(lines, "coalesce(delivered_qty, 0.0D)").selectExpr(
        "*", "datediff(confirmed_delivery_date, requested_delivery_date) AS delivery_date_variance_days")


# --------------------------------------------------------------------------- manufacturing mart

def manufacturing_analytics(production: DataFrame, sales: DataFrame, stock: DataFrame, planned: DataFrame,
                            lots: DataFrame) -> DataFrame:
    """Production per material, plant and status beside demand, stock, planned supply and quality.

    Material and plant measures repeat on each status of a material and
    plant, so they must not be added up over statuses.  The risk is the worst
    of the material's stock rows in the plant.
    """
    keys = ["material_number", "plant"]
    made = production.groupBy(*keys, "order_status").agg(
        F.expr("count(*) AS production_orders"),
        F.expr("CAST(sum(CAST(total_quantity AS DECIMAL(28,6))) AS DOUBLE) AS production_planned_qty"),
        F.expr("CAST(sum(CAST(confirmed_yield_qty AS DECIMAL(28,6))) AS DOUBLE) AS production_confirmed_qty"),
        F.expr("round(avg(completion_pct), 2) AS avg_completion_pct"),
        F.expr("count_if(is_overdue) AS overdue_orders"),
        F.expr("round(avg(planned_duration_days), 1) AS avg_duration_days"))
    wanted = sales.where("is_active").groupBy(*keys).agg(
        F.expr("CAST(sum(CAST(requested_qty AS DECIMAL(28,6))) AS DOUBLE) AS demand_qty"),
        F.expr("CAST(sum(CAST(delivered_qty AS DECIMAL(28,6))) AS DOUBLE) AS delivered_qty"),
        F.expr("CAST(sum(CAST(open_demand_qty AS DECIMAL(28,6))) AS DOUBLE) AS open_demand"),
        F.expr("count(DISTINCT sales_order) AS sales_orders"),
        F.expr("round(avg(fulfillment_pct), 2) AS fulfillment_pct"))
    ranks = "array(" + ", ".join(f"'{r}'" for r in RISKS) + ")"
    held = stock.groupBy(*keys).agg(
        F.expr("CAST(sum(CAST(available_qty AS DECIMAL(28,6))) AS DOUBLE) AS available_stock"),
        F.expr("CAST(sum(CAST(unrestricted_qty AS DECIMAL(28,6))) AS DOUBLE) AS unrestricted_stock"),
        F.expr(f"max_by(stockout_risk, array_position({ranks}, stockout_risk)) AS stockout_risk"))
    coming = planned.groupBy(*keys).agg(
        F.expr("CAST(sum(CAST(open_quantity AS DECIMAL(28,6))) AS DOUBLE) AS planned_supply"),
        F.expr("count(DISTINCT planned_order) AS planned_orders"),
        F.expr("min(planned_start_date) AS next_planned_start"))
    checked = lots.groupBy(*keys).agg(
        F.expr("round(avg(defect_rate_pct), 4) AS avg_defect_rate_pct"),
        F.expr("round(avg(quality_score), 1) AS avg_quality_score"),
        F.expr("count(*) AS inspections"),
        F.expr("round(count_if(is_accepted) * 100.0D / count(*), 2) AS acceptance_rate_pct"))
    rows = made.join(wanted, keys, "full")
    for side in (held, coming, checked):
        rows = rows.join(side, keys, "left")
    amounts = ["production_planned_qty", "production_confirmed_qty", "avg_completion_pct", "demand_qty", "delivered_qty",
               "open_demand", "fulfillment_pct", "available_stock", "unrestricted_stock", "planned_supply",
               "avg_defect_rate_pct", "acceptance_rate_pct"]
    counts = ["production_orders", "overdue_orders", "sales_orders", "planned_orders", "inspections"]
    full = rows.selectExpr(
        *keys, "order_status",
        *[f"coalesce({c}, 0L) AS {c}" for c in counts], *[f"coalesce({c}, 0.0D) AS {c}" for c in amounts],
        "avg_duration_days", "avg_quality_score", "next_planned_start", "coalesce(stockout_risk, 'UNKNOWN') AS stockout_risk")
    return full.selectExpr("*", "round(available_stock + planned_supply - open_demand, 3) AS supply_balance").selectExpr(
        "*", "CASE WHEN supply_balance >= 0 THEN 'SUPPLY ADEQUATE' WHEN available_stock > 0 THEN 'PARTIAL COVERAGE' "
             "ELSE 'SUPPLY GAP' END AS supply_status")


def production_metrics(mfg: DataFrame) -> DataFrame:
    """Completion, overdue orders, balance, fulfilment and quality per mart row; unmeasured quality is NULL."""
    return mfg.selectExpr(
        "material_number", "plant", "order_status", "avg_completion_pct", "overdue_orders", "supply_balance", "supply_status",
        "fulfillment_pct", "nullif(avg_defect_rate_pct, 0) AS avg_defect_rate_pct",
        "nullif(avg_quality_score, 0) AS avg_quality_score", "open_demand",
    ).orderBy(F.desc("avg_completion_pct"), "material_number", "plant", "order_status")


def overdue_production(mfg: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` materials and plants with the most overdue production orders."""
    late = mfg.groupBy("material_number", "plant").agg(
        F.sum("overdue_orders").alias("overdue_orders"), F.sum("production_orders").alias("production_orders"),
        F.first("fulfillment_pct").alias("fulfillment_pct")).where("overdue_orders > 0")
    return top_k(late, [F.desc("overdue_orders"), F.asc_nulls_last("material_number"), F.asc_nulls_last("plant")], n)


# --------------------------------------------------------------------------- shortages

def projected_shortages(sales: DataFrame, stock: DataFrame, planned: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Stock carried forward day by day through planned receipts and open customer orders, per material and plant.

    Overdue and undated quantities count on ``as_of``.  Receipts and demand
    are added up per day first, so a running balance covers at most one row
    for each day of the horizon, however many orders a material has.
    """
    day = _date_sql(as_of)
    keys = ["material_number", "plant"]
    known = "material_number IS NOT NULL AND plant IS NOT NULL"
    demand = (sales.where(f"is_active AND open_demand_qty > 0 AND {known}")
              .selectExpr(*keys, f"greatest({day}, requested_delivery_date) AS day", "CAST(open_demand_qty AS DECIMAL(28,6)) AS demand"))
    receipts = (planned.where(f"open_quantity > 0 AND {known}")
                .selectExpr(*keys, f"greatest({day}, planned_end_date) AS day", "CAST(open_quantity AS DECIMAL(28,6)) AS receipt"))
    held = stock.where(known).selectExpr(*keys, f"{day} AS day", "CAST(available_qty AS DECIMAL(28,6)) AS opening")
    # Every key with demand has a row on the first day, when the opening stock may already be short.
    rows = demand.select(*keys).distinct().selectExpr(*keys, f"{day} AS day")
    for part in (demand, receipts, held):
        rows = rows.unionByName(part, allowMissingColumns=True)
    days = rows.groupBy(*keys, "day").agg(*[F.expr(f"coalesce(sum({c}), 0) AS {c}") for c in ("opening", "receipt", "demand")])
    so_far = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    change = F.expr("CAST(opening + receipt - demand AS DECIMAL(28,6))")
    balance = days.withColumn("balance", F.round(F.sum(change).over(so_far), 3))
    short = "CASE WHEN balance < 0 THEN day END"
    return (balance.groupBy(*keys)
            .agg(F.expr("CAST(sum(opening) AS DOUBLE) AS opening_stock"),
                 F.expr("CAST(sum(receipt) AS DOUBLE) AS total_receipts"),
                 F.expr("CAST(sum(demand) AS DOUBLE) AS total_demand"),
                 F.expr("CAST(min(balance) AS DOUBLE) AS lowest_balance"),
                 F.expr(f"min({short}) AS first_shortage_date"),
                 F.expr(f"CAST(-min_by(balance, {short}) AS DOUBLE) AS first_shortage_qty"))
            .where("total_demand > 0"))


# --------------------------------------------------------------------------- reports

def production_status_report(production: DataFrame) -> DataFrame:
    """Orders, materials, quantities, completion, overdue orders and duration per status and plant."""
    return production.groupBy("order_status", "plant").agg(
        F.expr("count(*) AS orders"), F.expr("count(DISTINCT material_number) AS materials"),
        F.expr("CAST(sum(CAST(total_quantity AS DECIMAL(28,6))) AS DOUBLE) AS planned_qty"),
        F.expr("CAST(sum(CAST(confirmed_yield_qty AS DECIMAL(28,6))) AS DOUBLE) AS confirmed_qty"),
        F.expr("round(avg(completion_pct), 2) AS avg_completion_pct"), F.expr("count_if(is_overdue) AS overdue_orders"),
        F.expr("round(avg(planned_duration_days), 1) AS avg_duration_days")).orderBy("order_status", "plant")


def schedule_adherence_report(items: DataFrame) -> DataFrame:
    """Orders, materials, mean quantity, completion, yield, schedule variance and late orders per status and plant."""
    means = ("planned_quantity", "completion_pct", "yield_rate_pct", "schedule_variance_days")
    return items.groupBy("order_status", "plant").agg(
        F.expr("count(DISTINCT manufacturing_order) AS orders"), F.expr("count(DISTINCT material_number) AS materials"),
        *[F.expr(f"round(avg({c}), 2) AS avg_{c}") for c in means],
        F.expr("count(DISTINCT CASE WHEN is_late THEN manufacturing_order END) AS late_orders")).orderBy("order_status", "plant")


def demand_signal_report(sales: DataFrame, n: int = 30) -> DataFrame:
    """Active demand per month, material group, sales organisation, plant and currency; the latest ``n`` groups."""
    keys = ["order_month_date", "material_group", "sales_org", "plant", "currency"]
    g = sales.where("is_active").groupBy(*keys).agg(
        F.expr("count(DISTINCT sales_order) AS orders"),
        F.expr("CAST(sum(CAST(requested_qty AS DECIMAL(28,6))) AS DOUBLE) AS requested_qty"),
        F.expr("CAST(sum(CAST(open_demand_qty AS DECIMAL(28,6))) AS DOUBLE) AS open_demand"),
        F.expr("CAST(sum(CAST(item_net_amount AS DECIMAL(28,2))) AS DOUBLE) AS net_amount"),
        F.expr("round(avg(fulfillment_pct), 2) AS avg_fulfillment_pct"))
    return top_k(g, [F.desc_nulls_last("order_month_date"), F.desc_nulls_last("open_demand"), *[F.asc_nulls_last(k) for k in keys[1:]]], n)


def monthly_sales_report(sales: DataFrame) -> DataFrame:
    """Orders, lines, amount, fulfilment, active lines and open demand per month and currency."""
    return sales.groupBy("order_month_date", "currency").agg(
        F.expr("count(DISTINCT sales_order) AS orders"), F.expr("count(sales_order_item) AS lines"),
        F.expr("CAST(sum(CAST(item_net_amount AS DECIMAL(28,2))) AS DOUBLE) AS net_amount"),
        F.expr("round(avg(fulfillment_pct), 2) AS avg_fulfillment_pct"), F.expr("count_if(is_active) AS active_lines"),
        F.expr("CAST(sum(CASE WHEN is_active THEN CAST(open_demand_qty AS DECIMAL(28,6)) END) AS DOUBLE) AS open_demand"),
    ).orderBy(F.desc_nulls_last("order_month_date"), "currency")


def supply_status_report(mfg: DataFrame) -> DataFrame:
    """Materials and plants, planned production, open demand, stock and overdue orders per supply status and risk.

    Figures that repeat on each order status of a material and plant count once.
    """
    once = mfg.groupBy("material_number", "plant", "supply_status", "stockout_risk").agg(
        F.sum("production_planned_qty").alias("production"), F.sum("overdue_orders").alias("overdue"),
        F.max("open_demand").alias("demand"), F.max("available_stock").alias("stock"), F.count(F.lit(1)).alias("n"))
    return once.groupBy("supply_status", "stockout_risk").agg(
        F.sum("n").alias("mart_rows"), F.count(F.lit(1)).alias("material_plants"),
        *[F.expr(f"CAST(sum(CAST({c} AS DECIMAL(28,3))) AS DOUBLE) AS {name}") for c, name in (
            ("production", "planned_production_qty"), ("demand", "open_demand"), ("stock", "available_stock"))],
        F.sum("overdue").alias("overdue_orders")).orderBy("supply_status", "stockout_risk")
