"""Production, sales, finance and maintenance tables on small rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import StructType

from proculus.plans import finance, maintenance, orders, vendor_matching
from proculus.sources.schemas import BUDGET_LINES, ENTITY_FIELDS, JOURNAL_LINES

AS_OF = dt.date(2025, 6, 30)


def day(text: str) -> str:
    """An ERP date."""
    return f"/Date({(dt.date.fromisoformat(text) - dt.date(1970, 1, 1)).days * 86_400_000})/"


def frame(spark, schema, *rows):
    schema = schema if isinstance(schema, StructType) else StructType(ENTITY_FIELDS[schema[0]][schema[1]])
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def rates(spark):
    return spark.createDataFrame([("USD", "INR", 80.0), ("usd", "EUR", 0.5)], "base_currency string, target_currency string, exchange_rate double")


def test_production_order_status_and_overdue(spark):
    base = {"Material": "M", "Plant": "P", "TotalQuantity": "200", "MfgOrderConfirmedYieldQty": "50", "MfgOrderPlannedEndDate": day("2025-06-29"), "OrderIsReleased": "X"}
    rows = frame(spark, ("order_extracts", "production_orders"),
                 {**base, "ManufacturingOrder": "1", "LastChangeDateTime": "/Date(1000+0000)/"},
                 {**base, "ManufacturingOrder": "1", "LastChangeDateTime": "/Date(2000+0000)/", "OrderIsClosed": "X"},
                 {**base, "ManufacturingOrder": "2"}, {**base, "ManufacturingOrder": "2"},
                 {**base, "ManufacturingOrder": "3", "OrderIsDeleted": "X"},
                 {**base, "ManufacturingOrder": "4", "OrderIsReleased": None, "TotalQuantity": "0", "MfgOrderPlannedEndDate": day("2025-06-30")},
                 {**base, "ManufacturingOrder": ""})
    got = {r.manufacturing_order: (r.order_status, r.completion_pct, r.is_overdue) for r in orders.production_orders(rows, AS_OF).collect()}
    assert got == {"1": ("CLOSED", 25.0, False), "2": ("RELEASED", 25.0, True), "4": ("UNKNOWN", 0.0, False)}


def test_production_items_late(spark):
    base = {"ManufacturingOrder": "1", "MfgOrderItemPlannedTotalQty": "10", "MfgOrderConfirmedYieldQty": "5", "MfgOrderItemGoodsReceiptQty": "4", "MfgOrderPlannedEndDate": day("2025-01-10")}
    rows = frame(spark, ("order_extracts", "production_order_items"), {**base, "ManufacturingOrderItem": "1", "MfgOrderItemActualDeliveryDate": day("2025-01-12")},
                 {**base, "ManufacturingOrderItem": "2"})
    got = sorted(tuple(r) for r in orders.production_order_items(rows).select("order_item", "completion_pct", "yield_rate_pct", "schedule_variance_days", "is_late").collect())
    assert got == [("1", 50.0, 40.0, 2, True), ("2", 50.0, 40.0, None, False)]


def sales(spark):
    heads = frame(spark, ("order_extracts", "sales_orders"), {"SalesOrder": "1", "RequestedDeliveryDate": day("2025-07-02")}, {"SalesOrder": "2"})
    items = frame(spark, ("order_extracts", "sales_order_items"),
                  {"SalesOrder": "1", "SalesOrderItem": "10", "Material": "M", "OriginalPlant": "P", "RequestedQuantity": "10", "ConfdDelivQtyInOrderQtyUnit": "8"},
                  {"SalesOrder": "1", "SalesOrderItem": "20", "Material": "M", "OriginalPlant": "P", "RequestedQuantity": "10", "SalesDocumentRjcnReason": "01"})
    plan = frame(spark, ("order_extracts", "sales_schedule_lines"), *[{"SalesOrder": "1", "SalesOrderItem": "10", "ScheduleLine": k, "DeliveredQtyInOrderQtyUnit": "2"} for k in ("1", "2", "2")])
    return heads, items, plan


def test_schedule_lines_do_not_multiply_sales_items(spark):
    got = orders.sales_orders(*sales(spark)).select("sales_order", "sales_order_item", "delivered_qty", "fulfillment_pct", "open_demand_qty", "is_active").collect()
    assert sorted(map(tuple, got), key=str) == [("1", "10", 4.0, 80.0, 2.0, True), ("1", "20", None, None, 10.0, False), ("2", None, None, None, None, None)]
    flat = {r.sales_order_item: (r.fulfillment_pct, r.open_demand_qty) for r in orders.sales_orders_by_delivery(*sales(spark)).collect()}
    assert flat == {"10": (40.0, 6.0), "20": (0.0, 10.0)}


def test_shortage_on_the_day_demand_exceeds_stock_and_receipts(spark):
    stock = spark.createDataFrame([("M", "P", 3.0), ("M", "P", 1.0), ("X", "P", 5.0)], "material_number string, plant string, available_qty double")
    planned = spark.createDataFrame([("M", "P", 1.0, dt.date(2025, 7, 1)), ("M", "P", -9.0, None), ("M", "P", 7.0, dt.date(2025, 7, 9))],
                                    "material_number string, plant string, open_quantity double, planned_end_date date")
    flat = orders.sales_orders_by_delivery(*sales(spark))
    assert orders.projected_shortages(flat, stock, planned, AS_OF).first().asDict() == {
        "material_number": "M", "plant": "P", "opening_stock": 4.0, "total_receipts": 8.0, "total_demand": 6.0, "lowest_balance": -1.0,
        "first_shortage_date": dt.date(2025, 7, 2), "first_shortage_qty": 1.0}


def test_supply_status_and_worst_risk(spark):
    production = spark.createDataFrame([("M", "P", s, 1.0, 1.0, 100.0, True, 3) for s in ("CLOSED", "CREATED")],
                                       "material_number string, plant string, order_status string, total_quantity double, confirmed_yield_qty double, completion_pct double, is_overdue boolean, planned_duration_days int")
    stock = spark.createDataFrame([("M", "P", 1.0, 1.0, "MEDIUM"), ("M", "P", 0.0, 0.0, "CRITICAL")], "material_number string, plant string, available_qty double, unrestricted_qty double, stockout_risk string")
    planned = spark.createDataFrame([], "material_number string, plant string, open_quantity double, planned_order string, planned_start_date date")
    lots = spark.createDataFrame([], "material_number string, plant string, defect_rate_pct double, quality_score double, is_accepted boolean")
    mart = orders.manufacturing_analytics(production, orders.sales_orders(*sales(spark)), stock, planned, lots)
    assert [(r.order_status, r.supply_balance, r.supply_status, r.stockout_risk) for r in mart.orderBy("order_status").collect()] == [
        (s, -1.0, "PARTIAL COVERAGE", "CRITICAL") for s in ("CLOSED", "CREATED")]
    report = orders.supply_status_report(mart).first()
    assert (report.mart_rows, report.material_plants, report.open_demand, report.overdue_orders) == (2, 1, 2.0, 2)


def test_budget_status_by_actuals(spark):
    accounts = {"A": 111, "B": 100, "C": 40, "D": 0}
    lines = frame(spark, BUDGET_LINES, *[{"cost_center": "CC", "gl_account": a, "fiscal_period": "2025-03", "budget_amount": "100", "currency": "usd"} for a in accounts],
                  {"cost_center": "", "fiscal_period": "2025-03"}, {"cost_center": "CC", "fiscal_period": ""})
    posted = {"CompanyCode": "1", "FiscalYear": "2025", "FiscalPeriod": "003", "CostCenter": "CC", "TransactionCurrency": "USD", "LedgerGLLineItem": "1"}
    journal = frame(spark, JOURNAL_LINES, *[{**posted, "AccountingDocument": a, "GLAccount": a, "DebitCreditCode": "S", "AmountInTransactionCurrency": str(v + 5)} for a, v in accounts.items() if v],
                    *[{**posted, "AccountingDocument": a, "LedgerGLLineItem": "2", "GLAccount": a, "DebitCreditCode": "H", "AmountInTransactionCurrency": "5"} for a, v in accounts.items() if v],
                    {**posted, "AccountingDocument": "X", "GLAccount": "D", "FiscalPeriod": "013", "DebitCreditCode": "S", "AmountInTransactionCurrency": "9"})
    fx = rates(spark)
    mart = finance.budget_vs_actuals(finance.budget(lines, fx), finance.journal_entries(journal, fx))
    got = {r.gl_account: (r.actual_amount_usd, r.distinct_documents, r.budget_status, r.budget_band) for r in mart.collect()}
    assert got == {"A": (111.0, 1, "OVER BUDGET", "OVER BUDGET"), "B": (100.0, 1, "SIGNIFICANTLY UNDER", "ON TRACK"),
                   "C": (40.0, 1, "ON TRACK", "SIGNIFICANTLY UNDER"), "D": (0.0, 0, "NO ACTUALS YET", "NO ACTUALS YET")}


def test_unknown_debit_credit_code_counts_in_local_currency_only(spark):
    rows = frame(spark, JOURNAL_LINES, *[{"AccountingDocument": c, "DebitCreditCode": c, "AmountInTransactionCurrency": "5", "TransactionCurrency": "eur"} for c in ("S", "H", "Q")])
    got = {r.accounting_document: (r.signed_amount, r.signed_amount_usd) for r in finance.journal_entries(rows, rates(spark)).collect()}
    assert got == {"S": (5.0, 10.0), "H": (-5.0, -10.0), "Q": (5.0, 0.0)}


def test_maintenance_statuses_and_deleted_rows(spark):
    texts = {"1": "TECO CNF PRC", "2": "rel", "3": None, "4": "ODD"}
    rows = frame(spark, ("maintenance_extracts", "maintenance_orders"), *[{"MaintenanceOrder": k, "SystemStatusText": t} for k, t in texts.items()])
    assert {r.maintenance_order: r.order_status for r in maintenance.maintenance_orders(rows).collect()} == {"1": "TECO", "2": "RELEASED", "3": "UNKNOWN", "4": "ODD"}
    notes = frame(spark, ("maintenance_extracts", "maintenance_notifications"),
                  {"MaintenanceNotification": "1", "MaintPriority": "2", "NotificationCreationDate": day("2025-01-01"), "NotificationCompletionDate": day("2025-01-04")},
                  {"MaintenanceNotification": "2", "MaintPriority": "5", "MaintPriorityDesc": "Someday", "NotificationCompletionDate": ""}, {"MaintenanceNotification": "3", "IsDeleted": True})
    got = {r.notification: (r.priority_level, r.resolution_days, r.is_completed) for r in maintenance.maintenance_notifications(notes).collect()}
    assert got == {"1": ("HIGH", 3, True), "2": ("Someday", None, False)}
    records = frame(spark, ("maintenance_extracts", "info_records"), {"PurchasingInfoRecord": "1", "AvailabilityEndDate": day("2025-06-29")}, {"PurchasingInfoRecord": "2", "AvailabilityEndDate": ""})
    assert {r.info_record: r.is_active for r in maintenance.info_records(records, AS_OF).collect()} == {"1": False, "2": True}


def test_vendors_with_one_name(spark):
    names = {"V1": "Müller & Söhne", "V2": " MULLER   sohne.", "V3": "Sohne Muller", "V4": "--", "V5": "...", "V6": None}
    vendors = spark.createDataFrame(list(names.items()), "vendor_id string, vendor_name string")
    spend = spark.createDataFrame([("V1", 1.5), ("V1", 2.0), ("V3", 9.0)], "vendor_id string, total_spend_usd double")
    assert [tuple(r) for r in vendor_matching.duplicate_vendors(vendors, spend).collect()] == [("V1", ["V1", "V2"], 2, 3.5)]
