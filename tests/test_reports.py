"""Production, sales, maintenance and finance reports on small rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from proculus.plans import finance, maintenance, orders, questions

JAN, FEB = dt.date(2025, 1, 1), dt.date(2025, 2, 1)


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_production_reports(spark):
    made = spark.createDataFrame(
        [("RELEASED", "1", "A", 10.0, 5.0, 50.0, True, 4), ("RELEASED", "1", "B", 20.0, 20.0, 100.0, False, 7), ("RELEASED", "1", "B", 5.0, None, None, True, None),
         ("CLOSED", "2", "A", 1.0, 1.0, 100.0, False, 1)],
        "order_status string, plant string, material_number string, total_quantity double, confirmed_yield_qty double, completion_pct double, is_overdue boolean, planned_duration_days int")
    assert rows(orders.production_status_report(made)) == [("CLOSED", "2", 1, 1, 1.0, 1.0, 100.0, 0, 1.0), ("RELEASED", "1", 3, 2, 35.0, 25.0, 75.0, 2, 5.5)]
    items = spark.createDataFrame(
        [("RELEASED", "1", "10", "A", 10.0, 50.0, 40.0, 3, True), ("RELEASED", "1", "10", "B", 20.0, 100.0, 60.0, 4, True), ("RELEASED", "1", "11", "B", 30.0, None, None, None, False)],
        "order_status string, plant string, manufacturing_order string, material_number string, planned_quantity double, completion_pct double, yield_rate_pct double, schedule_variance_days int, is_late boolean")
    assert rows(orders.schedule_adherence_report(items)) == [("RELEASED", "1", 2, 2, 20.0, 75.0, 50.0, 3.5, 1)]


def test_manufacturing_datasets(spark):
    mart = spark.createDataFrame(
        [("A", "1", "RELEASED", 40.0, 2, 5, -3.0, "SUPPLY GAP", 10.0, 0.0, 0.0, 9.0), ("A", "1", "CLOSED", 100.0, 1, 1, -3.0, "SUPPLY GAP", 10.0, 0.0, 0.0, 9.0),
         ("B", "1", "CLOSED", 90.0, 0, 4, 5.0, "SUPPLY ADEQUATE", 100.0, 1.5, 80.0, 0.0)],
        "material_number string, plant string, order_status string, avg_completion_pct double, overdue_orders long, production_orders long, supply_balance double, "
        "supply_status string, fulfillment_pct double, avg_defect_rate_pct double, avg_quality_score double, open_demand double")
    assert rows(orders.overdue_production(mart)) == [("A", "1", 3, 6, 10.0)]
    assert [(r[0], r[2], r[8], r[9]) for r in rows(orders.production_metrics(mart))] == [("A", "CLOSED", None, None), ("B", "CLOSED", 1.5, 80.0), ("A", "RELEASED", None, None)]
    stocked = mart.selectExpr("*", "0.0D available_stock", "6.0D planned_supply", "'HIGH' stockout_risk")
    assert rows(questions.supply_demand_gaps(stocked)) == [("A", "1", 0.0, 6.0, 9.0, -3.0, "HIGH", "SUPPLY GAP")]


def test_sales_reports(spark):
    sold = spark.createDataFrame(
        [(JAN, "G", "S", "1", "EUR", "1", "10", 5.0, 2.0, 100.0, 60.0, True), (JAN, "G", "S", "1", "EUR", "1", "20", 5.0, 5.0, 50.5, 0.0, True),
         (JAN, "G", "S", "1", "EUR", "2", "10", 9.0, 9.0, 9.0, 0.0, False), (FEB, None, "S", "1", "USD", "3", None, None, None, None, None, None)],
        "order_month_date date, material_group string, sales_org string, plant string, currency string, sales_order string, sales_order_item string, "
        "requested_qty double, open_demand_qty double, item_net_amount double, fulfillment_pct double, is_active boolean")
    assert rows(orders.demand_signal_report(sold)) == [(JAN, "G", "S", "1", "EUR", 1, 10.0, 7.0, 150.5, 30.0)]
    assert rows(orders.monthly_sales_report(sold)) == [(FEB, "USD", 1, 0, None, None, 0, None), (JAN, "EUR", 2, 3, 159.5, 20.0, 2, 7.0)]


def test_maintenance_reports(spark):
    notes = spark.createDataFrame(
        [("1", "HIGH", "H", True, 2.5, 4, True), ("1", "HIGH", "H", False, None, None, False), ("2", "LOW", "MIN", True, 30.0, 1, True)],
        "plant string, priority_level string, downtime_unit string, is_breakdown boolean, downtime_duration double, resolution_days int, is_completed boolean")
    assert rows(maintenance.downtime_report(notes)) == [("2", "LOW", "MIN", 1, 1, 30.0, 1.0, 1, 0), ("1", "HIGH", "H", 2, 1, 2.5, 4.0, 1, 1)]
    jobs = spark.createDataFrame([("TECO", "1", "E1", 3, 2023), ("TECO", "1", "E1", 4, 2025), ("REL", "1", None, None, None)],
                                 "order_status string, plant string, equipment string, scheduled_duration_days int, creation_year int")
    assert rows(maintenance.maintenance_status_report(jobs)) == [("REL", "1", 1, 0, None, None, None), ("TECO", "1", 2, 1, 3.5, 2023, 2025)]
    records = spark.createDataFrame([("V1", "G", "A", True, True, JAN), ("V1", "G", "A", None, False, FEB), ("V2", None, None, False, True, JAN)],
                                    "vendor_id string, material_group string, material_number string, is_regular_supplier boolean, is_active boolean, creation_date date")
    assert rows(maintenance.info_record_coverage(records)) == [("V1", "G", 2, 1, 1, 1, JAN, FEB), ("V2", None, 1, 0, 0, 1, JAN, JAN)]


def test_finance_reports(spark):
    planned = spark.createDataFrame([(JAN, "EUR", "C1", "1", 10.1, 20.2), (JAN, "EUR", "C2", "1", 5.0, 10.0), (FEB, "USD", "C1", "2", 1.0, 1.0)],
                                    "fiscal_period date, currency string, cost_center string, gl_account string, budget_amount double, budget_amount_usd double")
    assert rows(finance.budget_period_report(planned)) == [(JAN, "EUR", 2, 1, 15.1, 30.2), (FEB, "USD", 1, 1, 1.0, 1.0)]
    compared = spark.createDataFrame(
        [("OVER BUDGET", True, 2025, "C1", 100.0, 150.0, 50.0, 150.0), ("OVER BUDGET", True, 2025, "C1", 100.0, 130.0, 30.0, 130.0), ("NO ACTUALS YET", False, 2025, "C2", 9.0, 0.0, -9.0, 0.0)],
        "budget_status string, has_actuals boolean, fiscal_year int, cost_center string, budget_amount_usd double, actual_amount_usd double, variance_usd double, utilisation_pct double")
    assert rows(finance.budget_status_report(compared)) == [("NO ACTUALS YET", False, 2025, 1, 1, 9.0, 0.0, -9.0, 0.0), ("OVER BUDGET", True, 2025, 1, 2, 200.0, 280.0, 80.0, 140.0)]
    assert rows(questions.budget_overrun(compared)) == [("C1", 2025, 2, 200.0, 280.0, 80.0, 140.0)]
    posted = spark.createDataFrame(
        [("1000", 2024, "1", "C1", "10", JAN, "S", 5.5), ("1000", 2024, "1", "C1", "10", FEB, "H", 5.5), ("2000", 2024, "1", None, "20", None, "S", 1.0), ("2000", 2025, "1", "C1", "20", JAN, None, 7.0)],
        "company_code string, fiscal_year int, accounting_document string, cost_center string, gl_account string, posting_date date, debit_credit_code string, amount_usd double")
    assert rows(finance.journal_control_totals(posted)) == [(4, 3, 2, 1, 2, 2, JAN, FEB, 6.5, 5.5)]
