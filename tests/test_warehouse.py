"""Refreshes read what has landed, and the jobs over the marts give right rows in corner cases."""

from __future__ import annotations

import json
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from proculus import jobs
from proculus.functions import odata_date, odata_timestamp
from proculus.operators import rank_and_running_total
from proculus.plans import dashboards, marts
from proculus.sources import WAREHOUSE_EXTRACTS, read_extract
from proculus.warehouse import Warehouse


@pytest.fixture(scope="module")
def landing(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


def test_refresh_reads_replaced_files(spark, data_dir):
    landing = tempfile.mkdtemp(prefix="landing-")
    for name in WAREHOUSE_EXTRACTS:
        if name != "stock_positions":
            os.symlink(os.path.join(data_dir, "sf0.001", f"{name}.parquet"), os.path.join(landing, f"{name}.parquet"))
    schema = read_extract(spark, os.path.join(data_dir, "odd"), "stock_positions").schema
    kinds = {"MatlWrhsStkQtyInMatlBaseUnit": "7", "InventoryStockType": "01"}

    def land(quantity: str) -> None:
        row = [{**{f.name: "A" for f in schema}, **kinds, "MatlWrhsStkQtyInMatlBaseUnit": quantity}]
        spark.createDataFrame(row, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, "stock_positions"))

    for quantity in ("7", "8"):  # files of one size
        land(quantity)
        assert jobs.inventory_snapshot(spark, landing).first().unrestricted_qty == float(quantity)
        Warehouse(spark, landing).refresh()
        assert spark.table("silver.inventory").first().unrestricted_qty == float(quantity)


def test_spend_adds_up_lines_before_it_joins_vendors(spark, landing):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        wh = Warehouse(spark, landing)
        po, vendors = (getattr(wh, n).checkpoint() for n in ("purchase_orders", "vendors"))
        plan = marts.spend_analytics(po, vendors, wh.raw.fx_rates)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    steps = [line for line in plan.splitlines() if "Aggregate [" in line or "Join LeftOuter, (vendor_id" in line]
    joined = next(k for k, line in enumerate(steps) if "Join" in line)
    assert any("Aggregate" in line for line in steps[:joined]) and any("Aggregate" in line for line in steps[joined:])


def test_dates_out_of_range_are_null(spark):
    rows = [("/Date(99999999999999999)/",), ("/Date(-99999999999999999+0000)/",), ("/Date(999999999999999999999999)/",), ("/Date(0)/",)]
    df = spark.createDataFrame(rows, "d string")
    got = df.select(odata_date("d"), odata_date(F.col("d")), odata_timestamp("d").cast("date")).collect()
    assert [r[0] is None and r[1] is None and r[2] is None for r in got] == [True, True, True, False]


def test_null_values_share_the_last_rank(spark):
    rows = [(k, Decimal(v) if v is not None else None) for k, v in enumerate([5, 9, None, -3, None, 5, None, None])]
    df = spark.createDataFrame(rows, "id int, spend decimal(20,2)")
    for ranges in (1, 3, 8):
        got = {r.id: (r["rank"], r.running_total, r.grand_total) for r in rank_and_running_total(df, "spend", "id", ranges=ranges).collect()}
        assert [got[k][0] for k in range(8)] == [2, 1, 5, 4, 5, 2, 5, 5]
        assert got[2][1] == got[7][1] == got[7][2] == 16 and got[3][1] == 16 and got[5][1] == 19


def test_dashboard_without_datasets_and_with_null_fields(spark):
    assert dashboards.complete_dashboard(spark, {}, ["manufacturing"]).collect() == []
    one = spark.createDataFrame([(1, None)], "a int, b string")
    row = dashboards.complete_dashboard(spark, {"spend_by_vendor": one}, ["spend", "unknown"]).first()
    assert json.loads(row.payload) == {"a": 1, "b": None}


def test_catalog_sql_runs_and_returns_the_rows_it_promises(spark, landing):
    rows = jobs.question_catalog(spark, landing).collect()
    assert len(rows) == 8
    assert next(r for r in rows if r.question_id == "monthly_spend_trend").answer_rows > 0
    for row in rows:
        if row.question_id in ("monthly_spend_trend", "top_vendors_by_spend"):
            assert jobs.run_query(spark, landing, row.sql_text, 100_000).count() == row.answer_rows


def test_user_query_may_end_in_a_comment(spark, landing):
    assert jobs.run_query(spark, landing, "SELECT vendor_id FROM vendors -- all of them", 3).count() == 3


def test_every_dashboard_section_has_rows(spark, data_dir):
    got = jobs.complete_dashboard(spark, os.path.join(data_dir, "sf0.01")).select("section", "dataset").distinct().collect()
    assert {tuple(r) for r in got} == {(section, name) for section, names in dashboards.SECTIONS.items() for name in names}


def test_supply_gaps_have_one_row_per_material_and_plant(spark, data_dir):
    got = [(r.material_number, r.plant) for r in jobs.supply_demand_gaps(spark, os.path.join(data_dir, "sf0.01")).collect()]
    assert got and len(got) == len(set(got))


def test_catalog_counts_answers_as_the_jobs_give_them(spark, data_dir):
    landing = os.path.join(data_dir, "sf0.01")
    counted = {r.question_id: r.answer_rows for r in jobs.question_catalog(spark, landing).collect()}
    for name in ("critical_stock_materials", "supply_demand_gaps", "top_vendors_by_spend", "quality_failing_vendors", "monthly_spend_trend",
                 "vendor_performance_comparison"):
        assert counted[name] == getattr(jobs, name)(spark, landing).count(), name
    text = jobs.question_catalog(spark, "/no/such/folder", count_answers=False)
    assert "answer_rows" not in text.columns and text.count() == len(counted)
