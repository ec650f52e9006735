"""Purchasing, stock and visit analyses on small made-up rows, against plain loops and hand-worked values."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from proculus.operators.fx import with_usd_rate_on
from proculus.plans.conform import movements_by_group
from proculus.plans.extract_checks import failing_rows, gate_report
from proculus.plans.finance import budget_file_lines
from proculus.plans.maintenance import resolution_curve
from proculus.plans.purchasing import header_history, materials_ordered_together
from proculus.plans.visits import visits
from proculus.sources import RAW_SCHEMAS, read_csv_records
from proculus.sources.schemas import EVENTS
from proculus.streaming import current_material_documents, current_visits, start_event_ingest

AS_OF = dt.date(2025, 6, 30)
DOCUMENTS = ("material_number string, plant string, base_unit string, company_currency string, posting_date date, doc_year string, "
             "material_doc string, doc_item string, movement_direction string, movement_type string, quantity double, amount_company_currency double")


def test_materials_ordered_together_equal_count_of_all_sets(spark):
    pick, orders = random.Random(3), []
    for _ in range(60):
        orders.append({m for m in "ABCDEF" if pick.random() < 0.35} | ({"A", "B", "C"} if pick.random() < 0.3 else set()))
    rows = [(str(k), m) for k, order in enumerate(orders) for m in [*order, *order, None]]
    got = {(tuple(r.with_materials), r.material_number): tuple(r)[2:] for r in materials_ordered_together(spark.createDataFrame(rows, "po_number string, material_number string"), least_share=0.15).collect()}
    orders = [o for o in orders if o]
    n = len(orders)
    counts = Counter(s for o in orders for size in range(1, 7) for s in itertools.combinations(sorted(o), size))
    want = {}
    for items, count in counts.items():
        if len(items) > 1 and count >= 5 and count >= 0.15 * n:
            for m in items:
                others = tuple(x for x in items if x != m)
                want[others, m] = (count, count / n, count / counts[others], count / counts[others] / (counts[m,] / n))
    assert any(len(items) > 1 for items, _ in want)
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)
    assert materials_ordered_together(spark.createDataFrame([], "po_number string, material_number string")).count() == 0


def test_header_versions(spark):
    names = RAW_SCHEMAS["po_headers"].names

    def row(change, **fields):
        given = {"PurchaseOrder": "1", "Supplier": "V1", "PaymentTerms": "N30", "LastChangeDateTime": f"/Date({change})/"} | fields
        return tuple(given.get(c) for c in names)

    rows = [row(3000, PaymentTerms="N60"), row(1000), row(2000), row(2000), row(4000, PaymentTerms="N60", PurchasingProcessingStatus="05"),
            row(5000, PaymentTerms=None, Supplier="V2"), row("x"), row(1000, PurchaseOrder=" "), row(9000, PurchaseOrder="2")]
    got = header_history(spark.createDataFrame(rows, RAW_SCHEMAS["po_headers"])).selectExpr(
        "po_number", "payment_terms", "unix_millis(valid_from) a", "unix_millis(valid_to) b", "is_current", "changed_fields").orderBy("po_number", "a").collect()
    assert [tuple(r) for r in got] == [
        ("1", "N30", 1000, 3000, False, []), ("1", "N60", 3000, 5000, False, ["payment_terms"]),
        ("1", None, 5000, None, True, ["payment_terms", "vendor_id"]), ("2", "N30", 9000, None, True, [])]


def test_rate_of_the_day(spark):
    day = lambda n: dt.date(2025, 1, n)
    fx = spark.createDataFrame([("usd", "eur", 0.9, day(10)), ("USD", "EUR", 0.8, day(10)), ("USD", "EUR", 0.5, day(20)), ("USD", "INR", 80.0, day(5)),
                                ("EUR", "GBP", 9.0, day(1))], "base_currency string, target_currency string, exchange_rate double, rate_date date")
    rows = [(1, "EUR", day(1)), (2, "EUR", day(19)), (3, "eur", day(20)), (4, "USD", day(1)), (5, "GBP", day(9)), (6, None, day(9)), (7, "EUR", None)]
    got = with_usd_rate_on(spark.createDataFrame(rows, "id int, currency string, day date"), "currency", "day", fx).orderBy("id").collect()
    assert [r.usd_rate for r in got] == [0.9, 0.9, 0.5, 1.0, 80.0, 80.0, None]


def test_resolution_curve_of_a_worked_example(spark):
    start = dt.date(2025, 6, 20)
    after = lambda days: start + dt.timedelta(days=days)
    # Resolved after 2, 2 and 5 days; open and watched for 10 and 3 days; one completed only after the day of the report.
    rows = [("HIGH", start, after(2)), ("High", start, after(2)), ("HIGH", start, after(5)), ("HIGH", start, None), ("HIGH", after(7), after(30)),
            ("LOW", start, after(-3)), ("LOW", after(20), after(21)), ("LOW", None, after(1))]
    got = resolution_curve(spark.createDataFrame(rows, "priority_level string, creation_date date, completion_date date"), AS_OF).orderBy("priority_level", "day").collect()
    assert [tuple(r) for r in got] == [("HIGH", 2, 5, 2, pytest.approx(3 / 5)), ("HIGH", 5, 2, 1, pytest.approx(3 / 10)), ("LOW", 0, 1, 1, 0.0)]


def test_budget_files_with_bad_lines(spark, tmp_path):
    columns = RAW_SCHEMAS["budget_lines"].names
    head = ",".join(columns)
    good = 'CC1,"Tools, ""north""\nhall",0051,Energy,2024-02,10.50,EUR,1010,1000'
    lines = [good, good, "CC1,x,0051,Energy,2024-02,1", "garbage", '""', " ,x,1,y,2024-02,1,EUR,1,1", "CC1,x,1,y,2024-13,1,EUR,1,1",
             "CC1,x,1,y,2024-02,NaN,EUR,1,1", "CC1,x,1,y,2024-02,1,EUR,1,1,more", ",,,,,,,,", "CC2,é,007, y ,2024-03,-3,,1,1"]
    for folder, part in (("a", lines[:6]), ("a/b", lines[6:])):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "budget.csv").write_text("\n".join([head, *part]) + ("\n" if folder == "a" else ""), encoding="utf-8")
    got = [tuple(r) for r in budget_file_lines(read_csv_records(spark, str(tmp_path), columns)).collect()]
    loaded = sorted(r[:9] for r in got if r[9] is None)
    feb = ("CC1", 'Tools, "north"\nhall', "0051", "Energy", dt.date(2024, 2, 1), 10.5, "EUR", "1010", "1000")
    assert loaded == [feb, feb, ("CC2", "é", "007", " y ", dt.date(2024, 3, 1), -3.0, None, "1", "1")]
    assert all(r[10] is None for r in got if r[9] is None)
    assert sorted((r[9], r[10]) for r in got if r[9]) == sorted(
        [("MALFORMED", lines[k]) for k in (2, 3, 4, 8)] + [("NO COST CENTER", lines[k]) for k in (5, 9)] + [("BAD PERIOD", lines[6]), ("BAD AMOUNT", lines[7])])
    assert all(r[:9] == (None,) * 9 for r in got if r[9] == "MALFORMED")


def some_events(n: int) -> list[tuple]:
    pick, start = random.Random(5), dt.datetime(2024, 1, 1)
    rows = [(k, start + dt.timedelta(hours=pick.randrange(24 * 60)), pick.choice([1, 1, 1, 2, 3, None]), pick.choice(["view", "error"]), 0.0, None) for k in range(n)]
    return rows + rows[:10] + [(1, None, 1, "view", 0.0, None), (n, start + dt.timedelta(days=99), 4, None, 0.0, None)]


def visits_of(events: list[tuple]) -> list[tuple]:
    found = []
    for _, ts, user, kind, *_ in sorted({e for e in events if e[1] and e[2]}, key=lambda e: (e[2], e[1])):
        if found and found[-1][0] == user and ts - found[-1][2] <= dt.timedelta(hours=24):
            found[-1][2:] = [ts, found[-1][3] + 1, found[-1][4] + (kind == "error")]
        else:
            found.append([user, ts, ts, 1, int(kind == "error")])
    return [tuple(v) for v in found]


def test_visits_equal_loop_over_events(spark):
    events = some_events(120)
    assert sorted(tuple(r) for r in visits(spark.createDataFrame(events, EVENTS)).collect()) == visits_of(events)


def test_visits_follow_a_stream_over_restarts(spark, tmp_path):
    events = some_events(60)
    random.Random(1).shuffle(events)
    landing, root, seen = str(tmp_path / "landing"), str(tmp_path / "visits"), []
    for part in (events[:30], events[30:50], events[50:] + events[:5]):  # the last one repeats some
        spark.createDataFrame(part, EVENTS).coalesce(2).write.mode("append").parquet(landing)
        start_event_ingest(spark, landing, root, max_files_per_trigger=1).awaitTermination()
        seen += part
        assert sorted(tuple(r) for r in current_visits(spark, root).collect()) == visits_of(seen)


def test_failing_rows_keep_their_values(spark):
    extracts = {
        "supplier_accounts": spark.createDataFrame([("V1",)], "Supplier string"),
        "vendor_feed": spark.createDataFrame([("V2",)], "vendor_id string"),
        "fx_rates": spark.createDataFrame([("usd", "Eur")], "base_currency string, target_currency string"),
        "po_headers": spark.createDataFrame(
            [("1", "V1", "/Date(0)/", "eur"), ("2", " ", "soon", None), ("3", "v1", "/Date(0)/", "XXX"), ("3", "V2", "/Date(0)/", "Usd")],
            "PurchaseOrder string, Supplier string, CreationDate string, DocumentCurrency string"),
        "po_lines": spark.createDataFrame([("1", "10", "2.5"), ("1", "20", "NaN"), ("9", "10", "0"), (None, "10", "many")],
                                         "PurchaseOrder string, PurchaseOrderItem string, OrderQuantity string"),
        "po_schedule_lines": spark.createDataFrame([("1", "10"), ("1", "30"), (None, "10")], "PurchasingDocument string, PurchasingDocumentItem string"),
        "inspection_lots": spark.createDataFrame([], "Supplier string"),
    }
    failed = failing_rows(extracts)
    got = sorted((r.table_name, r.rule, *(r.row_values[c] for c in extracts["po_headers"].columns)) for r in failed.where("table_name = 'po_headers'").collect())
    second = ("2", " ", "soon", None)
    assert got == [("po_headers", "BAD CREATION DATE", *second), ("po_headers", "NO VENDOR", *second), ("po_headers", "UNKNOWN CURRENCY", *second),
                   ("po_headers", "UNKNOWN CURRENCY", "3", "v1", "/Date(0)/", "XXX"), ("po_headers", "UNKNOWN VENDOR", "3", "v1", "/Date(0)/", "XXX")]
    assert [tuple(r) for r in gate_report(extracts, failed).collect()] == [
        ("inspection_lots", "UNKNOWN VENDOR", 0, 0), ("po_headers", "BAD CREATION DATE", 4, 1), ("po_headers", "NO VENDOR", 4, 1),
        ("po_headers", "UNKNOWN CURRENCY", 4, 2), ("po_headers", "UNKNOWN VENDOR", 4, 1), ("po_lines", "BAD QUANTITY", 4, 3),
        ("po_lines", "NO HEADER", 4, 2), ("po_schedule_lines", "NO LINE", 3, 2)]


@pytest.mark.parametrize("busy", [1, 100_000])
def test_movements_are_counted_alike_in_quiet_and_busy_places(spark, busy):
    """Made-up movements: repeated documents, NULL vendors and a NULL plant."""
    rows = [("m1", "p1", "a", "d1", "2025", "v1"), ("m1", "p1", "a", "d1", "2025", "v2"), ("m1", "p1", "a", "d2", "2025", None),
            ("m1", "p1", "b", "d1", "2024", None), ("m2", None, "a", "d1", "2025", "v1"), ("m2", None, "a", "d1", None, "v1")]
    docs = spark.createDataFrame(rows, "material_number string, plant string, base_unit string, material_doc string, doc_year string, vendor_id string")
    got = movements_by_group(docs, ["material_number", "plant", "base_unit"], {"docs": ["material_doc", "doc_year"], "vendors": ["vendor_id"]},
                             [F.count(F.lit(1)).alias("n")], busy)
    assert sorted(map(tuple, got.collect()), key=str) == [("m1", "p1", "a", 2, 2, 3), ("m1", "p1", "b", 1, 0, 1), ("m2", None, "a", 1, 1, 2)]


def test_large_movement_tables_are_dealt_over_more_tasks(spark, tmp_path):
    """Made-up movements, each delivered twice; the later extraction stays."""
    raw = spark.range(600).selectExpr("cast(id % 300 as string) AS MaterialDocument", "'2025' AS MaterialDocumentYear", "'1' AS MaterialDocumentItem",
                                      "if(id < 300, 'old', 'new') AS Plant", "timestamp_seconds(id) AS ExtractedAt")
    raw.write.parquet(f"{tmp_path}/rows")
    got = current_material_documents(spark, str(tmp_path), rows_a_task=20)
    assert got.rdd.getNumPartitions() == 30
    assert sorted((int(r.material_doc), r.plant) for r in got.collect()) == [(k, "new") for k in range(300)]
