"""Order-insensitive (or order-sensitive) comparison of a Spark result with DuckDB reference rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("po_headers", "po_lines", "po_schedule_lines", "supplier_accounts", "vendor_feed", "fx_rates",
          "freight_quotes", "stock_positions", "goods_movements", "inspection_lots", "planned_orders",
          "chat_messages", "order_extracts", "maintenance_extracts", "journal_lines", "budget_lines")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every table of ``folder`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "is_finite"):  # Decimal
        return float(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, int) and isinstance(b, int):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=abs_tol)
    return a == b


def _key(row):
    return tuple((x is None, str(type(x).__name__), round(x, 4) if isinstance(x, float) else x) for x in row)


def assert_same_rows(spark_df, folder: str, sql: str, ordered: bool = False, abs_tol: float = 1e-6) -> int:
    """Assert the Spark result equals the DuckDB result: same columns, same rows (as a multiset unless ``ordered``).

    ``abs_tol`` allows for values rounded to a fixed number of places, where a
    half-way case may round either way depending on binary representation.
    """
    cols, ref = duckdb_rows(folder, sql)
    got = spark_df.collect()
    assert spark_df.columns == cols, (spark_df.columns, cols)
    mine = [tuple(_norm(v) for v in r) for r in got]
    theirs = [tuple(_norm(v) for v in r) for r in ref]
    assert len(mine) == len(theirs), (len(mine), len(theirs))
    if not ordered:
        mine.sort(key=_key)
        theirs.sort(key=_key)
    for a, b in zip(mine, theirs):
        assert all(_close(x, y, abs_tol) for x, y in zip(a, b)), (a, b)
    return len(mine)
