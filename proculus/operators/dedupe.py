"""Keep one row per business key, chosen by an explicit order.

The choice is an aggregate, ``min(struct(sort key, payload))`` per key, not a
window: Spark combines map-side before the shuffle, so a hot key that holds a
large share of the rows reaches the reducer as one partial row per map task.
Sort keys are ascending with NULLs last: each key field is preceded by its
``IS NULL`` flag, so non-NULL values sort first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proculus.functions.sqltext import ident


class Sql(str):
    """An order item given as SQL expression text (a plain ``str`` is a column name)."""


def _as_col(c: str | Column) -> Column:
    if isinstance(c, Sql):
        return F.expr(c)
    return F.col(c) if isinstance(c, str) else c


def _as_text(c) -> str | None:
    if isinstance(c, Sql):
        return f"({c})"
    if isinstance(c, str):
        return ident(c)
    return None


def sort_key(order: Sequence[str | Column]) -> Column:
    """A struct whose natural ascending order is ``order`` ascending, NULLs last."""
    texts = [_as_text(o) for o in order]
    if all(t is not None for t in texts):
        return F.expr("struct(" + ", ".join(f"isnull({t}) AS n{i}, {t} AS v{i}" for i, t in enumerate(texts)) + ")")
    fields = []
    for i, expr in enumerate(order):
        e = _as_col(expr)
        fields.append(e.isNull().alias(f"n{i}"))
        fields.append(e.alias(f"v{i}"))
    return F.struct(*fields)


def latest_first(ts: str | Column) -> Column:
    """Sort expression that puts the latest timestamp first (NULL stays last)."""
    return -F.unix_micros(_as_col(ts))


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column] | None = None,
               *, aggregates: Sequence[Column] = ()) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order`` (default: all columns left to right).

    ``order`` items are column names, ``Sql`` expression text or Columns.
    ``aggregates`` are extra per-key aggregate columns computed over all the
    key's rows in the same pass (for example "true if any copy says true").
    """
    order = list(order) if order is not None else list(df.columns)
    # Key columns are equal within a group, so they cannot decide the order.
    order = [o for o in order if isinstance(o, (Sql, Column)) or o not in keys]
    placed = {o: f"_first.k.v{i}" for i, o in enumerate(order) if type(o) is str}
    # A column that takes part in the order is read back from there, so that no value travels twice.
    payload = [c for c in df.columns if c not in keys and c not in placed]
    rest = F.expr("struct(" + ", ".join(["1 AS _", *map(ident, payload)]) + ")")
    packed = F.min(F.struct(sort_key(order).alias("k") if order else F.lit(0).alias("k"), rest.alias("p"))).alias("_first")
    grouped = df.groupBy(*keys).agg(packed, *aggregates)
    extra = [a for a in grouped.columns if a not in keys and a != "_first"]
    values = [f"{placed.get(c, '_first.p.' + ident(c))} AS {ident(c)}" for c in df.columns if c not in keys]
    return grouped.selectExpr(*[ident(k) for k in keys], *values, *[ident(a) for a in extra])
