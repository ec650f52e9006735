"""Top-k and long-form metric stacking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task keeps
    its own k best rows and only those are merged, so nothing else moves.
    Callers pass a full tie-break so the result is deterministic.
    """
    return df.orderBy(*order).limit(k)


def stack_metrics(table_name: str, metrics: DataFrame) -> DataFrame:
    """A one-row frame of numeric metrics as (table_name, metric, value) rows."""
    cols = metrics.columns
    stacked = metrics.select(
        F.lit(table_name).alias("table_name"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value"))
                            for c in cols])).alias("m"))
    return stacked.select("table_name", "m.metric", "m.value")


def with_total(df: DataFrame, measure: str | Column, out: str) -> DataFrame:
    """Add the grand total of ``measure`` to every row.

    The total is a one-row aggregate joined back through a broadcast on a
    constant key, so the rows themselves never move to one task (a window with
    no ``PARTITION BY`` would sort them all in one).
    """
    m = F.col(measure) if isinstance(measure, str) else measure
    total = df.agg(F.sum(m).alias(out)).withColumn("_total_key", F.lit(1))
    return df.withColumn("_total_key", F.lit(1)).join(F.broadcast(total), "_total_key").drop("_total_key")


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL (keys of grouped tables may be NULL)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])
