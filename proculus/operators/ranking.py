"""Global rank and running total without funnelling the table through one task.

A window with no ``PARTITION BY`` sorts the whole input in one task.  Here the
rows are range-partitioned on the sort order instead; each range computes its
local running total and local rank in parallel, and a table with one row per
range (its count, sum, smallest and largest value) supplies the offsets that
turn local figures into global ones.  That table has at most ``ranges`` rows,
so it is broadcast back with a known bound.

Ties on the ranked value may straddle two ranges, since the tie-break column
splits them; the rank correction subtracts earlier rows that share the value,
which can only sit at the low end of earlier ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proculus.session import ensure_checkpoint_dir


def rank_and_running_total(df: DataFrame, value: str, tiebreak: str, *, ranges: int | None = None,
                           rank_col: str = "rank", running_col: str = "running_total",
                           total_col: str = "grand_total") -> DataFrame:
    """Add, for order ``value`` descending then ``tiebreak`` ascending:

    * ``rank_col``: 1 + the number of rows with a larger ``value`` (ties share a rank),
    * ``running_col``: the sum of ``value`` over this row and every row before it,
    * ``total_col``: the sum of ``value`` over all rows.

    ``value`` must be a decimal, so that running totals are exact.  NULL values
    share the last rank and add nothing to the totals.
    """
    spark = df.sparkSession
    if ranges is None:
        ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
    kind = df.schema[value].dataType
    lowest = F.lit("-" + "9" * (kind.precision - kind.scale)).cast(kind)
    df, columns = df.withColumn("_v", F.coalesce(value, lowest)), df.columns
    v, amount, t = F.col("_v"), F.coalesce(F.col(value), F.lit(0).cast(kind)), F.col(tiebreak)
    ranged = df.repartitionByRange(ranges, v.desc(), t.asc_nulls_last()).withColumn("_rng", F.spark_partition_id())

    in_range = Window.partitionBy("_rng")
    ordered = in_range.orderBy(v.desc(), t.asc_nulls_last())
    local = ranged.select(
        "*",
        F.sum(amount).over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_run"),
        (F.rank().over(in_range.orderBy(v.desc())) - 1).alias("_larger_here"),
        F.max(v).over(in_range).alias("_hi"),
        F.min(v).over(in_range).alias("_lo"),
    )

    # Both the per-range table below and the final rows read ``local``; a reliable checkpoint fixes its rows
    # and range ids once (range bounds come from sampling, which must not differ between the two reads) and
    # keeps the upstream plan from running twice.  ``local`` holds one row per ranked entity.
    ensure_checkpoint_dir(spark)
    local = local.checkpoint(eager=True)
    # One row per range; rows equal to a range's smallest value matter for ties across ranges.
    stats = local.groupBy("_rng").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(amount).alias("_s"),
        F.min("_lo").alias("_lo"),
        F.max("_hi").alias("_hi_r"),
        F.sum(F.when(v == F.col("_lo"), 1).otherwise(0)).alias("_n_lo"),
    )

    before = Window.orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    offsets = stats.select(
        "_rng", "_hi_r",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_off_s"),
        F.sum("_s").over(everything).alias("_total"),
    )
    earlier = stats.select(F.col("_rng").alias("_rng_e"), F.col("_lo").alias("_lo_e"), F.col("_n_lo").alias("_n_lo_e"))
    same_value_earlier = (earlier["_lo_e"] == offsets["_hi_r"]) & (earlier["_rng_e"] < offsets["_rng"])
    tie_fix = (offsets.join(earlier, same_value_earlier, "left")
               .groupBy("_rng").agg(F.coalesce(F.sum("_n_lo_e"), F.lit(0)).alias("_tie_fix")))
    offsets = offsets.join(tie_fix, "_rng")

    out = local.join(F.broadcast(offsets), "_rng")
    rank = (F.lit(1) + F.col("_off_n") + F.col("_larger_here")
            - F.when(v == F.col("_hi"), F.col("_tie_fix")).otherwise(F.lit(0)))
    return out.select(
        *[F.col(c) for c in columns],
        rank.cast("int").alias(rank_col),
        (F.col("_off_s") + F.col("_run")).alias(running_col),
        F.col("_total").alias(total_col),
    )


def top_n_per_group(df: DataFrame, groups: list[str], order: list, n: int, *,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered 1..n in ``rank_col``.

    ``row_number() <= n`` over a window is planned with a partial
    ``WindowGroupLimit`` before the shuffle (``n`` at most
    ``spark.sql.optimizer.windowGroupLimitThreshold``): each map task forwards
    only its own best ``n`` rows per group, so a group holding a third of all
    rows sends ``n`` rows per task, not the whole group.  ``order`` should be a
    total order so the numbering is deterministic.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
