"""Approximate nearest neighbours through several shifted Hilbert orderings of projected vectors.

Vectors close to each other tend to be close along a space-filling curve. Each curve runs through another random
projection, shifted by another offset, so that neighbours that one curve separates stay together on others. All curves
are laid end to end in one order that Spark sorts by ranges and cuts into blocks; a query is compared exactly with its
own block and those beside it on every curve.

How far a query must look depends on the vectors. It is read off some queries whose true neighbours are searched in the
whole table: the more curves, the nearer a neighbour is on one of them, and as many are used as make the least work.
Vectors without any structure take few curves and wide windows, so a query never costs much more than one pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proculus.session import ensure_checkpoint_dir

#: Coordinates kept by a projection, and bits of each.
AXES, BITS = 12, 16
#: Vectors from which the projections' scales are taken, and queries from which the windows' width is.
SCALE_SAMPLE, TESTS = 5000, 200
#: Most vectors, and most queries, that a task compares at once when all are compared.
GROUP = 20_000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of grid cells, one row of coordinates below 2**bits for each; as bytes that sort alike."""
    axes = cells.astype(np.int32).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in axes:
            turned = (axis >> level) & 1 == 1
            swap = np.where(turned, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(turned, low, swap)
            axis ^= swap
    for k in range(1, len(axes)):
        axes[k] ^= axes[k - 1]
    flips = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0).astype(np.int32)
    axes ^= flips
    places = np.packbits(np.array([(axis >> level) & 1 for level in range(bits - 1, -1, -1) for axis in axes], dtype=np.uint8), axis=0)
    return np.ascontiguousarray(places.T).view(f"S{len(places)}").ravel()


class Curves:
    """Random projections with their scales and shifts; the same for the same sample and seed."""

    def __init__(self, sample: np.ndarray, curves: int, seed: int = 0) -> None:
        random = np.random.default_rng(seed)
        width = sample.shape[1]
        axes = min(AXES, width)
        self.projections = [np.linalg.qr(random.normal(size=(width, width)))[0][:, :axes] for _ in range(curves)]
        self.low, self.high = np.array([np.quantile(sample @ p, (0.005, 0.995), axis=0) for p in self.projections]).transpose(1, 0, 2)
        self.shifts = random.random((curves, axes)) / 3

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """A row for each curve with the vectors' places on it."""
        out = []
        for projection, low, high, shift in zip(self.projections, self.low, self.high, self.shifts):
            place = (vectors @ projection - low) / np.maximum(high - low, 1e-300) * 2 / 3 + shift
            out.append(hilbert_keys(np.clip(place * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64), BITS))
        return np.array(out)


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def _distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Euclidean distances; those whose squares are too large for a double are taken at a smaller scale."""
    with np.errstate(over="ignore", invalid="ignore"):
        out = np.sqrt(((vectors - point) ** 2).sum(1))
        far = ~np.isfinite(out)
        if far.any():
            scale = max(np.abs(vectors[far]).max(), np.abs(point).max())
            out[far] = np.sqrt(((vectors[far] / scale - point / scale) ** 2).sum(1)) * scale
    return out


def _with_all(queries: DataFrame, offered: DataFrame) -> DataFrame:
    """A few queries beside each block of the vectors on offer."""
    blocks = max(int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-offered.count() // GROUP))
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    one = F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).cast("long")
    return queries.select("id", "asks", "vector", each.alias("block")).unionByName(offered.select("id", "asks", "vector", one.alias("block"))).withColumn("chunk", F.lit(0))


def _nearest(dealt: DataFrame, k: int) -> DataFrame:
    """query_id, id, score, rank: the k nearest vectors that each query meets in its groups (chunk, block)."""

    def compare(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids, vectors = table["id"].to_numpy(), _matrix(table["vector"].combine_chunks())
        own, found, queries = ids[~asks], vectors[~asks], vectors[asks]
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        length = (found**2).sum(1)
        step = max(1, 2_000_000 // max(1, len(own)))
        for at in range(0, len(queries) if len(own) else 0, step):
            # Squared distances less the query's own length, but for rounding; what may be among the nearest is measured exactly.
            rough = length - 2 * (queries[at : at + step] @ found.T)
            for query, vector, about in zip(ids[asks][at : at + step], queries[at : at + step], rough):
                about[own == query] = np.inf
                slack = 1e-14 * len(vector) * (length.max() + (vector**2).sum())
                near = np.flatnonzero(~(about > np.partition(about, k - 1)[k - 1] + slack)) if len(own) > k else np.arange(len(own))
                near = near[own[near] != query]
                score = _distances(found[near], vector)
                best = np.lexsort((own[near], score))[:k]
                out.append((np.full(len(best), query), own[near[best]], score[best]))
        return pa.table({name: np.concatenate(x) for name, x in zip(("query_id", "id", "score"), zip(*out))})

    near = dealt.groupBy("chunk", "block").applyInArrow(compare, "query_id long, id long, score double")
    best = near.groupBy("query_id", "id").agg(F.min("score").alias("score"))
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))).where(F.col("rank") <= k)


def _places(rows: DataFrame, curves: int) -> DataFrame:
    """id, asks, curve, at: how many vectors on offer come before a row, all curves laid end to end."""
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SCALE_SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    along = Curves(_matrix(sample), curves)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for curve, keys in enumerate(along.keys(_matrix(batch.column(2)))):
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.full(len(batch), curve, np.int32)), pa.array(keys, pa.binary())], ["id", "asks", "curve", "key"])

    # Rows in one cell are put in another order on each curve, so that each offers others of them.
    order = ["curve", "key", "tie", "id", "asks"]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (rows.select("id", "asks", "vector").mapInArrow(place, "id long, asks boolean, curve int, key binary").withColumn("tie", F.xxhash64("curve", "id"))
              .repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()).checkpoint())
    offers = F.when(F.col("asks"), 0).otherwise(1)
    # One row for each range: how many vectors come before it.
    before = placed.groupBy("part").agg(F.sum(offers).alias("count")).select("part", F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    within = F.sum(offers).over(Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)) - offers
    return placed.join(F.broadcast(before), "part").select("id", "asks", "curve", (within + F.col("before")).alias("at")).checkpoint()


def _reach(places: DataFrame, queries: DataFrame, offered: DataFrame, k: int, window: int, recall: float) -> tuple[int, int]:
    """Number of curves and reach of the windows that find the share recall of the true neighbours of some queries with the least work."""
    tests = queries.orderBy(F.xxhash64("id"), "id").limit(TESTS).checkpoint()
    true = F.broadcast(_nearest(_with_all(tests, offered), k).select("query_id", "id"))  # k rows for each test
    asking = F.broadcast(true.join(places.where("asks").select(F.col("id").alias("query_id"), "curve", F.col("at").alias("from")), "query_id"))
    gaps = places.where("not asks").join(asking, ["id", "curve"]).groupBy("query_id", "id", "curve").agg(F.min(F.abs(F.col("at") - F.col("from"))).alias("gap"))
    so_far = gaps.withColumn("gap", F.min("gap").over(Window.partitionBy("query_id", "id").orderBy("curve")))
    needed = so_far.groupBy("curve").agg(F.percentile("gap", F.lit(recall)).alias("gap")).collect()  # a row for each curve
    choices = [(r["curve"] + 1, max(window, math.ceil(r["gap"]))) for r in needed]
    return min(choices, key=lambda choice: (choice[0] * choice[1], choice), default=(1, window))


def nearest_neighbours(vectors: DataFrame, id_col: str, vector_col: str, is_query: str, *, k: int = 10, curves: int = 16, window: int = 200, recall: float = 0.97) -> DataFrame:
    """query_id, rank (from 1), id_col, score: the k nearest other vectors found for each row where is_query holds.

    Windows on up to curves curves reach at least window vectors to both sides, and as far as it takes to find the share
    recall of the true neighbours of a sample of the queries.

    score is the Euclidean distance; ties go to the smaller id. Vectors that are NULL, zero, hold a NULL or a value that
    isn't finite, or are shorter than the longest take no part, nor do rows without an id. Rows that repeat an id are
    candidates of their own for others, never for that id. Of equal vectors only the k + 1 with the smallest ids are
    candidates: no others can be among the k nearest.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    given = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.expr(is_query).alias("asks"))
    valid = given.where("id is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(vector, x -> x != 0)")
    width = valid.agg(F.max(F.size("vector"))).first()[0]
    if width is None:
        return spark.createDataFrame([], f"query_id long, rank int, `{id_col}` long, score double")
    valid = valid.where(F.size("vector") == width)
    among_equal = Window.partitionBy("vector").orderBy("id")
    offered = valid.withColumn("_n", F.row_number().over(among_equal)).where(F.col("_n") <= k + 1).select("id", "vector", F.lit(False).alias("asks"))
    rows = offered.unionByName(valid.where("asks")).checkpoint()

    places = _places(rows, curves)
    used, reach = _reach(places, rows.where("asks").distinct(), rows.where("not asks"), k, window, recall)
    beside = -(-reach // GROUP)
    block = F.floor(F.col("at") / -(-reach // beside))
    blocks = F.when(F.col("asks"), F.sequence(block - beside, block + beside)).otherwise(F.array(block))
    met = places.where(F.col("curve") < used).select("id", "asks", F.explode(blocks).alias("block")).distinct()
    # Where many queries look into one block, it is offered to several groups of them.
    crowds = met.where("asks").groupBy("block").agg(F.ceil(F.count(F.lit(1)) / GROUP).alias("chunks"))
    one, each = F.pmod(F.xxhash64("id"), F.col("chunks")), F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)
    dealt = met.join(crowds, "block").select("id", "asks", "block", F.explode(F.when(F.col("asks"), F.array(one)).otherwise(each)).alias("chunk"))
    return _nearest(dealt.join(rows.distinct(), ["id", "asks"]), k).select("query_id", "rank", F.col("id").alias(id_col), "score")
