"""Connected components of a table of links, without gathering links or members anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proculus.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """From links (a, b) to one row per linked node: node, component (the smallest node that it reaches).

    Each pass hangs every node's larger neighbours, then its smaller ones, on its smallest neighbour, until each
    component is a star around its smallest node. The number of passes grows with the logarithm of the longest path.
    Links with a NULL end or equal ends are left out. Reliable checkpoints cut the lineage after each pass.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        joined = edges.join(least, "a")
        edges = joined.select("a", F.col("least").alias("b")).unionByName(joined.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
