"""Warehouse layers in the session catalog, and table writes readers never see half-done.

A table is written to a fresh version folder (``<root>/<layer>/<name>/v_<run>``)
and the catalog entry is re-pointed only after the write has committed, so a
reader sees the old rows or the new rows, never a partial write.  A rerun
after a stop writes new version folders and leaves earlier ones untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from proculus.functions.sqltext import literal

#: The three layers: raw extracts, conformed tables and marts.
LAYERS = ("raw", "silver", "gold")


def ensure_layers(spark: SparkSession, layers=LAYERS) -> None:
    """Create the layer namespaces when they are missing."""
    for layer in layers:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")


def _point_table(spark: SparkSession, qualified: str, path: str, fmt: str,
                 schema: StructType | None = None) -> None:
    """Point a table at a folder.  A table of the same columns is moved in one step, so it is never missing."""
    if spark.catalog.tableExists(qualified):
        new = schema or spark.read.format(fmt).load(path).schema
        if [(f.name, f.dataType) for f in spark.table(qualified).schema] == [(f.name, f.dataType) for f in new]:
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION {literal(path)}")
            spark.catalog.refreshTable(qualified)
            return
        spark.sql(f"DROP TABLE {qualified}")
    spark.catalog.createTable(qualified, path=path, source=fmt, schema=schema)


def register_extract(spark: SparkSession, layer: str, name: str, path: str, schema: StructType,
                     fmt: str = "parquet") -> DataFrame:
    """Register a landed extract as an external table with its declared schema."""
    qualified = f"`{layer}`.`{name}`"
    _point_table(spark, qualified, path, fmt, schema)
    return spark.table(qualified)


def table_path(root: str, layer: str, name: str, run_id: str) -> str:
    """The version folder one run writes ``layer.name`` to."""
    return f"{root}/{layer}/{name}/v_{run_id}"


def write_table(df: DataFrame, layer: str, name: str, root: str, run_id: str, *,
                fmt: str = "parquet", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of ``layer.name`` and re-point the table to it.

    Returns the table as read back from storage, so later steps read committed
    rows and their plans start from the written files, not from ``df``'s lineage.
    """
    spark = df.sparkSession
    path = table_path(root, layer, name, run_id)
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    _point_table(spark, f"`{layer}`.`{name}`", path, fmt)
    return spark.table(f"`{layer}`.`{name}`")


def list_layer_tables(spark: SparkSession, layer: str) -> DataFrame:
    """Tables registered in one layer, sorted by name, with their type."""
    rows = [(layer, t.name, (t.tableType or "").lower() or None)
            for t in spark.catalog.listTables(layer) if not t.isTemporary]
    df = spark.createDataFrame(rows, "layer string, table_name string, table_type string")
    return df.orderBy("table_name")


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of many tables as (table_name, records), largest first.

    One aggregate per table, stacked with ``unionByName``; each count is a
    partial-plus-final aggregate, so no table is moved whole.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("records")).select(F.lit(name).alias("table_name"), "records")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.orderBy(F.col("records").desc(), F.col("table_name"))
