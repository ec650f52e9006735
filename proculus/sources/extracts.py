"""Readers for the raw extracts.

Extracts land as one Parquet file or folder per table (``<root>/<name>.parquet``
or ``<root>/<name>/``), as recursive JSON folders per entity, or as CSV
folders.  Every reader takes a declared schema so no inference scan runs over
the landing area, and every read stays lazy so Catalyst can prune columns and
push filters into the scan.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from proculus.functions.sqltext import ident
from proculus.sources.schemas import ENTITY_FIELDS, RAW_SCHEMAS


def extract_path(spark: SparkSession, root: str, name: str) -> str:
    """``<root>/<name>.parquet`` when it exists in its store, else ``<root>/<name>``."""
    file_path = os.path.join(root, f"{name}.parquet")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(file_path)
    there = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    return file_path if there else os.path.join(root, name)


def read_extract(spark: SparkSession, root: str, name: str, *, fmt: str = "parquet",
                 schema: StructType | None = None) -> DataFrame:
    """One raw extract from a landing folder, read with its declared schema."""
    schema = schema or RAW_SCHEMAS[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(extract_path(spark, root, name))
    if fmt == "json":
        return read_json_entity(spark, os.path.join(root, name), schema)
    if fmt == "csv":
        return read_csv_extract(spark, os.path.join(root, name), schema)
    raise ValueError(f"unknown extract format {fmt!r}")


class Extracts:
    """The raw extracts of one landing folder, read lazily by table name, or by entity where a table holds several."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt

    def __getitem__(self, name: str) -> DataFrame:
        return read_extract(self.spark, self.root, name, fmt=self.fmt)

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return self[name]
        for table, kinds in ENTITY_FIELDS.items():
            if name in kinds:
                return self[table].where(F.col("Entity") == name).select(*[f.name for f in kinds[name]])
        raise AttributeError(name)


def read_json_entity(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """All JSON files below one entity folder, recursively.

    With no schema, Spark infers one from the files, as a first look at a new
    feed would; production reads pass the declared schema.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_csv_extract(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A CSV extract folder with a header row, read recursively."""
    reader = spark.read.option("header", "true").option("recursiveFileLookup", "true")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


#: Quotes inside a quoted field are doubled, and a quoted field may hold line breaks.
CSV_OPTIONS = {"escape": '"', "multiLine": "true"}


def read_csv_records(spark: SparkSession, path: str, columns: Sequence[str], raw: str = "raw_line") -> DataFrame:
    """Every record of a CSV folder (sub-folders included, a header in each file): ``columns`` as text, ``raw``, ``is_malformed``.

    ``raw`` is the record as it stands in the file, without its line end.  A
    record with more or fewer fields than ``columns`` is malformed: its columns
    are NULL, and the records around it are read as usual.  Empty fields are
    NULL; other text stays as written.  Empty lines are no records.  A file is
    read by one task, because quoted fields may hold line breaks.
    """
    # No field is ever a date in this format, so the reader hands over the text of every record, except for a lone "".
    whole = spark.read.schema(f"_never DATE, {ident(raw)} STRING").options(
        **CSV_OPTIONS, header="true", recursiveFileLookup="true", dateFormat="'\u0001'", columnNameOfCorruptRecord=raw).csv(path)
    fields = ", ".join(f"{ident(c)} STRING" for c in [*columns, "_malformed"])
    text = F.coalesce(raw, F.col("_never").cast("string"), F.lit('""')).alias(raw)
    parsed = whole.select(text).select(raw, F.from_csv(raw, fields, {**CSV_OPTIONS, "columnNameOfCorruptRecord": "_malformed"}).alias("_f"))
    return parsed.selectExpr(*[f"CASE WHEN _f._malformed IS NULL THEN _f.{ident(c)} END AS {ident(c)}" for c in columns],
                             ident(raw), "_f._malformed IS NOT NULL AS is_malformed")


def read_mixed_entities(spark: SparkSession, path: str, schema: StructType | None = None,
                        entity_depth: int = 1) -> DataFrame:
    """A landing folder that mixes several entity types, as one sparse table.

    Each file's rows carry only their own entity's fields; the result holds
    the union of all fields (missing ones NULL) plus ``entity``, the name of
    the sub-folder ``entity_depth`` levels below ``path`` that holds the file,
    and ``source_file``.
    """
    df = read_json_entity(spark, path, schema)
    root = path.rstrip("/")
    rel = F.regexp_replace(F.col("_metadata.file_path"), r"^.*?" + _escape(root.split("://")[-1]) + "/", "")
    parts = F.split(rel, "/")
    entity = F.when(F.size(parts) > entity_depth, parts.getItem(entity_depth - 1))
    return df.select("*", entity.alias("entity"), F.col("_metadata.file_path").alias("source_file"))


def _escape(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in r".^$*+?{}[]\|()" else ch)
    return "".join(out)


def list_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """Every file below a landing folder with its path, size and modification time.

    Uses the ``binaryFile`` source with column pruning so no file content is read.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            .select(F.col("path"), F.col("length").alias("size_bytes"),
                    F.col("modificationTime").alias("modified_at")))
