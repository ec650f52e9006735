"""Continuous ingestion of goods movements, purchase-order headers and user events from a landing folder.

Structured Streaming appends the rows of new files to a Parquet table; its
checkpoint and the table's own commit log make sure that a restart after a stop
neither loses nor repeats a file.  The current rows are then chosen by a plain
query: a material document item keeps the copy with the latest extraction, a
header its latest change, and visits are put together from all events.  These
choices depend on what the rows say, never on when they arrived, so rows may
come in any split and order, however late, and may come twice.  Write the
current rows with ``sources.write_table`` to publish them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from proculus.plans import conform
from proculus.plans.visits import visits
from proculus.sources.schemas import EVENTS, RAW_SCHEMAS


def read_landing(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None) -> DataFrame:
    """New Parquet files of a landing folder as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def start_append(rows: DataFrame, root: str, available_now: bool) -> StreamingQuery:
    """Append a stream's rows to the Parquet table ``<root>/rows``, each once."""
    writer = rows.writeStream.format("parquet").option("path", f"{root}/rows").option("checkpointLocation", f"{root}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def ingested(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All rows appended so far."""
    return spark.read.schema(schema).parquet(f"{root}/rows")


def start_movement_ingest(spark: SparkSession, source: str, root: str, *, max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Stream goods-movement files from ``source`` to the table under ``root``; cancelled items are dropped."""
    rows = read_landing(spark, source, RAW_SCHEMAS["goods_movements"], max_files_per_trigger)
    return start_append(rows.where(~F.coalesce("GoodsMovementIsCancelled", F.lit(False))), root, available_now)


#: Movements that one task puts in order, in some hundreds of MB.
ROWS_A_TASK = 400_000


def current_material_documents(spark: SparkSession, root: str, rows_a_task: int = ROWS_A_TASK) -> DataFrame:
    """The conformed material-document table as of everything ingested so far.

    A table too large for the session's shuffle partitions is dealt over more tasks, so that none grows with the table.
    """
    rows = ingested(spark, root, RAW_SCHEMAS["goods_movements"])
    tasks = -(-rows.count() // rows_a_task)
    if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
        rows = rows.repartition(tasks, *conform.MATERIAL_DOCUMENT_KEYS)
    return conform.material_documents(rows)


def start_header_upsert(spark: SparkSession, source: str, root: str, *, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Stream PO header files from ``source`` to the table under ``root``; blank PO numbers are dropped."""
    rows = read_landing(spark, source, RAW_SCHEMAS["po_headers"], max_files_per_trigger)
    return start_append(rows.where(F.trim("PurchaseOrder") != ""), root, available_now)


#: Columns of the current PO header table.
HEADER_COLUMNS = ("po_number", "vendor_id", "company_code", "purchasing_org", "purchasing_group", "currency",
                  "payment_terms", "incoterms", "supplier_country", "po_creation_date", "po_date", "last_change_ts")


def current_po_headers(spark: SparkSession, root: str) -> DataFrame:
    """The current PO header per PO number, as of everything ingested so far."""
    return conform.typed_po_headers(conform.latest_po_headers(ingested(spark, root, RAW_SCHEMAS["po_headers"]))).select(*HEADER_COLUMNS)


def start_event_ingest(spark: SparkSession, source: str, root: str, *, max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Stream user-event files from ``source`` to the table under ``root``."""
    return start_append(read_landing(spark, source, EVENTS, max_files_per_trigger), root, available_now)


def current_visits(spark: SparkSession, root: str) -> DataFrame:
    """All user visits as of everything ingested so far; late events extend a visit or join two."""
    return visits(ingested(spark, root, EVENTS))
