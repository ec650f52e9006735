"""From raw documents to packed training sequences: quality, near duplicates, repeated passages, packing.

Each stage is (name, function of (spark, docs, folder)); what it returns is written and read again before the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proculus.llm.jaccard_join import near_duplicate_components
from proculus.llm.packing import pack, token_pieces
from proculus.llm.quality import quality_column
from proculus.llm.queries import GOOD, document_line_model, tokenizer_json
from proculus.llm.span_dedup import remove_repeated_spans
from proculus.session import new_run_id, shared_root


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the line model finds good; it learns from the labels beside the documents."""
    model = document_line_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality_column(F.col("text"), model) >= GOOD)


def one_of_each_kind(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Different texts under one id, or without an id, are documents of their own; those without an id come last.
    """
    # Sorts as the ids do, and tells apart texts that share one.
    key = "unhex(concat(coalesce('00' || lpad(hex(doc_id ^ bigint('-9223372036854775808')), 16, '0'), '01'), lpad(hex(xxhash64(text)), 16, '0')))"
    keyed = docs.withColumn("_key", F.expr(key))
    kept = near_duplicate_components(keyed, "_key", "text").where("component_id = _key").select("_key").distinct()
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents without the passages that occur in others before; n_chars follows the text."""
    return remove_repeated_spans(docs, "doc_id", "text").select(*docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of 2048."""
    return pack(token_pieces(docs, "doc_id", "text", tokenizer_json())).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", good_documents),
    ("near duplicates", one_of_each_kind),
    ("repeated passages", without_repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a folder. Their results stay in the shared folder, one for each stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    place = f"{shared_root(spark)}/corpus-{new_run_id()}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
