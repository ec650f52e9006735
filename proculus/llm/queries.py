"""Jobs over a corpus folder that holds the tables documents, labels, embeddings and pages.

Each takes (spark, folder) and covers its whole table. The tokenizer file is found in the folder that the environment
variable TOKENIZER_DIR names where the job is planned, unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proculus.llm.bpe import read_vocabulary, round_trip_column
from proculus.llm.jaccard_join import near_duplicate_components
from proculus.llm.languages import language_column, train_language_model
from proculus.llm.neighbours import nearest_neighbours
from proculus.llm.packing import pack, token_pieces
from proculus.llm.quality import LineModel, quality_column, train_line_model
from proculus.llm.span_dedup import remove_repeated_spans
from proculus.llm.token_counts import edited_column, matches_column, tree_column
from proculus.llm.warc import read_archives, write_archives
from proculus.llm.whitening import whiten
from proculus.session import new_run_id, shared_root

#: Documents with at least this quality are good.
GOOD = 0.3
#: Addresses, keys and long numbers, which are masked before training.
SECRETS = r"\b(?:\d{1,3}\.){3}\d{1,3}\b|\b[0-9a-f]{32,}\b|\b\d{12,}\b"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_json(path: str | None = None) -> str:
    return read_vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def encoded_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    words = tokenizer_json(tokenizer)
    done = _table(spark, folder, "documents").select("doc_id", round_trip_column(F.col("text"), words).alias("done")).select("doc_id", "done.*")
    return done.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), "vec_id", "embedding", "vec_id % 100 = 0")


def masked_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document before and after its addresses, keys and long numbers are masked, and the characters encoded for the second count."""
    words = tokenizer_json(tokenizer)
    trees = _table(spark, folder, "documents").select("doc_id", "text", tree_column(F.col("text"), words).alias("tree"), matches_column(F.col("text"), SECRETS, "[masked]").alias("edits"))
    done = trees.select("doc_id", F.col("tree.tokens")[1].alias("n_tokens"), F.size("edits").alias("n_edits"), edited_column(F.col("text"), F.col("tree"), F.col("edits"), words).alias("new"))
    return done.select("doc_id", "n_tokens", "n_edits", F.col("new.tree.tokens")[1].alias("n_tokens_masked"), F.col("new.encoded_chars"))


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_line_model(docs: DataFrame, labels: DataFrame, *, sample: int = 4000) -> LineModel:
    """A quality model learnt from at most sample labelled documents, without those held out for testing.

    The documents are chosen by the hashes of their ids, so only their texts are read.
    """
    known = labels.where(~_held_out() & F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    # A first cut by the share that is needed leaves few labels to put in order.
    share = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / 2.0**63
    chosen = known.where(share * known.count() <= 4 * sample).orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)
    return train_line_model(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "text", "quality", sample=sample)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, with the mark of those that the model never saw."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = document_line_model(docs, _table(spark, folder, "labels"))
    scored = docs.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), quality_column(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents' tokens in sequences of 2048."""
    pieces = token_pieces(_table(spark, folder, "documents"), "doc_id", "text", tokenizer_json(tokenizer))
    return pack(pieces).withColumnRenamed("id", "doc_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share 85 % of their runs of four words, directly or through others, by component."""
    return near_duplicate_components(_table(spark, folder, "documents"), "doc_id", "text", words=4, percent=85)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that occur in others before."""
    return remove_repeated_spans(_table(spark, folder, "documents"), "doc_id", "text")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives of all pages say of each page, read back after they are written to the shared folder."""
    archive = f"{shared_root(spark)}/archives-{new_run_id()}"
    write_archives(_table(spark, folder, "pages"), archive)
    return read_archives(spark, archive, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document with all its spans, and the mark of documents that the model never saw."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    unseen = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = train_language_model(docs.where(~unseen), "doc_id", "text", "lang")
    found = docs.select("doc_id", unseen.alias("held_out"), language_column(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.spans")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their 32 main components, each with unit variance."""
    return whiten(_table(spark, folder, "embeddings"), "vec_id", "embedding")
