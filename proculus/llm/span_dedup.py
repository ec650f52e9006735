"""Removal of passages that repeat across documents, by hashes of every run of several consecutive sentences.

A run that occurs anywhere before, in the order of document ids and places, is a repeat, and the sentences it covers go.
Very long sentences count as several, so that passages with few full stops are found too. The words themselves say where
they are cut, so that equal passages are cut alike wherever in a sentence they begin.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from proculus.llm.shingles import mixed, powers, slices_of, text_bytes, words_of

_ENDS_SENTENCE = np.zeros(256, dtype=bool)
_ENDS_SENTENCE[[ord(c) for c in ".!?"]] = True
#: Words up to which a sentence is whole. Longer ones are cut before words whose hash is the least among so many on either side.
LONGEST, AROUND = 16, 3


def _sentences(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the first byte of every word, the first word of every sentence, and sentences in each text."""
    hashes, start, stop, count = words_of(raw, ends)
    n = len(hashes)
    lines = np.r_[0, np.cumsum(raw == 10)]
    opens = np.zeros(n + 1, dtype=bool)
    opens[1:n] = _ENDS_SENTENCE[raw[stop[:-1] - 1]] | (lines[start[1:]] > lines[stop[:-1]]) if n else False
    opens[np.r_[0, np.cumsum(count)]] = True
    opens = opens[:n]
    begin = np.flatnonzero(opens)
    size = np.diff(np.r_[begin, n])
    sentence = np.repeat(np.arange(len(begin)), size)
    pair = mixed(hashes + np.where(opens, np.uint64(0), np.roll(hashes, 1)) * np.uint64(3))
    cut = np.repeat(size > LONGEST, size)
    for k in range(1, min(AROUND, n - 1) + 1):
        apart = sentence[k:] != sentence[:-k]
        cut[k:] &= apart | (pair[k:] <= pair[:-k])
        cut[:-k] &= apart | (pair[:-k] <= pair[k:])
    begin = np.flatnonzero(opens | cut)
    return hashes, start, begin, np.diff(np.searchsorted(begin, np.r_[0, np.cumsum(count)]))


def _run_ends(edge: np.ndarray, count: np.ndarray, sentences: int, words: int) -> np.ndarray:
    """For each sentence the one after the run that begins there: so many sentences, and more until it has enough words.

    Where the text ends before that, it is a sentence beyond the text's last.
    """
    far = np.maximum(np.arange(len(edge) - 1) + sentences, np.searchsorted(edge, edge[:-1] + words))
    return np.minimum(far, np.repeat(np.cumsum(count), count) + 1)


def _runs(raw: np.ndarray, ends: np.ndarray, sentences: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and first sentence of each run."""
    hashes, _, begin, count = _sentences(raw, ends)
    up, down = powers(len(hashes))
    total = np.r_[np.uint64(0), np.cumsum(hashes * up[: len(hashes)], dtype=np.uint64)]
    first = np.repeat(np.r_[0, np.cumsum(count)][:-1], count)
    place = np.arange(len(begin)) - first
    edge = np.r_[begin, len(hashes)]
    to = _run_ends(edge, count, sentences, words)
    at = np.flatnonzero(to <= np.repeat(np.cumsum(count), count))
    return mixed((total[edge[to[at]]] - total[edge[at]]) * down[edge[at]]), np.repeat(np.arange(len(count)), count)[at], place[at]


def remove_repeated_spans(docs: DataFrame, id_col: str, text_col: str, *, sentences: int = 3, words: int = 15) -> DataFrame:
    """docs with text_col freed of repeated passages, and removed_sentences, how many went.

    Runs of so many sentences are compared, or of more where those have fewer than so many words, without regard to A-Z
    or a-z and white space.
    Of equal runs the one with the smallest id, then the first in its text, stays. What stays of a text is unchanged,
    byte for byte. NULL texts stay NULL. Rows equal in id and text are one document: they keep and lose the same.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    keyed = docs.withColumn("_span_text", F.xxhash64(text_col))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for raw, ends in slices_of(*text_bytes(batch.column(2))):
                found, owner, place = _runs(raw, ends, sentences, words)
                own = pa.array(owner + at)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), batch.column(0).take(own), batch.column(1).take(own), pa.array(place.astype(np.int32))], ["run", "id", "key", "place"])
                at += len(ends) - 1

    spans = keyed.select(F.col(id_col).alias("id"), "_span_text", text_col).mapInArrow(runs, f"run long, id {kind}, key long, place int")
    at = F.struct("id", "key", "place")
    firsts = spans.groupBy("run").agg(F.min(at).alias("first"), F.max(at).alias("last")).where("first != last").select("run", "first")
    repeats = (spans.join(firsts, "run").where(~at.eqNullSafe(F.col("first")))
               .groupBy(F.col("id").alias("_span_id"), F.col("key").alias("_span_key")).agg(F.collect_set("place").alias("_span_places")))

    @arrow_udf("struct<text: string, removed: int>")
    def without(texts: pa.Array, places: pa.Array) -> pa.Array:
        kept, removed, at = [], [], 0
        for raw, ends in slices_of(*text_bytes(texts)):
            hashes, start, begin, count = _sentences(raw, ends)
            to = _run_ends(np.r_[begin, len(hashes)], count, sentences, words)
            first = np.r_[0, np.cumsum(count)]
            for k in range(len(count)):
                text, doomed = texts[at], places[at]
                at += 1
                if not doomed.is_valid or not len(doomed):
                    kept.append(text.as_py())
                    removed.append(0)
                    continue
                begins = doomed.values.to_numpy()
                covered = np.bincount(begins, minlength=count[k] + 1) - np.bincount(to[first[k] + begins] - first[k], minlength=count[k] + 1)
                own = np.flatnonzero(np.cumsum(covered) > 0)
                edge = np.r_[start[begin[first[k] : first[k + 1]]], ends[k + 1]]  # white space goes with the sentence before it
                stays = np.ones(ends[k + 1] - ends[k], dtype=bool)
                for a, b in zip(edge[own] - ends[k], edge[own + 1] - ends[k]):
                    stays[a:b] = False
                kept.append(raw[ends[k] : ends[k + 1]][stays].tobytes().decode("utf-8"))
                removed.append(len(own))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(removed, pa.int32())], ["text", "removed"])

    joined = keyed.join(repeats, keyed[id_col].eqNullSafe(F.col("_span_id")) & (F.col("_span_text") == F.col("_span_key")), "left")
    done = joined.withColumn("_span_done", without(F.col(text_col), F.col("_span_places")))
    return done.select(*[F.col("_span_done.text").alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns], F.col("_span_done.removed").alias("removed_sentences"))
