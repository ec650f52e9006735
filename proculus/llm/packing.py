"""Packing token sequences of given lengths into as few training sequences of fixed size as possible.

Which pieces share a sequence depends only on how many pieces there are of each length, a table with no more rows than
the sequence has tokens. The plan is made from that table: combinations of up to four lengths that fill a sequence
exactly are found through the sums of single lengths, pairs and triples, and used as often as their pieces last; what is
left is packed best fit. The plan then says, for the n-th piece of each length, where it goes.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proculus.llm.bpe import WORD, token_ids
from proculus.session import ensure_checkpoint_dir, small_batches


class TextEncoder:
    """Token ids of whole texts by the tiktoken library, with the vocabulary of a `tokenizers` file's JSON text.

    It keeps nothing of the texts, so that a Python worker holds no more than the vocabulary, however much it encodes.
    """

    def __init__(self, text: str) -> None:
        ids, self.special = token_ids(json.loads(text))
        self._library = tiktoken.Encoding("packing", pat_str=WORD.pattern, mergeable_ranks=ids, special_tokens={})
        self._cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")

    def encode(self, text: str) -> np.ndarray:
        """Ids as little-endian 32-bit integers; strings of special tokens become those tokens."""
        if not any(s in text for s in self.special):
            return np.array(self._library.encode_ordinary(text), dtype="<u4")
        parts = ([self.special[p]] if p in self.special else self._library.encode_ordinary(p) for p in self._cut.split(text))
        return np.fromiter(chain.from_iterable(parts), dtype="<u4")


@lru_cache(maxsize=1)
def _encoder(text: str) -> TextEncoder:
    return TextEncoder(text)


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Fillings (lengths, times used) that take up all pieces; counts: pieces of each length from 1 to capacity.

    Each entry uses up a length or all but a few pieces of it, so there are at most a few entries for each length.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    plan: list[tuple[tuple[int, ...], int]] = []

    def use(lengths: tuple[int, ...]) -> None:
        need = Counter(lengths)
        times = min(int(left[x]) // n for x, n in need.items())
        for x, n in need.items():
            left[x] -= n * times
        plan.append((lengths, times))

    def single(gap: int) -> tuple[int, ...] | None:
        return (gap,) if left[gap] > 0 else None

    def pair(gap: int) -> tuple[int, ...] | None:
        """The most even pair, so that long and short pieces stay for gaps that only they fill."""
        low = np.arange(1, gap // 2 + 1)
        ok = np.flatnonzero((left[low] > 0) & (left[gap - low] > (low * 2 == gap)))
        return (gap - int(low[ok[-1]]), int(low[ok[-1]])) if len(ok) else None

    def triple(gap: int) -> tuple[int, ...] | None:
        for first in np.flatnonzero(left[1 : gap - 1])[::-1] + 1:
            if (rest := pair(gap - int(first))) and all(left[x] >= n for x, n in Counter((int(first), *rest)).items()):
                return (int(first), *rest)
        return None

    for find in (single, pair, triple):
        for length in range(capacity, 0, -1):
            while left[length] > 0:
                if length == capacity:
                    use((length,))
                    continue
                rest = find(capacity - length)
                if not rest or any(left[x] < n for x, n in Counter((length, *rest)).items()):
                    break
                use((length, *rest))
    while (there := np.flatnonzero(left)).size:
        filling, gap, taken = [], capacity, Counter()
        while gap > 0:
            fits = [x for x in there[there <= gap][::-1].tolist() if left[x] > taken[x]][:1]
            if not fits:
                break
            filling += fits
            taken[fits[0]] += 1
            gap -= fits[0]
        use(tuple(filling))
    return plan


def token_pieces(docs: DataFrame, id_col: str, text_col: str, vocabulary_json: str, *, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Each text's tokens and an end token, cut into pieces of at most size tokens: id, piece, start, length, ids_crc32.

    Only texts longer than size are cut; all their pieces but the first are full. NULL counts as the empty text.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary_json)
        for batch in batches:
            rows, begin, length, number, sums = [], [], [], [], []
            for k, text in enumerate(batch.column(1)):
                raw = encoder.encode(text.as_py() or "").tobytes() + end
                at, n = 0, len(raw) // 4
                while at < n:
                    to = at + ((n - at) % size or size)
                    rows.append(k)
                    number.append(number[-1] + 1 if at else 0)
                    begin.append(at)
                    length.append(to - at)
                    sums.append(zlib.crc32(memoryview(raw)[4 * at : 4 * to]))
                    at = to
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(number, pa.int32()), *(pa.array(x, pa.int64()) for x in (begin, length, sums))], ["id", "piece", "start", "length", "ids_crc32"])

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(cut, f"id {docs.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, *, size: int = 2048) -> DataFrame:
    """Add sequence_id and offset to a table of pieces with a length from 1 to size; equal rows are pieces of their own.

    Pieces of one length are numbered in parts dealt by hash, so a length that most pieces have is no single task's work.
    """
    spark = pieces.sparkSession
    ensure_checkpoint_dir(spark)
    pieces = pieces.withColumn("_part", F.expr(f"pmod(xxhash64({', '.join(f'`{c}`' for c in pieces.columns)}), {spark.conf.get('spark.sql.shuffle.partitions')})"))
    with small_batches(spark):  # the pieces may still have to be cut from texts
        pieces = pieces.checkpoint()
    parts = pieces.groupBy("length", "_part").count().checkpoint()
    counts = {r.length: r.n for r in parts.groupBy("length").agg(F.sum("count").alias("n")).collect()}

    where, used, sequences = [], Counter(), 0
    for lengths, times in plan_packing(counts, size):
        at = 0
        for length in lengths:
            where.append((length, used[length], used[length] + times, sequences - used[length], at))
            used[length] += times
            at += length
        sequences += times
    # At most a few rows for each length, whatever the number of pieces.
    places = spark.createDataFrame(where, "length long, _from long, _to long, _shift long, offset long")

    before = F.coalesce(F.sum("count").over(Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    order = [c for c in pieces.columns if c not in ("length", "_part")]
    numbered = (pieces.withColumn("_n", F.row_number().over(Window.partitionBy("length", "_part").orderBy(*order)) - 1)
                .join(parts.select("length", "_part", before.alias("_before")), ["length", "_part"])
                .withColumn("_n", F.col("_n") + F.col("_before")))
    return (numbered.join(F.broadcast(places), "length").where("_n >= _from and _n < _to")
            .select(*[c for c in pieces.columns if c != "_part"], (F.col("_n") + F.col("_shift")).alias("sequence_id"), "offset"))
