"""Near duplicates by the Jaccard similarity of their word shingles, exact, with prefix filters under several orders.

Two sets of similarity s share a shingle among the first (1 - s) of each set, whatever order all shingles are put in.
The first order puts rare shingles first, so that a passage found in thousands of documents makes no candidates; only
pairs that share enough of those prefixes go on. They must also share prefixes in rising and in falling order of the
hashes before their whole sets are compared.

Documents with equal sets are one node from the start. Families of near copies are connected before any pairs are made:
each document that shares a shingle with many others is searched together with those of its most common shingle, in
blocks, and its set travels there twice at most. Only documents that are still apart then make pairs, so the work does not
grow with the square of a family.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proculus.llm.components import connected_components
from proculus.llm.shingles import mixed, shingle_sets
from proculus.session import ensure_checkpoint_dir, small_batches

#: Counters of the frequency sketch. Shingles that share a counter count as equally frequent; any order is right.
COUNTERS = 1 << 21
#: Marks for documents whose whole sets are needed, set by the hash of their ids; a mark set by another costs only time.
MARKS = 1 << 25
#: Bytes of an array in one row while tasks' arrays are joined.
PIECE = 1 << 14
#: Documents apart from a shingle's largest family up to which it is turned into pairs, and documents searched together.
PAIRED, BLOCK = 64, 2048


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(40)).astype(np.int64) & (COUNTERS - 1)


def _pieces(array: np.ndarray) -> pa.RecordBatch:
    """An array as rows (piece, data) of PIECE bytes, so that no row grows with it; the rows share its memory."""
    ends = np.r_[0 : array.nbytes : PIECE, array.nbytes].astype(np.int32)
    parts = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(array)])
    return pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts), dtype=np.int32)), parts], ["piece", "data"])


def _joined(pieces: DataFrame, kind: str, join: np.ufunc, finish: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The tasks' arrays joined piece by piece and finished in tasks, so that only the end result reaches the driver."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = np.frombuffer(data.as_buffer(), dtype=kind)
                total[piece] = join(total[piece], found) if piece in total else found
        yield pa.RecordBatch.from_arrays([pa.array([*total], pa.int32()), pa.array([finish(x).tobytes() for x in total.values()], pa.binary())], ["piece", "data"])

    rows = pieces.repartition(16, "piece").mapInArrow(merge, "piece int, data binary").collect()
    return np.frombuffer(b"".join(bytes(r.data) for r in sorted(rows, key=lambda r: r.piece)), dtype=np.uint8)


def _marked(ids: DataFrame) -> np.ndarray:
    """A bit map with the marks of all ids."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(MARKS // 8, dtype=np.uint8)
        for batch in batches:
            own = batch.column(0).to_numpy()
            np.bitwise_or.at(found, own >> 3, (128 >> (own & 7)).astype(np.uint8))
        yield _pieces(found)

    parts = ids.select(_mark("id")).coalesce(max(1, int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 8))
    found = _joined(parts.mapInArrow(mark, "piece int, data binary"), "u1", np.bitwise_or, np.asarray)
    return found if len(found) else np.zeros(MARKS // 8, np.uint8)


def _mark(id_col: str) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(MARKS)).cast("int")


def _classes(total: np.ndarray) -> np.ndarray:
    """Logarithms of what counters hold beyond the usual, which is all that rare shingles add up to in a large table."""
    return np.log2(np.maximum(total - np.median(total), 1)).astype(np.uint8)


def _frequency_classes(texts: DataFrame, words: int) -> np.ndarray:
    """For each counter, how common the shingles are that fall there; over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            found = _counter(shingle_sets(batch.column(0), words)[0])
            total += np.bincount(found, minlength=COUNTERS)
        yield _pieces(total.astype("<f4"))

    found = _joined(texts.mapInArrow(count, "piece int, data binary"), "<f4", np.add, _classes)
    return found if len(found) else np.zeros(COUNTERS, np.uint8)


def _signatures(docs: DataFrame, classes: np.ndarray, words: int, percent: int) -> DataFrame:
    """id, n_shingles, key_a and key_b (equal for equal sets), prefix (rare shingles first, as numbers in that order)."""
    shared = docs.sparkSession.sparkContext.broadcast(classes)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, ends = shingle_sets(batch.column(1), words)
            size = np.diff(ends)
            order = (shared.value[_counter(found)].astype(np.uint64) << np.uint64(58)) | (found >> np.uint64(6))
            sums = [np.r_[np.uint64(0), np.cumsum(mixed(found ^ np.uint64(k)), dtype=np.uint64)] for k in (1, 2)]
            keys = [(s[ends[1:]] - s[ends[:-1]]).view(np.int64) for s in sums]
            take = np.where(size > 0, size - -(-percent * size // 100) + 1, 0)
            prefixes = [np.zeros(0, np.uint64)]
            for a, b, n in zip(ends[:-1].tolist(), ends[1:].tolist(), take.tolist()):
                own = order[a:b]
                own.sort()
                prefixes.append(own[:n])
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(take)].astype(np.int32)), pa.array(np.concatenate(prefixes).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size), *map(pa.array, keys), lists], ["id", "n_shingles", "key_a", "key_b", "prefix"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"id {kind}, n_shingles long, key_a long, key_b long, prefix array<long>")


def _sets(docs: DataFrame, marks: np.ndarray, words: int) -> DataFrame:
    """id, shingles of the marked documents: the whole set in rising order of the (unsigned) hashes."""
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(2).to_numpy()
            batch = batch.filter(pa.array(shared.value[own >> 3] >> (7 - (own & 7)) & 1 == 1))
            found, ends = shingle_sets(batch.column(1), words)
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(found.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["id", "shingles"])

    return docs.select("id", "text", _mark("id")).mapInArrow(sets, f"id {docs.schema['id'].dataType.simpleString()}, shingles array<long>")


def _connections(ids: list, sets: list[np.ndarray], percent: int) -> list[tuple]:
    """Links that connect whatever of these sets is connected; each set is tested only while it is unconnected."""
    size = np.array([len(s) for s in sets])
    flat = np.unique(np.concatenate(sets), return_inverse=True)[1]
    owner = np.repeat(np.arange(len(sets)), size)
    begin = np.r_[0, np.cumsum(size)]
    own = [flat[a:b] for a, b in zip(begin[:-1], begin[1:])]
    mark = np.zeros(int(flat.max()) + 1, dtype=bool)
    free = np.ones(len(sets), dtype=bool)
    links, queue = [], []
    while free.any() or queue:
        if not queue:
            queue = [int(np.argmax(free))]
            free[queue] = False
        if len(owner) > 2 * size[free].sum():  # those already connected need no more tests
            flat, owner = flat[free[owner]], owner[free[owner]]
        at = queue.pop()
        mark[own[at]] = True
        both = np.bincount(owner[mark[flat]], minlength=len(sets))
        mark[own[at]] = False
        near = np.flatnonzero(free & (both > 0) & (100 * both >= percent * (size + size[at] - both)))
        free[near] = False
        queue.extend(near.tolist())
        links.extend((ids[at], ids[k]) for k in near)
    return links


def near_duplicate_components(docs: DataFrame, id_col: str, text_col: str, *, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of docs: the id, n_shingles, and component_id, the smallest id that links lead to.

    Documents link when their sets of shingles of so many words have at least percent % in common (of their union).
    A text with fewer words is one shingle; texts that are NULL or hold no word have no shingle, link with nothing and
    are their own component. Rows that repeat an id are one node. Rows without an id take part through their text and
    get the smallest id that it leads to, else NULL. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    with small_batches(docs.sparkSession):  # a batch's shingles take many times the room of its texts
        classes = _frequency_classes(docs.select("text"), words)
        signed = _signatures(docs, classes, words, percent).checkpoint()

    nodes = signed.where("n_shingles > 0").groupBy("key_a", "key_b").agg(F.min_by(F.struct("id", "n_shingles", "prefix"), "id").alias("first"))
    nodes = nodes.select("first.*").where("id is not null")
    group = Window.partitionBy("token")
    posted = (nodes.select("id", "n_shingles", F.element_at("prefix", -1).alias("last"), F.size("prefix").alias("taken"), F.explode("prefix").alias("token"))
              .withColumn("members", F.count("*").over(group)).where("members > 1").checkpoint())

    kind = docs.schema["id"].dataType.simpleString()

    def search(table: pa.Table) -> pa.Table:
        found = _connections(table["id"].to_pylist(), [x.values.to_numpy() for x in table["shingles"]], percent)
        return pa.table({"a": pa.array([x for x, _ in found], table["id"].type), "b": pa.array([x for _, x in found], table["id"].type)})

    # Families first. Those larger than a block are dealt to blocks in two ways, so that the blocks get connected too.
    common = posted.where(F.col("members") > PAIRED)
    home = common.groupBy("id").agg(F.max(F.struct("members", "token")).alias("home")).select("id", "home.*").checkpoint()
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    dealt = (home.withColumn("blocks", blocks).withColumn("way", F.explode(F.expr("sequence(0, if(blocks > 1, 1, 0))")))
             .select("id", "token", "way", F.expr("pmod(xxhash64(id, way), blocks)").alias("block")))
    known = docs.where("id is not null")
    families = dealt.join(_sets(known, _marked(home), words), "id").groupBy("token", "way", "block").applyInArrow(search, f"a {kind}, b {kind}")
    with small_batches(docs.sparkSession):
        families = connected_components(families)
    families = families.select(F.col("node").alias("id"), F.col("component").alias("family")).checkpoint()

    # What is left are pairs across families. In a common shingle's group they all have an end outside its largest family.
    common = common.join(families, "id", "left").withColumn("family", F.coalesce("family", "id")).checkpoint()
    largest = (common.groupBy("token", "family").count()
               .groupBy("token").agg(F.max(F.struct("count", "family")).alias("most"), F.sum("count").alias("all"))
               .select("token", F.col("most.family").alias("largest"), (F.col("all") - F.col("most.count")).alias("others")).checkpoint())
    met = (posted.where(F.col("members") <= PAIRED).withColumn("family", F.col("id")).withColumn("apart", F.lit(True))
           .unionByName(common.join(largest.where(F.col("others").between(1, PAIRED)), "token").withColumn("apart", F.expr("family != largest")).drop("largest", "others")))
    a, b = (met.select("token", F.col("family").alias(f"family_{side}"), F.col("apart").alias(f"apart_{side}"), F.struct("id", "n_shingles", "last", "taken").alias(side)) for side in "ab")
    like = F.expr(f"family_a != family_b and (a.id < b.id or not apart_b) and 100 * least(a.n_shingles, b.n_shingles) >= {percent} * greatest(a.n_shingles, b.n_shingles)")
    # All common shingles up to the prefix that ends first are counted; what that prefix has beyond them is not common.
    most = "if(a.last <= b.last, a.n_shingles - a.taken, b.n_shingles - b.taken) + count(*)"
    pairs = (a.where("apart_a").join(b, "token").where(like).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).groupBy("a", "b")
             .agg(F.expr(f"{100 + percent} * ({most}) >= {percent} * (a.n_shingles + b.n_shingles)").alias("possible"))
             .where("possible").select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b")))
    for side in "ab":
        pairs = pairs.join(families.select(F.col("id").alias(f"id_{side}"), F.col("family").alias(f"family_{side}")), f"id_{side}", "left")
    pairs = pairs.where("family_a is null or family_b is null or family_a != family_b").select("id_a", "id_b").checkpoint()

    many = common.join(largest.where(F.col("others") > PAIRED), "token").select("token", "id", "members")
    wanted = pairs.select(F.explode(F.array("id_a", "id_b")).alias("id")).unionByName(many.select("id"))
    with small_batches(docs.sparkSession):
        sets = _sets(known, _marked(wanted), words).checkpoint()

    head = lambda s: f"slice(shingles_{s}, 1, size(shingles_{s}) - cast(ceil({percent} * size(shingles_{s}) / 100) as int) + 1)"
    tail = lambda s: f"slice(shingles_{s}, cast(ceil({percent} * size(shingles_{s}) / 100) as int), size(shingles_{s}))"
    alike = f"{100 + percent} * size(array_intersect(shingles_a, shingles_b)) >= {percent} * (size(shingles_a) + size(shingles_b))"
    side = lambda s: sets.select(F.col("id").alias(f"id_{s}"), F.col("shingles").alias(f"shingles_{s}"))
    links = (pairs.join(side("a"), "id_a").join(side("b"), "id_b")
             .where(f"case when not arrays_overlap({head('a')}, {head('b')}) then false when not arrays_overlap({tail('a')}, {tail('b')}) then false else {alike} end")
             .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")))

    # Where many families share a shingle, its documents are dealt to pairs of blocks, so that each two meet in one task.
    dealt = (many.withColumn("blocks", blocks).withColumn("own", F.expr("cast(pmod(xxhash64(id), blocks) as int)"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .select("token", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id").join(sets, "id"))
    links = links.unionByName(dealt.groupBy("token", "low", "high").applyInArrow(search, f"a {kind}, b {kind}"))
    links = links.unionByName(families.select(F.col("id").alias("a"), F.col("family").alias("b")))
    component = connected_components(links).select(F.col("node").alias("first_id"), "component")
    first = signed.where("n_shingles > 0").groupBy("key_a", "key_b").agg(F.min("id").alias("first_id")).join(component, "first_id", "left")
    return (signed.drop("prefix").join(first, ["key_a", "key_b"], "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "first_id")).otherwise(F.col("id")).alias("component_id")))
