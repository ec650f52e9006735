"""Nearest neighbours against brute force, and archives against what was written. All rows are made up."""

import hashlib
import uuid
from base64 import b32encode

import numpy as np
import pytest

from proculus.llm import neighbours, warc
from proculus.session import shared_root


def test_hilbert_neighbours_are_one_step_apart():
    cells = np.array([[a, b, c] for a in range(8) for b in range(8) for c in range(8)])
    path = cells[np.argsort(neighbours.hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_neighbours_recall_and_order(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(3000, 16))
    vectors[100:160] = vectors[100]  # a vector that many rows share
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)]
    odd = [(5000, None, "x"), (5100, [0.0] * 16, "x"), (5200, [float("nan")] * 16, "x"), (5300, [1.0, None] * 8, "x"), (5400, [1.0], "x"), (None, [1.0] * 16, "x")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, id string")
    got = neighbours.nearest_neighbours(df, "vec_id", "embedding", "vec_id % 50 = 0", window=100).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 3000, 50))
    hits = 0
    for query, near in found.items():
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        distance[query] = np.inf
        hits += len({*np.lexsort((np.arange(3000), distance))[:10].tolist()} & {k for k, _ in near})
        assert near == sorted(near, key=lambda x: (x[1], x[0])) and np.allclose([s for _, s in near], distance[[k for k, _ in near]], atol=1e-12)
    assert hits / (10 * len(found)) >= 0.9
    assert [k for k, _ in found[150]] == [*range(100, 110)]
    assert neighbours.nearest_neighbours(df.limit(0), "vec_id", "embedding", "true").count() == 0


@pytest.mark.parametrize("spread", [1.0, 0.02])
def test_windows_widen_until_neighbours_are_found(spark, spread):
    random = np.random.default_rng(3)
    vectors = np.repeat(random.normal(size=(300, 16)), 20, axis=0) + spread * random.normal(size=(6000, 16))
    vectors[::3] = vectors[0] + 1e-3 * random.normal(size=(2000, 16))  # a large group of near copies
    df = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(df, "vec_id", "embedding", "vec_id % 20 = 0", curves=4, window=20).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = {True: [], False: []}
    for query in range(0, 6000, 20):
        distance = ((vectors - vectors[query]) ** 2).sum(1)
        distance[query] = np.inf
        hits[query % 3 == 0].append(len({*np.argsort(distance)[:10].tolist()} & found[query]) / 10)
    assert np.mean(hits[True] + hits[False]) >= 0.9 and np.mean(hits[True]) >= 0.8


def test_archives_give_back_pages(spark, monkeypatch):
    monkeypatch.setattr(warc, "SHARD_BYTES", 20_000)
    monkeypatch.setattr(warc, "FILE_BYTES", 2_000)
    pages = [(k, f"http://example.com/{k} é", "<p>" + str(k % 40) * (k % 900) + "\r\n\r\né", 1) for k in range(300)] + [(300, None, None, 1), (301, "x", "", 1), (None, "y", "", 1), (None, None, "z", 1)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, bytes int")
    names = []
    for _ in range(2):
        folder = f"{shared_root(spark)}/archives-{uuid.uuid4().hex}"
        warc.write_archives(df, folder)
        names.append(sorted((r.file, r.records, r.bytes) for r in spark.read.parquet(f"{folder}/manifest").collect()))
    assert names[0] == names[1] and len(names[0]) > 3
    last = {}
    for page, _, html, _ in pages:
        last[html or ""] = max(last.get(html or "", -1), -1 if page is None else page)
    want = []
    for page, _, html, _ in pages:
        data, first = (html or "").encode(), last[html or ""]
        again = page is not None and first != page
        want.append((page, len(data), b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if again else "response", first if again else None, None if again else data))
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in warc.read_archives(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    empty = f"{shared_root(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(df.limit(0), empty)
    assert warc.read_archives(spark, empty).count() == 0
