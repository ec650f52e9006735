"""Periodic runs against a search of all periods, on made-up words."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from proculus.llm import repeats
from proculus.llm.repeats import repeats_column, squares, suffix_array


def all_runs(words: list, times: int, least: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop > start and stop + period - start >= max(least, times * period):
                found.setdefault((start, stop + period), period)
            start = stop + 1
    return sorted((start, period, stop) for (start, stop), period in found.items())


def some_texts(pick: random.Random, n: int) -> list[list[str]]:
    texts = []
    for _ in range(n):
        words = [pick.choice("ab" if pick.random() < 0.5 else "aAbcdefé") for _ in range(pick.randint(0, 40))]
        if words and pick.random() < 0.5:
            at = pick.randrange(len(words))
            period = 1 + (len(words) - at) // pick.randint(3, 10)
            words = [w if i < at else words[at + (i - at) % period] for i, w in enumerate(words)]
        texts.append(words)
    return texts


@pytest.mark.parametrize("times, least, at_once", [(4, 6, 300_000), (2, 2, 50), (3, 5, 1)])
def test_runs_and_text_equal_brute_force(spark, monkeypatch, times, least, at_once):
    monkeypatch.setattr(repeats, "_AT_ONCE", at_once)
    pick = random.Random(times)
    texts = some_texts(pick, 400)
    blank = lambda: pick.choice([" ", "\n", " \t\r\n ", "\x0b\x0c"])
    rows = spark.createDataFrame([(k, "".join(blank() + w for w in words), "x") for k, words in enumerate(texts)], "id int, text string, runs string").repartition(3)
    got = {r.id: r.found for r in rows.select("id", repeats_column(F.col("text"), times=times, least=least).alias("found")).collect()}
    for k, words in enumerate(texts):
        want = all_runs(words, times, least)
        gone = {i for start, period, stop in want for i in range(start + period, stop)}
        assert [(r.start, r.period, r.start + r.length) for r in got[k].runs] == want
        assert got[k].text == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_odd_texts(spark):
    rows = spark.createDataFrame([(0, None), (1, ""), (2, " \n "), (3, "no blank " * 6), (4, "ha " * 100_000), (5, "end end end"), (6, "end end end")], "id int, text string")
    got = [r.found for r in rows.select("id", repeats_column(F.col("text")).alias("found")).orderBy("id").collect()]
    assert [(list(map(tuple, r.runs)), r.text) for r in got] == [
        ([], ""), ([], ""), ([], ""), ([(0, 6, 1)], "no blank"), ([(0, 100_000, 1)], "ha"), ([], "end end end"), ([], "end end end"),
    ]
    assert rows.limit(0).select(repeats_column(F.col("text"))).count() == 0


def test_suffixes_and_squares():
    pick = random.Random(2)
    for _ in range(200):
        texts = [[ord(w[0]) for w in words] for words in some_texts(pick, 3)]
        ends = np.cumsum([len(t) for t in texts])
        words, stop = np.array([w for t in texts for w in t], dtype=np.int64), np.repeat(ends, [len(t) for t in texts])
        order, rank, shared = suffix_array(words, stop)
        suffix = [words[i : stop[i]].tolist() for i in range(len(words))]
        assert order.tolist() == sorted(range(len(words)), key=lambda i: (stop[i], suffix[i]))
        assert all(order[rank[i]] == i for i in range(len(words)))
        for k in range(1, len(words)):
            a, b = suffix[order[k - 1]], suffix[order[k]]
            same = next((i for i in range(min(len(a), len(b))) if a[i] != b[i]), min(len(a), len(b)))
            assert shared[k] == (same if stop[order[k - 1]] == stop[order[k]] else 0)
        want = [(i, p) for i, own in enumerate(suffix) for p in range(1, len(own) // 2 + 1) if own[:p] == own[p : 2 * p] and (len(own) == 2 * p or own[2 * p] != own[p])]
        assert list(zip(*(x.tolist() for x in squares(words, stop)))) == want
