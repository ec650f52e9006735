"""Near duplicates, repeated passages, quality, licences and fingerprints on small made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import one_of_each_kind
from proculus.llm import jaccard_join
from proculus.llm.fingerprints import containment, distinct_shingles, fingerprint, merge_parts, merged, resemblance
from proculus.llm.jaccard_join import near_duplicate_components
from proculus.llm.licenses import known_statements, known_texts, scan_licences, stated_licences
from proculus.llm.quality import quality_column, train_line_model
from proculus.llm.span_dedup import remove_repeated_spans
from proculus.session import small_batches


def words(pick: random.Random, n: int) -> list[str]:
    return ["".join(pick.choice("abcdefghijklmnop") for _ in range(5)) for _ in range(n)]


def shingles(text: str | None, n: int) -> set[tuple[str, ...]]:
    found = (text or "").lower().split()
    return {tuple(found[k : k + n]) for k in range(max(1, len(found) - n + 1))} if found else set()


@pytest.mark.parametrize("paired", [64, 2])
def test_components_equal_brute_force(spark, monkeypatch, paired):
    monkeypatch.setattr(jaccard_join, "PAIRED", paired)  # 2: nearly all groups take the way of the large ones
    monkeypatch.setattr(jaccard_join, "BLOCK", 7)
    pick = random.Random(5)
    base, texts = [words(pick, 60) for _ in range(6)], [None, "", "one two", "ONE  two", "\n\t", "x"]
    for k in range(90):
        own = list(base[k % 6])
        for _ in range(pick.randint(0, 4)):
            own[pick.randrange(60)] = "changed" + str(pick.randrange(5))
        texts.append(" ".join(own))
    rows = spark.createDataFrame([(k, t, "x", k) for k, t in enumerate(texts)], "doc int, body string, text string, token int")
    got = {r.doc: r for r in near_duplicate_components(rows, "doc", "body").collect()}
    sets, root = [shingles(t, 5) for t in texts], list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    assert len(set(root)) < 60
    assert [(got[k].n_shingles, got[k].component_id) for k in range(len(texts))] == [(len(s), r) for s, r in zip(sets, root)]


def test_families_of_near_copies_that_fill_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PAIRED", 4)
    monkeypatch.setattr(jaccard_join, "BLOCK", 8)
    pick = random.Random(11)
    base, texts = words(pick, 100), []
    for _ in range(6):  # families that share most of their text, yet do not link with each other
        own = base[:80] + words(pick, 20)
        for k in range(12):
            copy = [*own]
            for _ in range(1 + k % 3):
                copy[pick.randrange(100)] = words(pick, 1)[0]
            texts.append(" ".join(copy))
    sets, root = [shingles(t, 5) for t in texts], list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if 100 * len(x & y) >= 80 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    rows = spark.createDataFrame([*enumerate(texts)], "id int, text string")
    assert 5 < len(set(root)) < 60
    assert {r.id: r.component_id for r in near_duplicate_components(rows, "id", "text").collect()} == dict(enumerate(root))


def test_common_shingles_stand_out_in_full_counters():
    held = np.random.default_rng(1).poisson(400, 4096).astype("<f4")
    held[7] += 200
    found = jaccard_join._classes(held)
    assert found[7] == found.max() and (found == found.max()).sum() < 5


def test_components_of_odd_rows(spark):
    kind = "id long, text string"
    assert near_duplicate_components(spark.createDataFrame([], kind), "id", "text").count() == 0
    rows = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (None, None)], kind)
    assert sorted(near_duplicate_components(rows, "id", "text").collect(), key=str) == sorted([(None, 2, 4), (4, 2, 4), (4, 2, 4), (None, 0, None)], key=str)


def test_documents_that_share_or_lack_an_id_stay(spark):
    pick = random.Random(7)
    a, b, c, d, e = (" ".join(words(pick, 30)) for _ in range(5))
    rows = [(10, a), (9, a), (-1, b), (10, c), (10, c), (None, d), (None, d), (None, e), (None, b)]
    kept = one_of_each_kind(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(9, a), (-1, b), (10, c), (None, d), (None, e)], key=str)


def test_repeated_passages_go_and_the_rest_stays(spark):
    pick = random.Random(2)
    sentence = lambda n: " ".join(words(pick, n)) + "."
    passage = " ".join(sentence(12) for _ in range(5))
    alone = [" ".join(sentence(pick.randint(1, 30)) for _ in range(8)) for _ in range(3)]
    texts = [alone[0], f"{alone[1]}\n{passage}\n{alone[2]}", f"Short start.\n{passage}\né end here.", passage.upper(), None, "", "A. B. C."]
    rows = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)] + [(9, "A. B. C.", 1)], "id long, text string, place int")
    got = {r.id: r for r in remove_repeated_spans(rows, "id", "text").collect()}
    assert [got[k].text for k in range(7)] == [texts[0], texts[1], "Short start.\né end here.", "", None, "", "A. B. C."]
    assert got[9].text == "A. B. C." and got[9].removed_sentences == 0 and got[3].removed_sentences == 5
    assert remove_repeated_spans(rows.limit(0), "id", "text").count() == 0


def test_repeats_are_found_wherever_in_a_sentence_they_begin(spark):
    pick = random.Random(8)
    passages = [" ".join(words(pick, 60)) for _ in range(20)]
    texts = [" ".join([*words(pick, 20 + lead), passage, *words(pick, 30)]) for lead in (0, 7) for passage in passages]
    got = {r.id: r.text for r in remove_repeated_spans(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), "id", "text").collect()}
    assert [got[k] for k in range(20)] == texts[:20]
    left = [len(set(passages[k].split()) & set(got[20 + k].split())) for k in range(20)]
    assert max(left) < 45 and sum(left) / 20 < 20
    assert all(set(texts[20 + k].split()) - set(passages[k].split()) <= set(got[20 + k].split()) for k in range(20))


def test_repeated_short_lines_go(spark):
    pick = random.Random(9)
    menu = "".join(" ".join(words(pick, 1 + k % 4)) + "\n" for k in range(40)) + " ".join(words(pick, 15)) + "\n"
    texts = [menu, f"One\n{menu}Two words\n", "A\nB\nC\n"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    assert [r.text for r in remove_repeated_spans(rows, "id", "text").orderBy("id").collect()] == [menu, "One\nTwo words\n", "A\nB\nC\n"]


def test_quality_tells_junk_lines_it_never_saw(spark):
    pick = random.Random(4)
    line = lambda bad: " ".join(w.upper() + "$$$" if bad else w for w in words(pick, pick.randint(5, 20)))
    rows = [(k, "\n".join(line(k % 3 == 0) for _ in range(pick.randint(1, 6))), int(k % 3 > 0)) for k in range(300)]
    docs = spark.createDataFrame([*rows, (300, None, None), (301, "", 1), (302, "\n \n", 0)], "id int, text string, label int")
    model = train_line_model(docs.where("id < 200"), "text", "label")
    scores = {r.id: r.score for r in docs.select("id", quality_column(F.col("text"), model).alias("score")).collect()}
    assert np.mean([(scores[k] >= 0.3) == y for k, _, y in rows[200:]]) > 0.97
    assert scores[300] == scores[301] == scores[302] == 0
    untrained = train_line_model(docs.limit(0), "text", "label")
    assert docs.select(quality_column(F.col("text"), untrained).alias("s")).where("s < 0 or s > 1").count() == 0


def test_licence_of_file_folder_and_nobody(spark):
    rows = [("a/LICENSE", "Licensed under the Apache License, Version 2.0."), ("a/b/x.py", "print()"), ("a/b/own.py", "# Released under the MIT license\ncode"),
            ("a/c/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."), ("a/c/d/e.py", None), ("f.py", "no licence known"), (None, "x"), ("ab/g.py", "")]
    files = spark.createDataFrame([(p, t, "x", "y", "z") for p, t in rows], "path string, text string, folder string, given string, licence string")
    found = scan_licences(files, "path", "text")
    assert found.columns == ["path", "folder", "given", "stated_licence", "score", "licence", "licence_from"]
    got = {r.path: (r.licence, r.licence_from) for r in found.collect()}
    assert got == {"a/LICENSE": ("Apache-2.0", "a/LICENSE"), "a/b/x.py": ("Apache-2.0", "a/LICENSE"), "a/b/own.py": ("MIT", "a/b/own.py"),
                   "a/c/COPYING.txt": ("GPL-3.0-only", "a/c/COPYING.txt"), "a/c/d/e.py": ("GPL-3.0-only", "a/c/COPYING.txt"), "f.py": (None, None), None: (None, None), "ab/g.py": (None, None)}
    assert scan_licences(files.limit(0), "path", "text").count() == 0


GPL_HEADER = """{0} parser.c - reads things
{0}
{0} This program is free software; you can redistribute it and/or modify
{0} it under the terms of the GNU General Public License as published by
{0} the Free Software Foundation; either version {1} of the License, or
{0} (at your option) any later version.
{0}
{0} This program is distributed in the hope that it will be useful,
{0} but WITHOUT ANY WARRANTY; without even the implied warranty of
{0} MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
{0} GNU General Public License for more details.

code();
"""
#: Made-up files that state a licence, or seem to.
STATED = [
    ("SPDX-License-Identifier: GPL-3.0-or-later", "GPL-3.0-or-later"), ("// SPDX-License-Identifier: GPL-2.0-only\n", "GPL-2.0-only"),
    ("# SPDX-License-Identifier: LGPL-3.0-only", "LGPL-3.0-only"), ("/* SPDX-License-Identifier: GPL-2.0 */", "GPL-2.0-only"),
    ("# SPDX-License-Identifier: (MIT OR Apache-2.0)\n", "(MIT OR Apache-2.0)"),
    ("This is under the GNU General Public License, version 1.", "GPL-1.0-only"), ("Licensed under the GPLv3.", "GPL-3.0-only"), ("Licence: GPLv2 or later", "GPL-2.0-or-later"),
    ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", "CC-BY-ND-4.0"), ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
    ("Not licensed under the MIT License", None), ("This file is not released under the MIT License.", None), ("I got my driving licence at MIT in spring, after two years of waiting.", None),
    ("Every warranty ends when the licence plate of the car is changed, said the dealer.", None),
    (GPL_HEADER.format(" *", 3), "GPL-3.0-or-later"), (GPL_HEADER.format("#", 2), "GPL-2.0-or-later"), (GPL_HEADER.format("//", 1), "GPL-1.0-or-later"),
    ("# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy of the MPL was not distributed with this\n# file, You can obtain one at http://mozilla.org/MPL/2.0/.\n", "MPL-2.0"),
    ('/*\n * Licensed under the Apache License, Version 2.0 (the "License");\n * you may not use this file except in compliance with the License.\n */', "Apache-2.0"),
]


def test_statements_and_headers(spark):
    files = spark.createDataFrame([(f"{k}.c", text) for k, (text, _) in enumerate(STATED)], "path string, text string")
    got = {r.path: r.licence for r in stated_licences(files, "path", "text").collect()}
    wrong = {text: (got.get(f"{k}.c"), want) for k, (text, want) in enumerate(STATED) if got.get(f"{k}.c") != want}
    assert not wrong


def test_full_texts_with_names_and_as_comments(spark):
    texts = [(licence, re.sub("<.*?>|The Regents of the University of California", "2021 Jane Made-up and others", text)) for licence, text in known_texts()]
    rows = [(f"{licence}/LICENSE", text) for licence, text in texts] + [(f"{licence}/main.c", "/*\n" + "".join(f" * {line}\n" for line in text.splitlines()) + " */\n\nint main() {}") for licence, text in texts]
    got = {r.path: r.licence for r in stated_licences(spark.createDataFrame(rows, "path string, text string"), "path", "text").collect()}
    assert got == {path: path.split("/")[0] for path, _ in rows}


def test_scores_equal_plain_cosine(spark):
    said, known = "Released under the GNU General Public License, version 2, by Made-up People", known_statements()
    split = lambda text: Counter(re.findall(r"[a-z0-9]+(?:[.-][a-z0-9]+)*", re.sub(r"v\.? ?(?=[0-9])", " ", re.sub(r"(?<=[0-9])\.0(?![0-9])", "", text.lower()))))
    found = Counter(t for _, text in known for t in split(text))
    vector = lambda text: {t: n * (np.log((1 + len(known)) / found[t]) if found[t] else 1.5) for t, n in split(text).items()}
    length = lambda v: np.sqrt(sum(x * x for x in v.values()))
    own = vector(said)
    want = max(sum(own.get(t, 0) * x for t, x in v.items()) / length(own) / length(v) for licence, text in known if licence == "GPL-2.0-only" for v in [vector(text)])
    got = stated_licences(spark.createDataFrame([("x", said)], "path string, text string"), "path", "text", least=0.1).first()
    assert got["licence"] == "GPL-2.0-only" and abs(got["score"] - want) < 1e-6


def test_fingerprints_estimate_and_merge(spark):
    pick = random.Random(6)
    a, b = words(pick, 3000), words(pick, 1500)
    texts = {"a": " ".join(a), "ab": " ".join(a[:1500] + b), "start": " ".join(a[:1504]), "rest": " ".join(a[1500:]), "none": None, "blank": " \n", "short": "two words"}
    rows = spark.createDataFrame([(k, t) for k, t in texts.items()], "name string, text string").select("name", fingerprint(F.col("text")).alias("print"))
    prints = {r["name"]: r["print"] for r in rows.collect()}
    assert prints["none"] == prints["blank"] == [] and len(prints["short"]) == 1 and len(prints["a"]) == 128
    one = spark.createDataFrame([prints], ", ".join(f"{k} array<bigint>" for k in sorted(prints)))
    col = F.col
    got = one.select(resemblance(col("a"), col("ab")), containment(col("start"), col("a")), distinct_shingles(col("a")), merged(col("start"), col("rest")), resemblance(col("none"), col("blank"))).first()
    exact = len(shingles(texts["a"], 5) & shingles(texts["ab"], 5)) / len(shingles(texts["a"], 5) | shingles(texts["ab"], 5))
    assert abs(got[0] - exact) < 0.15 and got[1] > 0.75 and abs(got[2] / 2996 - 1) < 0.3 and got[3] == prints["a"] and got[4] == 1
    parts = merge_parts(rows.where("name in ('start', 'rest')").withColumn("doc", F.lit(1)), ["doc"], "print")
    assert parts.first()["print"] == prints["a"]


def test_texts_reach_the_shingle_steps_in_small_batches(spark, monkeypatch):
    """20 MB of made-up texts; the workers' memory grows with the largest batch."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    seen, before = [], spark.conf.get(key)
    steps = {name: getattr(jaccard_join, name) for name in ("_frequency_classes", "_signatures")}
    for name, step in steps.items():
        monkeypatch.setattr(jaccard_join, name, lambda *args, step=step: (seen.append(spark.conf.get(key)), step(*args))[1])
    rows = spark.range(0, 2000, 1, 1).selectExpr("id", "repeat(concat('w', id, ' '), 2000) AS text")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    with small_batches(spark):
        assert max(r.size for r in rows.select("text").mapInArrow(sizes, "size long").collect()) < 5_000_000
    assert near_duplicate_components(rows, "id", "text").count() == 2000
    assert seen == ["4m", "4m"] and spark.conf.get(key) == before
