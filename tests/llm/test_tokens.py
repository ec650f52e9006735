"""Encoding, edit-aware counts and packing against the tokenizers library and plain recounts. All texts are made up."""

import os
import random
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from proculus.llm.bpe import BytePairVocabulary, decode_column, encode_column, read_vocabulary, round_trip_column
from proculus.llm.packing import TextEncoder, pack, plan_packing, token_pieces
from proculus.llm.token_counts import build_trees, edit_tree, edited_column, matches_column, tree_column

TEXTS = [None, "", " ", "a  b", "a   b", " a\n b\n\n  c \n", "x \n", "it's we'll I'm 's", " a <|endoftext|>  b<|endoftext|>", "\x1c\x1d a\x85 c\xa0d",
         "漢字 かな 🙂👨‍👩‍👧 ", "a" * 5000, "ab" * 3001 + "!!!" * 100, "\r\n\r\n x", "² ½ Ⅷ ٣", "a\x00b", "unbelievable thththnterest of words " * 300, "a b", "a b"]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encode_equals_library_and_decodes_back(spark, path):
    words, theirs = read_vocabulary(path), Tokenizer.from_file(path)
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string").select("id", encode_column(F.col("text"), words).alias("ids"))
    for row in rows.select("id", "ids", decode_column(F.col("ids"), words).alias("back")).collect():
        assert row.ids == theirs.encode(TEXTS[row.id] or "", add_special_tokens=False).ids
        assert row.back == (TEXTS[row.id] or "")


def test_words_that_longest_match_gets_wrong_are_merged_exactly(path):
    words, theirs = BytePairVocabulary(read_vocabulary(path)), Tokenizer.from_file(path)
    pick = random.Random(3)
    made = ["".join(pick.choice(["th", "er", "on", "ing", "é", "a", "S", "nd"]) for _ in range(pick.randint(1, 40))) for _ in range(3000)]
    ids = [*words.encode_all(made)]
    assert [x.tolist() for x in ids] == [x.ids for x in theirs.encode_batch(made, add_special_tokens=False)]
    assert any(words._guess(m.encode()) != x.tolist() for m, x in zip(made, ids))


def test_edited_trees_count_like_a_fresh_encoding(path):
    words, pick = BytePairVocabulary(read_vocabulary(path)), random.Random(1)
    parts = ["", "  ", "\n", "'s", "x", "  a  ", " the quick", "\n \n", "é", "'r", "e", "12", "!!", " words"]
    count = lambda t: len(next(words.encode_all([t], special=False)))
    for _ in range(400):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 150)))
        chars, tokens = next(build_trees([text], words))
        assert (chars[1], tokens[1]) == (len(text), count(text))
        for _ in range(2):
            places = sorted(pick.sample(range(len(text) + 3), 2))
            new = pick.choice(parts)
            want = text[: places[0]] + new + text[places[1] :]
            text, _ = edit_tree(text, chars, tokens, [{"start": places[0], "length": places[1] - places[0], "text": new}], words)
            assert (text, chars[1], tokens[1]) == (want, len(want), count(want))


def test_masking_reencodes_only_what_it_touches(spark, path):
    words = read_vocabulary(path)
    text = "plain words " * 2000 + "at 10.0.0.1 now" + " more words" * 2000  # a made-up address
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "id int, text string")
    trees = docs.select("id", "text", tree_column(F.col("text"), words).alias("tree"), matches_column(F.col("text"), r"\d+(\.\d+){3}", "[ip]").alias("edits"))
    rows = {r.id: r.new for r in trees.select("id", edited_column(F.col("text"), F.col("tree"), F.col("edits"), words).alias("new")).collect()}
    masked = text.replace("10.0.0.1", "[ip]")
    assert rows[1].text == masked and rows[1].encoded_chars < 500
    assert rows[1].tree.tokens[1] == len(Tokenizer.from_file(path).encode(masked).ids)
    assert rows[2].tree.tokens[1] == rows[3].tree.tokens[1] == 0


@pytest.mark.parametrize("counts", [{}, {1: 5}, {1500: 10}, {700: 1_000_000, 683: 5}, {2048: 3, 1024: 3}, {n: 7 for n in range(1, 2049)}])
def test_plan_uses_each_piece_once(counts):
    used = defaultdict(int)
    for lengths, times in plan_packing(counts, 2048):
        assert sum(lengths) <= 2048 and times > 0
        for length in lengths:
            used[length] += times
    assert used == counts


def test_packed_pieces_hold_all_tokens_without_gaps(spark, path):
    texts = TEXTS + ["long words here " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, None)], "id int, text string").withColumn("length", F.lit("clash"))
    rows = pack(token_pieces(docs, "id", "text", read_vocabulary(path))).collect()
    theirs, sequences, documents = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.id].append(r)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    for k, text in enumerate(texts):
        ids = np.array(theirs.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        for r in documents[k]:
            assert zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32
            assert r.length == 2048 or r.piece == 0
        assert sum(r.length for r in documents[k]) == len(ids) * (2 if k == 0 else 1)


def test_encoder_of_packing_keeps_nothing_of_its_texts(path):
    """A worker lives on after its task, so whatever it kept of 100,000 made-up words would stay in memory."""
    encoder, theirs = TextEncoder(read_vocabulary(path)), Tokenizer.from_file(path)
    assert encoder.encode(TEXTS[8]).tolist() == theirs.encode(TEXTS[8], add_special_tokens=False).ids
    tracemalloc.start()
    try:
        before = tracemalloc.get_traced_memory()[0]
        for k in range(100):
            encoder.encode(" ".join(f"w{k}x{n}" for n in range(1000)))
        assert tracemalloc.get_traced_memory()[0] - before < 1_000_000
    finally:
        tracemalloc.stop()


def test_round_trip_gives_ids_and_text_from_one_worker(spark, path):
    words = read_vocabulary(path)
    rows = spark.createDataFrame([("naïve cafés, 12 of them",), ("",), (None,), ("<|endoftext|> \n\n x",)], "text string")
    both = rows.select("text", round_trip_column(F.col("text"), words).alias("done")).select("text", "done.*")
    expected = rows.select("text", encode_column(F.col("text"), words).alias("ids")).withColumn("decoded", decode_column(F.col("ids"), words))
    assert both.collect() == expected.collect()
    assert both._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_empty_table(spark, path):
    none = spark.createDataFrame([], "id int, text string")
    assert pack(token_pieces(none, "id", "text", read_vocabulary(path))).count() == 0
