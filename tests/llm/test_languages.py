"""Language spans on made-up sentences and on the documents that the model never saw."""

import numpy as np
from pyspark.sql import functions as F

from proculus.llm.languages import LanguageModel, language_column, train_language_model
from proculus.llm.queries import document_languages

KNOWN = {
    "en": "the weather is nice today and the children play with their friends in the garden behind this house",
    "de": "das wetter ist heute schön und die kinder spielen mit ihren freunden im garten hinter diesem haus",
    "ru": "сегодня хорошая погода и дети играют со своими друзьями в саду за этим домом",
    "uk": "сьогодні гарна погода і діти грають зі своїми друзями в саду за цим будинком її",
}
SCHEMA = "id long, body string, text string, tongue string"


def test_spans_of_mixed_and_odd_texts(spark):
    rows = [(k, text, "x", name) for k, (name, text) in enumerate(KNOWN.items())]
    model = train_language_model(spark.createDataFrame([*rows, (None, "zzz", None, "zz"), (9, None, None, "zz"), (10, "zzz", None, None)], SCHEMA), "id", "body", "tongue", switch=4.0)
    assert model.languages == ["de", "en", "ru", "uk"]
    mixed = f"{KNOWN['en']}. {KNOWN['de']}!"
    texts = [mixed, None, "", "42 -- 7!", "дети", "haus", "Δ", "the haus is nice and the children play", "𝒳\U0001F600 " + KNOWN["de"], KNOWN["en"] * 3000]
    given = spark.createDataFrame([(k, t, "y", None) for k, t in enumerate(texts)], SCHEMA)
    got = [r.found for r in given.select("id", language_column(F.col("body"), model).alias("found")).orderBy("id").collect()]
    assert [(mixed[s.start : s.stop], s.language) for s in got[0].spans] == [(KNOWN["en"], "en"), (KNOWN["de"], "de")]
    assert [(r.language, r.score, r.spans) for r in got[1:4]] == [("und", 0.0, [])] * 3
    assert got[4].language in ("ru", "uk") and got[5].language == "de"
    assert got[6].language in model.languages  # a script that no known language uses
    assert [s.language for s in got[7].spans] == ["en"]  # one foreign word is no span
    assert got[8].language == "de" and got[8].spans[-1].stop == len(texts[8])
    assert got[9].language == "en" and len(got[9].spans) == 1
    assert all(0 <= r.score <= 1 for r in got)


def test_without_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = train_language_model(none, "id", "body", "tongue")
    assert none.select(language_column(F.col("body"), model)).count() == 0
    assert spark.createDataFrame([(1, "words", None, None)], SCHEMA).select(language_column(F.col("body"), model).alias("f")).first().f.language == "und"


def test_best_path_equals_search_of_all_paths():
    random = np.random.default_rng(4)
    model = LanguageModel(["a", "b", "c"], np.zeros((1, 3)), np.ones((1, 3), bool), 1.5)
    count = np.array([0, 7, 1, 6, 0, 7, 5, 2])
    scores = random.normal(size=(count.sum(), 3)).astype(np.float32)
    path, at = model._best_path(scores, count), 0
    value = lambda own, p: own[np.arange(len(p)), p].sum() - 1.5 * (np.diff(p) != 0).sum()
    for n in count:
        own, got = scores[at : at + n], path[at : at + n]
        if n:
            every = np.array(np.meshgrid(*[range(3)] * n)).reshape(n, -1).T
            assert np.isclose(value(own, got), max(value(own, p) for p in every), atol=1e-5)
        at += n


def test_held_out_documents(spark, data_dir):
    found = document_languages(spark, f"{data_dir}/sf0.01").where("held_out")
    truth = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("lang is not null").select("doc_id", "lang")
    assert found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.98
