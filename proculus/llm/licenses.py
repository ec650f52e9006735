"""Which licence a file is under: its own header or text, else that of the nearest licence file above it.

Sentences are compared with the usual statements and whole comment blocks and licence files with the full texts of known
licences, by the cosine of their sparse TF-IDF vectors. All of it is joins and aggregates of built-in functions; files
that say nothing of licences or warranties drop out first.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proculus.session import ensure_checkpoint_dir

#: SPDX identifiers of the texts in the folder licence_texts.
TEXTS = ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-1.0-only", "GPL-2.0-only", "GPL-3.0-only", "ISC", "LGPL-2.1-only", "LGPL-3.0-only", "MIT", "MPL-2.0")
#: Names of licences in statements by SPDX identifier; those of the GNU and Creative Commons families are put together below.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0 Universal public domain dedication license"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
}
GNU = {"GPL": ("General Public License", ("1.0", "2.0", "3.0")), "LGPL": ("Lesser General Public License", ("2.1", "3.0")), "AGPL": ("Affero General Public License", ("3.0",))}
COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
           "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: Sentences of the headers that their licences recommend.
APACHE_HEADER = 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
MPL_HEADER = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
              "as published by the Free Software Foundation, either version {version} of the License")

#: Rewritten before terms are taken, in Java and in Python alike: spelling, v2 and 2.0 as 2, and a denial as one term.
SPELLINGS = [("licence", "license"), (r"v\.? ?(?=[0-9])", " "), (r"(?<=[0-9])\.0(?![0-9])", ""),
             (r"\b(?:not|never|no longer) (?:[a-z]+ )?(?=licensed|released|distributed|available|under\b)", "denied ")]
TERM = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
#: Terms that a statement must share with a known one exactly, since they make it another licence.
DECIDING = r"^(?:[0-9](?:\.[0-9])?|denied|later|lesser|library|affero|[0-9]-clause|by-[a-z-]+|attribution(?:-[a-z]+)*)$"
#: Weight of a term that no known statement or text has.
UNSEEN = 1.5
#: What statements say somewhere, what every full text does (LGPL-3.0 alone disclaims no warranty), and names of files that speak for a folder.
STATES, DISCLAIMS = "(?i)licen[cs]e|public domain", "(?i)warrant|convey"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"
#: Not after one letter, as in "v. 2.0".
SENTENCE_END = r"(?<=[\w)\"]{2}[.!?]|[0-9][.!?])"
IDENTIFIER = r"(?i)SPDX-License-Identifier:[ \t]*([(]?[a-z0-9.+-]+[)]?(?: (?:AND|OR|WITH) [(]?[a-z0-9.+-]+[)]?)*)"
#: What scan_licences adds.
RESULTS = ("stated_licence", "score", "licence", "licence_from")


def known_statements() -> list[tuple[str, str]]:
    """SPDX identifier and wording of every known statement."""
    found = [("Apache-2.0", APACHE_HEADER), ("MPL-2.0", MPL_HEADER)]
    names = [(licence, name) for licence, own in NAMES.items() for name in own]
    for family, (name, versions) in GNU.items():
        for version in versions:
            for end, suffix in (("", "only"), (", or (at your option) any later version", "or-later")):
                licence = f"{family}-{version}-{suffix}"
                found.append((licence, GNU_HEADER.format(name=name, version=version) + end))
                names += [(licence, f"GNU {name}, version {version}{end}"), (licence, f"GNU {family} {version}{end and ' or later'}"), (licence, f"{family} {version}{end and ' or later'}")]
    for version in ("3.0", "4.0"):
        for short, name in COMMONS.items():
            licence = f"CC-{short}-{version}"
            names += [(licence, f"CC {short} {version}"), (licence, f"Creative Commons {name} {version} International License")]
    return found + [(licence, f"{start} the {name}") for licence, name in names for start in ("Licensed under", "Released under", "This work is licensed under")]


def known_texts() -> list[tuple[str, str]]:
    """SPDX identifier and full text of every known licence."""
    folder = resources.files(__package__).joinpath("licence_texts")
    return [(licence, folder.joinpath(f"{licence}.txt").read_text()) for licence in TEXTS]


def _terms(text: str) -> list[str]:
    text = text.lower()
    for pattern, plain in SPELLINGS:
        text = re.sub(pattern, plain, text)
    return re.findall(TERM, text)


def _terms_column(text: Column) -> Column:
    text = F.lower(text)
    for pattern, plain in SPELLINGS:
        text = F.regexp_replace(text, pattern, plain)
    return F.regexp_extract_all(text, F.lit(f"({TERM})"), F.lit(1))


def _known_terms(spark: SparkSession, known: list[tuple[str, str]]) -> DataFrame:
    """template, licence, deciding, term, rarity, weight in a vector of length one."""
    terms = [(licence, Counter(_terms(text))) for licence, text in known]
    found = Counter(t for _, own in terms for t in own)
    rarity = {t: math.log((1 + len(terms)) / n) for t, n in found.items()}
    rows = []
    for k, (licence, own) in enumerate(terms):
        length = math.sqrt(sum((n * rarity[t]) ** 2 for t, n in own.items()))
        deciding = " ".join(sorted(t for t in own if re.search(DECIDING, t)))
        rows += [{"template": k, "licence": licence, "deciding": deciding, "term": t, "rarity": rarity[t], "weight": n * rarity[t] / length} for t, n in own.items()]
    kind = "array<struct<template: int, licence: string, deciding: string, term: string, rarity: double, weight: double>>"
    ensure_checkpoint_dir(spark)
    # Stored, so that the plans that read it don't each carry all of it on the driver.
    return spark.range(0, 1, 1, 1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), kind))).checkpoint()


def _resembling(said: DataFrame, known: list[tuple[str, str]], least: float, *, exact: bool) -> DataFrame:
    """path, licence, score: what each path says that resembles something known by at least least; with exact, the deciding terms must agree."""
    table = F.broadcast(_known_terms(said.sparkSession, known))  # some thousand rows, from the constants and texts of this package
    # What many files say alike is scored once; only its digest travels with their paths.
    once = said.select("said").distinct().select(F.md5("said").alias("key"), _terms_column(F.col("said")).alias("terms"))
    deciding = F.array_join(F.array_sort(F.array_distinct(F.filter("terms", lambda t: t.rlike(DECIDING)))), " ")
    # In a step before the terms become rows, which would otherwise carry all terms with each.
    counted = once.select("key", "terms", deciding.alias("decides")).select("key", "decides", F.explode("terms").alias("term")).groupBy("key", "decides", "term").count()
    rarity = F.broadcast(table.select("term", "rarity").distinct())
    weighed = counted.join(rarity, "term", "left").select("key", "decides", "term", (F.col("count") * F.coalesce("rarity", F.lit(UNSEEN))).alias("own"))
    length = weighed.groupBy("key").agg(F.sqrt(F.sum(F.col("own") * F.col("own"))).alias("length"))
    alike = weighed.join(table, "term").where(F.col("decides") == F.col("deciding")) if exact else weighed.join(table, "term")
    scores = (alike.groupBy("key", "template", "licence").agg(F.sum(F.col("own") * F.col("weight")).alias("dot"))
              .join(length, "key").select("key", "licence", F.least(F.lit(1.0), F.round(F.col("dot") / F.col("length"), 9)).alias("score")).where(F.col("score") >= least))
    best = scores.groupBy("key").agg(F.max(F.struct("score", "licence")).alias("best"))
    return said.select("path", F.md5("said").alias("key")).join(best, "key").select("path", "best.licence", "best.score")


def _plain(text: Column) -> Column:
    """text without the marks that begin and end comment lines."""
    return F.regexp_replace(text, r"(?m)^[ \t]*(?:/[*]+|[*]+/?|//+|#+|;+|--+|<!--|%+|\"\"\")[ \t]?|[ \t]*(?:[*]+/|-->)[ \t]*$", "")


def stated_licences(files: DataFrame, path_col: str, text_col: str, *, least: float = 0.7) -> DataFrame:
    """path, licence, score: the licence that each file states itself, where it does.

    An SPDX identifier counts before everything else, then whatever resembles something known most.
    """
    rows = files.select(F.col(f"`{path_col}`").alias("path"), F.col(f"`{text_col}`").alias("text")).where("path is not null")
    named = rows.select("path", F.explode(F.regexp_extract_all("text", F.lit(IDENTIFIER), F.lit(1))).alias("licence"))
    # Old names of the GNU licences say neither "only" nor "or later".
    current = F.regexp_replace(F.regexp_replace("licence", r"(GPL-[0-9.]+[0-9])\+", "$1-or-later"), r"(GPL-[0-9.]+[0-9])(?=$|[ )])", "$1-only")
    named = named.select("path", current.alias("licence"), F.lit(1.0).alias("score"), F.lit(1).alias("rank"))

    states = rows.where(F.col("text").rlike(STATES)).select("path", F.explode(F.split("text", r"\n[ \t]*\n")).alias("block")).where(F.col("block").rlike(STATES)).select("path", _plain(F.col("block")).alias("block"))
    # Sentences may run over several lines, and a line may lack the stop that ends its sentence.
    sentences = F.split(F.regexp_replace("block", r"\s+", " "), SENTENCE_END + " ")
    lines = F.split("block", r"\n|" + SENTENCE_END + r"[ \t]+")
    pieces = F.filter(F.array_distinct(F.concat(sentences, lines)), lambda s: s.rlike(STATES))
    said = _resembling(states.select("path", F.explode(pieces).alias("said")), known_statements(), least, exact=True)

    speaks = F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE)
    blocks = F.when(speaks, F.array("text")).otherwise(F.split("text", r"\n[ \t]*\n"))
    whole = rows.where(F.col("text").rlike(DISCLAIMS)).select("path", F.explode(blocks).alias("said")).where(F.col("said").rlike(DISCLAIMS)).select("path", _plain(F.col("said")).alias("said"))
    full = _resembling(whole, known_texts(), least, exact=False)

    # A full text mentions other licences and ends with advice on headers, so it counts before single statements.
    ranked = named.unionByName(full.withColumn("rank", F.lit(0))).unionByName(said.withColumn("rank", F.lit(-1)))
    return ranked.groupBy("path").agg(F.max(F.struct("rank", "score", "licence")).alias("best")).select("path", "best.licence", "best.score")


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan_licences(files: DataFrame, path_col: str, text_col: str, *, least: float = 0.7) -> DataFrame:
    """files without text_col, with stated_licence, score, licence and licence_from.

    licence is the file's own, else that of the licence file (LICENSE, COPYING, ...) in the nearest folder on the way up
    that has one with a known licence; licence_from is the path it was read from. Both are NULL if there is none. Paths
    are separated by /. Several licence files in a folder: the first by name speaks. Rows that share a path share its
    best statement; NULL paths and texts state nothing. Other columns of these names in files are replaced.
    """
    own = stated_licences(files, path_col, text_col, least=least)
    name = F.regexp_extract("path", "[^/]*$", 0)
    speaks = (own.where(name.rlike(LICENCE_FILE)).groupBy(_folder(F.col("path")).alias("above"))
              .agg(F.min(F.struct("path", "licence")).alias("given")))
    kept = files.select(*[f"`{c}`" for c in files.columns if c == path_col or c not in (text_col, *RESULTS)])
    path = F.col(f"`{path_col}`")
    folders = files.select(_folder(path).alias("folder")).where("folder is not null").distinct()
    steps = F.split("folder", "/")
    upwards = folders.select("folder", F.explode(F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))).alias("above")).distinct()
    nearest = upwards.join(speaks, "above").groupBy("folder").agg(F.max_by("given", F.length("above")).alias("given"))
    own, nearest = own.select(F.struct("*").alias("_own")), nearest.select(F.struct("*").alias("_above"))
    joined = kept.join(own, path == F.col("_own.path"), "left").join(nearest, _folder(path) == F.col("_above.folder"), "left")
    states = F.col("_own.licence").isNotNull()
    found = (F.col("_own.licence"), F.col("_own.score"), F.coalesce("_own.licence", "_above.given.licence"), F.when(states, F.col("_own.path")).otherwise(F.col("_above.given.path")))
    return joined.select(*[F.col(f"`{c}`") for c in kept.columns], *[column.alias(c) for column, c in zip(found, RESULTS)])
