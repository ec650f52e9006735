"""Language identification that also finds the parts of a text that are in other languages.

Every word is scored for each language by the letter groups that it holds. Its script narrows the languages that come
into question. The best sequence of languages for a text's words is then found with a price on each change (Viterbi), so
that a foreign word stays part of the sentence around it, while a foreign paragraph becomes a span of its own.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from proculus.llm.shingles import mixed, powers

#: Scripts as ranges of Unicode code points. Letters outside of them count as one more script.
SCRIPTS = [
    ("Latin", 0x0041, 0x024F), ("Greek", 0x0370, 0x03FF), ("Cyrillic", 0x0400, 0x052F), ("Armenian", 0x0530, 0x058F),
    ("Hebrew", 0x0590, 0x05FF), ("Arabic", 0x0600, 0x077F), ("Devanagari", 0x0900, 0x097F), ("Bengali", 0x0980, 0x09FF),
    ("Gurmukhi", 0x0A00, 0x0A7F), ("Gujarati", 0x0A80, 0x0AFF), ("Tamil", 0x0B80, 0x0BFF), ("Telugu", 0x0C00, 0x0C7F),
    ("Kannada", 0x0C80, 0x0CFF), ("Malayalam", 0x0D00, 0x0D7F), ("Thai", 0x0E00, 0x0E7F), ("Georgian", 0x10A0, 0x10FF),
    ("Hangul", 0x1100, 0x11FF), ("Latin", 0x1E00, 0x1EFF), ("Greek", 0x1F00, 0x1FFF), ("Kana", 0x3040, 0x30FF),
    ("Han", 0x3400, 0x9FFF), ("Hangul", 0xAC00, 0xD7A3),
]
#: Scripts written without blanks between words; each of their letters counts as a word.
UNSPACED = {"Thai", "Kana", "Han"}
#: The language of texts without a letter.
UNKNOWN = "und"

#: Longest letter group, and places for the hashes of groups.
_LONGEST, _PLACES = 4, 1 << 16
#: A language is a candidate for a script that holds at least this share of its letters.
_USUAL = 0.01
#: Letters of text searched at once; bounds the memory of a task.
_AT_ONCE = 2_000_000


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each code point its script (0: not a letter) and its small letter; for each script whether words have blanks between them."""
    names = list(dict.fromkeys(name for name, _, _ in SCRIPTS))
    script, small = np.zeros(0x110000, dtype=np.uint8), np.arange(0x110000, dtype=np.uint32)
    letter = np.zeros(0x110000, dtype=bool)
    for at in range(0x33480):  # no letters are assigned above
        if chr(at).isalpha():
            letter[at] = True
            lower = chr(at).lower()
            small[at] = ord(lower) if len(lower) == 1 else at
    script[letter] = len(names) + 1
    for name, first, last in SCRIPTS:
        script[first : last + 1] = np.where(letter[first : last + 1], names.index(name) + 1, 0)
    return script, small, np.array([True, *(name not in UNSPACED for name in names), True])


@dataclass
class _Words:
    """The words of some texts. count: words of each text; start, stop: code points; kind: which distinct word it is."""

    count: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    kind: np.ndarray
    script: np.ndarray  # of each distinct word
    groups: np.ndarray  # places of the letter groups of all distinct words, one after the other
    first: np.ndarray  # where those of each distinct word begin


def _words(points: np.ndarray, ends: np.ndarray) -> _Words:
    """Words are runs of letters of one script."""
    scripts, small, spaced = _letters()
    script, letters = scripts[points], small[points]
    begins, stops = script > 0, script > 0
    same = (script[1:] == script[:-1]) & spaced[script[1:]]
    same[ends[1:-1][(ends[1:-1] > 0) & (ends[1:-1] < len(points))] - 1] = False
    begins[1:] &= ~same
    stops[:-1] &= ~same
    start, stop = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    up, down = powers(len(points))
    total = np.r_[np.uint64(0), np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * up[: len(points)], dtype=np.uint64)]
    _, one, kind = np.unique((total[stop] - total[start]) * down[start], return_index=True, return_inverse=True)

    # Each distinct word once, between two borders, and all its groups of up to _LONGEST letters.
    size = stop[one] - start[one] + 2
    edge = np.r_[0, np.cumsum(size)]
    within = np.arange(edge[-1]) - np.repeat(edge[:-1], size)
    bare = (within > 0) & (within < np.repeat(size, size) - 1)
    text = np.zeros(edge[-1], dtype=np.uint64)
    text[bare] = letters[(np.repeat(start[one], size) + within - 1)[bare]]
    left = np.repeat(size, size) - within
    groups = np.full((edge[-1], _LONGEST), -1, dtype=np.int64)
    total = np.zeros(edge[-1], dtype=np.uint64)
    for n in range(_LONGEST):
        total[: edge[-1] - n] += (text[n:] + np.uint64(1)) * up[3 * n + 1]
        whole = left > n
        if n == 0:
            whole &= bare  # a border alone says nothing
        groups[whole, n] = (mixed(total[whole] + np.uint64(n)) >> np.uint64(48)).astype(np.int64)
    kept = groups.ravel() >= 0
    first = np.r_[0, np.cumsum(kept)][edge[:-1] * _LONGEST]
    return _Words(np.diff(np.searchsorted(start, ends)), start, stop, kind, script[start[one]], groups.ravel()[kept], first)


def _slices(texts: pa.Array):
    """Code points of some texts at a time, and where each text ends in them, counted from a leading 0."""
    held, size = [], 0
    for text in texts.to_pylist():
        if held and size + len(text or "") > _AT_ONCE:
            yield _points(held)
            held, size = [], 0
        held.append(text or "")
        size += len(text or "")
    if held:
        yield _points(held)


def _points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32), np.r_[0, np.cumsum([len(t) for t in texts])].astype(np.int64)


@dataclass
class LanguageModel:
    """languages in alphabetical order; weights: of each letter group for each; usual: which are candidates for a script."""

    languages: list[str]
    weights: np.ndarray
    usual: np.ndarray
    switch: float

    def _best_path(self, scores: np.ndarray, count: np.ndarray) -> np.ndarray:
        """The language of every word on the best path through its text.

        Where no stretch of words gains more than one change costs by being in another language, the path never leaves the
        text's best language. Only other texts need the search.
        """
        text = np.repeat(np.arange(len(count)), count)
        main = np.column_stack([np.bincount(text, scores[:, k], minlength=len(count)) for k in range(scores.shape[1])]).argmax(1)
        path = main[text]
        own = scores[np.arange(len(scores)), path].astype(float)
        moves = np.zeros(len(count), dtype=bool)
        for k in range(scores.shape[1]):
            gain = np.cumsum(scores[:, k] - own)
            before = gain - (scores[:, k] - own)
            # The running minimum starts anew with each text, since later texts lie lower by more than any text spans.
            low = text * (np.ptp(gain) + 1.0 if len(gain) else 1.0)
            moves[text[gain - low - np.minimum.accumulate(before - low) > self.switch]] = True
        if moves.any():
            path[moves[text]] = self._search(scores[moves[text]], count[moves])
        return path

    def _search(self, scores: np.ndarray, count: np.ndarray) -> np.ndarray:
        """The best path by Viterbi's algorithm; all texts step forward together."""
        first = np.r_[0, np.cumsum(count)[:-1]].astype(np.int64)
        order = np.argsort(-count, kind="stable")
        first, last = first[order], (first + count - 1)[order]
        longer = np.searchsorted(-count[order], -np.arange(count.max(initial=0)), side="left")  # texts with a word at each place
        stays = np.ones(scores.shape, dtype=bool)
        best = np.zeros(len(scores), dtype=np.int8 if len(self.languages) < 128 else np.int32)
        total = scores[first[: longer[0]]] if len(longer) else scores
        rows = np.arange(len(count))
        ends = np.zeros(len(count), dtype=best.dtype)
        for t in range(1, len(longer) + 1):
            leader = total.argmax(1)
            now = longer[t] if t < len(longer) else 0
            ends[now : len(total)] = leader[now:]
            leader, total = leader[:now], total[:now]
            changed = total[rows[:now], leader][:, None] - self.switch
            at = first[:now] + t
            best[at] = leader
            stays[at] = total >= changed
            total = np.maximum(total, changed) + scores[at]
        path = np.zeros(len(scores), dtype=best.dtype)
        state = ends
        for t in range(len(longer) - 1, -1, -1):
            at = first[: longer[t]] + t
            state_now = state[: longer[t]]
            path[at] = state_now
            if t:
                state[: longer[t]] = np.where(stays[at, state_now], state_now, best[at])
        return path

    def label(self, points: np.ndarray, ends: np.ndarray) -> pa.Array:
        """language, score and spans of each text."""
        words = _words(points, ends)
        texts, n = len(words.count), len(self.languages)
        kinds = np.add.reduceat(self.weights[words.groups], words.first) if len(words.first) else np.zeros((0, n), np.float32)
        kinds = np.where(self.usual[words.script], kinds, kinds.min(1, initial=0)[:, None] - np.float32(self.switch))
        scores = kinds[words.kind]
        path = self._best_path(scores, words.count)

        text = np.repeat(np.arange(texts), words.count)
        letters = np.bincount(text * n + path, words.stop - words.start, minlength=texts * n).reshape(texts, n)
        language = letters.argmax(1)
        share = letters.max(1, initial=0) / np.maximum(letters.sum(1), 1)
        # How sure the words of the main language are of it.
        own = path == language[text]
        sums = np.column_stack([np.bincount(text[own], scores[own, k], minlength=texts) for k in range(n)])
        sure = 1 / np.exp(np.minimum(sums - sums[np.arange(texts), language][:, None], 700)).sum(1)

        opens = np.ones(len(path), dtype=bool)
        opens[1:] = (path[1:] != path[:-1]) | (text[1:] != text[:-1])
        opening = np.flatnonzero(opens)
        closing = np.r_[opening[1:], len(path)][: len(opening)] - 1
        base = ends[text[opening]]
        names = pa.array(self.languages, pa.string())
        spans = pa.StructArray.from_arrays([names.take(pa.array(path[opening])), pa.array(words.start[opening] - base), pa.array(words.stop[closing] - base)], ["language", "start", "stop"])
        edges = np.searchsorted(text[opening], np.arange(texts + 1)).astype(np.int32)
        found = words.count > 0
        main = pa.compute.if_else(pa.array(found), names.take(pa.array(language)), UNKNOWN)
        return pa.StructArray.from_arrays([main, pa.array(np.where(found, share * sure, 0.0)), pa.ListArray.from_arrays(pa.array(edges), spans)], ["language", "score", "spans"])


def train_language_model(texts: DataFrame, id_col: str, text_col: str, language_col: str, *, sample: int = 2000, switch: float = 12.0) -> LanguageModel:
    """Learn letter groups from at most sample texts of each language, those whose ids have the smallest hashes.

    switch is the price of a change of language within a text, as a difference of log likelihoods. Rows without an id,
    text or language don't count. Only ids travel to choose the sample; texts are read where they lie, and only
    counts of letter groups come to the driver.
    """
    known = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(language_col).cast("string").alias("language")).where("id is not null and text is not null and language is not null")
    ids = known.select("id", "language")
    # A first cut by the share that is needed leaves some four times the sample, so a common language is no large group.
    share = F.shiftrightunsigned(F.xxhash64("id"), 1) / 2.0**63
    rough = ids.join(F.broadcast(ids.groupBy("language").count()), "language").where(share * F.col("count") <= 4 * sample).select("id", "language").distinct()
    smallest = Window.partitionBy("language").orderBy(F.xxhash64("id"), "id")
    chosen = rough.withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= sample).select("id", "language")

    def count(batches):
        for batch in batches:
            names, codes = np.unique(batch.column(1).to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            at = 0
            for points, ends in _slices(batch.column(0)):
                words = _words(points, ends)
                own = np.repeat(codes[at : at + len(words.count)], words.count)
                at += len(words.count)
                for code in np.unique(own):
                    times = np.bincount(words.kind[own == code], minlength=len(words.first))
                    groups = np.diff(np.r_[words.first, len(words.groups)])
                    size = np.zeros(len(words.first), np.int64)
                    size[words.kind] = words.stop - words.start
                    counts = np.r_[np.bincount(words.groups, np.repeat(times, groups), minlength=_PLACES), np.bincount(words.script, times * size, minlength=256)]
                    seen = np.flatnonzero(counts)
                    yield pa.RecordBatch.from_arrays([pa.array([names[code]] * len(seen), pa.string()), pa.array(seen, pa.int64()), pa.array(counts[seen], pa.float64())], ["language", "place", "times"])

    # At most sample ids of each language.
    picked = known.join(F.broadcast(chosen), ["id", "language"], "left_semi").select("text", "language")
    counts = picked.mapInArrow(count, "language string, place long, times double").groupBy("language", "place").agg(F.sum("times").alias("times")).toArrow()
    languages, code = np.unique(counts["language"].to_numpy().astype(str), return_inverse=True)
    if not len(languages):
        return LanguageModel([UNKNOWN], np.zeros((_PLACES, 1), np.float32), np.ones((256, 1), bool), switch)
    table = np.zeros((_PLACES + 256, len(languages)))
    table[counts["place"].to_numpy(), code] = counts["times"].to_numpy()
    groups, scripts = table[:_PLACES], table[_PLACES:]
    weights = np.log((groups + 0.5) / (groups.sum(0) + 0.5 * _PLACES))
    weights -= weights.mean(1, keepdims=True)
    weights[groups.sum(1) == 0] = 0
    usual = scripts >= _USUAL * scripts.sum(0)
    usual[~usual.any(1)] = True
    return LanguageModel(languages.tolist(), (weights / _LONGEST).astype(np.float32), usual, switch)


def language_column(text: Column, model: LanguageModel) -> Column:
    """struct<language, score, spans>: the language with the most letters, how sure it is (0 to 1), and all spans in order.

    A span has its language and its first and last code point (start from 0, stop is the one after it). The score is the
    share of the text's letters in the main language times that language's likelihood. NULL, empty and letterless
    texts are "und" with score 0 and no spans.
    """

    @arrow_udf("struct<language: string, score: double, spans: array<struct<language: string, start: bigint, stop: bigint>>>")
    def label(texts: pa.Array) -> pa.Array:
        parts = [model.label(points, ends) for points, ends in _slices(texts)]
        return pa.concat_arrays(parts or [model.label(*_points([]))])

    return label(text)
