"""Document quality from a linear-chain conditional random field that labels every line good or bad.

A line is described by shares of its bytes and words and by those of the lines before and after it; the chain ties the
labels of neighbouring lines together. A document's quality is the probability of being good that forward-backward gives
its lines, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from proculus.llm.shingles import slices_of, text_bytes, words_of

#: Kinds of bytes whose share in a line counts.
_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-", b"!?", b"|\\/_=+<>{}[]~", b"#$%&*@^`", bytes(range(128, 256))]
_KIND = np.full(256, len(_KINDS), dtype=np.int64)
for _k, _members in enumerate(_KINDS):
    _KIND[[*_members]] = _k
#: Features of a line by itself.
OWN = len(_KINDS) + 5


def line_features(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A row of features and the length in bytes of every line with a word, and how many such lines each text has."""
    hashes, start, stop, count = words_of(raw, ends)
    n = len(hashes)
    if not n:
        return np.zeros((0, 3 * OWN)), np.zeros(0), count
    breaks = np.r_[0, np.cumsum(raw == 10)]
    opens = np.r_[True, breaks[start[1:]] > breaks[stop[:-1]]]
    text_at = np.r_[0, np.cumsum(count)]
    opens[text_at[:-1][count > 0]] = True
    first = np.flatnonzero(opens)
    words = np.diff(np.r_[first, n])
    line = np.repeat(np.arange(len(first)), words)
    size = np.r_[stop[first[1:] - 1], stop[-1]] - start[first]

    owner = np.zeros(len(raw) + 1, dtype=np.int64)  # of each byte, counted from line 1
    owner[start[first]] = 1
    owner = np.cumsum(owner)[:-1]
    kinds = np.bincount(owner * (len(_KINDS) + 1) + _KIND[raw], minlength=(len(first) + 1) * (len(_KINDS) + 1)).reshape(-1, len(_KINDS) + 1)[1:, :-1] / size[:, None]
    again = np.r_[False, (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])]
    mean = lambda x: np.bincount(line, x, minlength=len(first)) / words
    own = np.column_stack([np.ones(len(first)), np.log1p(words) / 5, mean(again), mean(np.minimum(stop - start, 50)) / 10, mean(stop - start == 1), np.sqrt(kinds)])
    lines = np.diff(np.searchsorted(first, text_at))
    edge = np.r_[0, np.cumsum(lines)]
    before, after = np.vstack([np.zeros(OWN), own[:-1]]), np.vstack([own[1:], np.zeros(OWN)])
    before[edge[:-1][lines > 0]] = 0
    after[edge[1:][lines > 0] - 1] = 0
    return np.hstack([own, before, after]), size, lines


@dataclass
class LineModel:
    """weights: of the features, for good against bad; ties: the score of (label, next label), bad is 0 and good 1."""

    weights: np.ndarray
    ties: np.ndarray

    def marginals(self, features: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of being good, and the expected number of each pair of neighbouring labels."""
        score = features @ self.weights
        first = np.r_[0, np.cumsum(lines)[:-1]].astype(np.int64)
        ahead, back = np.zeros((len(score), 2)), np.zeros((len(score), 2))
        ahead[:, 1] = score
        order = np.argsort(-lines, kind="stable")
        longer = np.searchsorted(-lines[order], -np.arange(lines.max(initial=0)), side="left")  # texts with a line at each place
        for t in range(1, len(longer)):
            at = first[order[: longer[t]]] + t
            ahead[at] += np.logaddexp(ahead[at - 1, :1] + self.ties[0], ahead[at - 1, 1:] + self.ties[1])
        for t in range(len(longer) - 1, 0, -1):
            at = first[order[: longer[t]]] + t
            later = back[at] + np.column_stack([np.zeros(len(at)), score[at]])
            back[at - 1] = np.logaddexp(later[:, :1] + self.ties[:, 0], later[:, 1:] + self.ties[:, 1])
        both = ahead + back
        whole = np.logaddexp(both[:, 0], both[:, 1])
        inner = np.ones(len(score), dtype=bool)
        inner[first[lines > 0]] = False
        at = np.flatnonzero(inner)
        later = back[at] + np.column_stack([np.zeros(len(at)), score[at]])
        pairs = np.exp(ahead[at - 1][:, :, None] + self.ties + later[:, None, :] - whole[at][:, None, None]).sum(0)
        return np.exp(both[:, 1] - whole), pairs

    def scores(self, raw: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Quality of each text, from 0 to 1; 0 for texts without a word."""
        features, size, lines = line_features(raw, ends)
        good, _ = self.marginals(features, lines)
        text = np.repeat(np.arange(len(lines)), lines)
        total = np.bincount(text, size, minlength=len(lines))
        return np.where(total > 0, np.bincount(text, size * good, minlength=len(lines)) / np.maximum(total, 1), 0.0).clip(0, 1)


def fit(features: np.ndarray, lines: np.ndarray, label: np.ndarray, *, steps: int = 300, rate: float = 0.1, decay: float = 1e-4) -> LineModel:
    """Maximum likelihood with each text's label on all of its lines, by Adam; every text weighs the same."""
    model = LineModel(np.zeros(features.shape[1]), np.zeros((2, 2)))
    text = np.repeat(np.arange(len(lines)), lines)
    truth = label[text].astype(float)
    seen = np.zeros((2, 2))
    for k in (0, 1):
        seen[k, k] = np.maximum(lines[label == k] - 1, 0).sum()
    mean, spread = np.zeros(len(model.weights) + 4), np.zeros(len(model.weights) + 4)
    for step in range(1, steps + 1):
        good, pairs = model.marginals(features, lines)
        slope = np.r_[features.T @ (truth - good), (seen - pairs).ravel()] / max(1, len(text)) - decay * np.r_[model.weights, model.ties.ravel()]
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        model = LineModel(model.weights + move[:-4], model.ties + move[-4:].reshape(2, 2))
    return model


def train_line_model(labelled: DataFrame, text_col: str, label_col: str, *, sample: int = 4000) -> LineModel:
    """Fit on at most sample labelled texts, those with the smallest text hashes; rows without a label or text don't count.

    Only their line features come to the driver. Without any labelled text every line is as good as bad.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for raw, ends in slices_of(*text_bytes(batch.column(0))):
                found, _, lines = line_features(raw, ends)
                parts = np.split(found.astype("<f4"), np.cumsum(lines)[:-1])
                yield pa.RecordBatch.from_arrays([pa.array([p.tobytes() for p in parts], pa.binary()), batch.column(1).slice(at, len(lines))], ["features", "label"])
                at += len(lines)

    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).where("text is not null and label in (0, 1)")
    chosen = rows.orderBy(F.xxhash64("text"), "label").limit(sample)
    got = [(np.frombuffer(r.features, dtype="<f4").reshape(-1, 3 * OWN), r.label) for r in chosen.mapInArrow(features, "features binary, label int").collect()]
    if not got:
        return LineModel(np.zeros(3 * OWN), np.zeros((2, 2)))
    return fit(np.vstack([x for x, _ in got]).astype(float), np.array([len(x) for x, _ in got]), np.array([y for _, y in got]))


def quality_column(text: Column, model: LineModel) -> Column:
    """Quality of a text column, from 0 to 1. NULL, empty and blank texts have none: 0."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.scores(raw, ends) for raw, ends in slices_of(*text_bytes(texts)))]))

    return score(text)
