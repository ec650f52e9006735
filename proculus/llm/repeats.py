"""Periodic runs: stretches of a text that say the same words over and over, found with an enhanced suffix array.

Where a stretch of period p ends, its last two periods form a square ww whose two halves are followed by different words.
The suffixes that start at these halves then lie in different children of one interval of the suffix array, that of all
suffixes starting with w. So for each interval, every suffix outside the largest child looks p places ahead and back and
asks the inverse suffix array whether the suffix there is in the interval too. The squares found are shifted to the left for
as long as the words agree, which gives the whole runs. No tree is built: intervals and children are ranges of the array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

#: Bytes of text searched at once, so that the arrays stay in the processor's cache.
_AT_ONCE = 300_000


def suffix_array(words: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes of texts laid end to end, sorted text by text; the place of each; how many words each shares with the one before.

    words: a number for each word; stop: for each word where its text ends. Sorting doubles the words compared each time
    and goes on only with suffixes that are still equal.
    """
    n = len(words)
    order = np.lexsort((words, stop))
    new = np.ones(n, dtype=bool)
    new[1:] = (words[order[1:]] != words[order[:-1]]) | (stop[order[1:]] != stop[order[:-1]])
    rank = np.full(n + 1, -1)  # the last one is past the end and like no other
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels, reach = [rank.copy()], 1
    while True:
        alone = new & np.r_[new[1:], True]
        open_ = np.flatnonzero(~alone)
        if not len(open_):
            break
        at = order[open_]
        after = np.where(at + reach < stop[at], rank[np.minimum(at + reach, n)], -1)
        key = rank[at] * (n + 1) + after + 1
        by = np.argsort(key, kind="stable")
        order[open_], key = at[by], key[by]
        new[open_[1:]] |= key[1:] != key[:-1]
        rank[order[open_]] = np.maximum.accumulate(np.where(new[open_], open_, 0))
        levels.append(rank.copy())
        reach *= 2

    shared = np.zeros(n, dtype=np.int64)
    left, right, pair = order[:-1], order[1:], np.arange(1, n)
    same = levels[0][left] == levels[0][right]
    left, right, pair = left[same], right[same], pair[same]
    for level in range(len(levels) - 1, -1, -1):
        step = (levels[level][left] == levels[level][right]).astype(np.int64) << level
        left, right = left + step, right + step
        shared[pair] += step
    return order, rank, shared


def _nearest(values: np.ndarray, *, back: bool, equal: bool) -> np.ndarray:
    """For each value the nearest one before it (back) or after it that is smaller, or equal too. The ends must be smaller than all others."""
    n = len(values)
    at = np.arange(n) - 1 if back else np.arange(n) + 1
    at[0 if back else -1] = 0 if back else n - 1
    todo = np.arange(1, n - 1)
    while len(todo):
        seen = values[at[todo]]
        todo = todo[seen > values[todo] if equal else seen >= values[todo]]
        at[todo] = at[at[todo]]  # everything that is skipped is too large as well
    return at


def squares(words: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of every square whose halves are followed by different words, or the end."""
    order, rank, shared = suffix_array(words, stop)
    n = len(order)
    depth = np.r_[-1, shared[1:], -1] if n else np.full(2, -1)  # entry k lies between places k - 1 and k
    low, high = _nearest(depth, back=True, equal=False), _nearest(depth, back=False, equal=False)
    entry = np.flatnonzero(depth > 0)
    if not len(entry):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # A child begins at each entry, and one more at the interval's own begin.
    _, first, interval = np.unique(low[entry] * (n + 1) + high[entry], return_index=True, return_inverse=True)
    upto = _nearest(depth, back=False, equal=True)
    opening = entry[first]  # the first entry of each interval
    begin = np.r_[entry, low[opening]]
    size = np.r_[upto[entry], opening] - begin
    interval = np.r_[interval, np.arange(len(first))]
    by = np.lexsort((size, interval))
    small = np.ones(len(by), dtype=bool)
    small[by[np.r_[interval[by[1:]] != interval[by[:-1]], True]]] = False  # the largest child of each
    begin, size, interval = begin[small], size[small], interval[small]

    edge = np.cumsum(size)
    place = np.arange(edge[-1]) - np.repeat(edge - size - begin, size)
    entry_of = np.repeat(opening[interval], size)
    half, at = depth[entry_of], order[place]
    inside = lambda other: (rank[other] >= low[entry_of]) & (rank[other] < high[entry_of])
    ahead = (at + half < stop[at]) & inside(np.minimum(at + half, n - 1))
    behind = (at >= half) & (stop[np.maximum(at - half, 0)] == stop[at]) & inside(np.maximum(at - half, 0))
    start, half = np.r_[at[ahead], (at - half)[behind]], np.r_[half[ahead], half[behind]]
    after = start + 2 * half
    ends = after >= stop[start]
    ends[~ends] = words[after[~ends]] != words[(after - half)[~ends]]
    start, half = start[ends], half[ends]
    pairs = np.unique(start * (n + 1) + half)
    return pairs // (n + 1), pairs % (n + 1)


def runs(words: np.ndarray, ends: np.ndarray, times: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of all runs of at least times periods and least words, in order of start and period.

    ends: where each text ends among the words, counted from a leading 0.
    """
    count = np.diff(ends)
    begin, stop = np.repeat(ends[:-1], count), np.repeat(ends[1:], count)
    start, period = squares(words, stop)
    # A run of enough periods has them to the left of its last square.
    first = start - (times - 2) * period
    able = first >= begin[start]
    for back in (1, 2):
        at = np.maximum(start - (times - 2) * period // back, 0)
        able &= words[at] == words[np.minimum(at + period, len(words) - 1)]
    found = {}
    for at, p in zip(start[able].tolist(), period[able].tolist()):
        left, step = at, 2 * p
        while left > begin[at]:
            to = max(int(begin[at]), left - step)
            other = np.flatnonzero(words[to:left] != words[to + p : left + p])
            if len(other):
                left = to + int(other[-1]) + 1
                break
            left, step = to, 2 * step
        end = at + 2 * p
        if end - left >= max(least, times * p):
            # The same stretch also has every multiple of its smallest period.
            found[left, end] = min(p, found.get((left, end), p))
    rows = np.array(sorted((left, p, end) for (left, end), p in found.items()), dtype=np.int64).reshape(-1, 3)
    return rows[:, 0], rows[:, 2], rows[:, 1]


def _slices(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of a few texts at a time. bytes.split() parts at blanks and the control characters 9 to 13."""
    held, size = [], 0
    for text in texts.cast(pa.large_string()).cast(pa.large_binary()).to_pylist():
        if held and size + len(text or b"") > _AT_ONCE:
            yield held
            held, size = [], 0
        held.append((text or b"").split())
        size += len(text or b"")
    if held:
        yield held


def repeats_column(text: Column, *, times: int = 4, least: int = 6) -> Column:
    """struct<runs, text>: a text's periodic runs, and the text with each run cut down to its first period.

    A run is a stretch of words in which every word equals the one a period before it, at least times periods and least
    words long, and as long as it can be. runs is array<struct<start, length, period>> in order of start and period,
    counted in words from 0. Words are what blanks and the control characters 9 to 13 separate, compared letter for letter.
    Where runs overlap, a word goes if any of them has it after its first period. The words left are joined by single
    blanks. NULL and blank texts have no runs and the empty text. Memory grows with the longest text.
    """

    @arrow_udf("struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, text: string>")
    def find(texts: pa.Array) -> pa.Array:
        parts, size, kept = [[np.zeros(0, np.int64)] * 3], [0], []
        for words in _slices(texts):
            every = [word for own in words for word in own]
            ends = np.r_[0, np.cumsum([len(own) for own in words])].astype(np.int64)
            same = pa.array(every, pa.large_binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
            start, stop, period = runs(same, ends, times, least)
            # Words covered by a run's later periods, as a running sum over begins and ends.
            cover = np.zeros(len(every) + 1, dtype=np.int64)
            np.add.at(cover, start + period, 1)
            np.add.at(cover, stop, -1)
            stays = np.cumsum(cover)[:-1] == 0
            text_of = np.searchsorted(ends, start, side="right") - 1
            changed = set(text_of.tolist())
            for k, own in enumerate(words):
                kept.append(b" ".join([own[i] for i in np.flatnonzero(stays[ends[k] : ends[k + 1]]).tolist()] if k in changed else own))
            size.extend(np.bincount(text_of, minlength=len(words)).tolist())
            parts.append([start - ends[text_of], stop - start, period])
        fields = [pa.array(np.concatenate(x), pa.int64()) for x in zip(*parts)]
        found = pa.ListArray.from_arrays(pa.array(np.cumsum(size), pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
        return pa.StructArray.from_arrays([found, pa.array(kept, pa.binary()).cast(pa.string())], ["runs", "text"])

    return find(text)
