"""Token counts that survive edits: a tree of counts per document, of which an edit re-encodes only what it touches.

The leaves of a tree are runs of whole words (as the tokenizer cuts them); each inner node holds the characters and
tokens below it. An edit re-encodes the leaves it touches, with the two characters before it and the leaf after it as
context, goes on to the right until words end again where a leaf ended before, and updates the sums above.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from proculus.llm.bpe import SLICE_CHARS, WORD, BytePairVocabulary, vocabulary

#: Runs of words in a leaf.
LEAF = 16
#: A word's end depends on no more than so many characters after it.
AHEAD = 2

TREE = "struct<chars: array<int>, tokens: array<int>>"
EDITS = "array<struct<start: int, length: int, text: string>>"


def _tree(leaves: list[int]) -> list[int]:
    """A binary tree in an array: node 1 is the root, the children of k are 2k and 2k + 1, leaves fill the last half."""
    width = 1 << max(0, len(leaves) - 1).bit_length()
    nodes = [0] * width + leaves + [0] * (width - len(leaves))
    for k in range(width - 1, 0, -1):
        nodes[k] = nodes[2 * k] + nodes[2 * k + 1]
    return nodes


def _put(nodes: list[int], leaf: int, value: int) -> None:
    k = leaf + len(nodes) // 2
    change = value - nodes[k]
    while k:
        nodes[k] += change
        k //= 2


def _leaf_at(chars: list[int], place: int) -> tuple[int, int]:
    """The leaf that holds a character, and where that leaf begins; the last leaf with text for places past the end."""
    width, k, begin = len(chars) // 2, 1, 0
    place = max(0, min(place, chars[1] - 1))
    while k < width:
        k *= 2
        if place - begin >= chars[k]:
            begin += chars[k]
            k += 1
    return k - width, begin


def build_trees(texts: list[str], words: BytePairVocabulary) -> Iterator[tuple[list[int], list[int]]]:
    for runs in words.segments(texts):
        yield tuple(_tree(np.add.reduceat(x, np.arange(0, len(x), LEAF)).tolist() if len(x) else [0]) for x in runs)


def edit_tree(text: str, chars: list[int], tokens: list[int], edits: list[dict], words: BytePairVocabulary) -> tuple[str, int]:
    """Apply edits to a text and, in place, to its tree; returns the new text and how many characters were encoded anew."""
    width, anew = len(chars) // 2, 0
    for edit in sorted(edits, key=lambda e: -e["start"]):  # from the right, so that places to the left stay as they are
        start = min(edit["start"], len(text))
        stop = min(start + edit["length"], len(text))
        low, begin = _leaf_at(chars, start - AHEAD)
        high, end = _leaf_at(chars, stop)
        end += chars[high + width]
        text = text[:start] + edit["text"] + text[stop:]
        end += len(edit["text"]) - (stop - start)
        while True:
            after, ahead = high + 1, 0
            while after < width and ahead <= AHEAD:
                ahead += chars[after + width]
                after += 1
            found = WORD.findall(text[begin : end + ahead])
            ends = [*accumulate(map(len, found))]
            if not found or end - begin in ends or end == begin:
                break
            high, end = after - 1, end + ahead
        inside = [w for w, e in zip(found, ends) if e <= end - begin]
        encoded = words.count_words(inside)
        for leaf in range(low, high + 1):
            _put(chars, leaf, end - begin if leaf == low else 0)
            _put(tokens, leaf, encoded if leaf == low else 0)
        anew += end - begin
    return text, anew


def _slices(*columns: pa.Array) -> Iterator[list[tuple]]:
    """Rows of a batch in runs of bounded text, the first column."""
    held, size = [], 0
    for row in zip(*columns):
        held.append(tuple(x.as_py() for x in row))
        size += len(held[-1][0] or "")
        if size >= SLICE_CHARS:
            yield held
            held, size = [], 0
    yield held


def tree_column(text: Column, vocabulary_json: str) -> Column:
    """The tree of a text column, to be stored beside it; tokens[1] is the text's token count. NULL counts as empty."""

    @arrow_udf(TREE)
    def trees(texts: pa.Array) -> pa.Array:  # not an iterator, so that Spark runs it in one Python worker with matches_column
        words = vocabulary(vocabulary_json)
        parts = [t for rows in _slices(texts) for t in build_trees([x or "" for x, in rows], words)]
        ints = pa.list_(pa.int32())
        return pa.StructArray.from_arrays([pa.array([t[k] for t in parts], ints) for k in (0, 1)], ["chars", "tokens"])

    return trees(text)


def edited_column(text: Column, tree: Column, edits: Column, vocabulary_json: str) -> Column:
    """Text and tree after edits (start, length, replacement; places in the old text, not overlapping).

    A struct of text, tree and encoded_chars, the number of characters that had to be encoded anew. NULL edits are none;
    a NULL replacement is the empty text; places past the end count as the end.
    """

    @arrow_udf(f"struct<text: string, tree: {TREE}, encoded_chars: long>")
    def edited(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        words = vocabulary(vocabulary_json)
        kind = pa.struct([("text", pa.string()), ("tree", pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])), ("encoded_chars", pa.int64())])
        for texts, trees, changes in batches:
            out, place = [], np.arange(len(texts))
            for k in np.flatnonzero(pc.fill_null(pc.greater(pc.list_value_length(changes), 0), False)).tolist():
                tree = trees[k].as_py()
                todo = [e | {"text": e["text"] or ""} for e in changes[k].as_py()]
                now, anew = edit_tree(texts[k].as_py() or "", tree["chars"], tree["tokens"], todo, words)
                place[k] = len(texts) + len(out)
                out.append({"text": now, "tree": tree, "encoded_chars": anew})
            # Rows without edits pass through as they are.
            same = pa.StructArray.from_arrays([pc.fill_null(texts, ""), trees.cast(kind.field("tree").type), pa.repeat(pa.scalar(0, pa.int64()), len(texts))], fields=[*kind])
            yield pa.concat_arrays([same, pa.array(out, kind)]).take(pa.array(place)) if out else same

    return edited(text, tree, edits)


def matches_column(text: Column, pattern: str, replacement: str) -> Column:
    """Edits that replace every match of a (Python) pattern, for edited_column. NULL has none."""

    @arrow_udf(EDITS)
    def matches(texts: pa.Array) -> pa.Array:
        find = re.compile(pattern).finditer
        kind = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("text", pa.string())]))
        return pa.array([[{"start": m.start(), "length": m.end() - m.start(), "text": replacement} for m in find(t.as_py() or "")] for t in texts], kind)

    return matches(text)
