"""Byte-pair encoding and decoding of whole texts: speculate, verify, merge exactly only where needed.

A word is first cut greedily into the longest vocabulary entries. That guess is the true encoding exactly when no merge
could have crossed a border between two neighbouring tokens, which is decided for all borders of a batch at once with
numpy lookups. Only words with a crossed border go through the exact merge procedure. Results are kept per word, so a
word is worked out once per Python worker and looked up afterwards.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

#: How byte-level vocabularies cut a text into words before merging.
WORD = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A space before anything but white space always starts a new word, so what lies between such spaces is encoded on its own.
BORDER = re.compile(r" (?=\S)")
#: Characters of text taken in hand at once, and bytes of words kept per worker; both bound memory, not results.
SLICE_CHARS = 2_000_000
KEPT_BYTES = 120_000_000
#: What a kept word takes besides its letters and ids.
WORD_BYTES = 190
#: Bytes of a word up to which words are merged together, one merge in each at a time.
SHORT_WORD = 60
NEVER = np.iinfo(np.int64).max


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable ones for themselves, the rest from U+0100."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def token_ids(spec: dict) -> tuple[dict[bytes, int], dict[str, int]]:
    """From a parsed `tokenizers` file the ids of ordinary tokens, by their bytes, and of special ones, by their text."""
    letters = _byte_letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    return {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}, special


class BytePairVocabulary:
    """A byte-level BPE vocabulary read from the JSON text of a `tokenizers` file."""

    def __init__(self, text: str) -> None:
        spec = json.loads(text)
        names = spec["model"]["vocab"]
        self.ids, self.special = token_ids(spec)
        size = max([*names.values(), *self.special.values()]) + 1
        self.tokens = [b""] * size
        for token, i in self.ids.items():
            self.tokens[i] = token
        for token, i in self.special.items():
            self.tokens[i] = token.encode()

        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left, right, made = (np.array([names[f(p)] for p in pairs], dtype=np.int64) for f in (lambda p: p[0], lambda p: p[1], "".join))
        self.merges = {(a, b): (rank, c) for rank, (a, b, c) in enumerate(zip(left.tolist(), right.tolist(), made.tolist()))}
        self.size = size
        self.born = np.full(size, -1)  # the rank of the merge that makes a token; single bytes are there from the start
        self.born[made] = np.arange(len(made))
        self.left, self.right = np.arange(size), np.arange(size)
        self.left[made], self.right[made] = left, right
        if (np.maximum(self.born[left], self.born[right]) >= np.arange(len(made))).any():
            raise ValueError("merges must be listed in the order in which their parts were made")
        keys = left * size + right
        order = np.argsort(keys)
        self._pair_keys, self._pair_ranks = keys[order], order

        # A token is sound if merging its own bytes gives it back.
        clean = ~self._crossed(left, right, joined=True)
        self.sound = np.ones(size, dtype=bool)
        for a, b, c, ok in zip(left.tolist(), right.tolist(), made.tolist(), clean.tolist()):
            self.sound[c] = ok and self.sound[a] and self.sound[b]

        lengths: dict[bytes, set[int]] = {}  # of the tokens that start with four given bytes
        for token in self.ids:
            lengths.setdefault(token[:4], set()).add(len(token))
        self._lengths = {start: sorted(found | {3, 2, 1}, reverse=True) for start, found in lengths.items()}
        self._letters = np.array([self.ids[bytes([b])] for b in range(256)])
        self._made = made
        self._chunks: dict[str, bytes] = {}
        self._kept = 0

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a * self.size + b
        at = np.minimum(np.searchsorted(self._pair_keys, keys), len(self._pair_keys) - 1)
        return np.where(self._pair_keys[at] == keys, self._pair_ranks[at], NEVER)

    def _crossed(self, a: np.ndarray, b: np.ndarray, joined: bool = False) -> np.ndarray:
        """For each border between tokens a and b: would a merge have joined bytes across it?

        Going back in time, the later-made of the two parts at the border is undone step by step. Two parts that stood
        side by side would have merged if their merge ranks before the merges that ended them; of equal merges the
        left one goes first. joined: a and b do merge in the end, so only earlier crossings count.
        """
        crossed = np.zeros(len(a), dtype=bool)
        at, x, y = np.arange(len(a)), a.copy(), b.copy()
        end_x = end_y = self._rank(a, b) if joined else np.full(len(a), NEVER)
        while len(at):
            rank = self._rank(x, y)
            hit = (rank < end_x) & (rank <= end_y)
            crossed[at[hit]] = True
            undo_x = self.born[x] > self.born[y]
            end_x, end_y = np.where(undo_x, self.born[x], end_x), np.where(undo_x, end_y, self.born[y])
            go = ~hit & (np.maximum(self.born[x], self.born[y]) >= 0)
            x, y = np.where(undo_x, self.right[x], x), np.where(undo_x, y, self.left[y])
            at, x, y, end_x, end_y = at[go], x[go], y[go], end_x[go], end_y[go]
        return crossed

    def _guess(self, word: bytes) -> list[int]:
        """Longest match from the left."""
        if (whole := self.ids.get(word)) is not None:
            return [whole]
        out, at, end = [], 0, len(word)
        while at < end:
            for length in self._lengths.get(word[at : at + 4], (3, 2, 1)):
                if (token := self.ids.get(word[at : at + length])) is not None:
                    out.append(token)
                    at += length
                    break
        return out

    def _merge(self, words: list[bytes]) -> list[list[int]]:
        """The exact procedure: merge the pair of lowest rank, leftmost first, until none is left; all words at once."""
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        owner = np.repeat(np.arange(len(words)), sizes)
        parts = self._letters[np.frombuffer(b"".join(words), dtype=np.uint8)]
        out: list[list[int]] = [[]] * len(words)

        def ranks(at: np.ndarray) -> np.ndarray:
            """Of the parts at these places with the parts after them."""
            follow = np.minimum(at + 1, len(parts) - 1)
            return np.where((owner[at] == owner[follow]) & (follow > at), self._rank(parts[at], parts[follow]), NEVER)

        rank = ranks(np.arange(len(parts)))
        while len(parts):
            start = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            best = np.minimum.reduceat(rank, start)
            size = np.diff(np.r_[start, len(parts)])
            if (over := best == NEVER).any():
                for k, at, n in zip(owner[start[over]].tolist(), start[over].tolist(), size[over].tolist()):
                    out[k] = parts[at : at + n].tolist()
                go = np.repeat(~over, size)
                parts, owner, rank = parts[go], owner[go], rank[go]
                best, size = best[~over], size[~over]
                if not len(parts):
                    break
            hits = np.flatnonzero(rank == np.repeat(best, size))
            first = hits[np.r_[True, owner[hits[1:]] != owner[hits[:-1]]]]
            parts[first] = self._made[rank[first]]
            keep = np.ones(len(parts), dtype=bool)
            keep[first + 1] = False
            parts, owner, rank = parts[keep], owner[keep], rank[keep]
            now = first - np.arange(len(first))
            for at in (now, now[now > 0] - 1):
                rank[at] = ranks(at)
        return out

    def _merge_long(self, word: bytes) -> list[int]:
        """The same for one word with a heap and links, so that the time stays near the word's length."""
        parts: list[int | None] = self._letters[np.frombuffer(word, dtype=np.uint8)].tolist()
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] >= 0 and (found := self.merges.get((parts[at], parts[after[at]]))):
                heapq.heappush(heap, (found[0], at, found[1], parts[at], parts[after[at]]))

        for k in range(len(parts)):
            offer(k)
        while heap:
            _, at, made, a, b = heapq.heappop(heap)
            if parts[at] != a or after[at] < 0 or parts[after[at]] != b:
                continue  # one of the two has merged elsewhere meanwhile
            gone = after[at]
            parts[at], parts[gone], after[at] = made, None, after[gone]
            if after[at] >= 0:
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return [p for p in parts if p is not None]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Guess all words, verify every border at once, merge those that fail. Ids are little-endian 32-bit integers."""
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        guesses = [self._guess(w) for w in raw]
        sizes = np.fromiter(map(len, guesses), dtype=np.int64, count=len(guesses))
        flat = np.fromiter(chain.from_iterable(guesses), dtype=np.int64, count=sizes.sum())
        owner = np.repeat(np.arange(len(words)), sizes)
        fails = np.zeros(len(words), dtype=bool)
        fails[owner[~self.sound[flat]]] = True
        border = np.flatnonzero(owner[1:] == owner[:-1])
        fails[owner[border[self._crossed(flat[border], flat[border + 1])]]] = True
        long = np.fromiter((len(w) > SHORT_WORD for w in raw), dtype=bool, count=len(raw))
        for k in np.flatnonzero(fails & long).tolist():
            guesses[k] = self._merge_long(raw[k])
        short = np.flatnonzero(fails & ~long).tolist()
        for k, merged in zip(short, self._merge([raw[k] for k in short])):
            guesses[k] = merged
        return [pack(f"<{len(g)}i", *g) for g in guesses]

    def _plain(self, text: str) -> bytes:
        words = WORD.findall(text)
        each = [*dict.fromkeys(words)]
        return b"".join(map(dict(zip(each, self._encode_words(each))).__getitem__, words))

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Ids of what lies between two borders, with the space before it."""
        split = [[" " + c] if c.isalpha() else WORD.findall(" " + c) for c in chunks]
        each = [*{w for words in split for w in words}]
        known = dict(zip(each, self._encode_words(each)))
        return [known[w[0]] if len(w) == 1 else b"".join(map(known.__getitem__, w)) for w in split]

    def _cut(self, texts: list[str]) -> tuple[list[list[str]], dict[str, bytes]]:
        """Every text cut at its borders, and the words before the first borders with their ids.

        Chunks new to the worker are encoded together and kept.
        """
        if self._kept > KEPT_BYTES:
            self._chunks, self._kept = {}, 0
        cuts = [BORDER.split(t) for t in texts]
        new = [*{c for _, *chunks in cuts for c in chunks}.difference(self._chunks)]
        ids = self._encode_chunks(new)
        self._chunks.update(zip(new, ids))
        self._kept += WORD_BYTES * len(new) + sum(map(len, new)) + sum(map(len, ids))
        heads = [*{w for head, *_ in cuts for w in WORD.findall(head)}]
        return cuts, dict(zip(heads, self._encode_words(heads)))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; strings of special tokens become those tokens."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str | None], special: bool = True) -> Iterator[np.ndarray]:
        """encode() for many texts; words new to the worker are worked out for a slice of the texts together.

        special: without it, strings of special tokens are encoded as ordinary text.
        """
        cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if special and self.special else None
        held: list[str] = []
        size = 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size >= SLICE_CHARS:
                yield from self._encode_slice(held, cut)
                held, size = [], 0
        yield from self._encode_slice(held, cut)

    def _encode_slice(self, texts: list[str], cut: regex.Pattern | None) -> list[np.ndarray]:
        cuts, first = self._cut(texts)
        out = []
        for text, (head, *chunks) in zip(texts, cuts):
            if cut and any(s in text for s in self.special):
                ids = b"".join(pack("<i", self.special[p]) if p in self.special else self._plain(p) for p in cut.split(text))
            else:
                ids = b"".join(chain(map(first.__getitem__, WORD.findall(head)), map(self._chunks.__getitem__, chunks)))
            out.append(np.frombuffer(ids, dtype="<i4"))
        return out

    def segments(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text, the characters and the token counts of short runs of words that make it up, in order."""
        cuts, first = self._cut(texts)
        for head, *chunks in cuts:
            words = WORD.findall(head)
            sizes = np.fromiter(map(len, chain(words, chunks)), dtype=np.int64, count=len(words) + len(chunks))
            sizes[len(words) :] += 1  # the space before
            ids = chain(map(first.__getitem__, words), map(self._chunks.__getitem__, chunks))
            yield sizes, np.fromiter(map(len, ids), dtype=np.int64, count=len(sizes)) // 4

    def count_words(self, words: list[str]) -> int:
        """Tokens of words as the tokenizer cuts them."""
        each = [*dict.fromkeys(words)]
        size = dict(zip(each, map(len, self._encode_words(each))))
        return sum(map(size.__getitem__, words)) // 4

    def decode(self, ids: Iterable[int]) -> str:
        """Text of token ids; bytes that are no valid UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def vocabulary(text: str) -> BytePairVocabulary:
    """The vocabulary of a tokenizer file's JSON text, built once per Python worker."""
    return BytePairVocabulary(text)


def read_vocabulary(path: str) -> str:
    """JSON text of a tokenizer file. It is read where the job is planned and sent along, so executors need no copy."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def lists_of(arrays: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """An Arrow list array with one list for each numpy array."""
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    flat = np.concatenate(arrays) if arrays else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, type=kind))


def encode_column(text: Column, vocabulary_json: str) -> Column:
    """Token ids (array<int>) of a text column; NULL counts as the empty text and gives an empty array."""

    @arrow_udf("array<int>")
    def encoded(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = vocabulary(vocabulary_json)
        for batch in texts:
            yield lists_of([*words.encode_all(x.as_py() for x in batch)], pa.int32())

    return encoded(text)


def decode_column(ids: Column, vocabulary_json: str) -> Column:
    """Text of an array<int> column of token ids, special tokens included; NULL gives NULL."""

    @arrow_udf("string")
    def decoded(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = vocabulary(vocabulary_json)
        for batch in lists:
            yield pa.array((None if x is None else words.decode(x) for x in (y.values.to_numpy(zero_copy_only=False).tolist() if y.is_valid else None for y in batch)), type=pa.string())

    return decoded(ids)


def round_trip_column(text: Column, vocabulary_json: str) -> Column:
    """Token ids of a text column and the text that they decode to, as struct<ids, decoded>; NULL counts as the empty text.

    Both are worked out in the same Python worker, so that a task holds one vocabulary.
    """

    @arrow_udf("struct<ids: array<int>, decoded: string>")
    def there_and_back(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = vocabulary(vocabulary_json)
        for batch in texts:
            ids = [*words.encode_all(x.as_py() for x in batch)]
            decoded = pa.array((words.decode(x.tolist()) for x in ids), type=pa.string())
            yield pa.StructArray.from_arrays([lists_of(ids, pa.int32()), decoded], ["ids", "decoded"])

    return there_and_back(text)
