"""Byte-pair encoding and decoding with contiguous rank arrays.

A short word is held as an array of parts and an array of the merge ranks of neighbouring
parts. Each step scans the ranks for the minimum, deletes the boundary there and refreshes the
ranks beside it. Words of one length are encoded together, one row each: every step removes
exactly one boundary per row, so the arrays stay rectangular. Long words use a heap instead,
as repeated scans would take quadratic time. Words that were seen before come from a cache.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import filterfalse

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from hopframe.llm.text import with_text_results

# The split rule of byte-level vocabularies: contractions, then letters, digits or other
# characters with at most one leading space, then white space.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
SHORT_WORD = 48
CACHE_PIECES = 400_000
# A space before white space or at the end.
WIDE_SPACE = regex.compile(r" (?:\p{White_Space}|$)")
NO_MERGE = np.int64(1 << 40)

ENCODED = T.StructType([
    T.StructField("ids", T.BinaryType()), T.StructField("n_tokens", T.LongType()),
    T.StructField("decoded", T.StringType())])


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes, in order, for the
    characters from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


class MergeTable:
    """The merge ranks of a vocabulary file of the tokenizers library, for whole words."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        chars = byte_characters()
        self.first = np.array([vocab[chars[b]] for b in range(256)], np.int64)
        self.last = np.array([vocab[chars[b] + suffix] for b in range(256)], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order, made
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        back = {c: b for b, c in chars.items()}
        self.tokens = [b""] * (1 + max(*vocab.values(), *self.special.values()))
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = bytes(back[c] for c in token)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of parts, ``NO_MERGE`` where there is none."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_MERGE)

    def encode(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """The ids of each word as little-endian unsigned 32-bit integers."""
        by_length: dict[int, list[bytes]] = {}
        for w in words:
            by_length.setdefault(len(w), []).append(w)
        out: dict[bytes, bytes] = {}
        for length, group in by_length.items():
            if 0 < length <= SHORT_WORD:
                self._encode_short(group, length, out)
            else:
                out.update((w, self._encode_long(w)) for w in group)
        return out

    def _encode_short(self, group: list[bytes], length: int, out: dict[bytes, bytes]) -> None:
        raw = np.frombuffer(b"".join(group), np.uint8).reshape(-1, length)
        parts = self.first[raw]
        parts[:, -1] = self.last[raw[:, -1]]
        ranks = self.rank(parts[:, :-1], parts[:, 1:])
        names = np.arange(len(group))
        while len(names):
            n = parts.shape[1]
            rows = np.arange(len(names))
            if n > 1:
                at = ranks.argmin(axis=1)
                lowest = ranks[rows, at]
                ready = lowest == NO_MERGE
            else:
                ready = np.ones(len(names), bool)
            if ready.any():
                ids = parts[ready].astype("<u4").tobytes()
                for k, name in enumerate(names[ready]):
                    out[group[name]] = ids[4 * n * k:4 * n * (k + 1)]
                if ready.all():
                    return
                going = ~ready
                parts, ranks, names = parts[going], ranks[going], names[going]
                at, lowest, rows = at[going], lowest[going], rows[:len(names)]
            # Delete the boundary after part `at`, then refresh the ranks on both sides of it.
            columns = np.arange(n - 1)
            parts = np.take_along_axis(parts, columns + (columns > at[:, None]), axis=1)
            parts[rows, at] = self.made[lowest]
            columns = columns[:-1]
            ranks = np.take_along_axis(ranks, columns + (columns >= at[:, None]), axis=1)
            for side in (at - 1, at):
                has = (side >= 0) & (side < n - 2)
                r, s = rows[has], side[has]
                ranks[r, s] = self.rank(parts[r, s], parts[r, s + 1])

    def _encode_long(self, word: bytes) -> bytes:
        raw = np.frombuffer(word, np.uint8)
        if not len(raw):
            return b""
        parts = self.first[raw]
        parts[-1] = self.last[raw[-1]]
        ranks = self.rank(parts[:-1], parts[1:])
        ids = parts.tolist()
        after = [*range(1, len(ids)), -1]
        before = [-1, *range(len(ids) - 1)]
        heap = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(ranks.tolist())
                if r != NO_MERGE]
        heapq.heapify(heap)
        while heap:
            r, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j < 0 or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = int(self.made[r]), -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0:
                    new = int(self.rank(np.int64(ids[a]), np.int64(ids[b])))
                    if new != NO_MERGE:
                        heapq.heappush(heap, (new, a, ids[a], ids[b]))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()


class PieceCache(dict):
    """Ids of text pieces seen before; ``learn`` finds those of many new pieces at once."""

    def __init__(self, learn: Callable[[set], dict]):
        super().__init__()
        self.learn = learn

    def ids(self, pieces: list) -> list[bytes]:
        """The ids of each piece."""
        new = set(filterfalse(self.__contains__, pieces))
        if new:
            if len(self) + len(new) > CACHE_PIECES:
                self.clear()
                new = set(pieces)
            self.update(self.learn(new))
        return list(map(self.__getitem__, pieces))

    def joined(self, groups: Iterable[list]) -> list[bytes]:
        """The ids of each group of pieces.

        The pieces of all groups go through one flat list: millions of short lists would keep
        Python's garbage collector busy.
        """
        pieces, bounds = [], [0]
        for group in groups:
            pieces += group
            bounds.append(len(pieces))
        found = self.ids(pieces)
        return [found[a] if b - a == 1 else b"".join(found[a:b])
                for a, b in zip(bounds, bounds[1:])]


class Encoder:
    """Encodes texts to ids and decodes ids to texts, as the vocabulary's own library does."""

    def __init__(self, path: str):
        self.table = MergeTable(path)
        self.words = PieceCache(self._merge)
        self.pieces = PieceCache(self._split)
        self.stops = regex.compile("(" + "|".join(map(regex.escape, self.table.special)) + ")")

    def _merge(self, words: set[str]) -> dict[str, bytes]:
        raw = {w: w.encode("utf-8", "surrogatepass") for w in words}
        ids = self.table.encode(set(raw.values()))
        return {w: ids[b] for w, b in raw.items()}

    def _split(self, pieces: set[str]) -> dict[str, bytes]:
        order = list(pieces)
        return dict(zip(order, self.words.joined(map(SPLIT.findall, order))))

    def _cut(self, text: str) -> list[str]:
        """Pieces of a text without special tokens.

        A word always begins at a space that a visible character follows. So a text whose
        spaces all stand alone is cut at them, and most pieces come from the cache.
        """
        if "\0" in text or WIDE_SPACE.search(text):
            return SPLIT.findall(text)
        return text.replace(" ", "\0 ").split("\0")

    def encode(self, texts: list) -> list[bytes]:
        """Ids per text, as little-endian unsigned 32-bit integers; null counts as empty."""
        out = self.pieces.joined(self._cut(t or "") for t in texts)
        for row, text in enumerate(texts):
            parts = self.stops.split(text) if text and "<|" in text else []
            if len(parts) > 1:
                ids = self.pieces.joined(map(self._cut, parts[::2]))
                marks = [self.table.special[m].to_bytes(4, "little") for m in parts[1::2]]
                out[row] = b"".join(i + m for i, m in zip(ids, [*marks, b""]))
        return out

    def decode(self, ids: bytes) -> str:
        numbers = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.table.tokens.__getitem__, numbers)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per worker process and vocabulary file."""
    return Encoder(path)


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """Add ``ids`` (binary, unsigned 32-bit, little-endian), ``n_tokens`` and ``decoded``.

    ``vocabulary`` is a byte-level vocabulary file that every executor can read. A null or
    empty text has no ids. Texts of any length are encoded whole.
    """
    def make():
        e = encoder(vocabulary)

        def run(texts: list) -> list:
            ids = e.encode(texts)
            return [ids, [len(i) // 4 for i in ids], [e.decode(i) for i in ids]]
        return run
    return with_text_results(docs, text, ENCODED, make, keep)


def digest_texts(docs: DataFrame, vocabulary: str, text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """Like ``encode_texts``, with SHA-256 digests in place of the ids and the decoded text."""
    schema = T.StructType([
        T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
        T.StructField("decoded_sha256", T.StringType())])

    def make():
        e = encoder(vocabulary)

        def run(texts: list) -> list:
            ids = e.encode(texts)
            return [[len(i) // 4 for i in ids],
                    [hashlib.sha256(i).hexdigest() for i in ids],
                    [hashlib.sha256(e.decode(i).encode()).hexdigest() for i in ids]]
        return run
    return with_text_results(docs, text, schema, make, keep)
