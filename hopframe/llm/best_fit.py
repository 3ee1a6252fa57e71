"""Packing documents into as few sequences as possible without cutting short ones.

Token ids are stored once, each piece with its length and its number among the pieces of that
length. Which lengths share a sequence depends only on how many pieces each length has, a table
of at most ``window`` rows. Sets of lengths that provably dominate every alternative are fixed
first (Martello and Toth's reduction); the rest is packed best-fit, longest first. Each piece
then finds its place from its length and number, so no text or id list is shuffled.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from hopframe.llm.bpe import MergeTable
from hopframe.llm.text import stored, text_blocks
from hopframe.session import broadcast_if_small

WINDOW = 1024
END_ID = 2
# The split rule of byte-level vocabularies.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


@lru_cache(maxsize=2)
def byte_encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary of a tokenizers file whose ids follow the order of its merges."""
    table = MergeTable(path)
    special = table.special
    ranks = {t: i for i, t in enumerate(table.tokens) if i not in special.values()}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens=special)


def tokenized_pieces(docs: DataFrame, vocabulary: str, window: int = WINDOW,
                     end_id: int = END_ID, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """The token ids of each text and ``end_id``, cut where longer than ``window``.

    All pieces of a text but the first have ``window`` tokens. ``task`` and ``nth`` number the
    pieces of one length that one task made.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = T.StructType([
        T.StructField("doc_id", source.schema["doc_id"].dataType),
        T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("ids_crc32", T.LongType()), T.StructField("task", T.LongType()),
        T.StructField("nth", T.LongType())])
    kinds = [to_arrow_type(f.dataType) for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, task = byte_encoding(vocabulary), TaskContext.get().partitionId()
        seen = [0] * (window + 1)
        for block in text_blocks(batches, "text"):
            rows, pieces = [], []
            for row, value in enumerate(block.column("text")):
                ids = np.append(encoding.encode_to_numpy(value.as_py() or "",
                                                         allowed_special="all"),
                                np.uint32(end_id)).astype("<u4")
                start, stop = 0, (len(ids) - 1) % window + 1
                while start < len(ids):
                    size, raw = stop - start, ids[start:stop].tobytes()
                    rows.append(row)
                    pieces.append((-(-start // window), start, size, raw, zlib.crc32(raw), task,
                                   seen[size]))
                    seen[size] += 1
                    start, stop = stop, stop + window
            columns = zip(*pieces) if pieces else [()] * (len(schema) - 1)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").take(pa.array(rows, pa.int64())),
                 *(pa.array(c, k) for c, k in zip(columns, kinds[1:]))],
                names=schema.fieldNames())

    return source.mapInArrow(run, schema)


def dominating_set(counts: np.ndarray, size: int) -> list[int] | None:
    """A set of lengths with ``size`` that is at least as good as any other set with it.

    One set dominates another if its pieces can each take the place of one or more pieces of
    the other. ``counts[i]`` is the number of pieces of length i; the window is the last index.
    Sets of up to three pieces are considered.
    """
    room = len(counts) - 1 - size
    left = counts.copy()
    left[size] -= 1
    sizes = np.flatnonzero(left)
    fits = sizes[sizes <= room]
    if not len(fits):
        return [size]
    first = int(fits[-1])
    smallest = np.repeat(fits[:3], np.minimum(left[fits[:3]], 3))[:3]
    if first == room or smallest[:2].sum() > room or len(smallest) < 2:
        return [size, first]
    if len(smallest) == 3 and smallest.sum() <= room:
        return None
    # At most two more pieces fit. `partner[i]` is the longest that fits beside fits[i].
    at = np.searchsorted(fits, room - fits, "right") - 1
    partner = np.where(at >= 0, fits[at], 0)
    alone = (partner == fits) & (left[fits] < 2)
    partner[alone] = np.where(at[alone] > 0, fits[at[alone] - 1], 0)
    paired = partner > 0
    if not paired.any() or (fits + partner)[paired].max() <= first:
        return [size, first]
    second = int(partner[-1])
    if not second:
        return None
    # The longest piece dominates any one piece, and both of a pair that is no longer in total.
    rivals = paired & (np.minimum(fits, partner) > second)
    if rivals.any() and (fits + partner)[rivals].max() > first:
        return None
    return [size, first, second]


def plan_sequences(counts: np.ndarray) -> list[tuple[int, list[tuple[int, int]]]]:
    """How to fill windows with ``counts[i]`` pieces of length i; the window is the last index.

    Returns (number of windows, [(length, pieces of it in each)]).
    """
    counts, window, plan = counts.astype(np.int64), len(counts) - 1, []
    for size in range(window, 0, -1):
        while counts[size] and (found := dominating_set(counts, size)):
            needed = Counter(found)
            times = int(min(counts[s] // n for s, n in needed.items()))
            for s, n in needed.items():
                counts[s] -= times * n
            plan.append((times, list(needed.items())))

    # Windows in use by the room left in them: (number of windows, their pieces).
    rooms: list[list] = [[] for _ in range(window + 1)]
    for size in range(window, 0, -1):
        todo, room = int(counts[size]), size
        while todo:
            while room < window and not rooms[room]:
                room += 1
            if room == window:
                rooms[room].append((todo, []))
            windows, pieces = rooms[room].pop()
            each = room // size
            full = min(windows, todo // each)
            if full:
                rooms[room - each * size].append((full, [*pieces, (size, each)]))
                todo -= full * each
            if full < windows and todo:
                rooms[room - todo * size].append((1, [*pieces, (size, todo)]))
                full, todo = full + 1, 0
            if full < windows and pieces:
                rooms[room].append((windows - full, pieces))
    return plan + [group for groups in rooms for group in groups]


class Places:
    """Finds the sequence and offset of the n-th piece of each length."""

    def __init__(self, plan: list[tuple[int, list[tuple[int, int]]]]):
        rows, used, sequence = [], Counter(), 0
        for windows, pieces in plan:
            offset = 0
            for size, each in pieces:
                rows.append((size << 44 | used[size], each, sequence, offset))
                used[size] += windows * each
                offset += size * each
            sequence += windows
        rows.sort()
        self.key, self.each, self.sequence, self.offset = np.array(
            rows, np.int64).reshape(-1, 4).T

    def find(self, size: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = size << 44 | nth
        at = np.searchsorted(self.key, key, "right") - 1
        window, place = np.divmod(key - self.key[at], self.each[at])
        return self.sequence[at] + window, self.offset[at] + place * size


def pack_best_fit(docs: DataFrame, vocabulary: str, window: int = WINDOW, end_id: int = END_ID,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Place all documents in sequences of at most ``window`` tokens, as few as possible.

    Returns one row per piece: doc_id, piece (from 0), start (tokens of the document before it),
    length, ids (unsigned 32-bit, little-endian), ids_crc32, sequence_id and offset. Only
    documents of more than ``window`` tokens are cut. A null or empty text is its end token
    alone; repeated rows are documents of their own; an empty table gives no rows; other columns
    are ignored.
    """
    pieces = stored(docs.sparkSession, tokenized_pieces(docs, vocabulary, window, end_id, doc_id,
                                                        text), "best-fit-pieces")
    # One row per task and length: far fewer than pieces, however many share a length.
    per_task = stored(docs.sparkSession, pieces.groupBy("task", "length").agg(
        F.count("*").alias("n")), "best-fit-lengths")
    counts = np.zeros(window + 1, np.int64)
    for size, n in per_task.groupBy("length").agg(F.sum("n")).collect():
        counts[size] = n
    places = docs.sparkSession.sparkContext.broadcast(Places(plan_sequences(counts)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, nth: pd.Series) -> pd.DataFrame:
        sequence, offset = places.value.find(size.to_numpy(), nth.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    before = Window.partitionBy("length").orderBy("task").rowsBetween(
        Window.unboundedPreceding, -1)
    first = per_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0))
                            .alias("before"))
    numbered = pieces.join(broadcast_if_small(first, bound=per_task), ["task", "length"])
    return numbered.withColumn("place", place("length", F.col("before") + F.col("nth"))).select(
        "doc_id", "piece", "start", "length", "ids", "ids_crc32", "place.*")


def assemble(pieces: DataFrame) -> DataFrame:
    """(sequence_id, ids): the token ids of each sequence, its pieces in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.aggregate(
        parts, F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids"))
