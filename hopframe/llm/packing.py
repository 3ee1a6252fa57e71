"""Packing documents into training windows beside lexically similar ones.

Token ids are stored once. A tree of hyperplanes, grown on a sample of the corpus, then puts
similar documents side by side, wherever they were stored. Each shard of that order gets an
inverted index with BM25 weights, whose document frequencies come from the whole corpus. An
unused document seeds a window; its best unused neighbours fill the rest, and the last one is cut
where the window is full. What is left of it seeds the next window, so windows have no padding.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hopframe.llm.bpe import byte_characters
from hopframe.llm.text import mix, stored, with_text_results

WINDOW = 4096
END_ID = 2
# The rank of a line break that is a word of its own, which separates chunks.
LINE_END = 256 + ord("\n")
# A tokenizer remembers the ids of chunks up to about this size.
KNOWN_BYTES = 8 << 20
# One inverted index covers about this many tokens.
SHARD_TOKENS = 1 << 22
K1, B = 1.2, 0.75
# Terms in at least this share of a shard's documents have a weight stored for every document.
DENSE_SHARE = 0.25
# So many neighbours are sorted first; most windows need no more.
FIRST_SORTED = 64
# Documents are placed by random projections of their term weights to this many dimensions; the
# tree is grown on about TREE_SAMPLE documents, down to LEAF_SAMPLE of them or TREE_DEPTH levels.
DIMENSIONS = 128
TREE_SAMPLE, LEAF_SAMPLE, TREE_DEPTH = 1 << 16, 8, 13

PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
    T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType())])


class WordTokenizer:
    """Ids of the tokenizers library for a vocabulary whose words end at white space.

    No token spans white space, so each distinct chunk between white space is encoded once for
    many texts, and remembered for the next. Chunks of printable Latin-1 characters are merged by tiktoken, with a zero byte
    for the end of each word; the library itself encodes all others.
    """

    PLAIN = regex.compile(r"[\n\x21-\x7E\xA1-\xAC\xAE-\xFF]*")
    SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+|\n")

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        chars = byte_characters()
        back = {c: b for b, c in chars.items()}
        # A word's last byte joins the zero byte first, then the vocabulary's merges follow.
        ranks = {bytes([b]): b for b in range(256)} | {bytes([b, 0]): 256 + b for b in range(256)}
        ids = [vocab[chars[b]] for b in range(256)] + [vocab[chars[b] + end] for b in range(256)]
        for merge in model["merges"]:
            token = "".join(merge if isinstance(merge, list) else merge.split(" "))
            text = token.removesuffix(end)
            ranks.setdefault(bytes(back[c] for c in text) + b"\0" * (text != token), len(ids))
            ids.append(vocab[token])
        self.ids = np.array(ids, "<u4")
        self.merger = tiktoken.Encoding(os.path.basename(path), pat_str=r"[^\x00]+\x00",
                                        mergeable_ranks=ranks, special_tokens={})
        self.known, self.codes = pa.array([], pa.binary()), pa.array([], pa.large_binary())

    def _chunks(self, chunks: list[bytes]) -> pa.Array:
        """The ids of each chunk as little-endian unsigned 32-bit integers."""
        lines = b"\n".join([*chunks, b""]).decode("utf-8", "replace")
        plain, others = np.ones(len(chunks), bool), []
        if not self.PLAIN.fullmatch(lines) or "<|" in lines:
            texts = lines.split("\n")[:-1]
            plain[:] = [bool(self.PLAIN.fullmatch(t)) and "<|" not in t for t in texts]
            others = [t for t, p in zip(texts, plain) if not p]
            lines = "\n".join([*(t for t, p in zip(texts, plain) if p), ""])
        ranks = self.merger.encode_to_numpy("\0".join([*self.SPLIT.findall(lines.lower()), ""]),
                                            disallowed_special=())
        ends = np.flatnonzero(ranks == LINE_END)
        bounds = 4 * np.append(0, ends - np.arange(len(ends)))
        merged = pa.Array.from_buffers(pa.large_binary(), len(ends), [
            None, pa.py_buffer(bounds), pa.py_buffer(self.ids[ranks[ranks != LINE_END]])])
        if not others:
            return merged
        more = pa.array([np.array(e.ids, "<u4").tobytes() for e in self.library.encode_batch(
            others, add_special_tokens=False)], pa.large_binary())
        order = np.argsort(~plain, kind="stable")
        return pa.concat_arrays([merged, more]).take(pa.array(np.argsort(order)))

    def _codes(self, chunks: pa.Array) -> pa.Array:
        """The ids of distinct chunks; those remembered from earlier texts are looked up."""
        at = pc.index_in(chunks, value_set=self.known)
        missing = at.is_null()
        new = chunks.filter(missing)
        codes = pa.concat_arrays([self.codes, self._chunks(new.to_pylist())])
        place = at.fill_null(0).to_numpy().copy()
        place[missing.to_numpy(zero_copy_only=False)] = np.arange(len(self.known), len(codes))
        # The first chunks seen are mostly frequent ones, so they stay once the limit is reached.
        if self.known.nbytes + self.codes.nbytes + new.nbytes < KNOWN_BYTES:
            self.known, self.codes = pa.concat_arrays([self.known, new]), codes
        return codes.take(pa.array(place))

    def encode(self, texts: list) -> list[bytes]:
        """Ids per text as little-endian unsigned 32-bit integers; null counts as empty."""
        raw = ((t or "").encode("utf-8", "surrogatepass") for t in texts)
        # Case does not matter, except in the names of special tokens.
        lower = pa.array([r if b"<|" in r else r.lower() for r in raw], pa.binary())
        words = pc.ascii_split_whitespace(lower.view(pa.string()))
        found = words.flatten().view(pa.binary()).dictionary_encode()
        ids = self._codes(found.dictionary).take(found.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)
        bounds = ends[words.offsets.to_numpy()].tolist()
        out = memoryview(ids.buffers()[2] or b"")
        return [bytes(out[a:b]) for a, b in zip(bounds, bounds[1:])]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process and vocabulary file."""
    return WordTokenizer(path)


def tokenize(docs: DataFrame, vocabulary: str, end_id: int = END_ID, doc_id: str = "doc_id",
             text: str = "text") -> DataFrame:
    """(doc_id, ids): each text's ids, closed by ``end_id``."""
    def make():
        tokenizer, end = word_tokenizer(vocabulary), end_id.to_bytes(4, "little")
        return lambda texts: [[i + end for i in tokenizer.encode(texts)]]
    ids = with_text_results(docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                                        F.col(text).alias("text")), "text",
                            T.StructType([T.StructField("ids", T.BinaryType())]), make,
                            ["doc_id"])
    return ids


class TermCounter:
    """Distinct ids of a document and how often each occurs, without sorting."""

    def __init__(self) -> None:
        self.slot = np.zeros(1 << 16, np.int64)

    def count(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids = ids.astype(np.intp)
        top = int(ids.max(initial=0))
        if top >= len(self.slot):
            self.slot = np.zeros(2 * top, np.int64)
        place = np.arange(len(ids))
        self.slot[ids] = place
        terms = ids[self.slot[ids] == place]
        self.slot[terms] = np.arange(len(terms))
        return terms, np.bincount(self.slot[ids], minlength=len(terms))


def document_frequencies(tokens: DataFrame) -> np.ndarray:
    """In how many documents of the corpus each id occurs; its size is the vocabulary's."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, found = TermCounter(), np.zeros(1 << 16, np.int64)
        for batch in batches:
            for ids in batch.column(0).to_pylist():
                terms = counter.count(np.frombuffer(ids, "<u4"))[0]
                if len(terms) and (top := int(terms.max())) >= len(found):
                    found = np.pad(found, (0, top))
                found[terms] += 1
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])],
                                         names=["term", "n"])
    rows = (tokens.select("ids").mapInArrow(run, "term long, n long").groupBy("term")
            .agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros(int(rows["term"].max() if len(rows) else 0) + 1, np.int64)
    out[rows["term"].to_numpy(int)] = rows["n"].to_numpy(int)
    return out


def term_weight(n: np.ndarray, length: np.ndarray | int, mean_length: float) -> np.ndarray:
    """BM25's factor for a term that occurs ``n`` times in a document of ``length`` tokens."""
    return n * (K1 + 1) / (n + K1 * (1 - B + B * length / mean_length))


class Sketcher:
    """Unit vectors whose products are large for documents that share weighty terms."""

    def __init__(self, idf: np.ndarray, mean_length: float):
        signs = np.random.default_rng(1).integers(0, 2, (len(idf), DIMENSIONS), np.int8)
        self.rows = (2 * signs - 1) * np.sqrt(idf, dtype=np.float32)[:, None]
        self.mean_length, self.counter = mean_length, TermCounter()

    def sketch(self, docs: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(docs), DIMENSIONS), np.float32)
        for i, ids in enumerate(docs):
            terms, n = self.counter.count(ids)
            out[i] = term_weight(n, len(ids), self.mean_length).astype(np.float32) @ \
                self.rows[terms]
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


class PlacementTree:
    """Hyperplanes that halve a sample again and again where it varies most.

    The leaves, from left to right, are an order in which similar documents lie close together.
    """

    def __init__(self, sample: np.ndarray):
        self.depth = min(TREE_DEPTH, max(len(sample) // LEAF_SAMPLE, 1).bit_length() - 1)
        self.direction = np.zeros((1 << self.depth, DIMENSIONS), np.float32)
        self.cut = np.zeros(1 << self.depth, np.float32)
        self._grow(1, sample)

    def _grow(self, node: int, rows: np.ndarray) -> None:
        if node >= len(self.cut) or len(rows) < 2 * LEAF_SAMPLE:
            return
        centred = rows - rows.mean(axis=0)
        spread = centred.T @ centred
        axis = spread[np.argmax(np.diag(spread))]
        for _ in range(20):
            axis = spread @ (axis / max(np.linalg.norm(axis), 1e-20))
        axis = axis / max(np.linalg.norm(axis), 1e-20)
        along = rows @ axis
        values = np.sort(along).astype(np.float64)
        # The cut that sets the means of the two sides furthest apart, weighted by their sizes.
        left = np.arange(1, len(values))
        total = np.cumsum(values)
        apart = (total[:-1] / left - (total[-1] - total[:-1]) / (len(values) - left)) ** 2 * \
            left * (len(values) - left)
        at = int(apart.argmax())
        self.direction[node], self.cut[node] = axis, (values[at] + values[at + 1]) / 2
        right = along > self.cut[node]
        self._grow(2 * node, rows[~right])
        self._grow(2 * node + 1, rows[right])

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row, counted from the left."""
        node = np.ones(len(rows), np.int64)
        for _ in range(self.depth):
            right = np.einsum("ij,ij->i", rows, self.direction[node]) > self.cut[node]
            node = 2 * node + right
        return node - (1 << self.depth)


def side_by_side(tokens: DataFrame, n_docs: int, n_shards: int, idf: np.ndarray,
                 mean_length: float) -> DataFrame:
    """The rows of ``tokens`` in an order that brings similar documents together.

    The tree's leaves share out the line from 0 to ``n_shards`` by their tokens in the sample. A
    document lies in its leaf's stretch at a place drawn from its id, and each shard is one
    partition, so large groups of alike documents are split over several.
    """
    context = tokens.sparkSession.sparkContext
    shared = context.broadcast(idf)

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        sketcher = Sketcher(shared.value, mean_length)
        for batch in batches:
            yield batch, sketcher.sketch([np.frombuffer(i.as_buffer(), "<u4")
                                          for i in batch.column("ids")])

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in sketches(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([r.tobytes() for r in rows], pa.binary()),
                 pc.binary_length(batch.column("ids"))], names=["sketch", "size"])

    share = min(1.0, TREE_SAMPLE / max(n_docs, 1))
    chosen = tokens.sample(share, seed=1) if share < 1 else tokens
    found = chosen.select("ids").mapInArrow(sample, "sketch binary, size int").toPandas()
    rows = np.frombuffer(b"".join(found["sketch"]), np.float32).reshape(-1, DIMENSIONS)
    grown = PlacementTree(rows)
    ends = np.cumsum(1 + np.bincount(grown.leaves(rows), found["size"], 1 << grown.depth))
    tree = context.broadcast((grown, np.append(0, ends * n_shards / ends[-1])))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree_, bounds = tree.value
        for batch, rows in sketches(batches):
            leaf = tree_.leaves(rows)
            ids = batch.column("doc_id").fill_null(0).to_numpy().astype(np.uint64)
            at = bounds[leaf] + (bounds[leaf + 1] - bounds[leaf]) * (mix(ids) / 2.0 ** 64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at)],
                                             names=["doc_id", "ids", "at"])

    placed = tokens.select("doc_id", "ids").mapInArrow(place, "doc_id long, ids binary, at double")
    shard = F.least(F.floor("at"), F.lit(n_shards - 1)).cast("int")
    return placed.repartitionById(n_shards, shard).sortWithinPartitions("at", "doc_id").drop("at")


class Shard:
    """An inverted index with BM25 weights over some documents."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean_length: float,
                 counter: TermCounter):
        self.terms, counts = [], []
        for ids in docs:
            terms, n = counter.count(ids)
            self.terms.append(terms)
            counts.append(n)
        sizes = [len(t) for t in self.terms]
        term, n = np.concatenate(self.terms), np.concatenate(counts)
        doc = np.repeat(np.arange(len(docs)), sizes)
        length = np.repeat([len(d) for d in docs], sizes)
        weight = idf[term] * term_weight(n, length, mean_length)
        # Common terms are rows of a table, which are added faster than lists of documents.
        found = np.bincount(term, minlength=len(idf))
        common = np.flatnonzero(found >= max(DENSE_SHARE * len(docs), 1))
        self.row = np.full(len(idf), -1)
        self.row[common] = np.arange(len(common))
        self.table = np.zeros((len(common), len(docs)))
        dense = self.row[term] >= 0
        self.table[self.row[term[dense]], doc[dense]] = weight[dense]
        doc, weight, term = doc[~dense], weight[~dense], term[~dense]
        order = np.argsort(term, kind="stable")
        self.doc, self.weight, term = doc[order], weight[order], term[order]
        self.bounds = np.searchsorted(term, np.arange(len(idf) + 1))
        self.kept = np.arange(len(docs))

    def keep(self, docs: np.ndarray) -> None:
        """Leave all documents but ``docs``, in ascending order, out of later scores."""
        columns = np.searchsorted(self.kept, docs)
        moved = np.full(len(self.kept), -1)
        moved[columns] = np.arange(len(docs))
        doc = moved[self.doc]
        stays = doc >= 0
        self.bounds = np.append(0, np.cumsum(stays))[self.bounds]
        self.doc, self.weight = doc[stays], self.weight[stays]
        self.table, self.kept = self.table.take(columns, axis=1), docs

    def scores(self, doc: int) -> np.ndarray:
        """The BM25 score of each document that is kept for the terms of ``doc``."""
        terms = self.terms[doc]
        low, high = self.bounds[terms], self.bounds[terms + 1]
        size = high - low
        at = np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)
        rows = self.row[terms]
        return (np.bincount(self.doc[at], self.weight[at], len(self.kept))
                + self.table[rows[rows >= 0]].sum(axis=0))

    def similar(self, doc: int, among: np.ndarray) -> Iterator[int]:
        """The documents ``among``, best match for ``doc`` first; the tail is sorted on demand."""
        if 3 * len(among) < 2 * len(self.kept):
            self.keep(among)
        scores = self.scores(doc)[np.searchsorted(self.kept, among)]
        limit = np.partition(scores, -FIRST_SORTED)[-FIRST_SORTED] if \
            len(among) > FIRST_SORTED else -np.inf
        for part in (scores >= limit, scores < limit):
            at = np.flatnonzero(part)
            yield from among[at[np.argsort(-scores[at], kind="stable")]].tolist()


class Packer:
    """Fills windows one after the other and collects the pieces of documents in them."""

    def __init__(self, first_sequence: int, window: int):
        self.sequence, self.window, self.used = first_sequence, window, 0
        self.pieces: list[list] = []

    def add(self, doc_id: int | None, ids: np.ndarray, start: int) -> int:
        """Put as much of ``ids`` from ``start`` on into the window as fits; returns its end."""
        stop = min(len(ids), start + self.window - self.used)
        self.pieces.append([doc_id, start, stop - start, ids[start:stop].tobytes(), len(ids),
                            self.sequence, self.used])
        self.used += stop - start
        if self.used == self.window:
            self.sequence, self.used = self.sequence + 1, 0
        return stop

    def close(self) -> None:
        """Cut an unfilled last window into sequences whose lengths are powers of two."""
        tail = [p for p in self.pieces if p[5] == self.sequence]
        self.pieces = [p for p in self.pieces if p[5] != self.sequence]
        rest, size = self.used, 0
        self.used = 0
        for doc_id, start, length, ids, total, *_ in tail:
            while length:
                if not self.used:
                    size = 1 << (rest.bit_length() - 1)
                n = min(length, size - self.used)
                self.pieces.append([doc_id, start, n, ids[:4 * n], total, self.sequence,
                                    self.used])
                start, length, ids = start + n, length - n, ids[4 * n:]
                self.used, rest = self.used + n, rest - n
                if self.used == size:
                    self.sequence, self.used = self.sequence + 1, 0

    def finished(self) -> list[list]:
        """The pieces of full windows, which are then forgotten."""
        done = [p for p in self.pieces if p[5] != self.sequence]
        self.pieces = [p for p in self.pieces if p[5] == self.sequence]
        return done


def pack_shard(names: list, docs: list[np.ndarray], idf: np.ndarray, mean_length: float,
               packer: Packer, counter: TermCounter) -> None:
    """Pack all documents of a shard, each window around one seed document."""
    index = Shard(docs, idf, mean_length, counter)
    unused = np.ones(len(docs), bool)
    position = [0] * len(docs)
    seed, cut = 0, None
    while True:
        if cut is None:
            while seed < len(docs) and not unused[seed]:
                seed += 1
            if seed == len(docs):
                return
            doc = seed
        else:
            doc, cut = cut, None
        unused[doc] = False
        while position[doc] < len(docs[doc]):
            position[doc] = packer.add(names[doc], docs[doc], position[doc])
        if not packer.used:
            continue
        for other in index.similar(doc, np.flatnonzero(unused)):
            unused[other] = False
            position[other] = packer.add(names[other], docs[other], 0)
            if not packer.used:
                cut = other if position[other] < len(docs[other]) else None
                break


def pack_documents(docs: DataFrame, vocabulary: str, window: int = WINDOW,
                   end_id: int = END_ID, doc_id: str = "doc_id", text: str = "text",
                   shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens.

    Returns one row per piece of a document: doc_id, start (tokens of the document before it),
    length, ids (unsigned 32-bit, little-endian), doc_tokens, sequence_id and offset within the
    sequence. Every token lies in exactly one piece. Sequences are full, except that each task
    cuts its last one into sequences whose lengths are powers of two. A null or empty text is
    its end token alone; repeated rows are packed as documents of their own; an empty table
    gives no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokens = stored(spark, tokenize(docs, vocabulary, end_id, doc_id, text), "tokens")
    n_docs = tokens.count()
    found = document_frequencies(tokens)
    size = tokens.agg(F.sum(F.octet_length("ids"))).first()[0] or 0
    idf = np.log1p((n_docs - found + 0.5) / (found + 0.5))
    mean_length = size / 4 / max(n_docs, 1)
    shared = spark.sparkContext.broadcast(idf)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId() << 36, window)
        counter = TermCounter()

        def rows() -> pa.RecordBatch:
            columns = list(zip(*packer.finished())) or [[]] * len(PIECES)
            kinds = [pa.binary() if f.name == "ids" else pa.int64() for f in PIECES]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=PIECES.fieldNames())

        names, held, total = [], [], 0
        for batch in batches:
            for name, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                names.append(name)
                held.append(np.frombuffer(ids.as_buffer(), "<u4"))
                total += len(held[-1])
                if total >= 2 * shard_tokens:
                    pack_shard(names, held, shared.value, mean_length, packer, counter)
                    yield rows()
                    names, held, total = [], [], 0
        if held:
            pack_shard(names, held, shared.value, mean_length, packer, counter)
        packer.close()
        yield rows()

    n_shards = max(1, round(size / 4 / shard_tokens))
    return side_by_side(tokens, n_docs, n_shards, idf, mean_length).mapInArrow(run, PIECES)
