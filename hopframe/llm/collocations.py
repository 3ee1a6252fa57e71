"""Phrases whose words occur together far more often than chance would have it.

Every word opens a window of ``max_words`` words, padded where its piece of text ends. Only these
longest windows are counted; the counts of all shorter phrases are their sums, which one ROLLUP
over the window's columns makes. A window is also padded after its last pair of neighbours that
can be part of a frequent phrase, so rare windows collapse into few short ones. The pairs come
from a first pass over the texts and are kept as a bitmap of fixed size, which may let through a
rare pair but never stops a frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopframe.llm.text import mix, stored, text_blocks

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
FACTOR = 1000
# Bits of the bitmap of frequent pairs, 16 MB in all.
PAIR_BITS = 1 << 27
# Rows of one language are ranked in so many groups before the best of each are ranked again.
RANK_GROUPS = 64
NO_LANGUAGE = "und"

# Two bytes that UTF-8 never uses stand for the end of a piece and the end of a text.
PIECE_END, TEXT_END = b"\xff", b"\xfe"
ENDS = bytes(0xFF if c in b".,;:!?\n\x0b\x0c\r" else c for c in range(256))
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class WordBlock:
    """The words of some texts as numbers, with the text each lies in."""

    def __init__(self, block: pa.RecordBatch):
        texts = TEXT_END.join((t or "").encode() for t in block.column("text").to_pylist())
        words = texts.lower().translate(ENDS).replace(PIECE_END, b" \xff ").replace(
            TEXT_END, b" \xfe ").split()
        found = pa.array([PIECE_END, TEXT_END, *words], pa.binary()).dictionary_encode()
        codes = found.indices.to_numpy()[2:]
        self.names = found.dictionary
        text = np.cumsum(codes == 1)
        # Pieces are numbered, so that words are neighbours only within one.
        piece = np.cumsum(codes < 2)
        real = codes > 1
        self.codes, self.piece = codes[real], piece[real]
        langs = block.column("lang").dictionary_encode()
        self.langs, self.lang = langs.dictionary, langs.indices.to_numpy()[text[real]]

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """A hash of each word and the next in its language, and whether they are neighbours."""
        word = np.array([xxhash.xxh64_intdigest(w) for w in self.names.to_pylist()], np.uint64)
        lang = np.array([xxhash.xxh64_intdigest(w) for w in self.langs.to_pylist()], np.uint64)
        h = word[self.codes]
        following = np.append(h[1:], np.zeros(min(len(h), 1), np.uint64))
        return (mix((h * _SPREAD + following) ^ lang[self.lang]),
                np.append(self.piece[1:] == self.piece[:-1], np.zeros(min(len(h), 1), bool)))

    def windows(self, linked: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct windows of each language, their languages and counts; -1 is padding."""
        columns, reach = [self.codes], np.ones(len(self.codes), bool)
        for ahead in range(1, size):
            column = np.full(len(self.codes), -1, self.codes.dtype)
            reach = reach[:max(len(column) - ahead, 0)]
            reach = reach & linked[ahead - 1:][:len(reach)]
            column[:len(reach)][reach] = self.codes[ahead:][reach]
            columns.append(column)
        rows = np.column_stack([self.lang, *columns])
        h = np.zeros(len(rows), np.uint64)
        for column in rows.T:
            h = mix(h * _SPREAD + column.astype(np.uint64))
        _, first, group, n = np.unique(h, return_index=True, return_inverse=True,
                                       return_counts=True)
        # Should two windows share a hash, those unlike the first are counted one by one.
        odd = np.flatnonzero((rows != rows[first[group]]).any(axis=1))
        np.subtract.at(n, group[odd], 1)
        chosen = rows[np.concatenate([first, odd])]
        return chosen[:, 1:], chosen[:, 0], np.concatenate([n, np.ones(len(odd), n.dtype)])


def frequent_pairs(docs: DataFrame, min_count: int, bits: int = PAIR_BITS) -> np.ndarray:
    """A bitmap that has the bit of every pair found ``min_count`` times in one language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            pairs, linked = WordBlock(block).pairs()
            pair, n = np.unique(pairs[linked], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair.view(np.int64)), pa.array(n)],
                                             names=["pair", "n"])

    found = docs.mapInArrow(count, "pair long, n long").groupBy("pair").agg(
        F.sum("n").alias("n")).filter(F.col("n") >= min_count)
    place = F.pmod("pair", F.lit(bits)) + 1
    parts = found.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toLocalIterator()
    bitmap = np.zeros(max(bits >> 3, 1 << 12), np.uint8)
    for part, some in parts:
        bitmap[(part - 1) << 12:part << 12] = np.frombuffer(some, np.uint8)
    return bitmap


def count_phrases(docs: DataFrame, lang: str = "lang", text: str = "text",
                  max_words: int = MAX_WORDS, min_count: int = MIN_COUNT,
                  bits: int = PAIR_BITS) -> DataFrame:
    """(lang, words, n): phrases of up to ``max_words`` words that occur ``min_count`` times.

    A row without words has the number of all words of its language.
    """
    docs = docs.select(F.coalesce(F.col(lang), F.lit(NO_LANGUAGE)).alias("lang"),
                       F.col(text).alias("text"))
    bitmap = docs.sparkSession.sparkContext.broadcast(frequent_pairs(docs, min_count, bits))
    columns = [f"w{i}" for i in range(1, max_words + 1)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            words = WordBlock(block)
            pairs, linked = words.pairs()
            at = (pairs.view(np.int64) % bits).astype(np.int64)
            linked &= (bitmap.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
            rows, langs, n = words.windows(linked, max_words)
            names = pa.concat_arrays([words.names, pa.array([b""], pa.binary())])
            rows = np.where(rows < 0, len(names) - 1, rows)
            # The marks of ends are no text; no word refers to them.
            names = pa.array([b"", b"", *names[2:].to_pylist()], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [words.langs.take(pa.array(langs)),
                 *(names.take(pa.array(c)) for c in rows.T), pa.array(n)],
                names=["lang", *columns, "n"])

    schema = ", ".join(["lang string", *(f"{c} string" for c in columns), "n long"])
    windows = docs.mapInArrow(count, schema).groupBy("lang", *columns).agg(F.sum("n").alias("n"))
    # Level k of the ROLLUP sums the windows that begin with the same k words.
    summed = windows.rollup("lang", *columns).agg(F.sum("n").alias("n"),
                                                  F.grouping_id().alias("level"))
    words = F.array_compact(F.array(*columns))
    return summed.filter(
        (F.col("level") == (1 << max_words) - 1)
        | (F.col("level") < (1 << max_words) - 1) & (F.col("n") >= min_count)
        & ~F.array_contains(words, "")).select("lang", words.alias("words"), "n")


def _phrase(words: Column) -> Column:
    return F.array_join(words, " ")


def mine_collocations(docs: DataFrame, lang: str = "lang", text: str = "text",
                      max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, top: int = TOP,
                      bits: int = PAIR_BITS) -> DataFrame:
    """The phrases of each language whose words attract each other most.

    Texts are lower-cased (A to Z) and cut at line breaks and at ``. , ; : ! ?``; words are
    what spaces and tabs separate. A phrase of 2 to ``max_words`` words is a candidate if it
    occurs ``min_count`` times. Cut after its first k words into parts that occur l and r times,
    its score is ``1000 * a * n / (l * r)``, rounded down, for a occurrences among n words; the
    cut with the lowest score counts, then the smallest k. A candidate that only ever occurs
    within a longer one is left out.

    Returns lang, rank (from 1), phrase, a, l, r, n and score of the ``top`` phrases of each
    language by score, then occurrences, then phrase. A null language is ``und``; null and empty
    texts have no words; repeated rows count each time; other columns are ignored.
    """
    counted = stored(docs.sparkSession, count_phrases(docs, lang, text, max_words, min_count,
                                                      bits), "phrase-counts")
    total = counted.filter(F.size("words") == 0).select("lang", F.col("n").alias("n"))
    phrases = counted.filter(F.size("words") > 0).select(
        "lang", "words", _phrase("words").alias("phrase"), F.col("n").alias("a"))
    parts = phrases.select("lang", "phrase", "a")
    candidates = phrases.filter(F.size("words") > 1)

    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k", _phrase(F.slice("words", F.lit(1), F.col("k"))).alias("left"),
        _phrase(F.slice("words", F.col("k") + 1, F.size("words") - F.col("k"))).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side),
                                      F.col("a").alias(count)), ["lang", side])
    exact = "cast({} as decimal(38, 0))"
    cuts = cuts.join(total, "lang").withColumn("score", F.expr(
        f"({exact.format(FACTOR)} * a * n) div ({exact.format('l')} * r)"))
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # If a longer phrase has all occurrences, so has one that is longer by one word.
    longer = candidates.filter(F.size("words") > 2).select("lang", "a", F.explode(F.array(
        _phrase(F.slice("words", F.lit(1), F.size("words") - 1)),
        _phrase(F.slice("words", F.lit(2), F.size("words") - 1)))).alias("phrase"))
    whole = longer.groupBy("lang", "phrase").agg(F.max("a").alias("a"))
    rows = scored.join(whole, ["lang", "phrase", "a"], "left_anti").select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    group = F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS))
    best = rows.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", group).orderBy(*order))).filter(F.col("rank") <= top)
    return best.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(
        F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
