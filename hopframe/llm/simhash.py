"""Near-duplicates by SimHash, found through Golay codes.

Two fingerprints that differ in at most three of 64 bits agree on one of four 16-bit blocks.
The other 48 bits are two segments, one of which then has at most one differing bit. The
perfect (23, 12) Golay code decodes each segment to a nearby codeword; looking up all codewords
within distance four finds every segment that differs in one bit. So a pair of equal block and
shared codeword is a candidate, and counting the differing bits verifies it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hopframe.llm.components import connected_components
from hopframe.llm.text import stored, with_text_results

# Generator polynomial of the binary Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY = 0b110001110101
MAX_BITS = 3
HASH_SEED = 42
BLOCK = 1 << 18


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles, repeats included.

    A-Z count as a-z and words end at spaces, tabs and line breaks. A text with fewer words
    than a shingle is hashed as one; a text without words gives zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shifted = [words[k:] for k in range(min(shingle, len(words)))]
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED)
                       for s in map(b" ".join, zip(*shifted))], "<u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), BLOCK):
        part = hashes[i:i + BLOCK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """Add ``simhash``, the 64-bit fingerprint as a long."""
    def make():
        return lambda texts: [np.array([fingerprint(t, shingle) for t in texts], np.int64)]
    schema = T.StructType([T.StructField("simhash", T.LongType())])
    return with_text_results(docs, text, schema, make, keep)


def _syndrome(v: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit polynomials modulo the generator."""
    v = v.copy()
    for bit in range(22, 10, -1):
        v ^= ((v >> bit) & 1) * (GOLAY << (bit - 11))
    return v


@lru_cache(maxsize=1)
def golay_table() -> tuple[np.ndarray, np.ndarray]:
    """Per syndrome, the error patterns of up to four bits, lightest first, and their number.

    The code is perfect: each syndrome has exactly one pattern of up to three bits. Only those
    of three bits come with patterns of four, five each.
    """
    patterns = np.array([sum(1 << b for b in bits) for n in range(5)
                         for bits in combinations(range(23), n)], np.int64)
    of = _syndrome(patterns)
    table, count = np.zeros((2048, 6), np.int64), np.zeros(2048, np.int64)
    for s, pattern in zip(of.tolist(), patterns.tolist()):
        table[s, count[s]] = pattern
        count[s] += 1
    return table, count


def lookup_keys(prints: np.ndarray, nearby: bool) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints, as (row, key): the nearest codewords, or all within distance four.

    A key joins the number of the block and segment, the block's 16 bits and the codeword's
    12 information bits.
    """
    table, count = golay_table()
    u = prints.astype(np.uint64)
    rows, keys = [], []
    for block in range(4):
        turned = (u >> np.uint64(16 * block)) | (
            u << np.uint64(64 - 16 * block) if block else np.uint64(0))
        same = (turned & np.uint64(0xFFFF)).astype(np.int64)
        for half in range(2):
            segment = ((turned >> np.uint64(16 + 24 * half)) & np.uint64(0x7FFFFF)).astype(
                np.int64)
            syndrome = _syndrome(segment)
            for k in range(6 if nearby else 1):
                has = np.flatnonzero(count[syndrome] > k)
                word = (segment[has] ^ table[syndrome[has], k]) >> 11
                rows.append(has)
                keys.append((((2 * block + half) << 16 | same[has]) << 12) | word)
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(prints: DataFrame, nearby: bool, name: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            rows, keys = lookup_keys(values, nearby)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[rows])],
                                             names=["key", name])
    return prints.select("simhash").mapInArrow(run, f"key long, {name} long")


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs a < b of distinct fingerprints that differ in at most ``max_bits`` bits.

    A fingerprint has about 40 keys, which Spark's size estimate does not see; so the join is
    always a merge join, and no side is gathered on the driver.
    """
    return (_keyed(prints, False, "a").join(_keyed(prints, True, "b").hint("merge"), "key")
            .filter((F.col("a") < F.col("b"))
                    & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns doc_id, simhash and component_id (the smallest id of the group), one row per input
    row; other columns are ignored. Texts without words have fingerprint zero and are linked
    like any other. ``max_bits`` can be up to three, the distance that the keys cover.
    Documents of equal fingerprint are joined first, so copies never meet pair by pair.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")
    spark = docs.sparkSession
    rows = stored(spark, fingerprints(docs, shingle, text, [doc_id]).select(
        F.col(doc_id).alias("doc_id"), "simhash"), "simhash")
    prints = stored(spark, rows.groupBy("simhash").agg(F.min("doc_id").alias("first_id")),
                    "simhash-distinct")
    roots = connected_components(close_pairs(prints, max_bits))
    linked = stored(spark, prints.join(roots.withColumnRenamed("node", "simhash"), "simhash"),
                    "simhash-linked")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = stored(spark, linked.join(smallest, "root").select("simhash", "component_id"),
                    "simhash-groups")
    names = stored(spark, prints.join(groups, "simhash", "left").select(
        "simhash", F.coalesce("component_id", "first_id").alias("component_id")), "simhash-names")
    # Another table with a row per fingerprint, too many for the driver in a large corpus.
    return rows.join(names.hint("merge"), "simhash").select("doc_id", "simhash", "component_id")
