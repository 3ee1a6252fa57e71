"""Shared helpers: Arrow blocks of bounded size, code-point arrays, bounded samples."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from hopframe.session import new_work_dir

# Texts are handled in blocks of about this many bytes, so memory does not depend on how many
# rows an Arrow batch holds. A single longer text forms a block of its own.
BLOCK_BYTES = 3 << 20


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: computed once, safe to re-read."""
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_blocks(batches: Iterator[pa.RecordBatch], text: str,
                max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the ``text`` column of each has at most ``max_bytes``."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(
            zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def with_text_results(df: DataFrame, text: str, results: T.StructType,
                      make: Callable[[], Callable[..., list]], keep: list[str] | None = None,
                      inputs: list[str] | None = None) -> DataFrame:
    """Append the columns ``results`` that a function computes from blocks of texts.

    ``make`` builds the function once per task; it takes a list of texts (None where null)
    and the values of each column of ``inputs``, and returns one Arrow array or list per
    result. ``keep`` names the columns to carry along (all by default). A carried column whose
    name equals a result's, in any case, is replaced.
    """
    inputs = inputs or []
    new = {f.name.lower() for f in results}
    carried = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    source = df.select(*[F.col(f"`{c}`") for c in dict.fromkeys(
        [*carried, text, *inputs])])
    schema = T.StructType([*(source.schema[c] for c in carried), *results])
    kinds = [to_arrow_type(f.dataType) for f in results]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for block in text_blocks(batches, text):
            columns = compute(block.column(text).to_pylist(),
                              *(block.column(c).to_pylist() for c in inputs))
            yield pa.RecordBatch.from_arrays(
                [*(block.column(c) for c in carried),
                 *(c if isinstance(c, pa.Array) else pa.array(c, k)
                   for c, k in zip(columns, kinds))],
                names=schema.fieldNames())

    return source.mapInArrow(run, schema)


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id, written as text, falls in ``fold`` of ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold


def sample_limit(wanted: int, rows: int) -> int:
    """Of ``rows`` random 63-bit numbers, about ``wanted`` are no larger than this."""
    return min(wanted, rows) * ((1 << 63) - 1) // rows


def sample_per_class(df: DataFrame, key: str, label: str, per_class: int) -> tuple[
        DataFrame, dict]:
    """About ``per_class`` rows of each class, chosen by a hash of ``key``, and class counts.

    Only the class counts reach the driver. Rare classes are kept whole.
    """
    counts = {r[0]: r[1] for r in df.filter(F.col(label).isNotNull()).groupBy(label).count()
              .collect()}
    draw = F.shiftrightunsigned(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), 1)
    chosen = F.lit(False)
    for value, n in counts.items():
        chosen = chosen | ((F.col(label) == F.lit(value))
                           & (draw <= sample_limit(per_class, n)))
    return df.filter(chosen), counts


@lru_cache(maxsize=1)
def unicode_tables() -> tuple[np.ndarray, np.ndarray]:
    """Per code point: whether it is a letter, and its lower-case code point."""
    letter = np.zeros(0x110000, dtype=bool)
    lower = np.arange(0x110000, dtype=np.uint32)
    for c in (*range(0x32400), *range(0xE0000, 0xE0200)):
        s = chr(c)
        if unicodedata.category(s)[0] == "L":
            letter[c] = True
            low = s.lower()
            if len(low) == 1:
                lower[c] = ord(low)
    return letter, lower


def code_points(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of code points, a line break after each, and their starts.

    A null text counts as empty. The second array has one more entry than there are texts.
    """
    texts = [t or "" for t in texts]
    joined = "\n".join([*texts, ""])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    starts = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=starts[1:])
    return codes, starts


@dataclass
class Words:
    """Runs of marked characters: first position, end position and first word per text."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.per_text)


def find_words(mark: np.ndarray, starts: np.ndarray) -> Words:
    """Runs of true values; a text's closing line break must be unmarked."""
    edges = np.flatnonzero(np.diff(mark.view(np.int8), prepend=np.int8(0)))
    begin, end = edges[::2], edges[1::2]
    return Words(begin, end, np.searchsorted(begin, starts))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]``, zero where a range is empty."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]))
    full = bounds[1:] > bounds[:-1]
    if full.any():
        out[full] = np.add.reduceat(values[:bounds[-1]], bounds[:-1][full], axis=0,
                                    dtype=np.float64)
    return out


_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _MULTIPLIER, np.uint64), np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(codes: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's characters, from one pass of prefix sums.

    The polynomial hash of a range is a difference of two prefix sums, brought to a common
    exponent with the multiplier's inverse modulo 2**64.
    """
    size = 1 << max(16, int(len(codes)).bit_length())
    up, down = _powers(size)
    prefix = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * up[:len(codes)], out=prefix[1:])
    return mix((prefix[words.end] - prefix[words.start]) * down[words.start])
