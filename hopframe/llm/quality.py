"""Text quality as scored by a factorisation machine.

Features are hashed words, structure statistics and numeric metadata. Every pair of features
interacts through the inner product of two short vectors; the sum over all pairs is half of
(square of the sum - sum of the squares), so a text is scored in time linear in its length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hopframe.llm.text import (code_points, find_words, sample_per_class, sums, unicode_tables,
                               with_text_results, word_hashes)

WORD_BITS = 16
FACTORS = 8
# The classifier is fitted on about this many labelled documents of each class.
TRAIN_PER_CLASS = 3000


@dataclass
class Features:
    """Word buckets of all texts in a row, the first bucket of each text, and dense values."""

    buckets: np.ndarray
    first: np.ndarray
    dense: np.ndarray


def features(texts: list, metadata: np.ndarray | None = None) -> Features:
    """Features of whole texts: each word's bucket and the shape of the text."""
    codes, starts = code_points(texts)
    letter, lower = unicode_tables()
    is_letter = letter[codes]
    folded = lower[codes]
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    words = find_words(~space, starts)
    cores = find_words(is_letter, starts)
    hashes = word_hashes(folded, words)
    n_words = words.per_text
    same = np.zeros(len(hashes), bool)
    same[1:] = hashes[1:] == hashes[:-1]
    same[words.first[:-1][n_words > 0]] = False
    digit = (codes >= 48) & (codes <= 57)
    kinds = (is_letter, is_letter & (folded != codes), digit, space, codes == 10,
             ~(is_letter | digit | space))
    length = np.maximum(np.diff(starts) - 1, 1)
    counts = np.stack([sums(k, starts) for k in kinds], axis=1)
    letters = np.maximum(counts[:, 0], 1)
    per_word = np.maximum(n_words, 1)
    marks = counts[:, 5]
    dense = np.stack([
        counts[:, 0] / length, counts[:, 1] / letters, counts[:, 2] / length,
        counts[:, 3] / length, counts[:, 4] / per_word, marks / length,
        marks / per_word, sums(same, words.first) / per_word,
        cores.per_text / per_word, np.log1p(n_words), letters / per_word,
    ], axis=1)
    if metadata is not None:
        dense = np.hstack([dense, np.log1p(np.abs(np.nan_to_num(metadata)))])
    return Features((hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), words.first, dense)


@dataclass
class FactorisationMachine:
    """A fitted model; ``score`` gives the probability of label 1."""

    bias: float
    word_weight: np.ndarray
    word_factor: np.ndarray
    dense_weight: np.ndarray
    dense_factor: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    metadata: list[str]

    def parts(self, f: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Standardised dense values, sums of the feature vectors, and the raw score."""
        x = np.clip((f.dense - self.mean) / self.scale, -6, 6)
        n = np.maximum(np.diff(f.first), 1)[:, None]
        squared = (self.word_factor ** 2).sum(axis=1)
        total = np.stack([sums(v[f.buckets], f.first) for v in self.word_factor.T], axis=1)
        total = total / n + x @ self.dense_factor
        squares = (sums(squared[f.buckets], f.first) / n[:, 0] ** 2
                   + ((x * x) @ (self.dense_factor ** 2)).sum(axis=1))
        linear = sums(self.word_weight[f.buckets], f.first) / n[:, 0] + x @ self.dense_weight
        return x, total, self.bias + linear + 0.5 * ((total ** 2).sum(axis=1) - squares)

    def score(self, f: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.parts(f)[2], -30, 30)))


def fit(f: Features, label: np.ndarray, weight: np.ndarray, metadata: list[str],
        epochs: int = 12, batch: int = 128, rate: float = 0.05,
        seed: int = 1) -> FactorisationMachine:
    """Fit by AdaGrad on the weighted logistic loss."""
    rng = np.random.default_rng(seed)
    dims = f.dense.shape[1]
    share = np.clip(np.average(label, weights=weight), 1e-3, 1 - 1e-3)
    m = FactorisationMachine(
        float(np.log(share / (1 - share))), np.zeros(1 << WORD_BITS),
        rng.normal(0, 0.05, (1 << WORD_BITS, FACTORS)), np.zeros(dims),
        rng.normal(0, 0.05, (dims, FACTORS)), f.dense.mean(axis=0), f.dense.std(axis=0) + 1e-6,
        metadata)
    state: dict[str, np.ndarray] = {}

    def step(name: str, gradient: np.ndarray, at=slice(None)) -> None:
        value = getattr(m, name)
        seen = state.setdefault(name, np.full_like(value, 1e-4))
        seen[at] += gradient ** 2
        value[at] -= rate * gradient / np.sqrt(seen[at])

    for _ in range(epochs):
        order = rng.permutation(len(label))
        for begin in range(0, len(order), batch):
            rows = order[begin:begin + batch]
            sizes = f.first[rows + 1] - f.first[rows]
            first = np.concatenate([[0], np.cumsum(sizes)])
            place = np.arange(first[-1]) + np.repeat(f.first[rows] - first[:-1], sizes)
            part = Features(f.buckets[place], first, f.dense[rows])
            x, total, raw = m.parts(part)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - label[rows]) * weight[rows]
            error /= len(rows)
            share_of = np.repeat(error / np.maximum(sizes, 1), sizes)
            used, which = np.unique(part.buckets, return_inverse=True)
            linear = np.bincount(which, share_of, len(used))
            pull = np.repeat(total, sizes, axis=0) * share_of[:, None]
            own = np.bincount(which, share_of / np.repeat(np.maximum(sizes, 1), sizes), len(used))
            factor = np.stack([np.bincount(which, pull[:, k], len(used))
                               for k in range(FACTORS)], axis=1)
            factor -= own[:, None] * m.word_factor[used]
            dense_factor = x.T @ (total * error[:, None]) - (
                (x * x).T @ error)[:, None] * m.dense_factor
            step("word_weight", linear + 1e-5 * m.word_weight[used], used)
            step("word_factor", factor + 1e-5 * m.word_factor[used], used)
            step("dense_weight", x.T @ error + 1e-4 * m.dense_weight)
            step("dense_factor", dense_factor + 1e-4 * m.dense_factor)
            m.bias -= rate * float(error.sum())
    return m


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id",
          text: str = "text", metadata: list[str] | None = None,
          per_class: int = TRAIN_PER_CLASS) -> FactorisationMachine | None:
    """Fit on about ``per_class`` documents of each label; None without labelled documents.

    ``labels`` holds the ids and 0/1 labels to learn from; rows without a label are ignored.
    Spark's tasks turn texts into features; only those of the bounded sample reach the driver,
    two bytes a word, and are fitted there.
    """
    metadata = metadata or []
    chosen, counts = sample_per_class(labels.select(doc_id, label), doc_id, label, per_class)
    sample = docs.select(doc_id, text, *metadata).join(
        F.broadcast(chosen.withColumnRenamed(label, "_label")), doc_id)

    def make():
        def run(texts: list, *values: list) -> list:
            f = features(texts, np.array(values, dtype=float).T if values else None)
            words = f.buckets.astype("<u2")
            return [[words[i:j].tobytes() for i, j in zip(f.first[:-1], f.first[1:])],
                    list(f.dense)]
        return run
    schema = T.StructType([T.StructField("_words", T.BinaryType()),
                           T.StructField("_dense", T.ArrayType(T.DoubleType()))])
    rows = with_text_results(sample, text, schema, make, ["_label"], metadata).toPandas()
    if rows.empty:
        return None
    y = rows["_label"].to_numpy(float)
    found = np.bincount(y.astype(int), minlength=2)
    weight = np.array([counts.get(k, 0) / max(found[k], 1) for k in (0, 1)])[y.astype(int)]
    words = [np.frombuffer(w, "<u2") for w in rows["_words"]]
    first = np.cumsum([0, *map(len, words)])
    return fit(Features(np.concatenate(words).astype(np.int64), first,
                        np.stack(rows["_dense"].to_list())), y, weight / weight.mean(), metadata)


def score_quality(docs: DataFrame, model: FactorisationMachine | None, text: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability that a text is good; null and empty texts get one too.

    The model's metadata columns must be present. Without a model every text gets 0.5. An
    input column named score is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def run(texts: list, *values: list) -> list:
            m = shared.value
            if m is None:
                return [np.full(len(texts), 0.5)]
            extra = np.array(values, dtype=float).T if values else None
            return [m.score(features(texts, extra))]
        return run
    schema = T.StructType([T.StructField("score", T.DoubleType())])
    return with_text_results(docs, text, schema, make, keep, model.metadata if model else None)
