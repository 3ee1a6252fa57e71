"""Language identification for mixed-language text.

Each word gets a score per language from character trigrams; its script narrows the candidates.
The best labelling of all words under a penalty for switching (Viterbi) gives spans of one
language each, and the language with the most letters is the document's.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hopframe.llm.text import (Words, code_points, find_words, sample_per_class, sums,
                               unicode_tables, with_text_results)

TRIGRAM_BITS = 16
SWITCH_PENALTY = 10.0
# The trigram model is fitted on about this many documents of each language.
TRAIN_PER_LANGUAGE = 1500
UNDETERMINED = "und"

# First code points of the ranges where scripts begin; what lies between belongs to the range
# before. Scripts: 0 other, 1 Latin, 2 Greek, 3 Cyrillic, 4 Armenian, 5 Hebrew, 6 Arabic,
# 7 Devanagari, 8 other Indic, 9 Thai, 10 Georgian, 11 Hangul, 12 Kana, 13 Han.
SCRIPT_STARTS = [
    (0x0, 1), (0x370, 2), (0x400, 3), (0x530, 4), (0x590, 5), (0x600, 6), (0x780, 0),
    (0x900, 7), (0x980, 8), (0xE00, 9), (0xE80, 0), (0x10A0, 10), (0x1100, 11), (0x1200, 0),
    (0x1E00, 1), (0x1F00, 2), (0x2000, 0), (0x2C60, 1), (0x2C80, 0), (0x3040, 12), (0x3130, 11),
    (0x3190, 0), (0x31F0, 12), (0x3200, 0), (0x3400, 13), (0xA000, 0), (0xA720, 1), (0xA800, 0),
    (0xAC00, 11), (0xD7B0, 0), (0xF900, 13), (0xFB00, 1), (0xFB1D, 5), (0xFB50, 6),
    (0xFE00, 0), (0xFE70, 6), (0xFF00, 0), (0xFF21, 1), (0xFF66, 12), (0xFFA0, 11),
    (0xFFE0, 0), (0x20000, 13), (0x32400, 0)]
N_SCRIPTS = 14
# A language is a candidate for a script that holds at least this share of its letters.
MIN_SCRIPT_SHARE = 0.01
EXCLUDED = -1e4

RESULTS = T.StructType([
    T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
        T.StructField("lang", T.StringType())])))])


@lru_cache(maxsize=1)
def script_table() -> np.ndarray:
    """The script of each code point."""
    begins = [s for s, _ in SCRIPT_STARTS]
    table = np.zeros(0x110000, np.uint8)
    for i, (begin, script) in enumerate(SCRIPT_STARTS):
        table[begin:begins[i + 1] if i + 1 < len(begins) else None] = script
    return table


@dataclass
class Letters:
    """The letters of a block of texts: trigram bucket each, the words, and their scripts."""

    trigram: np.ndarray
    words: Words
    bounds: np.ndarray
    script: np.ndarray


def read_letters(codes: np.ndarray, starts: np.ndarray) -> Letters:
    letter, lower = unicode_tables()
    is_letter = letter[codes]
    words = find_words(is_letter, starts)
    # Zeros around each word let trigrams see where it begins and ends.
    folded = np.zeros(len(codes) + 2, np.uint32)
    folded[1:-1] = np.where(is_letter, lower[codes], 0)
    at = np.flatnonzero(is_letter)
    mixed = (folded[at] * np.uint32(0x9E3779B1) + folded[at + 1] * np.uint32(0x85EBCA77)
             + folded[at + 2] * np.uint32(0xC2B2AE3D))
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x2C1B3C6D)
    bounds = np.concatenate([[0], np.cumsum(words.end - words.start)])
    return Letters((mixed >> np.uint32(32 - TRIGRAM_BITS)).astype(np.int64), words, bounds,
                   script_table()[codes[words.start]])


@dataclass
class LanguageModel:
    """Log-probability of each trigram per language, and which scripts a language uses."""

    languages: list[str]
    trigrams: np.ndarray
    scripts: np.ndarray

    def word_scores(self, letters: Letters) -> np.ndarray:
        scores = np.stack([sums(logs[letters.trigram], letters.bounds)
                           for logs in self.trigrams], axis=1)
        return scores + self.scripts[letters.script]


def fit(texts: list[str], langs: list[str]) -> LanguageModel:
    """Count trigrams and scripts per language."""
    languages = sorted(set(langs))
    counts = np.full((1 << TRIGRAM_BITS, len(languages)), 0.1)
    scripts = np.zeros((N_SCRIPTS, len(languages)))
    for k, lang in enumerate(languages):
        own = [t for t, l in zip(texts, langs) if l == lang]
        for i in range(0, len(own), 500):
            letters = read_letters(*code_points(own[i:i + 500]))
            counts[:, k] += np.bincount(letters.trigram, minlength=1 << TRIGRAM_BITS)
            scripts[:, k] += np.bincount(letters.script, np.diff(letters.bounds), N_SCRIPTS)
    used = scripts >= MIN_SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
    used |= ~used.any(axis=1, keepdims=True)  # a script of no learned language excludes none
    logs = np.log(counts / counts.sum(axis=0))
    return LanguageModel(languages, np.ascontiguousarray(
        (logs - logs.mean(axis=1, keepdims=True)).T, np.float32),
                         np.where(used, 0.0, EXCLUDED))


def one_language(scores: np.ndarray, first: np.ndarray, penalty: float) -> tuple[
        np.ndarray, np.ndarray]:
    """The best single language per text, and whether no switch can beat it.

    A stretch in other languages gains at most the largest sum of a run of
    (best other score - own score). If that does not exceed one penalty, the labelling without
    a switch is optimal.
    """
    n = np.diff(first)
    text_of = np.repeat(np.arange(len(n)), n)
    best = sums(scores, first).argmax(axis=1)
    own = best[text_of]
    rows = np.arange(len(scores))
    others = scores.copy()
    others[rows, own] = -np.inf
    gain = np.maximum(others.max(axis=1) - scores[rows, own], -1e3)
    after = np.cumsum(gain)
    # Shifting each text below all earlier ones keeps their minima apart.
    shift = text_of * (np.ptp(after) + 1e3 + 1 if len(after) else 0)
    lowest = np.minimum.accumulate(after - gain - shift)
    run = after - shift - lowest
    longest = np.full(len(n), -np.inf)
    has = n > 0
    if has.any():
        longest[has] = np.maximum.reduceat(run, first[:-1][has])
    return best, longest <= penalty


def viterbi(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word when a switch costs ``penalty``.

    Texts without a worthwhile switch are settled by ``one_language``; the rest advance word
    by word together.
    """
    n = np.diff(first)
    labels = np.zeros(len(scores), np.int64)
    if scores.shape[1] < 2 or not len(scores):
        return labels
    best, settled = one_language(scores, first, penalty)
    labels[:] = np.repeat(best, n)
    open_texts = np.flatnonzero(~settled & (n > 0))
    open_texts = open_texts[np.argsort(-n[open_texts], kind="stable")]
    if not len(open_texts):
        return labels
    begin, length = first[open_texts], n[open_texts]
    value = np.zeros((len(open_texts), scores.shape[1]))
    came = np.zeros(scores.shape, np.int8 if scores.shape[1] < 128 else np.int32)
    own = np.arange(scores.shape[1])
    for t in range(length[0]):
        active = np.searchsorted(-length, -t, "left")
        at = begin[:active] + t
        v = value[:active]
        top = v.argmax(axis=1)
        switched = v[np.arange(active), top] - penalty
        stay = v >= switched[:, None]
        came[at] = np.where(stay, own, top[:, None])
        value[:active] = np.where(stay, v, switched[:, None]) + scores[at]
    state = value.argmax(axis=1)
    for t in range(length[0] - 1, -1, -1):
        active = np.searchsorted(-length, -t, "left")
        at = begin[:active] + t
        labels[at] = state[:active]
        state[:active] = came[at, state[:active]]
    return labels


def label_texts(texts: list, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> list:
    """Language, share of its letters, and spans (character offsets) of each text."""
    codes, starts = code_points(texts)
    letters = read_letters(codes, starts)
    words = letters.words
    labels = viterbi(model.word_scores(letters), words.first, penalty)
    size = words.end - words.start
    share = np.stack([sums(np.where(labels == k, size, 0), words.first)
                      for k in range(len(model.languages))], axis=1)
    total = share.sum(axis=1)
    top = share.argmax(axis=1)
    score = share[np.arange(len(top)), top] / np.maximum(total, 1)
    pred = [model.languages[k] if n else UNDETERMINED for k, n in zip(top, total)]
    text_of = words.text_of
    opens = np.ones(len(labels), bool)
    opens[1:] = (labels[1:] != labels[:-1]) | (text_of[1:] != text_of[:-1])
    at = np.flatnonzero(opens)
    closes = np.append(at[1:], len(labels))[:len(at)] - 1
    base = starts[text_of[at]]
    names = pa.array(model.languages).take(pa.array(labels[at]))
    spans = pa.StructArray.from_arrays(
        [pa.array(words.start[at] - base), pa.array(words.end[closes] - base), names],
        names=["start", "end", "lang"])
    return [pred, score, pa.ListArray.from_arrays(
        pa.array(np.searchsorted(at, words.first), pa.int32()), spans)]


def train(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
          per_language: int = TRAIN_PER_LANGUAGE) -> LanguageModel | None:
    """Fit on about ``per_language`` documents of each non-null language; None without any.

    The sample is bounded, so it is fitted in one process.
    """
    chosen, _ = sample_per_class(docs.select(doc_id, text, F.col(lang).alias("_lang")),
                                 doc_id, "_lang", per_language)
    rows = chosen.filter(F.col(text).isNotNull()).select(text, "_lang").toPandas()
    return None if rows.empty else fit(rows[text].tolist(), rows["_lang"].tolist())


def identify_languages(docs: DataFrame, model: LanguageModel | None, text: str = "text",
                       penalty: float = SWITCH_PENALTY,
                       keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (share of the letters in that language) and ``spans``.

    A span covers neighbouring words of one language, as character offsets. Texts that are
    null or have no letter are ``und`` with score 0 and no spans, as is every text without a
    model. Equally good languages go to the first by name. Input columns with the names of
    results are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def run(texts: list) -> list:
            if shared.value is None:
                return [[UNDETERMINED] * len(texts), np.zeros(len(texts)),
                        pa.array([[]] * len(texts), pa.list_(pa.struct(
                            [("start", pa.int64()), ("end", pa.int64()),
                             ("lang", pa.string())])))]
            return label_texts(texts, shared.value, penalty)
        return run
    return with_text_results(docs, text, RESULTS, make, keep)
