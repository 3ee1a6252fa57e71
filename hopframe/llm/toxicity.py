"""Toxicity scores from a lexicon that also catches misspelled terms.

A lexicon of terms and stems is learned from labelled documents. Its trie, intersected with
the Levenshtein automata of distance one, becomes a single table of states, so all words of a
block are matched together, character by character. Each match counts by its context: less
inside quotation marks or beside a reporting word, more among other matches.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hopframe.llm.text import (Words, code_points, find_words, sample_per_class, sums,
                               unicode_tables, with_text_results, word_hashes)

# The lexicon and the weights are fitted on about this many documents of each label.
TRAIN_PER_CLASS = 2500
MAX_TERMS = 200
# Terms of at least this many characters also match with one edit after the first character: one
# that is missing, added or replaced, or two neighbours swapped. In words with digits or signs
# between their letters, which often mask a term, shorter terms match so too.
FUZZY_LENGTH, MASKED_LENGTH = 5, 3
MASKS = "0123456789*@$#!+"
WINDOW = 8
REPORTING = ("said", "says", "wrote", "writes", "quoted", "quote", "called", "reported", "word")
QUOTED_WEIGHT = 0.3
FUZZY_WEIGHT = 0.5
DEAD, START = 0, 1
# Edits used on the way to a trie node: none, one, or one in a stem that is complete. A larger
# number is one edit and the symbol, plus SWAPPED, that must follow to complete a swap.
EXACT, EDITED, STEM_DONE, SWAPPED = 0, 1, 2, 3


@dataclass
class Automaton:
    """A table of states over symbols; accepted words end in a scored state.

    Each character of the terms has a symbol of its own, whatever its script; all others share
    symbol 0, as does the last entry of ``symbols``.
    """

    symbols: np.ndarray
    step: np.ndarray
    weight: np.ndarray
    is_term: np.ndarray
    done: np.ndarray

    def read(self, lower: np.ndarray) -> np.ndarray:
        """The symbols of lower-case code points."""
        return self.symbols[np.minimum(lower, len(self.symbols) - 1)]

    def match(self, chars: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The final state of each word; matching stops at dead ends and complete stems."""
        state = np.full(len(start), START, np.int32)
        active, at = np.arange(len(start)), 0
        while len(active):
            state[active] = now = self.step[state[active], chars[start[active] + at]]
            at += 1
            active = active[(now != DEAD) & ~self.done[now] & (end[active] - start[active] > at)]
        return np.where(self.is_term[state], state, DEAD)


def build_automaton(terms: dict[str, float], fuzzy_length: int = FUZZY_LENGTH) -> Automaton:
    """Compile terms; one that ends in ``*`` is a stem and matches every word it begins.

    A state is the set of (trie node, edits used) that the characters read so far can reach. More
    letters may follow a stem with an edit only if its last character is right.
    """
    letters = sorted({ord(c) for term in terms for c in term.rstrip("*")})
    symbols = np.zeros(max(letters, default=0) + 2, np.uint16)
    symbols[letters] = np.arange(1, len(letters) + 1)
    children: list[dict[int, int]] = [{}]
    term_at: dict[int, tuple[float, bool, bool]] = {}
    for term, weight in terms.items():
        node, chars = 0, [int(symbols[ord(c)]) for c in term.rstrip("*")]
        for c in chars:
            if c not in children[node]:
                children[node][c] = len(children)
                children.append({})
            node = children[node][c]
        known = term_at.get(node, (0.0, False, False))
        term_at[node] = (max(weight, known[0]), term.endswith("*") or known[1],
                         len(chars) >= fuzzy_length)
    tolerant = [False] * len(children)
    for node in reversed(range(len(children))):  # children have higher numbers
        tolerant[node] = term_at.get(node, (0, 0, False))[2] or any(
            tolerant[c] for c in children[node].values())

    def right(node: int) -> set[tuple[int, int]]:
        """What is reached when an edit lies behind and the character of ``node`` was right."""
        _, stem, loose = term_at.get(node, (0.0, False, False))
        return {(node, EDITED), (node, STEM_DONE)} if stem and loose else {(node, EDITED)}

    def advance(state: frozenset, c: int) -> frozenset:
        out = set()
        for node, edits in state:
            if edits == STEM_DONE:
                out.add((node, edits))
            elif edits >= SWAPPED:
                if edits == c + SWAPPED:
                    out |= right(node)
            elif c in children[node]:
                out |= right(children[node][c]) if edits else {(children[node][c], EXACT)}
            if edits == EXACT and node and tolerant[node]:
                out.add((node, EDITED))
                for other, child in children[node].items():
                    if tolerant[child]:
                        if other != c:
                            out.add((child, EDITED))
                        if c in children[child]:
                            out |= right(children[child][c])
                            if other != c:
                                out.add((children[child][c], other + SWAPPED))
        return frozenset(s for s in out if not s[1] or tolerant[s[0]])

    def value(state: frozenset) -> tuple[float, bool]:
        best, complete = 0.0, bool(state) and all(e == STEM_DONE for _, e in state)
        for node, edits in state:
            weight, stem, loose = term_at.get(node, (0.0, False, False))
            if weight and edits == EXACT:
                best, complete = max(best, weight), complete or stem
            elif weight and loose and edits < SWAPPED:
                best = max(best, weight * FUZZY_WEIGHT)
            if edits == EXACT and node:
                for child in children[node].values():  # the last character is missing
                    weight, _, loose = term_at.get(child, (0.0, False, False))
                    best = max(best, weight * FUZZY_WEIGHT if loose else 0.0)
        return best, complete

    start = frozenset({(0, EXACT)})
    number, queue = {frozenset(): DEAD, start: START}, [start]
    rows, values = [np.zeros(len(letters) + 1, np.int32)], [(0.0, False)]
    for state in queue:
        values.append(value(state))
        targets = []
        for c in range(len(letters) + 1):
            to = frozenset() if values[-1][1] else advance(state, c)
            if to not in number:
                number[to] = len(number)
                queue.append(to)
            targets.append(number[to])
        rows.append(np.array(targets, np.int32))
    weights = np.array([v for v, _ in values])
    return Automaton(symbols, np.stack(rows), weights, weights > 0, np.array([d for _, d in values]))


def learn_lexicon(toxic: list[str], clean: list[str], max_terms: int = MAX_TERMS,
                  min_docs: int = 3, min_ratio: float = 8.0) -> dict[str, float]:
    """Words and stems that are far more frequent in toxic documents, with their log ratios.

    Counts are documents per word, so one long document has no more say than another. Along
    each branch of the trie of words the terms with the largest summed evidence win: a stem
    replaces its words when they are too many to be told one by one.
    """
    def documents_per_word(texts: list[str]) -> Counter:
        counts: Counter = Counter()
        for i in range(0, len(texts), 200):
            codes, starts = code_points(texts[i:i + 200])
            letter, lower = unicode_tables()
            words = find_words(letter[codes], starts)
            key = word_hashes(lower[codes], words) ^ words.text_of.astype(np.uint64)
            _, at = np.unique(key, return_index=True)
            chars = lower[codes].astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
            counts.update(chars[a:b] for a, b in zip(words.start[at].tolist(),
                                                     words.end[at].tolist()) if b - a <= 40)
        return counts
    bad, good = documents_per_word(toxic), documents_per_word(clean)
    seen: Counter = Counter()
    for word, n in bad.items():
        for k in range(3, len(word) + 1):
            seen[word[:k]] += n
        seen[word + "\0"] += n
    seen = Counter({p: n for p, n in seen.items() if n >= min_docs})
    usual: Counter = Counter()
    for word, n in good.items():
        for k in range(3, len(word) + 1):
            if word[:k] not in seen:
                break
            usual[word[:k]] += n
        if word + "\0" in seen:
            usual[word + "\0"] += n
    ratio = {p: np.log((n + 0.5) / len(toxic)) - np.log((usual[p] + 0.5) / len(clean))
             for p, n in seen.items()}
    best: dict[str, tuple[float, list[str]]] = {}
    below: dict[str, tuple[float, list[str]]] = {}
    for p in sorted(seen, key=len, reverse=True):
        value, terms = below.pop(p, (0.0, []))
        own = seen[p] * ratio[p] - 6.0
        if ratio[p] >= np.log(min_ratio) and own > value + 1e-9:
            value, terms = own, [p]
        if len(p) > 3:
            v, t = below.get(p[:-1], (0.0, []))
            below[p[:-1]] = (v + value, t + terms)
        else:
            best[p] = (value, terms)
    chosen = sorted((p for _, t in best.values() for p in t),
                    key=lambda p: (-seen[p] * ratio[p], p))[:max_terms]
    return {(p[:-1] if p.endswith("\0") else p + "*"): float(ratio[p]) for p in chosen}


@dataclass
class ToxicityModel:
    """A compiled lexicon and the weights of a document's match statistics."""

    terms: dict[str, float]
    automaton: Automaton
    reporting: Automaton
    masked: Automaton | None = None
    coefficients: np.ndarray | None = None

    def __post_init__(self) -> None:
        self.masked = self.masked or build_automaton(self.terms, MASKED_LENGTH)

    def masked_weights(self, codes: np.ndarray, lower: np.ndarray, words: Words,
                       starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words that begin a run with digits or signs between its letters, and their weights."""
        letter = unicode_tables()[0][codes]
        runs = find_words(letter | np.isin(codes, [ord(c) for c in MASKS]), starts)
        # The run's first and last word; signs before and after them do not count.
        first = np.searchsorted(words.start, runs.start)
        last = np.searchsorted(words.start, runs.end) - 1
        several = last > first
        first, last = first[several], last[several]
        state = self.masked.match(self.masked.read(lower), words.start[first], words.end[last])
        return first, self.masked.weight[state]

    def statistics(self, texts: list) -> tuple[np.ndarray, np.ndarray]:
        """Per text: match statistics for the classifier, and the number of matches."""
        codes, starts = code_points(texts)
        letter, lower = unicode_tables()
        lower = lower[codes]
        words = find_words(letter[codes], starts)
        n = words.per_text
        state = self.automaton.match(self.automaton.read(lower), words.start, words.end)
        weight = self.automaton.weight[state]
        first, masked = self.masked_weights(codes, lower, words, starts)
        weight[first] = np.maximum(weight[first], masked)
        hit = np.flatnonzero(weight)
        text_of = words.text_of[hit]
        weight = weight[hit]
        # Context: an odd number of quotation marks since the line began, or a reporting word.
        quote = np.cumsum(np.isin(codes, [0x22, 0x201C, 0x201D, 0xAB, 0xBB]))
        lines = np.flatnonzero(codes == 10)
        line = np.searchsorted(lines, words.start[hit]) - 1
        opened = quote[words.start[hit]] - np.where(line >= 0, quote[lines[line]], 0)
        quoted = opened % 2 == 1
        chars = self.reporting.read(lower)
        for back in range(1, 4):
            near = np.maximum(hit - back, words.first[text_of])
            quoted |= self.reporting.match(chars, words.start[near], words.end[near]) != DEAD
        # Other matches in the window around a match speak for abuse.
        place = hit + text_of * (2 * WINDOW)
        others = (np.searchsorted(place, place + WINDOW, "right")
                  - np.searchsorted(place, place - WINDOW, "left") - 1)
        weight = weight * np.where(quoted & (others == 0), QUOTED_WEIGHT, 1.0)
        total = np.bincount(text_of, weight, len(n))
        hits = np.bincount(text_of, minlength=len(n))
        crowd = np.bincount(text_of, np.minimum(others, 5), len(n))
        size = np.log1p(n)
        density = total / (n + 20)
        return np.stack([np.ones(len(n)), np.log1p(total), np.sqrt(density) * 10, density * 10,
                         size, np.log1p(total) * size / 5, np.log1p(crowd), hits > 0],
                        axis=1), hits

    def score(self, texts: list) -> tuple[np.ndarray, np.ndarray]:
        x, hits = self.statistics(texts)
        return 1 / (1 + np.exp(-np.clip(x @ self.coefficients, -30, 30))), hits


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.1,
                 rounds: int = 30) -> np.ndarray:
    """Weighted logistic regression by Newton's method."""
    b = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        slope = x.T @ (weight * (p - y)) + ridge * b
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(b))
        b -= np.clip(np.linalg.solve(curve, slope), -3, 3)
    return b


def fit(texts: list[str], label: np.ndarray, weight: np.ndarray) -> ToxicityModel:
    """Learn the lexicon on one half of the texts and the weights on the other, then swap.

    A term's ratio is flattered by the documents it was found in, so weights are fitted on
    statistics of documents that the lexicon has not seen.
    """
    def lexicon(rows: np.ndarray) -> ToxicityModel:
        terms = learn_lexicon([texts[i] for i in rows if label[i]],
                              [texts[i] for i in rows if not label[i]])
        return ToxicityModel(terms, build_automaton(terms),
                             build_automaton({w: 1.0 for w in REPORTING}))
    rows = np.arange(len(texts))
    halves = [rows[rows % 2 == k] for k in (0, 1)]
    x = np.zeros((len(texts), 8))
    for k in (0, 1):
        half = lexicon(halves[k])
        for i in range(0, len(halves[1 - k]), 500):
            part = halves[1 - k][i:i + 500]
            x[part] = half.statistics([texts[j] for j in part])[0]
    model = lexicon(rows)
    model.coefficients = fit_logistic(x, label, weight)
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", doc_id: str = "doc_id",
          text: str = "text", per_class: int = TRAIN_PER_CLASS) -> ToxicityModel | None:
    """Fit on about ``per_class`` documents of each label; None if a label has no document."""
    chosen, counts = sample_per_class(labels.select(doc_id, label), doc_id, label, per_class)
    rows = docs.select(doc_id, text).join(
        F.broadcast(chosen.withColumnRenamed(label, "_label")), doc_id).filter(
        F.col(text).isNotNull()).select(text, "_label").toPandas()
    y = rows["_label"].to_numpy(int)
    found = np.bincount(y, minlength=2)
    if not found.all():
        return None
    weight = np.array([counts.get(k, 0) / found[k] for k in (0, 1)])[y]
    return fit(rows[text].tolist(), y, weight / weight.mean())


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, and ``n_terms``, its matches.

    A null or empty text has no matches and scores as such. Without a model every score is 0.
    Input columns with the names of results are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def run(texts: list) -> list:
            m = shared.value
            if m is None:
                return [np.zeros(len(texts)), np.zeros(len(texts), np.int64)]
            score, hits = m.score(texts)
            return [score, hits.astype(np.int64)]
        return run
    schema = T.StructType([T.StructField("score", T.DoubleType()),
                           T.StructField("n_terms", T.LongType())])
    return with_text_results(docs, text, schema, make, keep)
