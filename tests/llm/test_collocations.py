"""Phrase mining against counts of every phrase in plain Python."""

import re
from collections import Counter, defaultdict

import pytest

from hopframe.llm import collocations

# Made-up texts with repeated words, all separators, odd white space and two languages.
TEXTS = [("en", "New York is big. new york IS\tbig, new york"), ("en", "a a a a a a; a a"),
         ("en", "the cat sat on the mat\nthe cat sat on the mat\rthe cat"), (None, "x y x y x y"),
         ("de", "der Hund der Hund bellt: der Hund"), ("de", None), ("en", ""),
         ("en", " , ;; . "), ("und", "x y z x y z Ä ä Ä ä ퟿"), ("en", "one"),
         ("en", "new york city new york city " * 20)]


def mined(rows, max_words, min_count, top):
    found, total, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for i in range(len(words)):
                for k in range(1, min(max_words, len(words) - i) + 1):
                    found[lang][tuple(words[i:i + k])] += 1
    for lang, f in found.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:j] for p, a in candidates.items() for i in range(len(p))
                  for j in range(i + 2, len(p) + 1) if j - i < len(p) and f[p[i:j]] == a}
        rows = []
        for p in candidates.keys() - inside:
            score, k = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k)
                           for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("max_words, min_count, top, bits", [
    (5, 2, 2000, 1 << 20), (3, 3, 4, 1 << 15), (5, 1, 50, 8), (2, 2, 9, 1 << 20)])
def test_mined_phrases(spark, max_words, min_count, top, bits):
    rows = TEXTS * 2
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    got = collocations.mine_collocations(docs.repartition(3), max_words=max_words,
                                         min_count=min_count, top=top, bits=bits)
    assert sorted(map(tuple, got.collect())) == mined(rows, max_words, min_count, top)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.mine_collocations(docs).count() == 0


def test_scores_beyond_64_bits(spark):
    score = spark.sql("select (cast(1000 as decimal(38, 0)) * 3000000000000L * 90000000000000L) "
                      "div (cast(4000000000000L as decimal(38, 0)) * 5000000000000L)").first()[0]
    assert score == 1000 * 3 * 10**12 * 9 * 10**13 // (4 * 10**12 * 5 * 10**12)
