"""Periodic runs against a search of every period at every word."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hopframe.llm import periodic_runs

LOOPS = st.lists(st.tuples(st.text("abc", min_size=1, max_size=6), st.integers(1, 9)), max_size=6)


def all_runs(words, min_length=6, periods=4):
    found = {}
    for q in range(1, len(words) // periods + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(min_length, periods * q):
                found.setdefault((start, end - start), q)
            start = end - q + 1
    return sorted((*run, q) for run, q in found.items())


def collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@settings(max_examples=400, deadline=None)
@given(st.lists(LOOPS, min_size=1, max_size=4), st.sampled_from([(6, 4), (1, 4), (9, 5)]))
def test_runs_of_looping_words(texts, limits):
    texts = ["".join(w * n for w, n in loops) for loops in texts]
    columns = periodic_runs._mark_runs([" ".join(t) for t in texts], *limits)
    for text, runs, rest in zip(texts, *columns):
        want = all_runs(text, *limits)
        assert [tuple(r.values()) for r in runs] == want
        assert rest == collapsed(text, want)


def test_collapsed_documents(spark):
    texts = [None, "", " \n ", "go " * 6, "go " * 5, "a b " * 4 + "a b a b", "é\té " * 9,
             "so it goes on and " * 4 + "on", " ".join(map(str, range(3000))) + " x" * 2000]
    docs = spark.createDataFrame([(t, t, "own") for t in [*texts, texts[3]]],
                                 "text string, copy string, RUNS string")
    rows = periodic_runs.collapse_runs(docs).collect()
    assert rows[0].asDict().keys() == {"text", "copy", "runs", "collapsed"}
    for r in rows:
        words = (r.text or "").encode().split()
        want = all_runs(words)
        assert r.text == r.copy and [tuple(x) for x in r.runs] == want
        assert r.collapsed == collapsed([w.decode() for w in words], want)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        periodic_runs.collapse_runs(docs, periods=3)
