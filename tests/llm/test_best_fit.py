"""Best-fit packing against exhaustive search, the tokenizers library and its own laws."""

import os
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from hopframe.llm import best_fit
from hopframe.llm.queries import vocabulary_file

# Made-up texts: nulls, blanks, special tokens, mixed scripts, long words, many equal lengths.
TEXTS = [None, "", " \n\t ", "one", "one", "one two three", "x" * 3000, "naïve — 北京 привет 😀",
         "<|endoftext|> a<|ENDOFTEXT|>", "  \x1c\x85 odd   spaces ", "A\x00B c", "word " * 40,
         "word " * 31, "don't 'S 12,5"]


def fewest(items: list[int], window: int) -> int:
    """The smallest number of windows, by trying all placements."""
    items, best = sorted(items, reverse=True), [len(items)]

    def place(i, used):
        if len(used) >= best[0]:
            return
        if i == len(items):
            best[0] = len(used)
            return
        for k in {u: k for k, u in enumerate(used) if u + items[i] <= window}.values():
            place(i + 1, [u + items[i] * (k == n) for n, u in enumerate(used)])
        place(i + 1, [*used, items[i]])
    place(0, [])
    return best[0]


@settings(max_examples=300, deadline=None)
@given(st.integers(8, 30).flatmap(lambda w: st.tuples(
    st.just(w), st.lists(st.integers(1, w), max_size=9))))
def test_reduction_keeps_the_optimum_and_plans_hold_all_pieces(case):
    window, items = case
    counts = np.bincount(items, minlength=window + 1).astype(np.int64)
    placed = np.zeros_like(counts)
    for windows, pieces in best_fit.plan_sequences(counts):
        assert windows > 0 and sum(s * n for s, n in pieces) <= window
        for s, n in pieces:
            placed[s] += windows * n
    assert (placed == counts).all()
    left, fixed = counts.copy(), 0
    for size in range(window, 0, -1):
        while left[size] and (found := best_fit.dominating_set(left, size)):
            np.subtract.at(left, found, 1)
            fixed += 1
    rest = np.repeat(np.arange(window + 1), left).tolist()
    assert fixed + fewest(rest, window) == fewest(items, window)


def test_packed_pieces(spark):
    from tokenizers import Tokenizer
    path = vocabulary_file("byte_bpe_50k.json")
    library, window = Tokenizer.from_file(path), 64
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(TEXTS * 3)],
                                 "doc_id long, text string, length string").repartition(3)
    packed = best_fit.pack_best_fit(docs, path, window).cache()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packed.collect():
        assert r.length * 4 == len(r.ids) and r.ids_crc32 == zlib.crc32(r.ids)
        by_doc[r.doc_id].append((r.piece, r.start, r.length, r.ids))
        by_sequence[r.sequence_id].append((r.offset, r.length, r.ids))
    assert sorted(by_doc) == list(range(len(TEXTS) * 3))
    for doc, pieces in by_doc.items():
        pieces.sort()
        ids = library.encode(TEXTS[doc % len(TEXTS)] or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(p[3] for p in pieces), "<u4").tolist() == ids
        assert [p[0] for p in pieces] == list(range(len(pieces)))
        assert [p[1] for p in pieces] == np.cumsum([0, *(p[2] for p in pieces[:-1])]).tolist()
        assert len(pieces) == -(-len(ids) // window) and all(p[2] == window for p in pieces[1:])
    for parts in by_sequence.values():
        parts.sort()
        ends = np.cumsum([p[1] for p in parts]).tolist()
        assert [p[0] for p in parts] == [0, *ends[:-1]] and ends[-1] <= window
    whole = {r.sequence_id: bytes(r.ids) for r in best_fit.assemble(packed).collect()}
    assert whole == {s: b"".join(p[2] for p in parts) for s, parts in by_sequence.items()}
    assert best_fit.pack_best_fit(docs.limit(0), path).count() == 0


def test_ids_match_the_library():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), best_fit.byte_encoding(path)

    @settings(max_examples=300, deadline=None)
    @given(st.text(max_size=60))
    def check(text):
        for t in (text, text + "  the <|endoftext|> " + text):
            assert own.encode(t, allowed_special="all") == library.encode(
                t, add_special_tokens=False).ids
    check()
