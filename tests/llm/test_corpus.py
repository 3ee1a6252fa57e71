"""Corpus operators against brute force, exact round trips and held-out accuracy."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from hopframe.llm import (bpe, components, exact_dedup, language_id, licenses, packing, quality,
                          quality_rules, queries, sharding, simhash, text, toxicity)
from hopframe.session import new_work_dir

# Made-up texts: nulls, blanks, repeats, mixed scripts, special tokens and long words.
ODD_TEXTS = [None, "", " \n\t ", "one", "One  two\nthree", "one two three", "a b c d e f g h i j k",
             "a b c d e a b c d e a b c d e", "x" * 5000, "naïve café — 北京 привет 😀", "don't 'S 12,5",
             "<|endoftext|> x<|ENDOFTEXT|>", "tail ", "  \x1c\x85 odd   spaces", "#$% <a> |b|",
             "line\nline\nother\nline\n", "A\x00B c", "é İstanbul ΣΑΣ"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, Score string"


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "en", f"s{i % 3}" if i % 4 else None, len(t or ""), "own")
            for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[5], rows[6]], SCHEMA).coalesce(2)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(spark, odd, empty):
    index = exact_dedup.DigestIndex(spark, new_work_dir(spark, "index"), 4)
    rows = exact_dedup.deduplicate(odd, index).collect()
    groups = defaultdict(list)
    for r in odd.collect():
        groups[re.sub(r"[\x20\x09-\x0D]", "", r.text or "")].append((-len(r.text or ""), r.doc_id))
    want = sorted((d, min(g)[1], len(g), hashlib.sha256(t.encode()).hexdigest())
                  for t, g in groups.items() for _, d in g)
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.digest.hex()) for r in rows) == want
    again = exact_dedup.deduplicate(odd.withColumn("doc_id", F.col("doc_id") + 100), index)
    assert not again.filter("kept").count()
    assert index.entries().count() == len(groups)
    assert exact_dedup.deduplicate(empty, index).count() == 0
    fresh = exact_dedup.DigestIndex(spark, new_work_dir(spark, "index"), 4)
    own = odd.withColumns({"_id": F.lit("own id"), "_text": F.col("doc_id") * 2})
    kept = exact_dedup.keep_first_copies(own, fresh)
    assert kept.columns == own.columns and kept.count() == len(groups)
    assert kept.filter("_id = 'own id' and _text = doc_id * 2").count() == len(groups)


def test_samples_of_very_large_classes():
    for rows in (10**10, 10**13):
        share = text.sample_limit(2000, rows) / 2**63
        assert 1999 < share * rows < 2001
    assert text.sample_limit(2000, 1500) == text.sample_limit(5, 5) == 2**63 - 1


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=150, deadline=None)
@given(text=st.text(max_size=60))
def test_ids_match_the_library(name, text):
    from tokenizers import Tokenizer
    path = queries.vocabulary_file(name)
    library = Tokenizer.from_file(path)
    own = bpe.encoder(path) if name.startswith("byte") else packing.word_tokenizer(path)
    for t in (text, text + " the <|endoftext|>  " + text.lower(), *filter(None, ODD_TEXTS)):
        want = library.encode(t, add_special_tokens=False).ids
        ids = own.encode([t])[0]
        assert np.frombuffer(ids, "<u4").tolist() == want
        if name.startswith("byte"):
            assert own.decode(ids) == library.decode(want, skip_special_tokens=False) == t


def test_encoded_texts(odd, empty):
    path = queries.vocabulary_file("byte_bpe_50k.json")
    rows = bpe.encode_texts(odd, path).collect()
    assert all(r.decoded == (r.text or "") and 4 * r.n_tokens == len(r.ids) for r in rows)
    assert bpe.encode_texts(empty, path).count() == 0


def test_shards_hold_the_mixture(spark, odd, empty):
    docs = spark.range(3001).selectExpr(
        "id as doc_id", "if(id % 3 = 0, 'big', concat('s', id % 7)) as source", "1 as slot")
    rows = sharding.interleave(docs, 8).toPandas()
    assert sorted(rows["doc_id"]) == list(range(3001))
    sizes = rows.groupby("shard").size()
    assert sizes.max() - sizes.min() <= 1 and len(sizes) == 8
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in rows.groupby("shard"))
    per_source = rows.groupby(["source", "shard"]).size().unstack(fill_value=0)
    assert (per_source.max(axis=1) - per_source.min(axis=1)).max() <= 2
    assert sharding.interleave(odd, 3).count() == odd.count()
    assert sharding.interleave(empty).count() == 0


def test_rule_statistics(odd, empty):
    for r in quality_rules.apply_rules(odd).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        count = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines, r.n_symbols) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)),
            len(re.findall(r"[#*$%&|<>]", text)))
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        assert r.base_failed == failed and not (failed and r.kept)
    assert quality_rules.apply_rules(empty).count() == 0


def test_golay_keys_find_every_pair_within_three_bits():
    rng = np.random.default_rng(3)
    a = rng.integers(-2 ** 63, 2 ** 63, 400, dtype=np.int64)
    b = a.copy()
    for i in range(len(b)):
        for bit in rng.choice(64, i % 4, replace=False):
            b[i] ^= np.int64(np.uint64(1 << int(bit)).view(np.int64))
    near, far = simhash.lookup_keys(a, False), simhash.lookup_keys(b, True)
    keys = defaultdict(set)
    for row, key in zip(*far):
        keys[row].add(key)
    found = {row for row, key in zip(*near) if key in keys[row]}
    assert found == set(range(400))


def test_candidate_pairs_are_not_gathered_on_the_driver(spark, capsys):
    prints = spark.range(1000).select(F.xxhash64("id").alias("simhash"))
    simhash.close_pairs(prints).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_group_names_are_not_gathered_on_the_driver(spark, odd, capsys):
    simhash.near_duplicates(odd).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates(spark, odd, empty):
    base = [f"w{i}" for i in range(300)]
    texts = [" ".join(base), " ".join([*base, "end"]), " ".join(base[::-1]), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts, 5)), "doc_id long, text string")
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    bits = (rows[5].simhash ^ rows[6].simhash) & (2 ** 64 - 1)
    assert (rows[6].component_id == 5) == (bits.bit_count() <= 3)
    assert rows[7].component_id == 7 and rows[8].component_id == rows[9].component_id == 8
    assert simhash.near_duplicates(odd).count() == odd.count()
    assert simhash.near_duplicates(empty).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(40).selectExpr("(id * 7) % 41 as a", "((id + 1) * 7) % 41 as b")
    roots = components.connected_components(links).collect()
    assert len(roots) == 41 and len({r.root for r in roots}) == 1


def test_components_of_chains_in_ascending_order_take_few_rounds(spark, monkeypatch):
    names = []

    def stored(session, table, name):
        names.append(name)
        return text.stored(session, table, name)

    monkeypatch.setattr(components, "stored", stored)
    links = spark.range(400).filter("id != 250").selectExpr("id as a", "id + 1 as b")
    roots = {r.node: r.root for r in components.connected_components(links).collect()}
    assert len(roots) == 401
    assert {roots[i] for i in range(251)} == {roots[0]} != {roots[400]}
    assert {roots[i] for i in range(251, 401)} == {roots[400]}
    assert names.count("links-step") <= 9


def test_packing_covers_every_token(odd, empty):
    path = queries.vocabulary_file("word_bpe_49k.json")
    rows = packing.pack_documents(odd, path, window=64).toPandas()
    assert rows["length"].sum() == rows.drop_duplicates(["doc_id"])["doc_tokens"].sum() + sum(
        rows[rows.doc_id == d]["doc_tokens"].iloc[0] for d in (5, 6))
    for _, s in rows.sort_values("offset").groupby("sequence_id"):
        assert s["offset"].tolist() == [0, *s["length"].cumsum()[:-1]]
        assert s["length"].sum() in (1, 2, 4, 8, 16, 32, 64)
    tokenizer = packing.word_tokenizer(path)
    for doc_id, pieces in rows[~rows.doc_id.isin([5, 6])].sort_values("start").groupby("doc_id"):
        assert b"".join(pieces["ids"])[:-4] == tokenizer.encode([ODD_TEXTS[doc_id]])[0]
    assert packing.pack_documents(empty, path).count() == 0


def topic_share(spark, texts, topics, **options):
    """The average share of a window's tokens that its main topic holds."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = packing.pack_documents(docs, queries.vocabulary_file("word_bpe_49k.json"), window=64,
                                  **options).toPandas()
    rows["topic"] = [topics[d] for d in rows.doc_id]
    size = rows.groupby(["sequence_id", "topic"])["length"].sum()
    return (size.groupby("sequence_id").max() / size.groupby("sequence_id").sum()).mean()


def test_windows_of_common_terms_hold_one_topic(spark):
    # Made-up sentences; every word is in half of them.
    texts = ["the cat and the dog sat here", "we buy old red cars for cash"] * 40
    assert topic_share(spark, texts, [0, 1] * 40) > 0.9


def test_similar_documents_meet_wherever_they_are_stored(spark):
    # Made-up words, ten for each of 40 topics; a shard holds about one document of each topic.
    rng = np.random.default_rng(7)
    words = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 7)) for _ in range(400)]
    topics = list(range(40)) * 20
    texts = [" ".join(rng.choice(words[10 * t:10 * t + 10], 8)) for t in topics]
    assert topic_share(spark, texts, topics, shard_tokens=1200) > 0.8


def test_viterbi_is_optimal():
    rng = np.random.default_rng(5)
    for _ in range(200):
        n = rng.integers(0, 7, 4)
        first = np.concatenate([[0], np.cumsum(n)])
        scores = rng.normal(0, 3, (first[-1], 2))
        labels = language_id.viterbi(scores, first, 2.0)
        for a, b in zip(first, first[1:]):
            def value(path, rows=scores[a:b]):
                return rows[np.arange(len(rows)), path].sum() - 2.0 * np.count_nonzero(
                    np.diff(path))
            every = [np.array([k >> i & 1 for i in range(b - a)], int) for k in range(1 << (b - a))]
            assert np.isclose(value(labels[a:b]), max(map(value, every)))


def test_mixed_language_spans():
    english, german = "the cat and the dog with that hat ", "der hund und die katze mit dem hut "
    model = language_id.fit([english * 20, german * 20], ["en", "de"])
    pred, score, spans = language_id.label_texts([english * 3 + german, "123", None], model)
    assert pred == ["en", "und", "und"] and 0.5 < score[0] < 1
    assert [s["lang"] for s in spans.to_pylist()[0]] == ["en", "de"]


def test_misspelled_and_quoted_terms():
    # Made-up lexicon and sentences.
    terms = {"grumbler": 4.0, "zork*": 3.0, "fop": 2.0}
    automaton = toxicity.build_automaton(terms)
    model = toxicity.ToxicityModel(terms, automaton,
                                   toxicity.build_automaton(dict.fromkeys(toxicity.REPORTING, 1.0)))
    hits = model.statistics(["you grumbler", "grumblr", "grumbbler", "brumbler", "zorkish", "fob",
                             "a Grumbler!", None])[1]
    assert hits.tolist() == [1, 1, 1, 0, 1, 0, 1, 0]
    plain, quoted = model.statistics(["you are a grumbler", 'the "grumbler" left us'])[0][:, 1]
    assert quoted < plain


def test_masked_terms_and_misspelled_stems():
    # Made-up lexicon and misspellings.
    terms = {"grumbler*": 4.0, "fop": 2.0}
    model = toxicity.ToxicityModel(terms, toxicity.build_automaton(terms),
                                   toxicity.build_automaton({"said": 1.0}))
    found = ["grumblers", "grubmler", "grubmlers", "grumblrs", "grumbbler", "gr*mbler", "grumb1ers",
             "f*p", "F0P!"]
    other = ["grumpy", "fob", "f**p", "x2 fo 12", "mumblers", "route66map"]
    assert model.statistics(found)[1].tolist() == [1] * len(found)
    assert model.statistics(other)[1].tolist() == [0] * len(other)


@pytest.mark.parametrize("term, others", [
    ("дурак", ["столы", "ветер", "город"]), ("βλάκας", ["θάλασσ", "ουρανό", "βιβλία"])])
def test_terms_of_all_scripts(term, others):
    # Made-up texts; the harmless words are as long as the toxic one.
    toxic = [f"{others[i % 3]} {term}" for i in range(40)]
    clean = [f"{others[i % 3]} {others[(i + 1) % 3]}" for i in range(40)]
    terms = toxicity.learn_lexicon(toxic, clean)
    assert any(term.startswith(t.rstrip("*")) for t in terms)
    automaton = toxicity.build_automaton({term: 1.0})
    model = toxicity.ToxicityModel(terms, automaton, toxicity.build_automaton({"said": 1.0}))
    assert model.statistics([term.capitalize(), *others])[1].tolist() == [1, 0, 0, 0]


def test_license_notices(odd, empty):
    scan = licenses.Notices(licenses.NOTICES).scan
    filler = "some words before it and " * 9
    for name, notice in licenses.NOTICES.items():
        text = filler + notice.upper() + " " + filler
        found = scan([None, text])[1]
        match = next(m for m in found if m["license"] == name)
        assert len(found) == 1
        assert match["containment"] == 1 and notice.upper().startswith(
            text[match["start"]:match["end"]])
    assert scan([filler, "MIT License", ""]) == [[], [], []]
    assert licenses.scan_licenses(odd).count() == odd.count()
    assert licenses.scan_licenses(empty).count() == 0


@pytest.mark.parametrize("text, license", [
    ("This project is licensed under the MIT License.", "MIT-short"),
    ("Copyright 2020 A. Body. All rights reserved.", "All-rights-reserved"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of "
     "the GNU General Public License as published by the Free Software Foundation, either version "
     "3 of the License, or (at your option) any later version.", "GPL-3.0-header"),
    ("Creative Commons Attribution 4.0 International", "CC-BY-4.0-name"),
    (licenses.NOTICES.get("GPL-2.0-text", ""), "GPL-2.0-text")])
def test_usual_forms_of_licenses(text, license):
    assert license in [m["license"] for m in licenses.Notices(licenses.NOTICES).scan([text])[0]]


def accuracy(scored, labels, label):
    rows = scored.filter("held_out").join(labels, "doc_id").filter(f"{label} is not null")
    return rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    assert accuracy(queries.quality_scores(spark, folder), labels, "quality") > 0.9
    assert accuracy(queries.toxicity_scores(spark, folder), labels, "toxic") > 0.9
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, folder).filter("held_out").join(docs, "doc_id")
    assert found.filter("lang = lang_pred").count() > 0.98 * found.count()


def test_models_on_odd_and_empty_tables(odd, empty):
    labels = odd.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality")
    for train_on in (odd, empty):
        model = quality.train(train_on, labels, metadata=["n_chars"])
        scored = quality.score_quality(odd, model)
        assert scored.filter("score between 0 and 1").count() == odd.count()
        toxic = toxicity.train(train_on, labels, label="quality")
        assert toxicity.score_toxicity(odd, toxic).filter("score between 0 and 1").count() == \
            odd.count()
        found = language_id.identify_languages(odd, language_id.train(train_on))
        assert found.filter("lang_pred is not null").count() == odd.count()
        assert quality.score_quality(empty, model).count() == 0


def test_mixed_and_unlabelled_documents_stay(spark):
    # Made-up texts; the last but one is a third in each language.
    parts = {"en": "the cat and the dog with that hat ", "de": "der hund und die katze mit hut ",
             "fr": "le chien et le chat avec ce chapeau "}
    rows = [(i, parts[lang] * 20, lang) for i, lang in enumerate(list(parts) * 10)]
    rows += [(100, "".join(p * 5 for p in parts.values()), None), (101, "12 34", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert {r.doc_id for r in kept.collect()} == {*range(30), 100}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, unlabelled, "").count() == len(rows)


def test_pipeline_on_odd_rows(spark, odd, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = odd
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == odd.columns
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() > 0


def test_word_tokenizer_remembers_chunks(monkeypatch):
    tokenizer = packing.WordTokenizer(queries.vocabulary_file("word_bpe_49k.json"))
    want = [np.array(tokenizer.library.encode(t or "", add_special_tokens=False).ids, "<u4")
            .tobytes() for t in ODD_TEXTS]
    asked, merge = [], tokenizer._chunks
    monkeypatch.setattr(tokenizer, "_chunks", lambda c: asked.append(len(c)) or merge(c))
    assert tokenizer.encode(ODD_TEXTS) == tokenizer.encode(ODD_TEXTS[::-1])[::-1] == want
    assert asked[0] and not any(asked[1:])
    monkeypatch.setattr(packing, "KNOWN_BYTES", 0)
    assert tokenizer.encode(["new words", *ODD_TEXTS])[1:] == want


def test_scores_of_kept_documents_stay():
    rng = np.random.default_rng(3)
    docs = [rng.zipf(1.3, 200).clip(max=499).astype("<u4") for _ in range(60)]
    index = packing.Shard(docs, np.linspace(0.1, 5, 500), 200.0, packing.TermCounter())
    for kept in (np.arange(0, 60, 2), np.arange(0, 60, 6)):
        before = dict(zip(index.kept.tolist(), index.scores(7)))
        index.keep(kept)
        assert index.scores(7).tolist() == [before[d] for d in kept.tolist()]
