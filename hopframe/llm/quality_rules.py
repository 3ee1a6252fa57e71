"""Filtering rules as a short-circuit cascade.

A document is dropped by the first rule it breaks. The cost and the selectivity of each rule
are estimated on a sample, and the rules that reject most per unit of cost run first. The order
changes how much is computed, never which documents stay.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopframe.llm.text import stored

SPACES = " \t\n\x0b\x0c\r"
NGRAM = 5
# Costs and selectivities are estimated on about this many documents.
SAMPLE_DOCS = 2000


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def text_words(text: str) -> Column:
    """The runs of characters other than spaces, tabs and line breaks; null has none."""
    return F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), "")


def repeated_window_words(words: str) -> Column:
    """Words that lie in a window of five words found at least twice in the text.

    Windows are compared by 64-bit hashes. Only a text with a repeated hash is looked at
    closely: its (hash, position) pairs are sorted, so equal windows become neighbours, and
    the stretches that repeated windows cover are summed without counting a word twice.
    """
    def paired(left: Column, right: Column, gap: int) -> Column:
        """Hashes of each left value with the right value ``gap`` places on."""
        n = F.size(right) - gap
        return F.zip_with(F.slice(left, 1, n), F.slice(right, gap + 1, n),
                          lambda a, b: F.xxhash64(a, b))

    # Five words are two pairs and one more word.
    windows = _let(F.transform(F.col(words), lambda w: F.xxhash64(w)), lambda h: _let(
        paired(h, h, 1), lambda two: paired(paired(two, two, 2), h, NGRAM - 1)))

    def covered(keys: Column) -> Column:
        pairs = F.array_sort(F.transform(keys, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = _let(pairs, lambda p: F.filter(F.transform(p, lambda x, j: F.when(
            F.equal_null(x["h"], F.get(p, j - 1)["h"])
            | F.equal_null(x["h"], F.get(p, j + 1)["h"]), x["i"])), lambda i: i.isNotNull()))
        return _let(F.array_sort(again), lambda at: F.aggregate(
            F.transform(at, lambda i, j: F.least(
                F.lit(NGRAM), F.coalesce(F.get(at, j + 1) - i, F.lit(NGRAM)))),
            F.lit(0), lambda total, n: total + n))

    return F.when(F.size(words) <= NGRAM, 0).otherwise(_let(windows, lambda keys: F.when(
        F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(covered(keys)))
    ).cast("long")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the statistics that the base rule and the cascade use.

    n_words, word_chars (characters in words), n_symbols (of ``#*$%&|<>``), n_dup_lines (lines
    with a word that equal an earlier line) and n_repeat_words (see above). A null text has
    none of them. Input columns with these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.length(
        F.btrim(line, F.lit(SPACES))) > 0)
    return (docs.withColumn("_words", text_words(text))
            .withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("word_chars", F.char_length(F.array_join("_words", "")).cast("long"))
            .withColumn("n_symbols", F.regexp_count(whole, F.lit("[#*$%&|<>]")).cast("long"))
            .withColumn("n_dup_lines", _let(lines, lambda x: F.size(x) - F.size(
                F.array_distinct(x))).cast("long"))
            .withColumn("n_repeat_words", repeated_window_words("_words"))
            .drop("_words"))


def base_failed() -> Column:
    """Under ten words, or more than a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def default_rules(text: str = "text") -> dict[str, Column]:
    """Rules over measured documents; each column is true for documents to drop."""
    n = F.col("n_words")
    whole = F.coalesce(F.col(text), F.lit(""))
    return {
        "symbols": 10 * F.col("n_symbols") > 3 * n,
        "word_length": (F.col("word_chars") > 15 * n) | (F.col("word_chars") < 2 * n),
        "duplicate_lines": 10 * F.col("n_dup_lines") > 3 * F.size(F.split(whole, "\n")),
        "capitals": 10 * F.regexp_count(whole, F.lit(r"\p{Lu}{2,}")) > 3 * n,
        "letters": 2 * F.regexp_count(whole, F.lit(r"\p{L}+")) < n,
    }


def order_rules(measured: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Rule names by documents rejected per second, as seen on the given sample."""
    total = measured.agg(*[F.count_if(r).alias(name) for name, r in rules.items()]).first()
    value = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        measured.agg(F.count_if(rule)).first()
        value[name] = total[name] / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: (-value[name], name))


def apply_rules(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                rules: dict[str, Column] | None = None,
                sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Add the statistics, ``base_failed``, ``failed_rule`` and ``kept``.

    ``failed_rule`` is the first broken rule in the chosen order; it is null for documents that
    stay and for those that fail the base rule, which are not looked at further. An empty table
    gives no rows. Input columns with the names of results are replaced.
    """
    rules = default_rules(text) if rules is None else rules
    share = min(1.0, sample_docs / max(docs.count(), 1))
    draw = F.pmod(F.xxhash64(F.col(doc_id).cast("string"), F.lit("rules")), F.lit(1_000_000))
    sample = stored(docs.sparkSession, measure(
        docs.select(doc_id, text).filter(draw < int(1_000_000 * share)), text)
        .filter(~base_failed()), "rules-sample")
    order = order_rules(sample, rules)
    broken = F.coalesce(*[F.when(rules[name], F.lit(name)) for name in order],
                        F.lit(None).cast("string"))
    return (measure(docs, text).withColumn("base_failed", base_failed())
            .withColumn("failed_rule", F.when(~F.col("base_failed"), broken))
            .withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull()))
