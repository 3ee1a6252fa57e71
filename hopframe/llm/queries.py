"""Each corpus operator applied to the ``documents`` table of a folder.

Every function takes (spark, folder) and returns one row per document, or per packed piece,
with digests in place of long texts and id lists. Vocabulary files are read from the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopframe.llm import (best_fit, bpe, collocations, exact_dedup, language_id, licenses,
                          packing, quality, quality_rules, sharding, simhash, toxicity)
from hopframe.llm.text import held_out
from hopframe.session import new_work_dir
from hopframe.sources.tables import read_table

# Documents count as good, or toxic, from this probability on.
THRESHOLD = 0.3


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text, ignoring white space; starts a new digest index."""
    index = exact_dedup.DigestIndex(spark, new_work_dir(spark, "digest-index"))
    rows = exact_dedup.deduplicate(read_table(spark, folder, "documents"), index)
    return rows.select("doc_id", "keep_id", "group_size", "kept",
                       F.lower(F.hex("digest")).alias("text_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learned from four fifths of the labelled ones."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    known = labels.filter(~held_out("doc_id", 5, 0))
    model = quality.train(docs, known, metadata=["n_chars"])
    return _judged(quality.score_quality(docs, model, keep=["doc_id"]), held_out("doc_id", 5, 0))


def _judged(scored: DataFrame, is_held_out) -> DataFrame:
    return scored.withColumns({
        "held_out": is_held_out, "predicted": (F.col("score") >= THRESHOLD).cast("int")}).select(
        "doc_id", "held_out", "score", "predicted",
        *[c for c in scored.columns if c not in ("doc_id", "score")])


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of each document's ids and of their decoded text."""
    return bpe.digest_texts(read_table(spark, folder, "documents"),
                            vocabulary_file("byte_bpe_50k.json"), keep=["doc_id"])


def mixture_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of equal row counts, each with the corpus's mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.interleave(rows, 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from two thirds of those with a known one."""
    docs = read_table(spark, folder, "documents")
    model = language_id.train(docs.filter(~held_out("doc_id", 3, 1)))
    found = language_id.identify_languages(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "lang_pred",
                        "score", F.size("spans").alias("n_spans"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in each document, with their character offsets."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"), keep=["doc_id"])


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from three quarters of the labelled ones."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    model = toxicity.train(docs, labels.filter(~held_out("doc_id", 4, 2)))
    return _judged(toxicity.score_toxicity(docs, model, keep=["doc_id"]),
                   held_out("doc_id", 4, 2))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether the filtering rules keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality_rules.apply_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "failed_rule")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word SimHash fingerprints differ in up to three bits."""
    rows = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, max_bits=3)
    return rows.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
                       "component_id")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096 tokens."""
    return piece_digests(packing.pack_documents(read_table(spark, folder, "documents"),
                                                vocabulary_file("word_bpe_49k.json")))


def piece_digests(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def fewest_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 1024 tokens that cut no short document."""
    return best_fit.pack_best_fit(read_table(spark, folder, "documents"),
                                  vocabulary_file("byte_bpe_50k.json")).drop("ids")


def collocated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words attract each other most."""
    return collocations.mine_collocations(read_table(spark, folder, "documents"))
