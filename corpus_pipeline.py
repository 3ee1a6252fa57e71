"""From a table of documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet and
read back as the next stage's documents. All stages but the last keep the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopframe.llm import exact_dedup, language_id, packing, simhash, toxicity
from hopframe.llm.queries import THRESHOLD, piece_digests, vocabulary_file
from hopframe.llm.text import held_out
from hopframe.session import new_work_dir
from hopframe.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters; keep all if there is no known language to learn from."""
    model = language_id.train(docs.filter(~held_out("doc_id", 3, 1)))
    if model is None:
        return docs
    found = language_id.identify_languages(
        docs.withColumn("_doc", F.struct(*docs.columns)), model, keep=["_doc"])
    return found.filter(F.col("lang_pred") != language_id.UNDETERMINED).select("_doc.*")


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity model finds likely to be toxic."""
    labels = read_table(spark, folder, "labels").filter(~held_out("doc_id", 4, 2))
    scored = toxicity.score_toxicity(docs.withColumn("_doc", F.struct(*docs.columns)),
                                     toxicity.train(docs, labels), keep=["_doc"])
    return scored.filter(F.col("score") < THRESHOLD).select("_doc.*")


def no_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text, ignoring white space."""
    index = exact_dedup.DigestIndex(spark, new_work_dir(spark, "digest-index"))
    return exact_dedup.keep_first_copies(docs, index)


def no_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    gone = simhash.near_duplicates(docs, shingle=3, max_bits=3).filter(
        "doc_id != component_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences beside similar ones."""
    return piece_digests(packing.pack_documents(docs, vocabulary_file("word_bpe_49k.json")))


STAGES = [
    ("language identification", known_language),
    ("toxicity", not_toxic),
    ("exact deduplication", no_exact_copies),
    ("near-duplicate removal", no_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
