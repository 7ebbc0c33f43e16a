"""From raw documents to packed token sequences, in four stages.

Documents of low quality go, one document of each group of near-duplicates stays, personal data
is taken out of the texts, and what is left is packed into sequences for training. Every
stage gets what its predecessor kept, written as a table and read again, so a lost executor
never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm import ngram_join, pii_disclosure, quality_classifier, sequence_packing
from wordtally.llm.queries import GOOD_SCORE, held_out
from wordtally.llm.tables import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out("doc_id"))
    model = quality_classifier.fit(docs, labels)
    scored = quality_classifier.score(docs, model, score_col="__score")
    return scored.where(F.col("__score") >= GOOD_SCORE).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates.

    Texts are near-duplicates from a similarity of 0.8 on shingles of five words. Documents
    without words, or without an id, all stay.
    """
    groups = ngram_join.near_duplicate_groups(docs, words=5, percent=80)
    others = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others.hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without personal data and the words that give it away."""
    return pii_disclosure.sanitise(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences: one row per piece of a document, with its token ids and its place."""
    pieces = sequence_packing.cut(sequence_packing.tokenize(docs, keep=["doc_id"]))
    return sequence_packing.pack(pieces, rows=docs.count())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder; returns the packed sequences."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
