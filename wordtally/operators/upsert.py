"""An inverted index of document versions that only grows.

The stored table holds one row per document version: its id, its version and its distinct
words. An upsert appends the versions that are newer than what is stored and touches no
existing file, so its writes are proportional to the batch. Readers take the newest version
of each document. :func:`compact_postings` writes a table without the older ones.

A row is a whole document. Whatever part of a stopped upsert was stored is therefore valid,
and running it again adds the rest. Applying batches in any order, or the same batch twice,
gives the same index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.text import distinct_token_array
from wordtally.operators.versions import latest_records
from wordtally.session import path_exists


def upsert_postings(records: DataFrame, index_path: str, id_col: str = "doc_id",
                    version_col: str = "version", body_col: str = "body") -> None:
    """Apply a batch of document versions to the stored postings at ``index_path``."""
    spark = records.sparkSession
    incoming = latest_records(records.select(id_col, version_col, body_col), id_col, version_col)
    if path_exists(spark, index_path):
        known = (spark.read.parquet(index_path).groupBy(F.col(id_col).alias("_id"))
                 .agg(F.max(version_col).alias("_stored")))
        incoming = incoming.join(known, F.col(id_col) == F.col("_id"), "left").where(
            F.col("_stored").isNull() | (F.col(version_col) > F.col("_stored")))
    words = F.coalesce(distinct_token_array(body_col), F.array().cast("array<string>"))
    incoming.select(id_col, version_col, words.alias("words")).write.mode("append").parquet(index_path)


def _newest(spark: SparkSession, index_path: str, id_col: str, version_col: str) -> DataFrame:
    rows = spark.read.parquet(index_path)
    newest = F.max_by(F.struct(version_col, "words"), version_col)
    return rows.groupBy(id_col).agg(newest.alias("_v")).select(id_col, "_v.*")


def current_postings(spark: SparkSession, index_path: str, id_col: str = "doc_id",
                     version_col: str = "version") -> DataFrame:
    """``(id, word)``: the distinct words of each document's newest version."""
    return _newest(spark, index_path, id_col, version_col).select(
        id_col, F.explode("words").alias("word"))


def compact_postings(spark: SparkSession, index_path: str, compacted_path: str,
                     id_col: str = "doc_id", version_col: str = "version") -> None:
    """Store only each document's newest version in a new table at ``compacted_path``."""
    _newest(spark, index_path, id_col, version_col).write.parquet(compacted_path)


def postings_index(spark: SparkSession, index_path: str, id_col: str = "doc_id",
                   ids_col: str = "doc_ids") -> DataFrame:
    """``(word, doc_ids)``: the stored postings gathered per word, ids sorted."""
    return (
        current_postings(spark, index_path, id_col)
        .groupBy("word")
        .agg(F.sort_array(F.collect_list(id_col)).alias(ids_col))
    )
