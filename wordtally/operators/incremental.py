"""Stored result tables kept up to date run by run.

A stored table has one part per ``run_id`` (see :mod:`wordtally.sources.loads`), so repeating
a run replaces its rows instead of adding them again, and a run that stopped part way is simply
run again. The table's value is the sum of its runs, read back with a single aggregation. Merging
word counts takes work in proportion to the new rows.

Document frequencies cannot be added run by run (a document seen in two runs must count
once), so they also keep the distinct ``(word, doc)`` pairs: a run stores only pairs no
earlier run has, and adds one per new pair to the word's count. Finding these reads the
stored pairs once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.session import checkpoint_root
from wordtally.sources.loads import read_parts, save_parts

RUN_COL = "run_id"


def _save_run(rows: DataFrame, table_path: str, run_id: str) -> None:
    save_parts(rows.withColumn(RUN_COL, F.lit(run_id)), table_path, RUN_COL, [run_id])


def merge_word_counts(counts: DataFrame, table_path: str, run_id: str) -> None:
    """Merge a run's ``(word, word_count)`` into the stored word counts."""
    _save_run(counts.select("word", "word_count"), table_path, run_id)


def stored_word_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """``(word, word_count)``: the stored counts with every run merged."""
    return (
        read_parts(spark, table_path, RUN_COL, "word string, word_count long")
        .groupBy("word")
        .agg(F.sum("word_count").cast("long").alias("word_count"))
    )


def merge_doc_pairs(pairs: DataFrame, pairs_path: str, freq_path: str, run_id: str,
                    doc_col: str = "doc") -> None:
    """Merge a run's distinct ``(word, doc)`` pairs into stored document frequencies.

    Pairs already stored by other runs are removed with an anti-join; what remains is
    materialized in the checkpoint folder (the join reads the table being written),
    stored as this run's pairs, and counted per word as this run's increments.
    """
    spark = pairs.sparkSession
    checkpoint_root(spark)
    kind = pairs.schema[doc_col].dataType.simpleString()
    earlier = read_parts(spark, pairs_path, RUN_COL, f"word string, `{doc_col}` {kind}").where(
        F.col(RUN_COL) != run_id)
    fresh = pairs.select("word", doc_col).join(
        earlier.select("word", doc_col), ["word", doc_col], "left_anti").checkpoint(eager=True)
    _save_run(fresh, pairs_path, run_id)
    _save_run(fresh.groupBy("word").agg(F.count(F.lit(1)).alias("doc_count")), freq_path, run_id)


def stored_doc_frequency(spark: SparkSession, freq_path: str) -> DataFrame:
    """``(word, doc_count)``: the stored document frequencies with every run merged."""
    return (
        read_parts(spark, freq_path, RUN_COL, "word string, doc_count long")
        .groupBy("word")
        .agg(F.sum("doc_count").cast("long").alias("doc_count"))
    )
