"""Documents per word over any range of days, from stored daily summaries.

A summary is a sketch of the documents that hold a word on one day. Sketches of several days merge
into that of all of them, where a document counts once, so a report never reads the text again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.functions.text import utc_day
from wordtally.operators.tokenize import tokenize


def daily_summaries(lines: DataFrame, time_col: str = "modified_at", doc_col: str = "doc",
                    text_col: str = "text") -> DataFrame:
    """``(day, word, docs)``: a sketch of the documents holding each word on each day in UTC."""
    dated = lines.where(F.col(doc_col).isNotNull() & F.col(time_col).isNotNull()).select(
        utc_day(time_col).alias("day"), doc_col, text_col)
    return (tokenize(dated, text_col, keep=["day", doc_col], distinct_per_row=True)
            .groupBy("day", "word").agg(F.hll_sketch_agg(doc_col).alias("docs")))


def docs_between(summaries: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """``(word, doc_count_est)`` for the days from ``first_day`` to ``last_day``, both included."""
    chosen = summaries.where(F.col("day").between(F.lit(first_day).cast("date"),
                                                  F.lit(last_day).cast("date")))
    return chosen.groupBy("word").agg(F.hll_sketch_estimate(F.hll_union_agg("docs")).alias("doc_count_est"))


def weekly_report(summaries: DataFrame, weeks: int = 4) -> DataFrame:
    """``(week, word, week_docs_est, recent_docs_est)`` for every week and each word found in it.

    A week is named by its Monday. The second estimate covers it and the ``weeks - 1`` before.
    """
    weekly = summaries.groupBy(F.trunc("day", "week").alias("week"), "word").agg(
        F.hll_union_agg("docs").alias("docs"))
    # Each week's sketch also goes to the weeks after it; only its own row says that it has the word.
    dealt = weekly.select("word", "docs", "week", F.explode(F.sequence(
        F.lit(0), F.lit(weeks - 1))).alias("later")).select(
        "word", "docs", F.date_add("week", F.col("later") * 7).alias("week"),
        F.when(F.col("later") == 0, F.hll_sketch_estimate("docs")).alias("own"))
    return dealt.groupBy("week", "word").agg(
        F.max("own").alias("week_docs_est"),
        F.hll_sketch_estimate(F.hll_union_agg("docs")).alias("recent_docs_est")).where(
        "week_docs_est IS NOT NULL")
