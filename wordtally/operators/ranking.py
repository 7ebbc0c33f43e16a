"""Ranking operators: top-k, output orders and grouping by count.

Ties are broken by the word in ascending code-point order (Spark's binary string order),
so every ranking here is deterministic. Global top-k uses ``TakeOrderedAndProject``:
each task keeps its own k best rows and only those are merged, however large the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtally.session import checkpoint_root

DEFAULT_K = 100


def _best_first(by: str, word_col: str):
    return [F.col(by).desc(), F.col(word_col).asc()]


def top_k(counts: DataFrame, by: str = "doc_count", k: int = DEFAULT_K,
          word_col: str = "word") -> DataFrame:
    """The first ``min(k, rows)`` rows by ``by`` descending, then word ascending.

    Ties at the cut-off never add rows.
    """
    return counts.orderBy(*_best_first(by, word_col)).limit(k)


def with_rank(top: DataFrame, by: str = "doc_count", rank_col: str = "rank",
              word_col: str = "word") -> DataFrame:
    """Number a bounded ranking 1.. best first. Use only after :func:`top_k`."""
    w = Window.orderBy(*_best_first(by, word_col))
    return top.withColumn(rank_col, F.row_number().over(w).cast("long"))


def ascending(top: DataFrame, by: str = "doc_count", line_col: str = "line_no",
              word_col: str = "word") -> DataFrame:
    """A bounded ranking in output order: lowest count first, best word last.

    Adds ``line_no`` 1.. in that order. Use only after :func:`top_k`: the numbering is a
    window over all rows.
    """
    w = Window.orderBy(F.col(by).asc(), F.col(word_col).asc())
    return (
        top.select(F.row_number().over(w).cast("long").alias(line_col), word_col, by)
        .orderBy(line_col)
    )


def top_k_per_group(counts: DataFrame, group_col: str, by: str = "doc_count",
                    k: int = DEFAULT_K, rank_col: str = "rank",
                    word_col: str = "word") -> DataFrame:
    """Per group, the first ``min(k, group rows)`` rows ranked as :func:`top_k`.

    Spark inserts a partial group limit before the exchange on the group, so each task
    sends at most k rows per group, and a hot group never moves whole.
    """
    w = Window.partitionBy(group_col).orderBy(*_best_first(by, word_col))
    return (
        counts.withColumn(rank_col, F.row_number().over(w))
        .filter(F.col(rank_col) <= k)
        .withColumn(rank_col, F.col(rank_col).cast("long"))
    )


def compare_months(counts: DataFrame, k: int = DEFAULT_K, month_col: str = "month",
                   by: str = "doc_count", word_col: str = "word") -> DataFrame:
    """``(month, word, doc_count, rank, previous_rank)``: each month's top k beside the last one's.

    ``counts`` has one row per month (its first day) and word. Every month in it gets the words
    of its own top k and of the top k of the calendar month before; a rank is null where the word
    is not in that top, and the count is 0 where the month lacks the word. ``counts`` is stored
    once in the shared checkpoint folder, as the tops and the counts of words that dropped out
    both read it.
    """
    checkpoint_root(counts.sparkSession)
    stored = counts.select(month_col, word_col, by).checkpoint(eager=True)
    top = top_k_per_group(stored, month_col, by, k, word_col=word_col).drop(by)
    before = top.select(F.add_months(month_col, 1).alias(month_col), word_col,
                        F.col("rank").alias("previous_rank"))
    before = before.join(top.select(month_col).distinct(), month_col, "left_semi")
    return (
        top.join(before, [month_col, word_col], "full")
        .join(stored, [month_col, word_col], "left")
        .select(month_col, word_col, F.coalesce(by, F.lit(0)).cast("long").alias(by), "rank",
                "previous_rank")
    )


def top_k_with_ties(counts: DataFrame, by: str = "doc_count", k: int = DEFAULT_K,
                    word_col: str = "word") -> DataFrame:
    """Every row whose count is at least that of the k-th best row.

    ``counts`` is materialized once in the shared checkpoint folder; the cut-off is a
    bounded top k over that copy and the result a plain, parallel filter of it, so the
    counts are computed once. The result may hold more than k rows.
    """
    checkpoint_root(counts.sparkSession)
    stored = counts.checkpoint(eager=True)
    cutoff = top_k(stored, by, k, word_col).agg(F.min(by)).scalar()
    return stored.filter(F.col(by) >= cutoff)


def words_by_count(top: DataFrame, by: str = "doc_count", word_col: str = "word",
                   words_col: str = "words") -> DataFrame:
    """``(count, words)``: the words of a bounded ranking gathered per count, sorted."""
    return top.groupBy(by).agg(F.sort_array(F.collect_list(word_col)).alias(words_col))


def sort_by_word(counts: DataFrame, word_col: str = "word", position_col: str = "position",
                 num_partitions: int | None = None) -> DataFrame:
    """Add each row's 1-based position in ascending word order, without a single task.

    See :func:`number_in_order`; the result stays globally sorted by word.
    """
    return number_in_order(counts, [word_col], position_col, num_partitions)


def number_in_order(df: DataFrame, order_cols: list[str], position_col: str = "position",
                    num_partitions: int | None = None) -> DataFrame:
    """Add each row's 1-based position in ascending ``order_cols`` order.

    The rows are range-partitioned and sorted, materialized with a checkpoint in the
    shared checkpoint folder, and numbered by the partition's offset (a prefix sum over
    one count per partition, a table bounded by the partition count) plus the row's
    index inside its partition. No task ever holds more than its range of rows.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n, *[F.col(c) for c in order_cols])
        .sortWithinPartitions(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )
    # One row per partition: a bounded table, safe to broadcast.
    index_in_part = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .select(
            (F.coalesce(F.col("_offset"), F.lit(0)) + index_in_part + 1).cast("long")
            .alias(position_col),
            *df.columns,
        )
    )


def words_by_count_pages(counts: DataFrame, by: str = "doc_count", page_size: int = 10000,
                         word_col: str = "word", words_col: str = "words") -> DataFrame:
    """``(count, page, words)``: every word grouped by its count, in pages of sorted words.

    A bucket of one count can hold most of the vocabulary, so it is cut into pages of at
    most ``page_size`` words: page p of a count holds its words ``p * page_size + 1`` to
    ``(p + 1) * page_size`` in code-point order. Rows are numbered in ``(count, word)``
    order without a single task (:func:`number_in_order`); each count's first position is
    a partial aggregate; every page is then one bounded group.
    """
    numbered = number_in_order(counts.select(by, word_col), [by, word_col], "_pos")
    starts = numbered.groupBy(by).agg(F.min("_pos").alias("_start"))
    paged = numbered.join(starts, by).select(
        by, word_col,
        F.floor((F.col("_pos") - F.col("_start")) / F.lit(page_size)).cast("long").alias("page"),
    )
    return paged.groupBy(by, "page").agg(
        F.sort_array(F.collect_list(word_col)).alias(words_col))
