"""Approximate statistics with bounded memory, from Spark's built-in sketches.

* distinct counts: HyperLogLog++ (``approx_count_distinct``), one fixed-size sketch per
  task merged once;
* per-word document counts: DataSketches HLL (``hll_sketch_agg``), which stays an exact
  list for small sets and grows to a fixed-size sketch only for frequent words. The top k by
  documents takes its candidates from these;
* heavy hitters: a frequent-items sketch (``approx_top_k``), bounded by
  ``max_items`` entries per task whatever the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.operators.ranking import top_k
from wordtally.operators.tokenize import tokenize
from wordtally.session import scratch_path
from wordtally.sources.sinks import load_table, save_table

DEFAULT_RSD = 0.01
DEFAULT_LG_K = 12
DEFAULT_MAX_ITEMS = 10000
# Standard errors by which an estimate may be off before a word is missed as a candidate.
SAFE_ERRORS = 6


def approx_distinct_words(lines: DataFrame, doc_col: str = "doc", text_col: str = "text",
                          rsd: float = DEFAULT_RSD) -> DataFrame:
    """One row: ``n_words_est`` (distinct tokens) and ``n_documents_est`` (documents)."""
    words = tokenize(lines, text_col).agg(F.approx_count_distinct("word", rsd)).scalar()
    return lines.agg(F.approx_count_distinct(doc_col, rsd).alias("n_documents_est")).select(
        words.alias("n_words_est"), "n_documents_est"
    )


def approx_doc_frequency(corpus: DataFrame, doc_col: str = "doc", text_col: str = "text",
                         lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """``(word, doc_count_est)``: estimated distinct documents per word, no pair shuffle."""
    tokens = tokenize(corpus.filter(F.col(doc_col).isNotNull()), text_col, keep=[doc_col],
                      distinct_per_row=True)
    return tokens.groupBy("word").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(doc_col, lg_k)).alias("doc_count_est")
    )


def _heavy_hitters(items: DataFrame, col: str, k: int, max_items: int, out_col: str) -> DataFrame:
    top = items.agg(F.expr(f"approx_top_k({col}, {int(k)}, {int(max_items)})").alias("_top"))
    return top.select(F.explode("_top").alias("_t")).select(
        F.col("_t.item").alias("word"), F.col("_t.count").cast("long").alias(out_col)
    )


def approx_top_k_by_occurrences(lines: DataFrame, text_col: str = "text", k: int = 100,
                                max_items: int = DEFAULT_MAX_ITEMS) -> DataFrame:
    """``(word, word_count_est)``: the estimated k most frequent words."""
    return _heavy_hitters(tokenize(lines, text_col), "word", k, max_items, "word_count_est")


def approx_top_k(corpus: DataFrame, doc_col: str = "doc", text_col: str = "text", k: int = 100,
                 lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """``(word, doc_count_est)``: the k words in the most documents.

    Sketches estimate every word's documents. Only words whose estimate comes near the k-th
    largest or exceeds it are then counted exactly, so ``(word, doc)`` pairs of all other words
    are never shuffled. What stays uncertain is whether a word is missed: its estimate would
    have to be off by more than ``SAFE_ERRORS`` standard errors. The estimates and the
    candidates are stored in the shared checkpoint folder.
    """
    spark = corpus.sparkSession
    estimates = load_table(spark, save_table(approx_doc_frequency(corpus, doc_col, text_col, lg_k),
                                             scratch_path(spark, "document-estimates")))
    margin = min(0.5, SAFE_ERRORS * 1.04 / 2 ** (lg_k / 2))
    cut = top_k(estimates, "doc_count_est", k).agg(F.min("doc_count_est")).scalar()
    near = estimates.where(F.col("doc_count_est") >= cut * (1 - margin) / (1 + margin))
    # Read back from files, the candidates have a size that Spark checks before it broadcasts.
    candidates = load_table(spark, save_table(near.select("word"), scratch_path(spark, "candidates")))
    pairs = (tokenize(corpus.filter(F.col(doc_col).isNotNull()), text_col, keep=[doc_col],
                      distinct_per_row=True)
             .join(candidates, "word", "left_semi").select("word", doc_col).distinct())
    return top_k(pairs.groupBy("word").agg(F.count("*").alias("doc_count_est")), "doc_count_est", k)
