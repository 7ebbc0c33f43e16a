"""Word weights: a stored word index, ranked searches over it, and keywords of documents.

The index has one row per word and document with the word's occurrences. Rows of one document
lie together, so a search adds up most of a document's score before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtally.operators.counts import word_count_by_doc
from wordtally.operators.ranking import top_k_per_group
from wordtally.operators.tokenize import tokenize

# Usual constants of the BM25 ranking: how soon repeats stop counting, how much length matters.
K1, B = 1.2, 0.75


def search_index(docs: DataFrame, doc_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc, word, n, n_tokens)``: occurrences of each word in each document, and the
    document's length in tokens. Store it before searching.

    Only the texts are shuffled, by document: they are smaller than the rows of their words.
    """
    texts = docs.filter(F.col(doc_col).isNotNull()).select(doc_col, text_col).repartition(doc_col)
    counts = word_count_by_doc(texts, doc_col, text_col)
    length = F.sum("n").over(Window.partitionBy(doc_col))
    return counts.select(doc_col, "word", "n", length.alias("n_tokens"))


def search(index: DataFrame, searches: DataFrame, k: int = 10, doc_col: str = "doc_id",
           search_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``(search, rank, doc, score)``: the k documents that match each search text best.

    Scores are BM25 sums over the distinct words of the search, rounded to 6 decimals; ties
    go to the smaller document id. Searches that match no document have no rows.
    """
    size = index.groupBy(doc_col).agg(F.first("n_tokens").alias("_l")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("_l").alias("mean")).first()
    terms = tokenize(searches, text_col, keep=[search_col], distinct_per_row=True).distinct()
    held = index.join(terms.select("word").distinct(), "word", "left_semi")
    weights = held.groupBy("word").agg(F.count(F.lit(1)).alias("_df")).select(
        "word", F.log(1 + (size["n"] - F.col("_df") + 0.5) / (F.col("_df") + 0.5)).alias("_idf"))
    length = 1 - B + B * F.col("n_tokens") / F.lit(size["mean"])
    score = F.col("_idf") * (K1 + 1) * F.col("n") / (F.col("n") + K1 * length)
    scores = (
        index.join(terms.join(weights, "word"), "word")
        .groupBy(search_col, doc_col).agg(F.round(F.sum(score), 6).alias("score"))
    )
    return top_k_per_group(scores, search_col, "score", k, word_col=doc_col).select(
        search_col, "rank", doc_col, "score")


def keywords(index: DataFrame, k: int = 10, least: int = 2, doc_col: str = "doc_id") -> DataFrame:
    """``(doc, rank, word, score)``: the k words that set each document apart from the others.

    The score is the word's occurrences times the logarithm of how rare it is among documents,
    rounded to 6 decimals. Only words found at least ``least`` times in the document count.
    """
    n_docs = index.select(doc_col).distinct().count()
    rarity = index.groupBy("word").agg(F.count(F.lit(1)).alias("_df")).select(
        "word", F.log(F.lit(n_docs) / F.col("_df")).alias("_rarity"))
    scored = index.where(F.col("n") >= least).join(rarity, "word").select(
        doc_col, "word", F.round(F.col("n") * F.col("_rarity"), 6).alias("score"))
    return top_k_per_group(scored, doc_col, "score", k).select(doc_col, "rank", "word", "score")
