"""Look up words of a vocabulary by what a user typed: words that begin with it, or that it misspells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtally.operators.ranking import top_k_per_group

MOST_EDITS = 2
PIECES = MOST_EDITS + 1
LONG_PREFIX = 32


def completions(counts: DataFrame, k: int = 10, by: str = "doc_count") -> DataFrame:
    """``(prefix, rank, word, count)``: the k first words for every prefix that two words share.

    ``counts`` has one row per word. Words rank by count, then in code-point order, and a word that
    is the prefix itself counts too. A long word is only cut into all its prefixes if another one
    shares its first characters, so a text without spaces costs no more than its neighbours.
    """
    start = F.substring("word", 1, LONG_PREFIX)
    shared = (counts.where(F.length("word") > LONG_PREFIX).groupBy(start.alias("start"))
              .agg(F.count(F.lit(1)).alias("words")).where("words > 1"))
    longest = F.when(F.col("words").isNotNull(), F.length("word")).otherwise(
        F.least(F.length("word"), F.lit(LONG_PREFIX)))
    prefixes = counts.join(shared, start == F.col("start"), "left").select(
        "word", by, F.explode(F.sequence(F.lit(1), longest)).alias("n")).select(
        F.substring("word", F.lit(1), F.col("n")).alias("prefix"), "word", by)
    ranked = top_k_per_group(prefixes, "prefix", by, max(k, 2))
    several = ranked.where("rank = 2").select("prefix")
    return ranked.join(several, "prefix", "left_semi").where(F.col("rank") <= k).select(
        "prefix", "rank", "word", by)


def _piece(length: Column, i: int) -> tuple[Column, Column]:
    """Where piece ``i`` of a word of ``length`` characters begins (from 1), and its length."""
    begin = sum((F.floor((length + j) / PIECES) for j in range(i)), F.lit(1))
    return begin.cast("int"), F.floor((length + i) / PIECES).cast("int")


def suggestions(searched: DataFrame, counts: DataFrame, k: int = 10,
                by: str = "doc_count") -> DataFrame:
    """``(word, suggestion, rank, edits, count)``: for each word of ``searched`` that ``counts`` lacks,
    the k closest words that it has, at most two edits away.

    An edit inserts, removes or replaces a character. Two edits leave one of three pieces of a word
    whole, and move it by two places at most. So words only meet where they have a piece in common,
    whatever their length, and the distance is computed for these pairs alone.
    """
    unknown = searched.select("word").distinct().join(counts, "word", "left_anti")
    length = F.length("word")
    pieces = counts.select(F.col("word").alias("suggestion"), by, length.alias("length"), F.posexplode(
        F.array(*[F.substring("word", *_piece(length, i)) for i in range(PIECES)])).alias("i", "piece"))

    near = unknown.select("word", length.alias("own"), F.explode(F.sequence(
        F.greatest(length - MOST_EDITS, F.lit(1)), length + MOST_EDITS)).alias("length"))
    looks = []
    for i in range(PIECES):
        begin, size = _piece(F.col("length"), i)
        for moved in range(-MOST_EDITS, MOST_EDITS + 1):
            at = begin + moved
            fits = (at >= 1) & (at + size - 1 <= F.col("own")) | (size == 0)
            looks.append(F.when(fits, F.struct(F.lit(i).alias("i"), F.substring(
                "word", F.greatest(at, F.lit(1)), size).alias("piece"))))
    probes = near.select("word", "length", F.inline(F.array_distinct(F.array_compact(F.array(*looks)))))

    pairs = (probes.join(pieces, ["length", "i", "piece"]).select("word", "suggestion", by).distinct()
             .withColumn("edits", F.levenshtein("word", "suggestion", MOST_EDITS).cast("long"))
             .where("edits > 0"))
    order = Window.partitionBy("word").orderBy("edits", F.desc(by), "suggestion")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "word", "suggestion", F.col("rank").cast("long").alias("rank"), "edits", by)
