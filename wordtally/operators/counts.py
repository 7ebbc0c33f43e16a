"""Counting operators: occurrences, document frequencies and corpus summaries.

Every operator takes a corpus, a table with a document column and a text column (names
are keyword arguments), and tokenizes it itself so that document-level operators can
drop repeats inside a row before anything is shuffled.

Skew: a hot word or a hot document never lands whole in one task. Occurrence counts use
Spark's partial (map-side) aggregation; document counts first de-duplicate
``(word, doc)`` pairs in an exchange keyed by both columns, then count per word with
partial aggregation again, so each map task sends at most one partial count per word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.functions.text import phrase_array
from wordtally.operators.tokenize import tokenize

CHARS_PER_TASK = 8_000_000  # the words of so much text, with their documents, take little memory
MOST_TASKS = 200  # up to here Spark writes shuffled rows straight to disk, without sorting them in memory


def tasks_for_words(lines: DataFrame, text_col: str = "text") -> int:
    """Over how many tasks to deal the words of ``lines``, so that each can hold its own."""
    chars = lines.agg(F.sum(F.length(text_col))).first()[0] or 0
    least = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, min(MOST_TASKS, chars // CHARS_PER_TASK))


def word_count(corpus: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, word_count)``: occurrences of every token over all rows."""
    return (
        tokenize(corpus, text_col)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("word_count"))
    )


def token_count_by(corpus: DataFrame, key_col: str = "doc", text_col: str = "text",
                   count_col: str = "n_tokens") -> DataFrame:
    """``(key, n_tokens)``: token occurrences per value of ``key_col`` (null is one group).

    Only keys with at least one token appear.
    """
    return (
        tokenize(corpus, text_col, keep=[key_col])
        .groupBy(key_col)
        .agg(F.count(F.lit(1)).alias(count_col))
    )


def word_count_by_doc(
    corpus: DataFrame, doc_col: str = "doc", text_col: str = "text", count_col: str = "n"
) -> DataFrame:
    """``(doc, word, n)``: occurrences of each word within each document."""
    return (
        tokenize(corpus, text_col, keep=[doc_col])
        .groupBy(doc_col, "word")
        .agg(F.count(F.lit(1)).alias(count_col))
    )


def word_doc_pairs(corpus: DataFrame, doc_col: str = "doc", text_col: str = "text",
                   one_row_per_doc: bool = False) -> DataFrame:
    """``(word, doc)``: each distinct pair of a token and a document holding it.

    This is the inverted index as flat rows, which stays balanced however many
    documents a word is in. Rows with a null document are dropped. With
    ``one_row_per_doc`` (every document is exactly one row with a unique id) the pairs
    are distinct once repeats inside the row are dropped, and no exchange is needed.
    Otherwise words are dealt out before repeats are dropped, in tasks that follow the text.
    """
    pairs = tokenize(corpus.filter(F.col(doc_col).isNotNull()), text_col, keep=[doc_col],
                     distinct_per_row=True).select("word", doc_col)
    if one_row_per_doc:
        return pairs
    return pairs.repartition(tasks_for_words(corpus, text_col), "word", doc_col).distinct()


def doc_frequency(
    corpus: DataFrame,
    doc_col: str = "doc",
    text_col: str = "text",
    one_row_per_doc: bool = False,
) -> DataFrame:
    """``(word, doc_count)``: the exact number of distinct documents holding each word.

    With ``one_row_per_doc`` (each document is exactly one row and ids are unique, as in
    a table of documents) repeats are removed inside the row and a single exchange
    counts them. Otherwise a document may span many rows, and distinct pairs are
    formed first.
    """
    pairs = word_doc_pairs(corpus, doc_col, text_col, one_row_per_doc)
    return pairs.groupBy("word").agg(F.count(F.lit(1)).alias("doc_count"))


def phrase_frequency(corpus: DataFrame, doc_col: str = "doc",
                     text_col: str = "text") -> DataFrame:
    """``(phrase, doc_count)``: the distinct documents holding each two-word phrase.

    Phrases never span two rows.
    """
    phrases = corpus.filter(F.col(doc_col).isNotNull()).select(
        doc_col, F.explode(F.array_distinct(phrase_array(text_col))).alias("phrase"))
    return phrases.distinct().groupBy("phrase").agg(F.count(F.lit(1)).alias("doc_count"))


def doc_frequency_by(corpus: DataFrame, group_col: str, doc_col: str = "doc",
                     text_col: str = "text") -> DataFrame:
    """``(group, word, doc_count)``: document frequencies within each value of ``group_col``."""
    pairs = tokenize(corpus.filter(F.col(doc_col).isNotNull()), text_col,
                     keep=[group_col, doc_col], distinct_per_row=True)
    return pairs.distinct().groupBy(group_col, "word").agg(F.count(F.lit(1)).alias("doc_count"))


def word_stats(corpus: DataFrame, doc_col: str = "doc", text_col: str = "text",
               tasks: int | None = None) -> DataFrame:
    """``(word, word_count, doc_count)`` from one pass over per-document counts.

    Words are counted per document in ``tasks`` tasks, by default :func:`tasks_for_words`. Pass a
    number if ``corpus`` is costly to read twice.
    """
    words = tokenize(corpus.filter(F.col(doc_col).isNotNull()), text_col, keep=[doc_col])
    dealt = words.repartition(tasks or tasks_for_words(corpus, text_col), "word", doc_col)
    per_doc = dealt.groupBy(doc_col, "word").agg(F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("word").agg(
        F.sum("n").cast("long").alias("word_count"),
        F.count(F.lit(1)).alias("doc_count"),
    )


def doc_count_histogram(doc_freq: DataFrame, count_col: str = "doc_count") -> DataFrame:
    """``(doc_count, n_words)``: how many words occur in exactly n documents."""
    return doc_freq.groupBy(count_col).agg(F.count(F.lit(1)).alias("n_words"))


def tokens_per_doc(lines: DataFrame, doc_col: str = "doc", text_col: str = "text") -> DataFrame:
    """``(doc, n_lines, n_tokens, n_words)`` for every document, even one with no tokens."""
    line_counts = lines.groupBy(doc_col).agg(F.count(F.lit(1)).alias("n_lines"))
    token_counts = (
        word_count_by_doc(lines, doc_col, text_col)
        .groupBy(doc_col)
        .agg(F.sum("n").cast("long").alias("n_tokens"), F.count(F.lit(1)).alias("n_words"))
    )
    return (
        line_counts.join(token_counts, doc_col, "left")
        .select(
            doc_col,
            "n_lines",
            F.coalesce("n_tokens", F.lit(0).cast("long")).alias("n_tokens"),
            F.coalesce("n_words", F.lit(0).cast("long")).alias("n_words"),
        )
    )


def folder_report(lines: DataFrame, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """One row per folder, over all files in it at any depth; ``''`` is the whole input.

    ``(folder, file_count, word_count, distinct_words, top_word, top_word_files)``: the top word is in
    the most files, at a tie the first by code point. Words are first counted per folder, so
    a folder that holds everything is added up from partial counts.
    """
    names = F.split(path_col, "/")
    folders = F.transform(F.sequence(F.lit(0), F.size(names) - 1),
                          lambda n: F.array_join(F.slice(names, F.lit(1), n), "/"))
    files = lines.select(path_col).distinct().select(F.explode(folders).alias("folder"))
    words = (word_count_by_doc(lines, path_col, text_col)
             .select(F.explode(folders).alias("folder"), "word", "n")
             .groupBy("folder", "word").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("files")))
    totals = words.groupBy("folder").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct"),
        F.min(F.struct((-F.col("files")).alias("less"), "word")).alias("top"))
    none = F.lit(0).cast("long")
    return files.groupBy("folder").agg(F.count(F.lit(1)).alias("file_count")).join(
        totals, "folder", "left").select(
        "folder", "file_count", F.coalesce("n", none).alias("word_count"),
        F.coalesce("distinct", none).alias("distinct_words"), F.col("top.word").alias("top_word"),
        F.coalesce(-F.col("top.less"), none).alias("top_word_files"))


def corpus_summary(lines: DataFrame, doc_col: str = "doc", text_col: str = "text") -> DataFrame:
    """One row: ``n_lines``, ``n_documents``, ``n_tokens``, ``n_words``, ``n_pairs``.

    The text is tokenized once: per-document counts are rolled up per word, and one
    global aggregate of those rows gives the token, vocabulary and pair totals. Lines
    and documents are counted from a scan of the document column alone. The two
    one-row aggregates, each with a partial step in every task, are stacked and folded
    into one row, all in a single job.
    """
    per_word = (
        word_count_by_doc(lines, doc_col, text_col)
        .groupBy("word")
        .agg(F.sum("n").alias("_occ"), F.count(F.lit(1)).alias("_docs"))
    )
    none = F.lit(None).cast("long")
    token_totals = per_word.agg(
        F.coalesce(F.sum("_occ"), F.lit(0)).cast("long").alias("n_tokens"),
        F.count(F.lit(1)).alias("n_words"),
        F.coalesce(F.sum("_docs"), F.lit(0)).cast("long").alias("n_pairs"),
    ).select(none.alias("n_lines"), none.alias("n_documents"), "n_tokens", "n_words", "n_pairs")
    line_totals = lines.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct(doc_col).alias("n_documents"),
    ).select("n_lines", "n_documents", none.alias("n_tokens"), none.alias("n_words"),
             none.alias("n_pairs"))
    columns = ["n_lines", "n_documents", "n_tokens", "n_words", "n_pairs"]
    return token_totals.unionByName(line_totals).agg(*[F.max(c).alias(c) for c in columns])
