"""Streaming word statistics on Structured Streaming.

Every query reads a streaming DataFrame, keeps its running totals in Spark's state store
under ``checkpoint_dir`` (offsets, state and commits), and stores what changed in each
micro-batch in a result table through :mod:`wordtally.streaming.changelog`. A query that
stops, for any reason, is started again with the same checkpoint folder and result path:
it resumes after the last committed batch and replays an uncommitted one, which stores the
same rows again. The result therefore equals one pass over every row
read, whatever the batch sizes or restarts.

State is partitioned by the grouping key across ``spark.sql.shuffle.partitions`` state
store partitions (fixed for the life of a checkpoint), so a large vocabulary is spread
over the cluster; each micro-batch aggregates its rows partially before the exchange,
so a hot word sends one partial count per task. The state lies in RocksDB, outside of the
JVM heap, as it grows with the stream.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtally.functions.text import distinct_token_array, utc_day
from wordtally.operators.ranking import DEFAULT_K, top_k, with_rank
from wordtally.operators.tokenize import tokenize
from wordtally.operators.upsert import current_postings, upsert_postings
from wordtally.session import large_state, path_exists
from wordtally.streaming.changelog import (
    BATCH_COL,
    batch_path,
    changelog_writer,
    latest_values,
    read_batches,
    write_batch,
)


_TOP = "word string, doc_count long"


def _start(df: DataFrame, checkpoint_dir: str, foreach_batch, trigger: dict | None,
           output_mode: str = "update") -> StreamingQuery:
    writer = (
        df.writeStream
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(foreach_batch)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    with large_state(df.sparkSession):  # a stream takes its settings when it starts
        return writer.start()


# ---- running word counts ---------------------------------------------------------------

def stream_word_count(lines: DataFrame, checkpoint_dir: str, table_path: str,
                      text_col: str = "text", trigger: dict | None = None) -> StreamingQuery:
    """Keep ``(word, word_count)`` over every line of the stream up to date."""
    counts = tokenize(lines, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))
    return _start(counts, checkpoint_dir, changelog_writer(table_path), trigger)


def running_word_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """``(word, word_count)``: the counts a word-count stream has stored so far."""
    return latest_values(spark, table_path, ["word"], "word string, word_count long")


# ---- running document frequencies ------------------------------------------------------

def _doc_frequency_stream(lines: DataFrame, doc_col: str, text_col: str) -> DataFrame:
    # Each (word, doc) pair is kept once in the deduplication state, so a document that
    # arrives over several batches adds one to a word's count the first time only.
    pairs = (
        lines.filter(F.col(doc_col).isNotNull())
        .select(doc_col, F.explode(distinct_token_array(text_col)).alias("word"))
        .dropDuplicates(["word", doc_col])
    )
    return pairs.groupBy("word").agg(F.count(F.lit(1)).alias("doc_count"))


def stream_doc_frequency(lines: DataFrame, checkpoint_dir: str, table_path: str,
                         doc_col: str = "doc", text_col: str = "text",
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep ``(word, doc_count)``, distinct documents per word, up to date."""
    freq = _doc_frequency_stream(lines, doc_col, text_col)
    return _start(freq, checkpoint_dir, changelog_writer(table_path), trigger)


def running_doc_frequency(spark: SparkSession, table_path: str) -> DataFrame:
    """``(word, doc_count)``: the document frequencies a stream has stored so far."""
    return latest_values(spark, table_path, ["word"], "word string, doc_count long")


# ---- continuously published top-k -------------------------------------------------------

def stream_top_k(lines: DataFrame, checkpoint_dir: str, counts_path: str, top_path: str,
                 k: int = DEFAULT_K, doc_col: str = "doc", text_col: str = "text",
                 trigger: dict | None = None) -> StreamingQuery:
    """Publish the k words in the most documents after every micro-batch.

    Document counts only grow, so a word that did not change in a batch cannot pass one
    of the previous top k. The new top k is therefore the top k of the previous one and
    the batch's changed words: a merge of at most ``k`` plus the changed rows, never a
    scan of the whole vocabulary. Each published top k is stored under its batch id.
    """
    freq = _doc_frequency_stream(lines, doc_col, text_col)

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch, counts_path, batch_id)
        candidates = []
        for path in (batch_path(counts_path, batch_id), batch_path(top_path, batch_id - 1)):
            if path_exists(spark, path):  # batches are numbered without gaps
                candidates.append(spark.read.schema(_TOP).parquet(path))
        if candidates:
            best = reduce(DataFrame.union, candidates).groupBy("word").agg(
                F.max("doc_count").alias("doc_count"))
            write_batch(top_k(best, "doc_count", k), top_path, batch_id)

    return _start(freq, checkpoint_dir, publish, trigger)


def current_top_k(spark: SparkSession, top_path: str) -> DataFrame:
    """``(word, doc_count)``: the top k published by the latest batch."""
    stored = read_batches(spark, top_path, _TOP)
    latest = stored.agg(F.max(BATCH_COL)).first()[0]
    return stored.where(F.col(BATCH_COL) == latest).select("word", "doc_count").distinct()


# ---- top words of the last hours ------------------------------------------------------------

_SEEN = "word string, doc string, latest timestamp, day date"


def stream_recent_top_words(lines: DataFrame, checkpoint_dir: str, seen_path: str, top_path: str,
                            hours: int = 168, k: int = DEFAULT_K, time_col: str = "modified_at",
                            doc_col: str = "doc", text_col: str = "text",
                            trigger: dict | None = None) -> StreamingQuery:
    """Publish, after every micro-batch, the k words in the most documents of the last ``hours``.

    The hours end at the newest time of any line read, blank ones included. A line counts however
    late it arrives, as long as its own time lies within them. The state keeps the latest time of
    each word in each document and day, and drops days that have passed out of the hours. A batch
    stores what changed by day and reads only the days that still count, so its cost does not
    grow with the age of the stream or of a backlog.
    """
    words = (
        lines.withWatermark(time_col, f"{int(hours)} hours")
        .select(time_col, F.col(doc_col).alias("doc"),
                F.explode_outer(distinct_token_array(text_col)).alias("word"))
        .groupBy(F.window(time_col, "1 day").alias("_w"), "word", "doc")
        .agg(F.max(time_col).alias("latest"))
        .select("word", "doc", "latest", utc_day("_w.start").alias("day"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The newest time only grows, so what this batch leaves behind never counts again.
        changed = batch.persist()
        newest = F.lit(changed.agg(F.max("latest")).first()[0]).cast("timestamp")
        recent = changed.where(F.col("latest") > newest - F.expr(f"INTERVAL {int(hours)} HOURS"))
        recent.write.mode("append").partitionBy("day").parquet(seen_path)  # repeats change nothing
        changed.unpersist()
        seen = spark.read.schema(_SEEN).parquet(seen_path)
        newest = seen.where(F.col("day") == seen.agg(F.max("day")).first()[0]).agg(
            F.max("latest").alias("newest")).first()["newest"]
        if newest is None:
            return
        oldest = F.lit(newest) - F.expr(f"INTERVAL {int(hours)} HOURS")
        recent = seen.where((F.col("day") >= utc_day(oldest)) & (F.col("latest") > oldest))
        pairs = recent.where("word IS NOT NULL AND doc IS NOT NULL").select("word", "doc").distinct()
        best = top_k(pairs.groupBy("word").agg(F.count(F.lit(1)).alias("doc_count")), "doc_count", k)
        nothing = spark.createDataFrame([(None, 0)], _TOP)  # shows that the batch ran, without words too
        write_batch(best.union(nothing), top_path, batch_id)

    return _start(words, checkpoint_dir, publish, trigger)


def recent_top_words(spark: SparkSession, top_path: str) -> DataFrame:
    """``(word, doc_count, rank)``: the recent top words published by the latest batch."""
    return with_rank(current_top_k(spark, top_path).where("word IS NOT NULL"))


# ---- windowed counts by event time --------------------------------------------------------

def _windowed_counts(lines: DataFrame, time_col: str, text_col: str, window: str,
                     lateness: str | None) -> DataFrame:
    if lateness:
        lines = lines.withWatermark(time_col, lateness)
    return (
        tokenize(lines, text_col, keep=[time_col])
        .groupBy(F.window(time_col, window).alias("_w"), "word")
        .agg(F.count(F.lit(1)).alias("word_count"))
        .select(F.col("_w.start").alias("window_start"), "word", "word_count")
    )


def stream_windowed_word_count(lines: DataFrame, checkpoint_dir: str, table_path: str,
                               time_col: str = "modified_at", text_col: str = "text",
                               window: str = "1 hour", allowed_lateness: str | None = None,
                               trigger: dict | None = None) -> StreamingQuery:
    """Keep ``(window_start, word, word_count)`` per tumbling window of event time.

    With no ``allowed_lateness`` every row counts in its window however late it arrives,
    and the state keeps every window. Passing a lateness (such as ``"30 days"``) bounds
    the state: windows older than the watermark are dropped from it, and so are rows
    arriving for them.
    """
    counts = _windowed_counts(lines, time_col, text_col, window, allowed_lateness)
    return _start(counts, checkpoint_dir, changelog_writer(table_path),
                  trigger)


def stream_late_rows_dropped(lines: DataFrame, checkpoint_dir: str, table_path: str,
                             lateness: str = "1 day", time_col: str = "modified_at",
                             text_col: str = "text", window: str = "1 hour",
                             trigger: dict | None = None) -> StreamingQuery:
    """Hourly word counts that drop rows arriving after the watermark.

    The watermark trails the latest event time seen by ``lateness``; a row whose window
    ends before it is not counted, and closed windows leave the state.
    """
    counts = _windowed_counts(lines, time_col, text_col, window, lateness)
    return _start(counts, checkpoint_dir, changelog_writer(table_path),
                  trigger)


def windowed_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """``(window_start, word, word_count)``: what a windowed stream has stored so far."""
    return latest_values(spark, table_path, ["window_start", "word"],
                         "window_start timestamp, word string, word_count long")


# ---- document versions upserted into a stored index -----------------------------------------

def stream_records_upsert(records: DataFrame, checkpoint_dir: str, index_path: str,
                          id_col: str = "doc_id", version_col: str = "version",
                          body_col: str = "body",
                          trigger: dict | None = None) -> StreamingQuery:
    """Upsert every micro-batch of document versions into the postings at ``index_path``.

    Only a document's highest version counts; an older or repeated version changes
    nothing. An upsert is idempotent, so a replayed batch leaves the table as it was.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_postings(batch, index_path, id_col, version_col, body_col)

    rows = records.select(id_col, version_col, body_col)
    return _start(rows, checkpoint_dir, upsert, trigger, output_mode="append")


def postings_doc_frequency(spark: SparkSession, index_path: str,
                           id_col: str = "doc_id") -> DataFrame:
    """``(word, doc_count)``: documents per word in the stored postings."""
    return (
        current_postings(spark, index_path, id_col)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("doc_count"))
    )
