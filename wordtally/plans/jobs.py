"""End-to-end jobs: read an input folder, compute, write a result folder.

* :func:`run_word_count` -- every word and its occurrences, as ``word<TAB>count`` lines
  sorted by word.
* :func:`run_top_words` -- the k words found in the most files (default 100), as
  ``word<TAB>doc_count`` lines with the lowest count first and the best word last. It
  can leave a reusable table behind: the inverted index (``via="index"``) or the
  document frequencies (``via="counts"``); all routes return the same rows.
* :func:`run_word_count_table` -- word counts of any text column, stored as Parquet.
* :func:`run_word_count_daily` -- word counts per day of dated input folders, kept in a table
  where any day can be loaded again.

Each job is one or two Spark actions; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators.counts import doc_frequency, word_count
from wordtally.operators.index import block_lengths, posting_blocks
from wordtally.operators.ranking import DEFAULT_K, top_k
from wordtally.operators.tokenize import tokenize
from wordtally.sources.files import BASE_NAME, RELATIVE_PATH, read_lines
from wordtally.sources.loads import read_parts, save_parts
from wordtally.sources.sinks import check_target, load_table, save_table, write_tsv

VIA_INDEX = "index"
VIA_COUNTS = "counts"
DAY_COL = "landed_on"


def run_word_count(spark: SparkSession, input_dir: str, output_dir: str,
                   overwrite: bool = False, single_file: bool = False,
                   recursive: bool = False) -> str:
    """Count every word in the files of ``input_dir``; write sorted TSV to ``output_dir``."""
    lines = read_lines(spark, input_dir, recursive=recursive)
    counts = word_count(lines, text_col="line")
    return write_tsv(counts, output_dir, "word", "word_count", order_by=[F.col("word")],
                     overwrite=overwrite, single_file=single_file)


def top_words_from_lines(lines: DataFrame, k: int = DEFAULT_K, via: str | None = None,
                         table_path: str | None = None, overwrite: bool = False,
                         doc_col: str = "doc", text_col: str = "line") -> DataFrame:
    """The top-k ``(word, doc_count)`` of a line corpus, optionally through a stored table.

    ``via="index"`` stores the inverted index at ``table_path``, with the sorted documents of each
    word in blocks of a bounded size, and ranks from the lengths of these; ``via="counts"`` stores ``(word, doc_count)`` and
    ranks from it; ``None`` ranks in the same plan that counts.
    """
    spark = lines.sparkSession
    if via is None:
        freq = doc_frequency(lines, doc_col, text_col)
    elif via == VIA_INDEX:
        save_table(posting_blocks(lines, doc_col, text_col), _need(table_path), overwrite)
        freq = block_lengths(load_table(spark, table_path))
    elif via == VIA_COUNTS:
        save_table(doc_frequency(lines, doc_col, text_col), _need(table_path), overwrite)
        freq = load_table(spark, table_path)
    else:
        raise ValueError(f"via must be None, {VIA_INDEX!r} or {VIA_COUNTS!r}, not {via!r}")
    return top_k(freq, "doc_count", k)


def run_top_words(spark: SparkSession, input_dir: str, output_dir: str, k: int = DEFAULT_K,
                  via: str | None = None, table_path: str | None = None,
                  overwrite: bool = False, recursive: bool = False,
                  document: str = BASE_NAME) -> str:
    """Write the k words in the most files of ``input_dir``, lowest count first."""
    check_target(spark, output_dir, overwrite)
    lines = read_lines(spark, input_dir, recursive=recursive, document=document)
    # A table without an output is left from a run that stopped: it is built anew, and the
    # old one moved aside.
    top = top_words_from_lines(lines, k, via, table_path, overwrite=True)
    return write_top_words(top, output_dir, overwrite)


def write_top_words(top: DataFrame, output_dir: str, overwrite: bool = False) -> str:
    """Write a bounded ranking as ``word<TAB>doc_count`` lines, lowest count first."""
    return write_tsv(top, output_dir, "word", "doc_count",
                     order_by=[F.col("doc_count"), F.col("word")], overwrite=overwrite)


def run_word_count_table(corpus: DataFrame, table_path: str, text_col: str = "text",
                         overwrite: bool = False) -> str:
    """Count the words of ``text_col`` over every row and store them as Parquet."""
    return save_table(word_count(corpus, text_col), table_path, overwrite)


def run_word_count_daily(spark: SparkSession, input_dir: str, table_path: str,
                         days: list[str]) -> None:
    """Count the words of each day's files and replace these days in the table.

    The files of the day ``2026-01-31`` are those at any depth in ``landed_on=2026-01-31`` below
    ``input_dir``. Files in folders with a name starting with ``_`` or ``.`` are skipped, as
    are hidden files. All days are counted in one job that reads no other day's folder. Other
    days in the table stay as they are, so days can be loaded in any order, together or again.
    """
    if not days:
        return
    lines = read_lines(spark, input_dir, recursive=True, document=RELATIVE_PATH,
                       subfolders=[f"{DAY_COL}={day}" for day in sorted(set(days))])
    day = F.regexp_extract("doc", f"^{DAY_COL}=([^/]*)/", 1)
    visible = lines.where(~F.col("doc").rlike("(^|/)[_.]")).select(day.alias(DAY_COL), "line")
    counts = (tokenize(visible, "line", keep=[DAY_COL]).groupBy(DAY_COL, "word")
              .agg(F.count(F.lit(1)).alias("word_count")))
    save_parts(counts, table_path, DAY_COL, sorted(set(days)))


def daily_word_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """``(landed_on, word, word_count)``: the table kept by :func:`run_word_count_daily`."""
    stored = read_parts(spark, table_path, DAY_COL, "word string, word_count long")
    return stored.select(F.col(DAY_COL).cast("date").alias(DAY_COL), "word", "word_count")


def _need(table_path: str | None) -> str:
    if not table_path:
        raise ValueError("a table_path is needed to store the intermediate table")
    return table_path
