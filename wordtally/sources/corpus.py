"""Turn the corpus tables into ``(doc, text)`` corpora for the operators.

Three shapes arrive: lines of text files (``doc_lines``: file_id, path, line_no, text,
modified_at, read_at), one row per version of a document (``doc_records``: doc_id,
version, title, body, lang, updated_at, ingested_at), and a shared table of documents
(``documents``: doc_id, text, ...). Each helper is a projection, so the Parquet scan
reads only the columns the query needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.text import base_name


def read_table(spark: SparkSession, tables_dir: str, name: str,
               tasks: int | None = None) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``.

    Spark reads at least one row group per task. For a table stored as a few large row groups,
    ``tasks`` moves the rows to so many tasks first; it costs a shuffle of all columns used.
    """
    table = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return table.repartition(tasks) if tasks else table


def lines_by_base_name(doc_lines: DataFrame, path_col: str = "path",
                       text_col: str = "text") -> DataFrame:
    """``(doc, text)``: each line tagged with its file's base name.

    Equal base names in any folder, and every version of a path, are one document.
    """
    return doc_lines.select(base_name(path_col).alias("doc"), F.col(text_col).alias("text"))


def lines_by_path(doc_lines: DataFrame, path_col: str = "path",
                  text_col: str = "text") -> DataFrame:
    """``(doc, text)``: each line tagged with its file's full path."""
    return doc_lines.select(F.col(path_col).alias("doc"), F.col(text_col).alias("text"))


def record_bodies(doc_records: DataFrame, id_col: str = "doc_id",
                  body_col: str = "body") -> DataFrame:
    """``(doc_id, text)``: one row per document version; titles are not read."""
    return doc_records.select(F.col(id_col), F.col(body_col).alias("text"))
