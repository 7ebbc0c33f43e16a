"""Read a folder of text files as lines.

The scan follows the line-reader rules of Hadoop text input, which Spark's text source
implements: lines end at LF, CR or CRLF; a final line end adds no empty line; a leading
UTF-8 byte order mark is dropped; ``.gz`` files are unpacked by extension. On top of
that the scan:

* skips every file whose base name starts with ``_`` or ``.`` (Spark's listing skips most
  of them, but not, for example, ``_a=b``);
* reads only files directly in the folder, unless ``recursive``;
* names each document by the file's base name, unchanged, or by its path relative to
  the folder;
* replaces ill-formed UTF-8 with U+FFFD.

Large uncompressed files are split across tasks by Spark; a ``.gz`` file is read by one
task, as gzip cannot be split.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.text import base_name, is_hidden_name, valid_text

BASE_NAME = "base_name"
RELATIVE_PATH = "relative_path"
# Longer than any file's age, so that a stream also reads files that land with an old
# modification time. Spark's default drops those older than a week.
_ANY_AGE = "36500d"


def _decoded(uri: Column) -> Column:
    # Spark's file metadata percent-encodes names ("a b%" -> "a%20b%25") and keeps "+".
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def folder_uri_path(spark: SparkSession, folder: str) -> str:
    """The percent-encoded path part of the folder's qualified URI, with a final ``/``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toUri().getRawPath().rstrip("/") + "/"


def _below(folder_prefix: str) -> Column:
    """A line's encoded file path without scheme, authority and the folder's own path."""
    path = F.regexp_replace(F.col("_metadata.file_path"), r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?", "")
    return F.substring(path, len(folder_prefix) + 1, 1 << 30)


def read_lines(spark: SparkSession, folder: str, recursive: bool = False,
               document: str = BASE_NAME, subfolders: list[str] | None = None) -> DataFrame:
    """``(doc, line)``: one row per line of every readable file in ``folder``.

    ``document`` is ``"base_name"`` (the default; same-named files in different
    subfolders are one document) or ``"relative_path"``. With ``subfolders``, only these
    folders below ``folder`` are listed and read.
    """
    prefix = folder_uri_path(spark, folder)
    # The recursive lookup keeps Spark from taking subfolders such as year=2026 for the
    # partitions of a table, which would hide the files beside them. The filter on the file
    # path drops other files before they are opened.
    folders = [f"{folder.rstrip('/')}/{s}" for s in subfolders] if subfolders else [folder]
    literal = [re.sub(r"([{}\[\]*?\\])", r"\\\1", f) for f in folders]
    raw = spark.read.format("text").option("recursiveFileLookup", "true").load(literal)
    if not recursive:
        raw = raw.where(~F.contains(_below(prefix), F.lit("/")))
    return lines_of(raw, document, prefix)


def stream_lines(spark: SparkSession, watch_path: str, max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A stream of ``(doc, line)`` rows over files landing in ``watch_path``.

    ``watch_path`` may be a glob such as ``landing/*``: files directly inside every
    matching folder are read, each once, oldest first. Documents are base names.

    A micro-batch takes all files that wait, or at most so many files or bytes (not both). Prefer
    bytes for small files: every batch has a fixed cost, whatever it reads.
    """
    reader = spark.readStream.format("text").option("maxFileAge", _ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(int(max_bytes_per_trigger)))
    return lines_of(reader.load(watch_path), BASE_NAME)


def lines_of(raw: DataFrame, document: str = BASE_NAME,
             folder_prefix: str | None = None) -> DataFrame:
    """``(doc, line)`` from the rows of Spark's text source, batch or streaming.

    Drops hidden files and names each line's document; ``folder_prefix`` (the encoded
    path part of the folder's URI, see :func:`folder_uri_path`) is needed for relative
    paths.
    """
    uri = F.col("_metadata.file_path")
    path = _decoded(uri)
    name = base_name(path)
    if document == BASE_NAME:
        doc = name
    elif document == RELATIVE_PATH:
        if folder_prefix is None:
            raise ValueError("relative paths need the folder's prefix")
        doc = _decoded(_below(folder_prefix))
    else:
        raise ValueError(f"document must be {BASE_NAME!r} or {RELATIVE_PATH!r}, not {document!r}")
    return (
        raw.select(doc.alias("doc"), name.alias("_name"), valid_text("value").alias("line"))
        .filter(~is_hidden_name("_name"))
        .drop("_name")
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, size)``: every file under ``folder`` at any depth, hidden ones included.

    ``path`` is relative to the folder and ``/``-separated. The listing is file-system
    metadata gathered on the Spark driver, as Spark's own file index does. It lists folder by
    folder, as Hadoop's recursive listing also asks for each file's owner and permissions, which
    starts a process per file on a local file system.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = fs.makeQualified(root).toUri().getPath().rstrip("/") + "/"
    found, folders = [], [root]
    while folders:
        for status in fs.listStatus(folders.pop()):
            path = status.getPath()
            if status.isDirectory():
                folders.append(path)
                continue
            full = path.toUri().getPath()
            found.append((full[len(prefix):] if full.startswith(prefix) else full, status.getLen()))
    return spark.createDataFrame(found, "path string, size long")


def scan_report(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, skipped, n_lines)`` for every file under ``folder``.

    ``skipped`` is ``'hidden'`` for base names starting with ``_`` or ``.``, else
    ``'subfolder'`` for files below the top level, else null; ``n_lines`` counts the
    lines the top-level scan reads (0 for skipped and empty files).
    """
    files = list_files(spark, folder)
    read = (
        read_lines(spark, folder, recursive=False, document=RELATIVE_PATH)
        .groupBy(F.col("doc").alias("path"))
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    skipped = (
        F.when(is_hidden_name(base_name("path")), F.lit("hidden"))
        .when(F.col("path").contains("/"), F.lit("subfolder"))
    )
    return (
        files.join(read, "path", "left")
        .select(
            "path",
            skipped.alias("skipped"),
            F.when(skipped.isNull(), F.coalesce("n_lines", F.lit(0)))
            .otherwise(F.lit(0)).cast("long").alias("n_lines"),
        )
    )
