"""Result sinks: unquoted ``word<TAB>count`` text and reusable Parquet tables.

Text results use Spark's text writer, never CSV: tokens cannot hold a TAB or line end,
so ``word<TAB>count<LF>`` is lossless without quoting.

Every result is first written, with Spark's commit protocol, to a new staging folder
beside the output path, and only a complete result is renamed onto the output path. So
the output path holds either nothing or a whole result: a run stopped part way leaves
only its staging folder, and a restart writes the result afresh, each row once. An
existing output fails the job unless overwriting is asked; an overwritten result is
moved aside to ``<output>.replaced-<id>``, never deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.session import checkpoint_root

BYTE_ORDER_MARK = "\ufeff"


class OutputExistsError(FileExistsError):
    """The output path already exists and overwriting was not asked."""


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def check_target(spark: SparkSession, path: str, overwrite: bool) -> None:
    fs, hp = _fs_and_path(spark, path)
    if fs.exists(hp) and not overwrite:
        raise OutputExistsError(f"output path exists: {path}")


def _staging_path(path: str) -> str:
    return f"{path.rstrip('/')}.staging-{uuid.uuid4().hex}"


def _commit(spark: SparkSession, staged: str, path: str, overwrite: bool) -> None:
    """Rename the complete result at ``staged`` onto ``path``."""
    jvm = spark.sparkContext._jvm
    fs, target = _fs_and_path(spark, path)
    if fs.exists(target):
        if not overwrite:
            raise OutputExistsError(f"output path exists: {path}")
        aside = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}.replaced-{uuid.uuid4().hex}")
        if not fs.rename(target, aside):
            raise OSError(f"could not move the old result aside: {path}")
    parent = target.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staged), target):
        raise OSError(f"could not move the result into place: {path}")


def _write_result(df_writer_fn, spark: SparkSession, path: str, overwrite: bool) -> str:
    check_target(spark, path, overwrite)
    staged = _staging_path(path)
    df_writer_fn(staged)
    _commit(spark, staged, path, overwrite)
    return path


def tsv_lines(df: DataFrame, key_col: str, value_col: str) -> Column:
    """The ``key<TAB>value`` text of one result row."""
    return F.concat_ws("\t", F.col(key_col), F.col(value_col).cast("string"))


def write_tsv(df: DataFrame, path: str, key_col: str = "word", value_col: str = "word_count",
              order_by: list[Column] | None = None, overwrite: bool = False,
              single_file: bool = False) -> str:
    """Write ``key<TAB>value`` lines, no header or quoting, in ``order_by`` order.

    With an order the rows are range-partitioned and sorted, so the part files read in
    name order are globally sorted. ``single_file`` writes exactly one data file: the
    sort still runs in parallel, is materialized in the checkpoint folder, and one task
    then streams the sorted partitions into the file.
    """
    spark = df.sparkSession
    check_target(spark, path, overwrite)
    out = df.select(tsv_lines(df, key_col, value_col).alias("value"), *(
        [c.alias(f"_o{i}") for i, c in enumerate(order_by)] if order_by else []))
    if order_by:
        keys = [f"_o{i}" for i in range(len(order_by))]
        out = out.orderBy(*keys)
        if single_file:
            checkpoint_root(spark)
            out = out.checkpoint(eager=True).coalesce(1)
    elif single_file:
        out = out.coalesce(1)
    # Readers take a byte order mark at the start of a file for a sign and drop it. A first line
    # that begins with this character gets another one before it.
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    marked = first & F.col("value").startswith(BYTE_ORDER_MARK)
    out = out.select(F.when(marked, F.concat(F.lit(BYTE_ORDER_MARK), "value")).otherwise(
        F.col("value")).alias("value"))
    return _write_result(lambda staged: out.write.option("maxRecordsPerFile", 0).text(staged), spark,
                         path, overwrite)


def read_tsv(spark: SparkSession, path: str, key_col: str = "word",
             value_col: str = "word_count") -> DataFrame:
    """Read ``key<TAB>value`` lines back as ``(key STRING, value BIGINT)``.

    What :func:`write_tsv` wrote is read back unchanged.
    """
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(path).select(
        parts.getItem(0).alias(key_col), parts.getItem(1).cast("long").alias(value_col)
    )


def save_table(df: DataFrame, path: str, overwrite: bool = False) -> str:
    """Store a typed result as Parquet at ``path`` for a later job, under the same rules."""
    return _write_result(lambda staged: df.write.parquet(staged), df.sparkSession, path,
                         overwrite)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Reload a table stored by :func:`save_table`, with its stored schema."""
    return spark.read.parquet(path)
