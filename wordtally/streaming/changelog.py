"""Result tables for streaming queries that only grow and hold each batch's changes once.

A streaming aggregation in update mode emits, per micro-batch, only the keys whose value
changed, with their new totals. :func:`write_batch` appends them with the batch's number. When a
batch runs again after a failure (Structured Streaming replays a batch that was not committed to
the checkpoint), it appends the same rows again. That changes nothing, as readers take one row
per key, that of the highest batch. No batch looks at what earlier ones have stored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.session import path_exists

BATCH_COL = "batch_id"


def batch_path(table_path: str, batch_id: int) -> str:
    """The folder of one batch; it does not exist if the batch had no rows."""
    return f"{table_path.rstrip('/')}/{BATCH_COL}={int(batch_id)}"


def write_batch(batch: DataFrame, table_path: str, batch_id: int) -> None:
    """Append the rows of ``batch`` to the table, under the number ``batch_id``."""
    batch.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("long")).write.mode("append").partitionBy(
        BATCH_COL).parquet(table_path)


def changelog_writer(table_path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores each micro-batch with :func:`write_batch`."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table_path, batch_id)

    return write


def read_batches(spark: SparkSession, table_path: str, columns: str) -> DataFrame:
    """All stored rows: ``columns`` (as DDL) and ``batch_id``; none before the first batch."""
    schema = f"{columns}, {BATCH_COL} long"
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_path)


def latest_values(spark: SparkSession, table_path: str, keys: Sequence[str],
                  columns: str) -> DataFrame:
    """``columns`` (as DDL) of a table with the keys ``keys``: per key, its latest batch's row."""
    stored = read_batches(spark, table_path, columns)
    values = [c for c in stored.columns if c not in (*keys, BATCH_COL)]
    newest = F.max_by(F.struct(*values), F.col(BATCH_COL))
    return stored.groupBy(*keys).agg(newest.alias("_v")).select(*keys, "_v.*")
