"""Stored tables made of parts, such as runs or days, each of which can be loaded again.

A load appends its rows with the load's id as a column, and then one row per part to a table of
finished loads. Readers keep the rows of each part's newest finished load. So loading a part again
replaces exactly its rows, also by none, and a load that stopped part way is never seen. Nothing is
listed, renamed or deleted, whatever the number of parts.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from wordtally.session import path_exists

LOAD_COL = "load_id"


def _rows_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}/rows"


def _loads_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}/finished"


def save_parts(rows: DataFrame, table_path: str, key: str, values: Iterable[str]) -> None:
    """Store ``rows`` in place of all earlier rows of the parts ``values``.

    ``rows`` holds the text column ``key`` with these values; a part without rows becomes empty. If
    two loads of a part overlap in time, the one that began later counts.
    """
    spark = rows.sparkSession
    load = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    rows.selectExpr("*", f"'{load}' AS {LOAD_COL}").write.mode("append").parquet(_rows_path(table_path))
    finished = spark.createDataFrame([(v, load) for v in values], f"`{key}` string, {LOAD_COL} string")
    finished.coalesce(1).write.mode("append").parquet(_loads_path(table_path))


def read_parts(spark: SparkSession, table_path: str, key: str, columns: str) -> DataFrame:
    """The current rows of every part: ``columns`` (as DDL) and the text column ``key``."""
    schema = f"{columns}, `{key}` string, {LOAD_COL} string"
    if not path_exists(spark, _loads_path(table_path)):
        return spark.createDataFrame([], schema).drop(LOAD_COL)
    newest = (spark.read.schema(f"`{key}` string, {LOAD_COL} string").parquet(_loads_path(table_path))
              .groupBy(key).agg({LOAD_COL: "max"}).toDF(key, LOAD_COL))
    rows = spark.read.schema(schema).parquet(_rows_path(table_path))
    current = rows.join(newest, [key, LOAD_COL], "left_semi")
    return current.select(*[c for c in rows.columns if c != LOAD_COL])
