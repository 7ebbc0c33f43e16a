"""Helpers shared by the operators of this package: tables, stored results, Arrow columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordtally.session import scratch_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table in the shared checkpoint folder and read from there.

    Cuts the lineage: whatever is computed from the result never runs ``df`` again, also
    after an executor is lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_column(df: DataFrame, column: str, added: str,
               start: Callable[[], Callable[[pa.Array], list[pa.Array]]],
               keep: list[str] | None = None, rows: int = 256) -> DataFrame:
    """The columns ``keep`` of ``df`` (all by default) plus columns computed from ``column``.

    ``added`` declares the new columns as DDL; columns of ``df`` with these names are
    replaced. ``start`` runs once in a task and returns the function that maps an Arrow
    array to the new arrays. It gets at most ``rows`` values at a time, which bounds the
    memory of a task whatever the size of Spark's batches.
    """
    new = StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in names]
    source = df.select(*[df[c] for c in kept], df[column].alias("__input"))
    schema = StructType(source.schema.fields[:-1] + new.fields)

    def run(batches):
        work = start()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                arrays = [*part.columns[:-1], *work(part.columns[-1])]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return source.mapInArrow(run, schema)


def map_rows(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterable[list[dict]]],
             columns: str) -> DataFrame:
    """``work`` over the Arrow batches of every partition; it yields lists of rows as dicts.

    ``columns`` declares the result as DDL.
    """
    schema = to_arrow_schema(StructType.fromDDL(columns))
    return df.mapInArrow(lambda batches: (pa.RecordBatch.from_pylist(rows, schema=schema)
                                          for rows in work(batches)), columns)
