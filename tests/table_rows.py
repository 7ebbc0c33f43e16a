"""Row readers for comparing Spark results with DuckDB: hashable cells, counted rows."""

from __future__ import annotations

import os
from collections import Counter


def normalize(value):
    """A hashable, comparable form of one cell from Spark or DuckDB."""
    if value is None:
        return None
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, float) and value.is_integer():
        return int(value)
    return value


def spark_rows(df, columns=None) -> Counter:
    columns = columns or df.columns
    return Counter(tuple(normalize(r[c]) for c in columns) for r in df.select(*columns).collect())


def duck_rows(con, sql: str, columns=None) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns] if columns else range(len(names))
    return Counter(tuple(normalize(row[i]) for i in idx) for row in rel.fetchall())


def duck_connection(tables_dir: str, names=("doc_lines", "doc_records", "documents", "benchmark")):
    import duckdb

    con = duckdb.connect()
    for name in names:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
