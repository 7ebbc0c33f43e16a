"""Parts of stored tables, daily loads, month comparisons and version changes on small rows."""

from __future__ import annotations

import os

import pytest

from wordtally.operators.ranking import compare_months
from wordtally.plans.jobs import daily_word_counts, run_word_count_daily
from wordtally.sources import loads
from wordtally.sources.loads import read_parts, save_parts


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_part_is_replaced_alone_and_may_become_empty(spark, tmp_dir):
    table, columns = f"{tmp_dir}/table", "word string"
    rows = spark.createDataFrame([("a", "1"), ("b", "2")], "word string, day string")
    assert read_parts(spark, table, "day", columns).collect() == []
    save_parts(rows, table, "day", ["1", "2"])
    save_parts(spark.createDataFrame([("c", "2"), ("d", "2")], rows.schema), table, "day", ["2"])
    assert _rows(read_parts(spark, table, "day", columns)) == [("a", "1"), ("c", "2"), ("d", "2")]
    save_parts(rows.limit(0), table, "day", ["2"])
    assert _rows(read_parts(spark, table, "day", columns)) == [("a", "1")]


def test_a_load_that_stopped_changes_nothing(spark, tmp_dir, monkeypatch):
    table = f"{tmp_dir}/table"
    rows = spark.createDataFrame([("a", "1")], "word string, day string")
    save_parts(rows, table, "day", ["1"])

    def stop(path):
        raise KeyboardInterrupt("stopped before the load was finished")

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(loads, "_loads_path", stop)
        save_parts(rows.selectExpr("'b' AS word", "day"), table, "day", ["1"])
    assert spark.read.parquet(f"{table}/rows").count() == 2
    assert _rows(read_parts(spark, table, "day", "word string")) == [("a", "1")]


def test_days_load_again_without_touching_others(spark, tmp_dir):
    def land(day, name, text):
        path = f"{tmp_dir}/in/landed_on={day}/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as file:
            file.write(text)

    land("2026-01-01", "a.txt", "x y x")
    land("2026-01-02", "deep/er/b.txt", "y")
    land("2026-01-02", ".cache/c.txt", "hidden")
    table = f"{tmp_dir}/counts"
    assert _rows(daily_word_counts(spark, table)) == []
    run_word_count_daily(spark, f"{tmp_dir}/in", table, ["2026-01-02", "2026-01-01"])
    land("2026-01-01", "a.txt", "z")
    land("2026-01-02", "deep/er/b.txt", "not loaded again")
    run_word_count_daily(spark, f"{tmp_dir}/in", table, ["2026-01-01"])
    assert [(str(d), w, n) for d, w, n in _rows(daily_word_counts(spark, table))] == [
        ("2026-01-01", "z", 1), ("2026-01-02", "y", 1)]


def test_a_month_without_words_breaks_the_comparison(spark):
    counts = spark.createDataFrame(
        [("2026-01-01", "a", 3), ("2026-01-01", "b", 2), ("2026-02-01", "b", 5),
         ("2026-02-01", "a", 1), ("2026-04-01", "a", 1)],
        "month string, word string, doc_count long").selectExpr("date(month) month", "word",
                                                               "doc_count")
    got = {(str(m), w): (n, r, p) for m, w, n, r, p in compare_months(counts, 1).collect()}
    assert got == {("2026-01-01", "a"): (3, 1, None), ("2026-02-01", "b"): (5, 1, None),
                   ("2026-02-01", "a"): (1, None, 1), ("2026-04-01", "a"): (1, 1, None)}
