"""Approximate queries stay within their error bounds of the exact values DuckDB computes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from wordtally.operators.approx import approx_top_k
from wordtally.plans import corpus_queries as cq

TOK = (r"WITH tok AS (SELECT regexp_extract(path, '[^/]*$') AS doc, "
       r"unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM doc_lines) ")


@pytest.fixture(scope="module")
def exact(data_root):
    import duckdb

    tables = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.sql(f"CREATE VIEW doc_lines AS SELECT * FROM read_parquet("
            f"'{os.path.join(tables, 'doc_lines.parquet')}')")
    doc_freq = dict(con.sql(TOK + "SELECT word, count(DISTINCT doc) FROM tok GROUP BY word")
                    .fetchall())
    occ = dict(con.sql(TOK + "SELECT word, count(*) FROM tok GROUP BY word").fetchall())
    n_docs = con.sql("SELECT count(DISTINCT regexp_extract(path, '[^/]*$')) FROM doc_lines"
                     ).fetchall()[0][0]
    con.close()
    return tables, doc_freq, occ, n_docs


def _c100(counts):
    ranked = sorted(counts.items(), key=lambda t: (-t[1], t[0]))
    return ranked[min(99, len(ranked) - 1)][1]


def test_distinct_words(spark, exact):
    tables, doc_freq, _, n_docs = exact
    row = cq.approx_distinct_words(spark, tables).first()
    assert abs(row["n_words_est"] - len(doc_freq)) <= 0.03 * len(doc_freq)
    assert abs(row["n_documents_est"] - n_docs) <= 0.03 * n_docs


def test_doc_frequency(spark, exact):
    tables, doc_freq, _, _ = exact
    est = {r["word"]: r["doc_count_est"] for r in cq.approx_doc_frequency(spark, tables).collect()}
    assert set(est) == set(doc_freq)
    errors = sorted(abs(est[w] - n) / n for w, n in doc_freq.items())
    assert errors[int(0.95 * len(errors))] <= 0.05 and errors[-1] <= 0.15


def test_top_k_by_documents(spark, exact):
    tables, doc_freq, _, n_docs = exact
    top = {r["word"]: r["doc_count_est"] for r in cq.approx_top_k(spark, tables).collect()}
    c100, slack = _c100(doc_freq), 0.01 * n_docs
    assert len(top) == min(100, len(doc_freq))
    assert all(doc_freq[w] >= c100 - slack and abs(n - doc_freq[w]) <= slack
               for w, n in top.items())
    assert all(w in top for w, n in doc_freq.items() if n > c100 + slack)


def test_top_k_by_occurrences(spark, exact):
    tables, _, occ, _ = exact
    top = {r["word"]: r["word_count_est"]
           for r in cq.approx_top_k_by_occurrences(spark, tables).collect()}
    c100, slack = _c100(occ), 0.001 * sum(occ.values())
    assert len(top) == min(100, len(occ))
    assert all(occ[w] >= c100 - slack and abs(n - occ[w]) <= slack for w, n in top.items())
    assert all(w in top for w, n in occ.items() if n > c100 + slack)


def test_top_k_of_documents_with_thousands_of_words(spark):
    """Document d of 200 holds the words 0 to 20 d, over two rows that repeat each other."""
    words = F.transform(F.sequence(F.lit(0), F.col("id") * 20), lambda i: i.cast("string"))
    half = spark.range(200).select(F.col("id").alias("doc"), F.array_join(words, " ").alias("text"))
    top = {int(r["word"]): r["doc_count_est"] for r in approx_top_k(half.union(half), k=50).collect()}
    assert len(top) == 50
    assert all(abs(n - (200 - -(-word // 20))) <= 2 for word, n in top.items())
    assert min(200 - -(-word // 20) for word in top) >= 197 - 2


def test_top_k_of_nothing(spark):
    empty = spark.createDataFrame([], "doc string, text string")
    assert approx_top_k(empty).collect() == []
