"""Plan checks: no table query evaluates Python, and global top k stays bounded."""

from __future__ import annotations

import inspect

import pytest

from wordtally.plans import corpus_queries

QUERIES = [name for name, fn in inspect.getmembers(corpus_queries, inspect.isfunction)
           if not name.startswith("_") and fn.__module__ == corpus_queries.__name__]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas",
                "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_in_plan(spark, sf0001, name):
    plan = _plan(getattr(corpus_queries, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("name", ["top_k", "top_k_by_occurrences", "top_k_large",
                                  "top_words_ascending", "top_k_documents"])
def test_top_k_is_take_ordered(spark, sf0001, name):
    assert "TakeOrderedAndProject" in _plan(getattr(corpus_queries, name)(spark, sf0001))


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(corpus_queries.word_count(spark, sf0001))
    assert "ReadSchema: struct<text:string>" in plan
    plan = _plan(corpus_queries.doc_frequency(spark, sf0001))
    assert "ReadSchema: struct<path:string,text:string>" in plan
