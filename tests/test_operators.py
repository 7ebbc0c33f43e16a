"""Operators on small tables built by the tests, including null, blank and repeated rows."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wordtally.operators import approx, counts, incremental, index, ranking, upsert
from wordtally.operators.tokenize import tokenize

TOKEN = re.compile(r"[^ \t\n\r\f]+")

# Made-up lines: a document spread over several rows, blank and null text, a null document.
LINES = [
    ("a", "red fish red"),
    ("a", "red Fish"),
    ("b", "  blue\tfish"),
    ("b", ""),
    ("b", '"sea red,'),
    ("c", "fish blue sea"),
    ("d", None),
    ("e", "   "),
    (None, "ghost words"),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "doc string, text string")


def _brute(rows):
    wc, docs = Counter(), {}
    for doc, text in rows:
        for w in TOKEN.findall(text or ""):
            wc[w] += 1
            if doc is not None:
                docs.setdefault(w, set()).add(doc)
    return wc, {w: len(d) for w, d in docs.items()}


def test_tokenize_rules(spark):
    df = spark.createDataFrame([("a\fb\rc\nd",), ("a\x0bb",), ("a\xa0b",), ("",), ("   ",),
                                (None,)], "text string")
    assert [r["word"] for r in tokenize(df).collect()] == ["a", "b", "c", "d", "a\x0bb", "a\xa0b"]


def test_counts_match_brute_force(lines):
    wc, dc = _brute(LINES)
    assert {r["word"]: r["word_count"] for r in counts.word_count(lines).collect()} == dict(wc)
    assert {r["word"]: r["doc_count"] for r in counts.doc_frequency(lines).collect()} == dc
    stats = {r["word"]: (r["word_count"], r["doc_count"])
             for r in counts.word_stats(lines).collect()}
    assert stats == {w: (wc[w], dc[w]) for w in dc}


def test_index_agrees_with_frequencies(lines):
    idx = index.inverted_index(lines)
    assert {r["word"]: list(r["docs"]) for r in idx.collect()}["red"] == ["a"]
    via_index = {r["word"]: r["doc_count"] for r in index.posting_list_length(idx).collect()}
    direct = {r["word"]: r["doc_count"] for r in counts.doc_frequency(lines).collect()}
    assert via_index == direct


def test_posting_blocks_are_bounded_and_hold_every_document(spark):
    rows = [(i, "common" + (" rare" if i == 7 else "")) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc long, text string")
    blocks = index.posting_blocks(docs, one_row_per_doc=True, docs_per_block=100)
    common = blocks.where("word = 'common'").collect()
    assert len(common) > 20 and max(len(r["docs"]) for r in common) < 200
    assert all(r["docs"] == sorted(r["docs"]) and r["first_doc"] == r["docs"][0]
               and r["doc_count"] == len(r["docs"]) for r in common)
    lists = {r["word"]: r["docs"] for r in index.whole_lists(blocks).collect()}
    assert lists == {"common": list(range(3000)), "rare": [7]}
    assert {tuple(r) for r in index.block_lengths(blocks).collect()} == {("common", 3000), ("rare", 1)}


def test_results_do_not_depend_on_partitioning_or_line_splits(spark, lines):
    base = sorted(counts.doc_frequency(lines).collect())
    assert sorted(counts.doc_frequency(lines.repartition(5)).collect()) == base
    whole = spark.createDataFrame(
        [("a", "red fish red\nred Fish"), ("b", '  blue\tfish\r\n\r\n"sea red,'),
         ("c", "fish blue sea")], "doc string, text string")
    assert sorted(counts.doc_frequency(whole, one_row_per_doc=True).collect()) == base


def test_properties_of_frequencies(lines):
    stats = counts.word_stats(lines).collect()
    n_docs = lines.filter(F.col("doc").isNotNull()).select("doc").distinct().count()
    assert all(1 <= r["doc_count"] <= min(r["word_count"], n_docs) for r in stats)


def test_rankings(spark):
    freq = spark.createDataFrame([("b", 2), ("a", 2), ("c", 1), ("d", 3), ("e", 1)],
                                 "word string, doc_count long")
    assert [tuple(r) for r in ranking.top_k(freq, k=3).collect()] == [("d", 3), ("a", 2), ("b", 2)]
    asc = ranking.ascending(ranking.top_k(freq, k=3)).collect()
    assert [(r["line_no"], r["word"]) for r in asc] == [(1, "a"), (2, "b"), (3, "d")]
    ties = {r["word"] for r in ranking.top_k_with_ties(freq, k=4).collect()}
    assert ties == {"a", "b", "c", "d", "e"}
    buckets = {r["doc_count"]: list(r["words"]) for r in
               ranking.words_by_count(ranking.top_k(freq, k=4)).collect()}
    assert buckets == {3: ["d"], 2: ["a", "b"], 1: ["c"]}
    per = ranking.top_k_per_group(freq.withColumn("g", F.lit("x")), "g", k=2).collect()
    assert [(r["word"], r["rank"]) for r in sorted(per, key=lambda r: r["rank"])] == [
        ("d", 1), ("a", 2)]


def test_sort_by_word_numbers_every_row(spark):
    words = [f"w{i:04d}" for i in range(500)]
    df = spark.createDataFrame([(w, 1) for w in reversed(words)], "word string, word_count long")
    got = [(r["position"], r["word"]) for r in
           ranking.sort_by_word(df, num_partitions=7).orderBy("position").collect()]
    assert got == list(enumerate(words, start=1))


def test_top_k_plan_is_bounded_and_python_free(lines):
    plan = ranking.top_k(counts.doc_frequency(lines))._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "TakeOrderedAndProject" in text
    assert "Python" not in text


def test_upsert_any_order_same_index(spark, tmp_dir):
    recs = [(1, 1, "a b"), (1, 2, "b c"), (2, 1, "a"), (2, 2, "   "), (3, 1, "d"), (3, 1, "d")]
    schema = "doc_id long, version int, body string"
    orders = [[recs[:3], recs[3:]], [recs[3:], recs[:3]], [recs, recs]]
    results = []
    for i, batches in enumerate(orders):
        path = f"{tmp_dir}/postings-{i}"
        for batch in batches:
            upsert.upsert_postings(spark.createDataFrame(batch, schema), path)
        results.append({r["word"]: list(r["doc_ids"])
                        for r in upsert.postings_index(spark, path).collect()})
    assert results[0] == results[1] == results[2] == {"b": [1], "c": [1], "d": [3]}


def test_incremental_runs_are_idempotent(spark, tmp_dir):
    early = spark.createDataFrame([("a", "x y"), ("b", "x")], "doc string, text string")
    later = spark.createDataFrame([("a", "x z"), ("c", "y")], "doc string, text string")
    wc_path = f"{tmp_dir}/wc"
    for run, df in (("1", early), ("2", later), ("2", later)):
        incremental.merge_word_counts(counts.word_count(df), wc_path, run)
    got = {r["word"]: r["word_count"]
           for r in incremental.stored_word_counts(spark, wc_path).collect()}
    assert got == {"x": 3, "y": 2, "z": 1}
    pairs, freq = f"{tmp_dir}/pairs", f"{tmp_dir}/freq"
    for run, df in (("1", early), ("2", later), ("2", later)):
        incremental.merge_doc_pairs(counts.word_doc_pairs(df), pairs, freq, run)
    got = {r["word"]: r["doc_count"]
           for r in incremental.stored_doc_frequency(spark, freq).collect()}
    assert got == {"x": 2, "y": 2, "z": 1}


def test_approximations_are_close(spark):
    words = [f"w{i}" for i in range(2000)]
    rows = [(f"d{j}", " ".join(words[: 50 + j])) for j in range(40)]
    df = spark.createDataFrame(rows, "doc string, text string")
    est = approx.approx_distinct_words(df).first()
    assert abs(est["n_words_est"] - 89) <= 3 and abs(est["n_documents_est"] - 40) <= 2
    df_est = {r["word"]: r["doc_count_est"] for r in approx.approx_doc_frequency(df).collect()}
    assert abs(df_est["w0"] - 40) <= 1
    top = approx.approx_top_k(df, k=10).collect()
    assert {r["word"] for r in top} <= set(words[:60])


def test_pages_of_words_by_count(spark):
    rows = [(f"w{i:02d}", 1) for i in range(7)] + [("a", 2), ("b", 2)]
    df = spark.createDataFrame(rows, "word string, doc_count long")
    got = {(r["doc_count"], r["page"]): list(r["words"])
           for r in ranking.words_by_count_pages(df, page_size=3).collect()}
    assert got == {(1, 0): ["w00", "w01", "w02"], (1, 1): ["w03", "w04", "w05"],
                   (1, 2): ["w06"], (2, 0): ["a", "b"]}


def test_upsert_leaves_stored_files_alone_and_takes_empty_batches(spark, tmp_dir):
    schema, path = "doc_id long, version int, body string", f"{tmp_dir}/postings"
    upsert.upsert_postings(spark.createDataFrame([], schema), path)
    assert upsert.postings_index(spark, path).collect() == []
    upsert.upsert_postings(spark.createDataFrame([(1, 1, "a b"), (2, 1, "b")], schema), path)
    before = {f: os.path.getmtime(f"{path}/{f}") for f in os.listdir(path) if f.endswith(".parquet")}
    upsert.upsert_postings(spark.createDataFrame([(1, 2, "c")], schema), path)
    assert all(os.path.getmtime(f"{path}/{f}") == t for f, t in before.items())
    upsert.compact_postings(spark, path, f"{tmp_dir}/compacted")
    for stored in (path, f"{tmp_dir}/compacted"):
        assert {r["word"]: list(r["doc_ids"]) for r in upsert.postings_index(
            spark, stored).collect()} == {"b": [2], "c": [1]}


def test_an_empty_first_run_can_be_merged_with(spark, tmp_dir):
    schema = "doc string, text string"
    pairs, freq = f"{tmp_dir}/pairs", f"{tmp_dir}/freq"
    for run, rows in (("1", []), ("2", [("a", "x")])):
        incremental.merge_doc_pairs(counts.word_doc_pairs(spark.createDataFrame(rows, schema)),
                                    pairs, freq, run)
    assert [tuple(r) for r in incremental.stored_doc_frequency(spark, freq).collect()] == [("x", 1)]


def _tasks_of_pairs(df) -> set[int]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {int(n) for n in re.findall(r"hashpartitioning\(word#\d+, doc#\d+, (\d+)\)", plan)}


def test_tasks_that_hold_pairs_follow_the_text(lines, monkeypatch):
    assert _tasks_of_pairs(counts.doc_frequency(lines)) == {8}
    monkeypatch.setattr(counts, "CHARS_PER_TASK", 2)
    more = sum(len(text or "") for _, text in LINES) // 2
    assert more > 8 and _tasks_of_pairs(counts.doc_frequency(lines)) == {more}
    assert _tasks_of_pairs(counts.word_stats(lines)) == {more}
    assert _tasks_of_pairs(counts.word_stats(lines, tasks=9)) == {9}
