"""Streams over small Parquet arrivals written by the tests, stopped and started again."""

from __future__ import annotations

import os
from datetime import datetime

from wordtally.session import STATE_PROVIDER
from wordtally.sources.files import stream_lines
from wordtally.streaming import queries as sq
from wordtally.streaming.changelog import write_batch

LINE_SCHEMA = "doc string, text string, modified_at timestamp"
ONCE = {"availableNow": True}


def _land(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(
        f"{folder}/*")


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_counts_survive_a_restart(spark, tmp_dir):
    t = datetime(2026, 1, 1, 10, 30)
    first = [("a", "x y x", t), ("b", "y", t), ("b", None, t)]
    second = [("a", "x z", t), ("c", "   ", t), ("c", "y", datetime(2026, 1, 1, 9, 5))]
    folder, ck, out = f"{tmp_dir}/in", f"{tmp_dir}/ck", f"{tmp_dir}/out"
    dck, dout = f"{tmp_dir}/dck", f"{tmp_dir}/dout"
    tck, counts, top = f"{tmp_dir}/tck", f"{tmp_dir}/counts", f"{tmp_dir}/top"
    wck, wout = f"{tmp_dir}/wck", f"{tmp_dir}/wout"
    for i, rows in enumerate([first, second]):
        _land(spark, rows, LINE_SCHEMA, folder, f"arrival-{i}")
        _run(sq.stream_word_count(_stream(spark, folder, LINE_SCHEMA), ck, out, trigger=ONCE))
        _run(sq.stream_doc_frequency(_stream(spark, folder, LINE_SCHEMA), dck, dout,
                                     trigger=ONCE))
        _run(sq.stream_top_k(_stream(spark, folder, LINE_SCHEMA), tck, counts, top, k=2,
                             trigger=ONCE))
        _run(sq.stream_windowed_word_count(_stream(spark, folder, LINE_SCHEMA), wck, wout,
                                           trigger=ONCE))
    wc = {r["word"]: r["word_count"] for r in sq.running_word_counts(spark, out).collect()}
    assert wc == {"x": 3, "y": 3, "z": 1}
    dc = {r["word"]: r["doc_count"] for r in sq.running_doc_frequency(spark, dout).collect()}
    assert dc == {"x": 1, "y": 3, "z": 1}
    assert sorted(tuple(r) for r in sq.current_top_k(spark, top).collect()) == [
        ("x", 1), ("y", 3)]
    windows = {(r["window_start"].hour, r["word"]): r["word_count"]
               for r in sq.windowed_counts(spark, wout).collect()}
    assert windows == {(10, "x"): 3, (10, "y"): 2, (10, "z"): 1, (9, "y"): 1}


def test_newest_version_wins_in_any_arrival_order(spark, tmp_dir):
    schema = "doc_id long, version int, body string"
    folder, ck, index = f"{tmp_dir}/in", f"{tmp_dir}/ck", f"{tmp_dir}/postings"
    arrivals = [[(1, 2, "new words"), (2, 1, "kept")], [(1, 1, "old words"), (2, 1, "kept")],
                [(3, 1, "gone"), (3, 2, "")]]
    for i, rows in enumerate(arrivals):
        _land(spark, rows, schema, folder, f"arrival-{i}")
        _run(sq.stream_records_upsert(_stream(spark, folder, schema), ck, index, trigger=ONCE))
    got = {r["word"]: r["doc_count"] for r in sq.postings_doc_frequency(spark, index).collect()}
    assert got == {"new": 1, "words": 1, "kept": 1}


def test_rows_behind_the_watermark_are_dropped(spark, tmp_dir):
    folder, ck, out = f"{tmp_dir}/in", f"{tmp_dir}/ck", f"{tmp_dir}/out"
    arrivals = [[("a", "newest", datetime(2026, 1, 10, 12))],
                [("a", "newest", datetime(2026, 1, 10, 13))],
                [("b", "late", datetime(2026, 1, 5, 12)), ("b", "timely", datetime(2026, 1, 10, 9))]]
    for i, rows in enumerate(arrivals):
        _land(spark, rows, LINE_SCHEMA, folder, f"arrival-{i}")
        _run(sq.stream_late_rows_dropped(_stream(spark, folder, LINE_SCHEMA), ck, out,
                                         trigger=ONCE))
    counted = {r["word"] for r in sq.windowed_counts(spark, out).collect()}
    assert counted == {"newest", "timely"}


def test_files_with_an_old_modification_time_are_counted(spark, tmp_dir):
    folder, ck, out = f"{tmp_dir}/in", f"{tmp_dir}/ck", f"{tmp_dir}/out"
    os.makedirs(folder)
    for name, text, age in (("new.txt", "new", 0), ("old.txt", "old", 90 * 86400)):
        with open(f"{folder}/{name}", "w") as file:
            file.write(text)
        changed = datetime.now().timestamp() - age
        os.utime(f"{folder}/{name}", (changed, changed))
        lines = stream_lines(spark, folder)
        _run(sq.stream_word_count(lines.withColumnRenamed("line", "text"), ck, out, trigger=ONCE))
    assert {r["word"] for r in sq.running_word_counts(spark, out).collect()} == {"new", "old"}


def test_a_stream_without_words_has_no_counts(spark, tmp_dir):
    folder, ck, out = f"{tmp_dir}/in", f"{tmp_dir}/ck", f"{tmp_dir}/out"
    _land(spark, [("a", "  ", datetime(2026, 1, 1))], LINE_SCHEMA, folder, "arrival")
    _run(sq.stream_word_count(_stream(spark, folder, LINE_SCHEMA), ck, out, trigger=ONCE))
    assert sq.running_word_counts(spark, out).collect() == []


def test_results_can_be_read_before_the_first_batch(spark, tmp_dir):
    for read in (sq.running_word_counts, sq.running_doc_frequency, sq.windowed_counts,
                 sq.current_top_k):
        assert read(spark, f"{tmp_dir}/nothing-yet").collect() == []


def test_a_replayed_batch_changes_nothing(spark, tmp_dir):
    table = f"{tmp_dir}/counts"
    first = spark.createDataFrame([("a", 1), ("b", 1)], "word string, word_count long")
    second = spark.createDataFrame([("a", 3)], "word string, word_count long")
    for number, batch in ((0, first), (1, second), (1, second)):
        write_batch(batch, table, number)
    assert sorted(map(tuple, sq.running_word_counts(spark, table).collect())) == [("a", 3), ("b", 1)]


def test_recent_top_words_forget_old_lines_and_count_late_ones(spark, tmp_dir):
    day = [datetime(2026, 1, d, 12) for d in range(1, 32)]
    folder, ck, seen, top = (f"{tmp_dir}/{name}" for name in ("in", "ck", "seen", "top"))
    arrivals = [
        ([("a", "old x", day[0]), ("b", "x", day[1]), (None, "x", day[1])], [("x", 2, 1), ("old", 1, 2)]),
        ([("a", "y", day[7]), ("a", "old", day[0])], [("x", 1, 1), ("y", 1, 2)]),  # a whole week later
        ([("c", "x y", day[2]), ("a", "y y", day[7])], [("x", 2, 1), ("y", 2, 2)]),  # late, but recent
        ([("d", " ", day[30])], []),  # a blank line moves the time on, too
        ([("d", "z", day[29]), ("d", "x", day[3])], [("z", 1, 1)]),
    ]
    for i, (rows, want) in enumerate(arrivals):
        _land(spark, rows, LINE_SCHEMA, folder, f"arrival-{i}")
        _run(sq.stream_recent_top_words(_stream(spark, folder, LINE_SCHEMA), ck, seen, top, trigger=ONCE))
        got = sq.recent_top_words(spark, top).orderBy("rank").collect()
        assert [tuple(r) for r in got] == want
    assert sq.recent_top_words(spark, f"{tmp_dir}/nothing").collect() == []


def test_state_lies_outside_the_heap(spark, tmp_dir):
    rows = [("a", "x y", datetime(2026, 1, 1))]
    _land(spark, rows, LINE_SCHEMA, f"{tmp_dir}/in", "arrival-0")
    before = spark.conf.get(STATE_PROVIDER, None)
    query = sq.stream_doc_frequency(_stream(spark, f"{tmp_dir}/in", LINE_SCHEMA), f"{tmp_dir}/ck",
                                    f"{tmp_dir}/out", trigger=ONCE)
    _run(query)
    operators = query.lastProgress["stateOperators"]
    assert operators and all("rocksdbPutCount" in op["customMetrics"] for op in operators)
    assert spark.conf.get(STATE_PROVIDER, None) == before
