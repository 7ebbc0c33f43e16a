"""Jobs and scans over small folders of text files written by the tests."""

from __future__ import annotations

import gzip
import os

import pytest

from wordtally.plans.jobs import VIA_COUNTS, VIA_INDEX, run_top_words, run_word_count
from wordtally.sources.files import RELATIVE_PATH, list_files, read_lines, scan_report
from wordtally.sources.sinks import OutputExistsError, read_tsv, write_tsv

# A four-file corpus: case, punctuation, CRLF, tabs, a missing final newline, an empty file.
MINI = {
    "a.txt": "red fish red\nred Fish\n",
    "b.txt": '  blue\tfish\r\n\r\n"sea red,',
    "c.txt": "fish blue sea",
    "d.txt": "",
}


def _write(folder: str, files: dict) -> str:
    for rel, content in files.items():
        path = os.path.join(folder, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        data = content if isinstance(content, bytes) else content.encode("utf-8")
        with open(path, "wb") as f:
            f.write(data)
    return folder


def _read_output(folder: str) -> bytes:
    data = b""
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), "rb") as f:
                data += f.read()
    return data


@pytest.fixture()
def mini(tmp_dir):
    return _write(os.path.join(tmp_dir, "in"), MINI)


def test_word_count_job_exact_output(spark, mini, tmp_dir):
    out = os.path.join(tmp_dir, "wc")
    run_word_count(spark, mini, out)
    assert _read_output(out) == (
        b'"sea\t1\nFish\t1\nblue\t2\nfish\t3\nred\t3\nred,\t1\nsea\t1\n')


@pytest.mark.parametrize("via", [None, VIA_INDEX, VIA_COUNTS])
def test_top_words_job_exact_output(spark, mini, tmp_dir, via):
    out = os.path.join(tmp_dir, "top")
    table = os.path.join(tmp_dir, "table") if via else None
    run_top_words(spark, mini, out, k=3, via=via, table_path=table)
    assert _read_output(out) == b'"sea\t1\nblue\t2\nfish\t3\n'
    if via == VIA_INDEX:
        stored = {r["word"]: list(r["docs"]) for r in spark.read.parquet(table).collect()}
        assert stored["fish"] == ["a.txt", "b.txt", "c.txt"]
        assert stored["red"] == ["a.txt"]
    if via == VIA_COUNTS:
        stored = {r["word"]: r["doc_count"] for r in spark.read.parquet(table).collect()}
        assert stored == {'"sea': 1, "Fish": 1, "blue": 2, "fish": 3, "red": 1, "red,": 1,
                          "sea": 1}


def test_existing_output_fails_unless_overwrite(spark, mini, tmp_dir):
    out = os.path.join(tmp_dir, "wc")
    run_word_count(spark, mini, out)
    before = _read_output(out)
    with pytest.raises(OutputExistsError):
        run_word_count(spark, mini, out)
    assert _read_output(out) == before
    _write(mini, {"e.txt": "new words"})
    run_word_count(spark, mini, out, overwrite=True)
    assert b"new\t1\n" in _read_output(out)
    aside = [n for n in os.listdir(tmp_dir) if n.startswith("wc.replaced-")]
    assert len(aside) == 1 and _read_output(os.path.join(tmp_dir, aside[0])) == before


def test_a_stopped_run_leaves_no_output(spark, mini, tmp_dir, monkeypatch):
    from wordtally.sources import sinks

    out = os.path.join(tmp_dir, "wc")

    def stop(*args):
        raise KeyboardInterrupt("stopped before the result was complete")

    monkeypatch.setattr(sinks, "_commit", stop)
    with pytest.raises(KeyboardInterrupt):
        run_word_count(spark, mini, out)
    assert not os.path.exists(out)
    monkeypatch.undo()
    run_word_count(spark, mini, out)
    assert _read_output(out).count(b"fish\t3\n") == 1


def test_a_folder_that_is_not_a_result_is_never_replaced(spark, mini, tmp_dir):
    out = _write(os.path.join(tmp_dir, "keep"), {"notes.txt": "mine"})
    with pytest.raises(OutputExistsError):
        run_word_count(spark, mini, out)
    assert os.listdir(out) == ["notes.txt"]


def test_single_file_output(spark, mini, tmp_dir):
    out = os.path.join(tmp_dir, "one")
    run_word_count(spark, mini, out, single_file=True)
    assert len([n for n in os.listdir(out) if n.startswith("part-")]) == 1
    assert _read_output(out).startswith(b'"sea\t1\nFish\t1\n')


def test_line_reader_rules(spark, tmp_dir):
    folder = _write(os.path.join(tmp_dir, "in"), {
        "seps": "a\fb\rc\nd",
        "vt": "a\x0bb a\xa0b",
        "blank": "   \n\n",
        "a b%.txt": "x",
        "c+d": "y",
        "_hidden": "h",
        ".hidden": "h",
        "bom.txt": b"\xef\xbb\xbfbom word",
        "packed.txt.gz": gzip.compress(b"zipped words\r\nmore"),
        "bad": b"k\xff k\xfe",
        "sub/inner.txt": "inside",
    })
    lines = {(r["doc"], r["line"]) for r in read_lines(spark, folder).collect()}
    docs = {d for d, _ in lines}
    assert docs == {"seps", "vt", "blank", "a b%.txt", "c+d", "bom.txt", "packed.txt.gz", "bad"}
    assert ("bom.txt", "bom word") in lines
    assert ("packed.txt.gz", "zipped words") in lines and ("packed.txt.gz", "more") in lines
    assert ("bad", "k� k�") in lines
    from wordtally.operators.counts import word_count

    counts = {r["word"]: r["word_count"] for r in word_count(read_lines(spark, folder), "line")
              .collect()}
    assert counts["k�"] == 2
    assert {"a", "b", "c", "d"} <= set(counts)
    assert counts["a\x0bb"] == 1 and counts["a\xa0b"] == 1
    deep = {r["doc"] for r in read_lines(spark, folder, recursive=True).collect()}
    assert "inner.txt" in deep


def test_base_names_merge_and_full_paths_do_not(spark, tmp_dir):
    folder = _write(os.path.join(tmp_dir, "in"), {"x/f.txt": "w", "y/f.txt": "w", "top": "w"})
    out = os.path.join(tmp_dir, "top")
    run_top_words(spark, folder, out, recursive=True)
    assert _read_output(out) == b"w\t2\n"
    rel = {r["doc"] for r in read_lines(spark, folder, recursive=True, document=RELATIVE_PATH)
           .collect()}
    assert rel == {"x/f.txt", "y/f.txt", "top"}


def test_scan_report(spark, tmp_dir):
    folder = _write(os.path.join(tmp_dir, "in"), {
        "a.txt": "1\n2\n", "empty": "", "_h": "x", "sub/b.txt": "x\ny"})
    got = {r["path"]: (r["skipped"], r["n_lines"]) for r in scan_report(spark, folder).collect()}
    assert got == {"a.txt": (None, 2), "empty": (None, 0), "_h": ("hidden", 0),
                   "sub/b.txt": ("subfolder", 0)}


def test_listing_starts_no_process_per_file(spark, tmp_dir):
    folder = _write(os.path.join(tmp_dir, "in"), {f"sub{i % 3}/_{i}.txt": b"a" for i in range(20)})
    jvm = spark.sparkContext._jvm.java.lang.ProcessHandle.current().pid()

    def faults_of_ended_children():
        with open(f"/proc/{jvm}/stat") as stat:
            return stat.read().rpartition(")")[2].split()[8]

    before = faults_of_ended_children()
    found = list_files(spark, folder)
    assert faults_of_ended_children() == before
    assert {tuple(r) for r in found.collect()} == {(f"sub{i % 3}/_{i}.txt", 1) for i in range(20)}


def test_top_k_keeps_exactly_k_in_word_order(spark, tmp_dir):
    words = [f"w{i:03d}" for i in range(150)]
    folder = _write(os.path.join(tmp_dir, "in"), {"one.txt": " ".join(reversed(words))})
    out = os.path.join(tmp_dir, "top")
    run_top_words(spark, folder, out)
    lines = _read_output(out).decode().splitlines()
    assert lines == [f"{w}\t1" for w in words[:100]]


def test_fewer_words_than_k_and_no_words(spark, tmp_dir):
    few = _write(os.path.join(tmp_dir, "few"), {"a": "b a", "c": "a"})
    run_top_words(spark, few, os.path.join(tmp_dir, "o1"))
    assert _read_output(os.path.join(tmp_dir, "o1")) == b"b\t1\na\t2\n"
    none = _write(os.path.join(tmp_dir, "none"), {"a": "   "})
    run_top_words(spark, none, os.path.join(tmp_dir, "o2"))
    assert _read_output(os.path.join(tmp_dir, "o2")) == b""
    back = read_tsv(spark, os.path.join(tmp_dir, "o2"), "word", "doc_count")
    assert back.count() == 0 and back.dtypes == [("word", "string"), ("doc_count", "bigint")]


def test_output_sorted_by_code_point(spark, tmp_dir):
    words = ['"', "Z", "a", "é", "～", "\U0001f600"]
    folder = _write(os.path.join(tmp_dir, "in"), {"f": " ".join(reversed(words))})
    out = os.path.join(tmp_dir, "wc")
    run_word_count(spark, folder, out)
    assert [ln.split("\t")[0] for ln in _read_output(out).decode().split("\n") if ln] == words


def test_files_beside_a_partition_like_subfolder_are_read(spark, tmp_dir):
    folder = _write(os.path.join(tmp_dir, "in[1]"), {"top.txt": "a b", "year=2026/in.txt": "c"})
    assert [tuple(r) for r in read_lines(spark, folder).collect()] == [("top.txt", "a b")]
    assert {r["doc"] for r in read_lines(spark, folder, recursive=True).collect()} == {
        "top.txt", "in.txt"}
    report = {r["path"]: (r["skipped"], r["n_lines"]) for r in scan_report(spark, folder).collect()}
    assert report == {"top.txt": (None, 1), "year=2026/in.txt": ("subfolder", 0)}
    out = os.path.join(tmp_dir, "out")
    run_word_count(spark, folder, out)
    assert _read_output(out) == b"a\t1\nb\t1\n"


@pytest.mark.parametrize("via", [VIA_INDEX, VIA_COUNTS])
def test_top_words_can_run_again_after_a_stop_behind_the_table(spark, mini, tmp_dir, via):
    table, out = os.path.join(tmp_dir, "table"), os.path.join(tmp_dir, "out")
    run_top_words(spark, mini, os.path.join(tmp_dir, "first"), k=3, via=via, table_path=table)
    run_top_words(spark, mini, out, k=3, via=via, table_path=table)  # the table is there, no output
    assert _read_output(out) == b'"sea\t1\nblue\t2\nfish\t3\n'
    with pytest.raises(OutputExistsError):
        run_top_words(spark, mini, out, k=3, via=via, table_path=table)


@pytest.mark.parametrize("single_file", [False, True])
def test_words_that_begin_with_a_byte_order_mark_are_read_back(spark, tmp_dir, single_file):
    words = ["\ufeff", "\ufeffa", "\ufeff\ufeffb", "c"]
    for n, word in enumerate(words):  # each one first in its file, then all together
        for name, rows in ((f"one-{n}", [word]), (f"from-{n}", words[n:])):
            df = spark.createDataFrame([(w, 1) for w in rows], "word string, word_count long")
            out = os.path.join(tmp_dir, name)
            write_tsv(df.coalesce(1), out, single_file=single_file)
            assert [r["word"] for r in read_tsv(spark, out).collect()] == rows
