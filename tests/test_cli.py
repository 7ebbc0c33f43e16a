"""The command line runs both jobs on a folder and honours its options."""

from __future__ import annotations

import os

from wordtally.__main__ import main


def _write(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text)


def _output(folder):
    return "".join(open(os.path.join(folder, n), encoding="utf-8").read()
                   for n in sorted(os.listdir(folder)) if n.startswith("part-"))


def test_command_line_jobs(spark, tmp_dir):
    src = os.path.join(tmp_dir, "in")
    _write(src, {"a.txt": "red fish red\nred Fish\n", "c.txt": "fish blue sea"})
    wc = os.path.join(tmp_dir, "wc")
    assert main(["word-count", src, wc, "--single-file"]) == 0
    assert _output(wc) == "Fish\t1\nblue\t1\nfish\t2\nred\t3\nsea\t1\n"
    top = os.path.join(tmp_dir, "top")
    table = os.path.join(tmp_dir, "index")
    assert main(["top-words", src, top, "-k", "2", "--via", "index", "--table", table]) == 0
    assert _output(top) == "Fish\t1\nfish\t2\n"
    assert os.path.isdir(table)
