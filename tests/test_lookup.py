"""Completions, spelling suggestions and rolling document counts against plain versions."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from wordtally.operators.lookup import completions, suggestions
from wordtally.operators.rolling import daily_summaries, docs_between, weekly_report


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _words(pick, n):
    return {"".join(pick.choices("abé😀", k=pick.choice([1, 2, 3, 4, 5, 6, 9]))) for _ in range(n)}


def test_suggestions_are_all_words_within_two_edits(spark):
    pick = random.Random(3)
    known = {w: pick.randint(1, 4) for w in _words(pick, 300)} | {"x" * 3000: 1}
    searched = _words(pick, 60) | {"x" * 1500 + "y" + "x" * 1500, "far away"} | set(list(known)[:5])
    got = suggestions(spark.createDataFrame([(w,) for w in searched] * 2, "word string"),
                      spark.createDataFrame(list(known.items()), "word string, doc_count long")).collect()
    want = set()
    for word in searched - set(known):
        near = sorted((d, -n, other) for other, n in known.items()
                      if abs(len(word) - len(other)) <= 2 and (d := _distance(word, other)) <= 2)
        want |= {(word, other, rank, d, -n) for rank, (d, n, other) in enumerate(near[:10], start=1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 100


def test_completions_of_every_shared_prefix(spark):
    pick = random.Random(4)
    known = {w: pick.randint(1, 4) for w in _words(pick, 200)}
    known |= {"long" * 20: 2, "long" * 20 + "er": 3, "alone" * 900: 1}
    got = {tuple(r) for r in completions(
        spark.createDataFrame(list(known.items()), "word string, doc_count long"), k=3).collect()}
    want = set()
    for prefix in {w[:n] for w in known for n in range(1, len(w) + 1)}:
        found = sorted((-n, w) for w, n in known.items() if w.startswith(prefix))
        if len(found) > 1:
            want |= {(prefix, rank, w, -n) for rank, (n, w) in enumerate(found[:3], start=1)}
    assert got == want


def test_documents_of_several_days_count_once(spark):
    start = datetime(2026, 1, 5, 12)  # a Monday
    rows = [(f"d{i % 40}", "often", start + timedelta(days=i % 35)) for i in range(2000)]
    rows += [("a", "once once", start), ("a", "once", start + timedelta(days=1)), ("b", None, start)]
    lines = spark.createDataFrame(rows, "doc string, text string, modified_at timestamp")
    days = daily_summaries(lines)
    report = {(str(r["week"]), r["word"]): (r["week_docs_est"], r["recent_docs_est"])
              for r in weekly_report(days).collect()}
    exact = {(w, len({d for d, t, at in rows if t == "often" and w <= (at - start).days // 7 <= w}),
              len({d for d, t, at in rows if t == "often" and w - 3 <= (at - start).days // 7 <= w}))
             for w in range(5)}
    for week, own, recent in exact:
        found = report.pop((str((start + timedelta(days=7 * week)).date()), "often"))
        assert abs(found[0] - own) <= 1 and abs(found[1] - recent) <= 1
    assert report == {("2026-01-05", "once"): (1, 1)}
    assert {r["word"]: r["doc_count_est"] for r in docs_between(
        days, "2026-01-05", "2026-01-06").collect()}["once"] == 1
