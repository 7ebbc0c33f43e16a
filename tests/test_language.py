"""Word forms, bursts, collocations and phrase searches against plain versions on made-up rows."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from wordtally.operators.bursts import word_bursts
from wordtally.operators.forms import word_forms
from wordtally.operators.search import search_index


def test_forms_of_a_word_count_as_one(spark):
    rows = [("a", "The the, (THE - the"), ("a", "e.g. ... the"), ("b", "THE Straße STRASSE"), (None, "the the"),
            ("b", None), ("c", "ΣΑΣ σας caf\u00e9 cafe\u0301, \u00a0x\u00a0 "), ("c", " \t")]
    got = {tuple(r) for r in word_forms(spark.createDataFrame(rows, "doc string, text string")).collect()}
    assert got == {("the", 8, 2, 5, "the"), ("e.g", 1, 1, 1, "e.g."), ("strasse", 2, 1, 2, "STRASSE"),
                   ("σασ", 2, 1, 2, "ΣΑΣ"), ("caf\u00e9", 2, 1, 2, "cafe\u0301,"), ("x", 1, 1, 1, "\u00a0x\u00a0")}


def _plain_bursts(counts, totals, n_days):
    """The best of all 2^days choices, for one word."""
    share = sum(counts) / sum(totals)

    def cost(k, n, q):
        return -(k * math.log(q) + (n - k) * math.log(1 - q))

    calm = [cost(k, n, share) for k, n in zip(counts, totals)]
    high = [cost(k, n, 2 * share) for k, n in zip(counts, totals)]
    best = None
    for choice in itertools.product((0, 1), repeat=n_days):
        begins = sum(b > a for a, b in zip((0, *choice), choice))
        total = sum(high[i] if c else calm[i] for i, c in enumerate(choice)) + begins * math.log(n_days)
        if best is None or (round(total, 7), sum(choice)) < best[0]:
            best = (round(total, 7), sum(choice)), choice
    runs = [[i for i, _ in run] for on, run in itertools.groupby(enumerate(best[1]), key=lambda x: x[1]) if on]
    return [(run[0], run[-1], sum(counts[i] for i in run), sum(calm[i] - high[i] for i in run)) for run in runs]


def test_bursts_are_the_cheapest_choice_of_days(spark):
    pick, first, n_days = random.Random(5), date(2026, 3, 1), 10
    days = [Counter() for _ in range(n_days)]
    for day in (0, 1, 2, 4, 5, 7, 8, 9):  # no lines on two of the days
        days[day]["filler"] = pick.randint(80, 200)
        for word in "abcdefgh":
            days[day][word] = pick.choice([0, 0, 1, 2, 3, 12, 25])
    rows = [(" ".join(days[i].elements()), datetime(2026, 3, 1, 23, 59) + timedelta(days=i)) for i in range(n_days)
            if days[i]] + [(None, datetime(2026, 3, 2)), ("a a a", None)]
    lines = spark.createDataFrame(rows, "text string, modified_at timestamp")
    got = defaultdict(list)
    for r in word_bursts(lines).orderBy("word", "start_day").collect():
        got[r["word"]].append(((r["start_day"] - first).days, (r["end_day"] - first).days, r["word_count"], r["weight"]))
    totals = [sum(day.values()) for day in days]
    want = {word: _plain_bursts([day[word] for day in days], totals, n_days) for word in "abcdefgh"}
    want = {word: runs for word, runs in want.items() if runs}
    assert len(want) > 3 and max(map(len, want.values())) > 1
    assert set(got) == set(want)
    for word, runs in want.items():
        assert [run[:3] for run in got[word]] == [run[:3] for run in runs]
        assert [run[3] for run in got[word]] == pytest.approx([run[3] for run in runs])
    assert word_bursts(lines.where("text = 'none'")).count() == 0


def test_word_index_shuffles_only_texts(spark):
    docs = spark.createDataFrame([(1, "a b a"), (1, "b c"), (2, None), (None, "a")], "doc_id long, text string")
    index = search_index(docs)
    assert {tuple(r) for r in index.collect()} == {(1, "a", 2, 5), (1, "b", 2, 5), (1, "c", 1, 5)}
    plan = search_index(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def _plain_search(phrase, bodies, k):
    found = []
    for doc, body in bodies.items():
        if set(phrase) <= set(body):
            whole = sum(body[i:i + len(phrase)] == phrase for i in range(len(body)))
            span = next(n for n in range(1, len(body) + 1)
                        if any(set(phrase) <= set(body[i:i + n]) for i in range(len(body) - n + 1)))
            found.append((-whole, span, doc))
    return [(doc, rank, -whole, span) for rank, (whole, span, doc) in enumerate(sorted(found)[:k], start=1)]
