"""The queries over whole tables, with all their derived columns, and the stages from raw documents to
packed sequences, on small tables written by the tests. All texts are made up."""

from __future__ import annotations

import math
import random
import re
import zlib

import plain
import pytest

import corpus_pipeline
from wordtally.llm import license_join, queries


def rows_of(df, texts):
    rows = {r["doc_id"]: r for r in df.collect()}
    assert sorted(rows) == list(range(len(texts))) and df.count() == len(texts)
    return [rows[i] for i in range(len(texts))]


def test_license_blocks_equal_a_scan_of_all_windows(spark):
    rng = random.Random(8)
    texts = []
    for _ in range(250):
        words = re.findall(license_join.WORD, rng.choice(license_join.TEMPLATES)[1])
        words = [w for w in words if rng.random() > rng.choice([0, 0.05, 0.2])]
        for _ in range(rng.choice([0, 1, 4, 12])):
            words.insert(rng.randrange(len(words) + 1), rng.choice(["so", "the", "license", "mit", "by"]))
        texts.append("start " * rng.randrange(40) + "\n".join(words) + " end" * rng.randrange(40))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    order = license_join.rarest_first(docs, license_join.template_words())
    got = {(r["doc_id"], r["template"]): r["containment"]
           for r in license_join.matching_blocks(docs, order).collect()}
    want = {}
    for i, text in enumerate(texts):
        words = plain.lowered_words(text)
        for number, (_, template, names) in enumerate(license_join.TEMPLATES):
            own = license_join.word_set(template)
            length = math.ceil(license_join.SPREAD * len(re.findall(license_join.WORD, template)))
            blocks = [set(words[at:at + length]) for at in range(max(len(words) - length, 0) + 1)]
            most = max((len(own & block) for block in blocks if set(names.split()) <= block), default=0)
            if most >= math.ceil(license_join.CONTAINMENT * len(own)):
                want[i, number] = pytest.approx(most / len(own))
    assert got == want and len(want) > 30
