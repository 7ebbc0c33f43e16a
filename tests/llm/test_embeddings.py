"""Near-duplicate embeddings and connected components, compared with all pairs."""

from __future__ import annotations

import math

import numpy as np
import plain

from wordtally.llm.components import connected_components
from wordtally.llm.embedding_index import link_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_links_equal_those_of_all_pairs(spark):
    random = np.random.default_rng(2)
    centres = random.normal(size=(12, 16))
    rows = [(i, [float(x) for x in np.float32(centres[i % 12] + random.normal(size=16) * 0.15)], i % 3)
            for i in range(300)]
    nan, vector = float("nan"), rows[0][1]
    rows += [(300 + i, vector, 0) for i in range(5)]
    rows += [(400, None, 0), (401, [0.0] * 16, 0), (402, [nan, *vector[1:]], 0),
             (403, [None, *vector[1:]], 0), (404, vector, None), (405, vector[:3], 0), (406, [], 0)]
    found = {r["vec_id"]: r for r in link_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()}

    sound = {i: (label, np.array(v, dtype=float)) for i, v, label in rows
             if label is not None and v and None not in v and any(v) and not any(map(math.isnan, v))}

    def linked(a, b):
        if a not in sound or b not in sound or sound[a][0] != sound[b][0]:
            return False
        x, y = sound[a][1], sound[b][1]
        return len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93

    ids = [i for i, *_ in rows]
    groups = plain.components(ids, linked)
    assert {i: r["n_links"] for i, r in found.items()} == {
        i: sum(linked(i, j) for j in ids if j != i) for i in ids}
    assert {i: r["component_id"] for i, r in found.items()} == groups
    assert all(r["kept"] == (i == groups[i]) for i, r in found.items())
    assert link_embeddings(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, None)]
    df = spark.createDataFrame(links, "a long, b long").repartition(8)
    found = {r["id"]: r["component"] for r in connected_components(df).collect()}
    assert found == {**dict.fromkeys(range(51), 0), **dict.fromkeys(range(100, 140), 100)}
