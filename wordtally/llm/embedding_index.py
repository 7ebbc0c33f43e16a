"""Near-duplicate embeddings through an inverted multi-index.

The two halves of a vector are quantized by codebooks of their own; the pairs of codewords
form a grid of cells. A vector visits the cells nearest to it, in order of the summed
distances of both halves, as far as is needed to meet a link with the wanted recall. What it
meets there is verified by the exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.llm.components import connected_components
from wordtally.llm.tables import stored

SAMPLE_VECTORS = 8192
VECTORS_PER_CELL = 500
MEMBERS_PER_BLOCK = 4096
RECALL = 0.999


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of both halves, and how much farther than the nearest cell to look."""

    left: np.ndarray
    right: np.ndarray
    reach: float

    @property
    def half(self) -> int:
        return self.left.shape[1]

    def distances(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances from each row's halves to the codewords."""
        return _squared(unit[:, :self.half], self.left), _squared(unit[:, self.half:], self.right)

    def visited(self, left: np.ndarray, right: np.ndarray) -> list[int]:
        """Cells by growing summed distance, until the sum exceeds the nearest plus ``reach``."""
        by_left, by_right = np.argsort(left), np.argsort(right)
        limit = left[by_left[0]] + right[by_right[0]] + self.reach
        queue, cells = [(limit - self.reach, 0, 0)], []
        while queue and queue[0][0] <= limit:
            _, i, j = heapq.heappop(queue)
            cells.append(int(by_left[i]) * len(right) + int(by_right[j]))
            if j + 1 < len(right):
                heapq.heappush(queue, (left[by_left[i]] + right[by_right[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(left):
                heapq.heappush(queue, (left[by_left[i + 1]] + right[by_right[0]], i + 1, 0))
        return cells

    def visits(self, unit: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """For each row of ``unit`` and each cell, whether the row visits that cell."""
        left, right = self.distances(unit)
        limit = left.min(axis=1) + right.min(axis=1) + self.reach
        return left[:, cells // len(self.right)] + right[:, cells % len(self.right)] <= limit[:, None]


def _squared(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((rows ** 2).sum(1)[:, None] - 2 * rows @ centres.T + (centres ** 2).sum(1)).clip(0)


def _units(vectors: list, width: int) -> np.ndarray:
    """Unit vectors in double precision, the shorter ones filled with zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _codebook(rows: np.ndarray, size: int, random: np.random.Generator) -> np.ndarray:
    centres = rows[random.choice(len(rows), min(size, len(rows)), replace=False)]
    for _ in range(12):
        nearest = _squared(rows, centres).argmin(axis=1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def fit_index(sample: np.ndarray, codewords: int, cosine: float, recall: float = RECALL,
              seed: int = 5) -> MultiIndex:
    """Codebooks learned from unit vectors, and the reach that meets ``recall``.

    The reach is measured on pairs at exactly the cosine limit, the hardest links: every
    sampled vector with a partner in a random direction.
    """
    random = np.random.default_rng(seed)
    half = (sample.shape[1] + 1) // 2
    index = MultiIndex(_codebook(sample[:, :half], codewords, random),
                       _codebook(sample[:, half:], codewords, random), 0.0)
    aside = random.normal(size=sample.shape)
    aside -= (aside * sample).sum(1, keepdims=True) * sample
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    partner = cosine * sample + (1 - cosine ** 2) ** 0.5 * aside
    own, other = index.distances(sample), index.distances(partner)
    rows = np.arange(len(sample))
    needed = (own[0][rows, other[0].argmin(1)] + own[1][rows, other[1].argmin(1)]
              - own[0].min(1) - own[1].min(1))
    return MultiIndex(index.left, index.right, float(np.quantile(needed, recall)) + 1e-9)


def link_embeddings(vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id",
                    vector_col: str = "embedding", label_col: str = "label",
                    sample: int = SAMPLE_VECTORS, recall: float = RECALL) -> DataFrame:
    """``(id, n_links, component_id, kept)``: links between vectors of one label.

    Two vectors link if their labels and lengths are equal and their cosine is at least
    ``cosine``. A null label, and a vector that is null, empty, zero or holds a null or a
    number that is not finite, link with nothing. Equal vectors are compared once and counted
    in full. Ids must be unique; repeated rows count as copies.

    The codebooks come from a sample of at most ``sample`` vectors; every vector is indexed.
    A cell with many vectors is split into blocks, and a task holds one block and a slice
    of its visitors at a time. It returns a count and one link for each vector, never pairs.
    """
    ids = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                         F.col(vector_col).cast("array<double>").alias("vector"))
    sound = (F.col("label").isNotNull()
             & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < np.inf))
             & F.exists("vector", lambda x: x != 0))
    keys = ids.where(sound).withColumn("width", F.size("vector")).withColumns(
        {"key": F.xxhash64("vector"), "key2": F.xxhash64(F.lit(1), "vector")})
    same = ["label", "width", "key", "key2"]
    classes = stored(keys.groupBy(*same).agg(F.min("id").alias("first"),
                                             F.count("*").alias("copies")), "vector-classes")
    distinct = (keys.join(classes.select("first", "copies", *same), same).where("id = first")
                .dropDuplicates(["id"]).select("id", "copies", "label", "width", "vector"))

    n, width = classes.agg(F.count("*"), F.max("width")).first()
    if n:
        found = _met(distinct, n, width, cosine, sample, recall)
        counts = found.groupBy("id").agg(F.sum("n").alias("others"))
        groups = connected_components(found, "id", "root")
    else:
        empty = distinct.select("id", F.lit(0).cast("long").alias("others")).limit(0)
        counts, groups = empty, empty.toDF("id", "component")
    by_class = (classes.withColumnRenamed("first", "id").join(counts, "id", "left")
                .join(groups, "id", "left")
                .select(*same, (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n"),
                        F.coalesce("component", "id").alias("component")))
    linked = keys.select("id", *same).join(by_class, same).select(
        F.col("id").alias("__id"), "n", "component").dropDuplicates(["__id"])
    return (ids.select("id").join(linked, F.col("id") == F.col("__id"), "left")
            .select(F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"),
                    (F.coalesce("component", "id") == F.col("id")).alias("kept")))


def _met(distinct: DataFrame, n: int, width: int, cosine: float, sample: int,
         recall: float) -> DataFrame:
    """``(id, n, root)``: for each part of the index, how many links an id has there."""
    spark = distinct.sparkSession
    rows = distinct.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").collect()
    codewords = max(2, round((n / VECTORS_PER_CELL) ** 0.5))
    index = spark.sparkContext.broadcast(
        fit_index(_units([r[0] for r in rows], max(width, 2)), codewords, cosine, recall))
    kind = distinct.schema["label"].dataType.simpleString()
    columns = f"label {kind}, width int, cell int, visits boolean, own int, id long, copies long, "

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                left, right = index.value.distances(
                    _units(part.column("vector").to_pylist(), max(width, 2)))
                own = left.argmin(1) * right.shape[1] + right.argmin(1)
                cells = [[int(o), *index.value.visited(a, b)]
                         for o, a, b in zip(own, left, right)]
                rows = pa.array(np.repeat(np.arange(len(cells)), [len(c) for c in cells]))
                part = part.take(rows)
                yield pa.RecordBatch.from_arrays([
                    part.column("label"), part.column("width"),
                    pa.array([c for x in cells for c in x], pa.int32()),
                    pa.array([i > 0 for x in cells for i in range(len(x))]),
                    pa.array(own[rows.to_numpy()], pa.int32()), part.column("id"),
                    part.column("copies"), part.column("vector")],
                    names=["label", "width", "cell", "visits", "own", "id", "copies", "vector"])

    routed = distinct.mapInArrow(route, columns + "vector array<double>")
    cell = ["label", "width", "cell"]
    large = (routed.where("NOT visits").groupBy(*cell).count()
             .select(*cell, F.ceil(F.col("count") / MEMBERS_PER_BLOCK).cast("int").alias("blocks"))
             .where("blocks > 1"))
    blocks = F.coalesce("blocks", F.lit(1))
    block = F.when(F.col("visits"), F.sequence(F.lit(0), blocks - 1)).otherwise(
        F.array(F.pmod(F.hash("id"), blocks)))
    group = [*cell, "block"]
    dealt = (routed.join(large, cell, "left").withColumn("block", F.explode(block))
             .repartition(*group).sortWithinPartitions(*group, "visits"))
    dealt = dealt.select(F.xxhash64(*group).alias("part"), "visits", "cell", "own", "id", "copies",
                         "vector")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, members = None, []
        for batch in batches:
            parts = batch.column("part").to_numpy(zero_copy_only=False)
            visits = batch.column("visits").to_numpy(zero_copy_only=False)
            changes = np.flatnonzero((np.diff(parts) != 0) | (np.diff(visits.astype(int)) != 0)) + 1
            for a, b in zip([0, *changes], [*changes, batch.num_rows]):
                if a == b:
                    continue
                if parts[a] != current:
                    current, members = parts[a], []
                piece = _Rows.of(batch.slice(a, b - a), max(width, 2))
                if visits[a]:
                    if isinstance(members, list):
                        members = _Rows.joined(members)
                    for at in range(0, b - a, 1024):
                        if members is not None and (out := _links(
                                index.value, members, piece.cut(at, at + 1024), cosine)):
                            yield out
                else:
                    members.append(piece)

    return stored(dealt.mapInArrow(meet, "id long, n long, root long"), "embedding-links")


@dataclass
class _Rows:
    ids: np.ndarray
    copies: np.ndarray
    own: np.ndarray
    unit: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, width: int) -> _Rows:
        column = {name: batch.column(name) for name in ("id", "copies", "own", "vector")}
        return cls(column["id"].to_numpy(), column["copies"].to_numpy(), column["own"].to_numpy(),
                   _units(column["vector"].to_pylist(), width))

    @classmethod
    def joined(cls, parts: list[_Rows]) -> _Rows | None:
        return cls(*(np.concatenate([getattr(p, f) for p in parts])
                     for f in ("ids", "copies", "own", "unit"))) if parts else None

    def cut(self, start: int, stop: int) -> _Rows:
        return _Rows(self.ids[start:stop], self.copies[start:stop], self.own[start:stop],
                     self.unit[start:stop])


def _links(index: MultiIndex, members: _Rows, visitors: _Rows,
           cosine: float) -> pa.RecordBatch | None:
    """Counts and roots for the links between a block of a cell and some of its visitors.

    A visitor counts all it meets. A member counts a visitor only if it doesn't visit that
    vector's cell itself, where it counts it then; so each end counts a link once.
    """
    near = (visitors.unit @ members.unit.T >= cosine) & (visitors.ids[:, None] != members.ids)
    rows, columns = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
    if not len(rows):
        return None
    near = near[np.ix_(rows, columns)]
    missed = near & ~index.visits(members.unit[columns], visitors.own[rows]).T
    visitor_ids, member_ids = visitors.ids[rows], members.ids[columns]
    counts = np.concatenate([near @ members.copies[columns], visitors.copies[rows] @ missed])
    roots, low = member_ids.copy(), None
    none = np.iinfo(np.int64).max
    while low is None or (low != roots).any():
        low = roots
        by_visitor = np.minimum(np.where(near, low, none).min(1), visitor_ids)
        roots = np.minimum(np.where(near, by_visitor[:, None], none).min(0), low)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([visitor_ids, member_ids])), pa.array(counts.astype(np.int64)),
         pa.array(np.concatenate([by_visitor, roots]))], names=["id", "n", "root"])
