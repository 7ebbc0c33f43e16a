"""Near-duplicate texts: an exact Jaccard join on word shingles, filtered by several orders.

If two sets are similar enough, then under *any* order of all shingles their first few
shingles, the prefixes, have one in common. A candidate pair must pass this test under two
different orders before its sets are compared. Both orders begin with a fixed share of all
shingles, chosen by hash, and put rare ones first; only these need to be counted.

Copies and large groups stay cheap. Texts with equal sets are joined as one. Each text is
first compared with one typical text of its neighbourhood. Then only texts and groups that are
not joined yet are compared, as other pairs could not change a group.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtally.llm.components import connected_components
from wordtally.llm.tables import map_column, stored

KEPT_WORDS = 300_000
MEMBERS_PER_BLOCK = 512
HASH_BYTES = 6
_RANGE = 1 << (8 * HASH_BYTES)
_FACTOR, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def shingle_hasher(words: int) -> Callable[[bytes], np.ndarray]:
    """A function from a text to the sorted 48-bit hashes of its distinct word shingles.

    Words are separated by ASCII white space; A to Z count as a to z. A text with fewer
    than ``words`` words is one shingle, a text without words has none.
    """
    from xxhash import xxh64_intdigest

    known: dict[bytes, int] = {}

    def hashes(text: bytes) -> np.ndarray:
        split = text.lower().split()
        if len(known) > KEPT_WORDS:
            known.clear()
        for word in split:
            if word not in known:
                known[word] = xxh64_intdigest(word)
        codes = np.fromiter(map(known.__getitem__, split), np.uint64, len(split))
        if not len(codes):
            return codes
        size = min(words, len(codes))
        mixed = np.full(len(codes) - size + 1, size, dtype=np.uint64)
        for i in range(size):
            mixed = (mixed ^ codes[i:len(codes) - size + 1 + i]) * _FACTOR
            mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed * _MIX >> np.uint64(64 - 8 * HASH_BYTES))

    return hashes


def _packed(hashes: np.ndarray) -> bytes:
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // HASH_BYTES, 8), dtype=np.uint8)
    out[:, :HASH_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, HASH_BYTES)
    return out.view("<u8").ravel()


def _prefix(n, percent: int):
    """Length of the prefix of a set of ``n``: all but the least possible overlap, plus 1."""
    least = n * percent + 99
    return n - (F.floor(least / 100) if isinstance(n, Column) else least // 100) + 1


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)`` for each document of ``docs``.

    Documents link if their sets of ``words``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100; the component is the smallest id reachable by links. Null, empty
    and blank texts have no shingles and link with nothing. Ids must be unique; rows that
    repeat in full are returned as often. Null ids stay alone.
    """
    common = min(_RANGE, _RANGE * (100 - percent) * 3 // 200)  # half as much again as a prefix

    def start():
        from xxhash import xxh128_digest

        hashes_of = shingle_hasher(words)

        def work(texts: pa.Array) -> list[pa.Array]:
            sizes, keys, first = [], [], []
            for text in texts:
                hashes = hashes_of(text.as_py() or b"")
                n = len(hashes)
                sizes.append(n)
                keys.append(xxh128_digest(hashes.tobytes()) if n else None)
                used = max(int(np.searchsorted(hashes, common)), _prefix(n, percent)) if n else 0
                first.append(_packed(hashes[:used]))
            return [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                    pa.array(first, pa.binary())]
        return work

    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.col(text_col).cast("binary").alias("text"))
    sets = stored(map_column(texts, "text", "n long, key binary, first binary", start, ["id"]),
                  "shingle-sets")
    classes = (sets.where("key IS NOT NULL AND id IS NOT NULL").groupBy("key")
               .agg(F.min("id").alias("head")))
    heads = sets.join(classes.hint("shuffle_hash"), "key").where("id = head").select(
        "id", "n", "first")

    postings = stored(_prefixes(_shingles(stored(heads, "set-beginnings"), common),
                                percent), "prefixes")
    near = texts.join(postings.select("id").distinct().hint("shuffle_hash"), "id", "left_semi")
    near = stored(map_column(near, "text", "n long, hashes binary", lambda: _whole_sets(words),
                             ["id"]).dropDuplicates(["id"]), "candidate-sets")

    postings = stored(_with_bounds(postings, near, common, percent), "bounded-prefixes")

    links = stored(_verified(_typical_pairs(postings, percent), near, percent), "links")
    groups = connected_components(links)
    wanted = stored(_texts_and_groups(postings, groups, percent), "texts-and-groups")
    more = stored(_links_to_groups(wanted, groups, near, percent), "links")
    groups = connected_components(links.union(more))

    heads_of = classes.join(groups.withColumnRenamed("id", "head"), "head", "left").select(
        "key", F.coalesce("component", "head").alias("component"))
    return (sets.join(heads_of, "key", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))


def _whole_sets(words: int):
    hashes_of = shingle_hasher(words)

    def work(texts: pa.Array) -> list[pa.Array]:
        sets = [hashes_of(t.as_py() or b"") for t in texts]
        return [pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_packed(s) for s in sets], pa.binary())]
    return work


def _shingles(heads: DataFrame, common: int) -> DataFrame:
    """``(shingle, id, n, counted)``: one row per shingle; ``counted`` of a set's are common."""
    def flat(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                sets = [_unpacked(x) for x in part.column("first").to_pylist()]
                rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
                counted = np.array([np.searchsorted(s, common) for s in sets], dtype=np.int32)
                kept = part.select(["id", "n"]).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(sets).astype(np.int64)), kept.column("id"),
                     kept.column("n"), pa.array(counted[rows])],
                    names=["shingle", "id", "n", "counted"])

    return heads.mapInArrow(flat, "shingle long, id long, n long, counted int")


def _prefixes(shingles: DataFrame, percent: int) -> DataFrame:
    """The rows of ``shingles`` that other sets hold too and that are in a prefix.

    ``in_a`` and ``in_b`` say under which order, ``a`` and ``b`` at which place. Both orders
    begin with the shingles that only one set holds. A set with too few common shingles was
    given exactly its prefix, which is the same in both orders, and has place 0.
    """
    counts = shingles.groupBy("shingle").count().where("count > 1")
    mine = Window.partitionBy("id")
    limit = _prefix(F.col("n"), percent)
    ranked = (
        shingles.join(counts, "shingle")
        .withColumn("own", F.greatest("counted", limit) - F.count("*").over(mine))
        .withColumn("a", F.row_number().over(mine.orderBy("count", "shingle")) + F.col("own"))
        .withColumn("b", F.row_number().over(mine.orderBy(
            F.floor(F.log2("count")), F.xxhash64("shingle"))) + F.col("own"))
    )
    whole = F.col("counted") < limit
    place = {c: F.when(whole, 0).otherwise(F.col(c)).alias(c) for c in ("a", "b")}
    return (ranked.select("shingle", "id", "n", place["a"], place["b"],
                          (whole | (F.col("a") <= limit)).alias("in_a"),
                          (whole | (F.col("b") <= limit)).alias("in_b"))
            .where("in_a OR in_b"))


def _with_bounds(postings: DataFrame, sets: DataFrame, common: int, percent: int) -> DataFrame:
    """``postings`` with ``shared``: how many shingles of a set any other candidate holds.

    No overlap can be larger. Under both orders a set's own shingles come first, so this is
    the positional filter for all of them at once. Sets that can't link at all are left out.

    A set's own shingles behind the counted ones can move to the front as well, since they match
    nothing. That raises the places of the others, and fewer of them stay in the prefix.
    """
    def flat(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                hashes = [_unpacked(x) for x in part.column("hashes").to_pylist()]
                ids = np.repeat(part.column("id").to_numpy(), [len(h) for h in hashes])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(hashes).astype(np.int64)), pa.array(ids)],
                    names=["shingle", "id"])

    alone = (sets.select("id", "hashes").mapInArrow(flat, "shingle long, id long")
             .groupBy("shingle").agg(F.count("*").alias("holders"), F.min("id").alias("id"))
             .where("holders = 1").groupBy("id").agg(F.count("*").alias("alone"),
                                                     F.count_if(F.col("shingle") >= common).alias("moved")))
    limit = _prefix(F.col("n"), percent)
    place = {c: F.when(F.col(c) > 0, F.col(c) + F.coalesce("moved", F.lit(0))).otherwise(0)
             for c in ("a", "b")}
    return (postings.join(alone, "id", "left")
            .withColumns({"shared": F.col("n") - F.coalesce("alone", F.lit(0)), **place})
            .withColumns({f"in_{c}": F.col(f"in_{c}") & (F.col(c) <= limit) for c in place})
            .where(F.col("shared") * 100 >= F.col("n") * percent)
            .where("in_a OR in_b").drop("alone", "moved"))


def _may_link(percent: int, n: str, shared: str, other_n: str, other_shared: str):
    """The length and positional filters: whether two sets can be similar enough."""
    overlap = F.least(shared, other_shared)
    return overlap * 100 >= (F.col(n) + F.col(other_n) - overlap) * percent


def _typical_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """``(a, b)``: each text and the typical text that it shares most prefix shingles with.

    Typical for a shingle is the text with the fewest shingles of its own: in a group of
    edited copies that is the original or the copy nearest to it. The two must share a prefix
    shingle under each order.
    """
    typical = postings.groupBy("shingle").agg(F.min(
        F.struct((F.col("n") - F.col("shared")).alias("alone"), "id", "n", "shared", "in_a", "in_b"))
        .alias("typical"))
    pairs = (postings.join(typical, "shingle").where("id <> typical.id")
             .where(_may_link(percent, "n", "shared", "typical.n", "typical.shared"))
             .groupBy("id", F.col("typical.id").alias("b"))
             .agg(F.count("*").alias("count"), F.max(F.expr("in_a AND typical.in_a")).alias("by_a"),
                  F.max(F.expr("in_b AND typical.in_b")).alias("by_b"))
             .where("by_a AND by_b"))
    best = pairs.groupBy("id").agg(F.max(F.struct("count", "b")).alias("best"))
    return best.select(F.col("id").alias("a"), F.col("best.b").alias("b"))


def _texts_and_groups(postings: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """``(id, component)``: texts to compare with the members of another group.

    They pass the filters, under both orders, for the best that a member could have. Where
    most holders of a shingle are in one group, the others are compared with it. So two texts
    can pass one order as text and group, and the other order the other way round.
    """
    rows = (postings.join(groups, "id", "left")
            .withColumn("component", F.coalesce("component", "id")))
    part = percent / (100 + percent)  # of the summed sizes of two sets: their least overlap
    spare = {c: F.min(F.when(F.col(f"in_{c}"), F.col(c) - F.col("n") * (1 - part)))
             for c in ("a", "b")}
    held = rows.groupBy("shingle", "component").agg(
        F.count("*").alias("rows"), F.min("n").alias("least_n"), F.max("shared").alias("most"),
        spare["a"].alias("least_a"), spare["b"].alias("least_b"))
    main = (held.groupBy("shingle").agg(F.max(F.struct("rows", "component")).alias("main"),
                                        F.count("*").alias("groups"))
            .where("groups > 1").select("shingle", F.col("main.component").alias("main")))
    texts = rows.withColumnRenamed("component", "own").join(main, "shingle").where("own <> main")
    overlap = F.least("shared", "most")
    union = F.col("n") + F.greatest("least_n", overlap) - overlap
    # Against a set of known size, less of a set's beginning is its prefix. This holds for the
    # text and for the member whose place leaves most to spare.
    other = F.greatest(F.col("least_n"), F.ceil(F.col("n") * percent / 100))
    prefix = F.col("n") - F.ceil((F.col("n") + other) * part - 1e-6) + 1
    by_a, by_b = (F.col(f"in_{c}") & (F.col(c) <= prefix)
                  & F.coalesce(F.col(f"least_{c}") + F.col("n") * part <= 1 + 1e-6, F.lit(False))
                  for c in ("a", "b"))
    seen = stored(texts.join(held, "shingle")
                  .where("component <> own AND (component = main OR own < component)")
                  .where((overlap * 100 >= union * percent) & (by_a | by_b))
                  .groupBy("id", "own", "component")
                  .agg(F.max(by_a).alias("by_a"), F.max(by_b).alias("by_b")), "texts-by-order")
    back = seen.where("by_b").select(F.col("component").alias("own"),
                                     F.col("own").alias("component")).distinct()
    crossed = seen.where("by_a AND NOT by_b").join(back, ["own", "component"], "left_semi")
    return seen.where("by_a AND by_b").select("id", "component").union(
        crossed.select("id", "component"))


def _links_to_groups(wanted: DataFrame, groups: DataFrame, sets: DataFrame,
                     percent: int) -> DataFrame:
    """``(a, b)``: a similar member for each text and group in ``wanted`` that has one.

    One is enough, as the members are joined already. Groups are split into blocks; a task
    holds the sets of one block and reads its visitors one after another.
    """
    members = (sets.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
               .join(wanted.select("component").distinct(), "component", "left_semi"))
    blocks = members.groupBy("component").agg(
        F.ceil(F.count("*") / MEMBERS_PER_BLOCK).cast("int").alias("blocks"))
    columns = ["component", "block", "visits", "id", "hashes"]
    held = (members.join(blocks, "component")
            .withColumn("block", F.pmod(F.hash("id"), "blocks")).withColumn("visits", F.lit(False)))
    visitors = (wanted.join(blocks, "component").join(sets, "id")
                .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .withColumn("visits", F.lit(True)))
    dealt = (held.select(*columns).union(visitors.select(*columns))
             .repartition("component", "block").sortWithinPartitions("component", "block", "visits"))

    def meet(batches):
        current, block = None, []
        for batch in batches:
            found = []
            for component, part, visits, key, data in zip(*batch.columns):
                if (place := (component.as_py(), part.as_py())) != current:
                    current, block = place, []
                hashes = _unpacked(data.as_py())
                if not visits.as_py():
                    block.append((key.as_py(), hashes))
                elif (other := next((i for i, h in block if _similar(hashes, h, percent)),
                                    None)) is not None:
                    found.append((key.as_py(), other))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64())
                                              for i in (0, 1)], names=["a", "b"])

    return dealt.mapInArrow(meet, "a long, b long")


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets of hashes have the wanted Jaccard similarity."""
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= percent * (len(x) + len(y) - common)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    def similar(batches):
        for batch in batches:
            kept = [_similar(_unpacked(x.as_py()), _unpacked(y.as_py()), percent)
                    for x, y in zip(batch.column("of_a"), batch.column("of_b"))]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("hashes").alias("of_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("hashes").alias("of_b")), "b"))
    return both.select("a", "b", "of_a", "of_b").mapInArrow(similar, "a long, b long")
