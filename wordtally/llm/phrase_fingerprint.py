"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed into phrases as a dictionary compressor does: each phrase is the shortest
piece that was not a phrase before. Texts that compress well together share phrases, so the
overlap of their phrase sets is a likeness, estimated from the smallest hashes of each set.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.llm.tables import map_column

SIGNATURE_HASHES = 128
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Phrases:
    """The phrases of a text read so far; ``copy`` lets two continuations share a beginning."""

    def __init__(self, phrases: set[bytes] | None = None, rest: bytes = b""):
        self._phrases = phrases or set()
        self._rest = rest

    def copy(self) -> Phrases:
        return Phrases(set(self._phrases), self._rest)

    def read(self, text: str) -> Phrases:
        data, phrases, begin = self._rest + text.encode(), self._phrases, 0
        for end in range(len(self._rest) + 1, len(data) + 1):
            phrase = data[begin:end]
            if phrase not in phrases:
                phrases.add(phrase)
                begin = end
        self._rest = data[begin:]
        return self

    def signature(self, size: int = SIGNATURE_HASHES) -> np.ndarray:
        """The ``size`` smallest distinct 32-bit hashes of the phrases, ascending."""
        codes = np.fromiter(map(crc32, self._phrases), np.uint64, len(self._phrases))
        return np.unique((codes + np.uint64(1)) * _MIX >> np.uint64(32))[:size]


def as_text(signature: np.ndarray) -> str:
    return signature.astype(">u4").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray, size: int = SIGNATURE_HASHES) -> float:
    """Estimated share of common phrases, from 0 to 1; two texts without phrases are equal."""
    both = np.union1d(a, b)[:size]
    if not len(both):
        return 1.0
    return float(np.isin(both, np.intersect1d(a, b, assume_unique=True)).sum() / len(both))


def fingerprints(docs: DataFrame, text_col: str = "text", fingerprint_col: str = "fingerprint",
                 size: int = SIGNATURE_HASHES, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the fingerprint of each whole text: its smallest phrase hashes as hex.

    Equal texts have equal fingerprints; null and empty texts have the empty one. A column
    already named ``fingerprint_col`` is replaced.
    """
    def start():
        return lambda texts: [pa.array([as_text(Phrases().read(t.as_py() or "").signature(size))
                                        for t in texts], type=pa.string())]

    return map_column(docs, text_col, f"`{fingerprint_col}` string", start, keep)


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      size: int = SIGNATURE_HASHES, buckets: int | None = None) -> DataFrame:
    """Each document's likeness to the next one and to a copy whose second half is exchanged.

    The next document is the one with the next smaller id; after the smallest id comes the
    largest. The edited copy ends with the beginning of the next text instead of its own last
    ``n // 2`` characters. Returns id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next.

    Texts are shuffled once, into ranges of ids, and each range also gets the one document
    that follows its last. A task reads its range in order and holds two texts at a time. A
    null text is empty. Null ids stand last, equal ids in the order of their texts.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = buckets or 4 * partitions
    shares = F.array(*[F.lit((i + 1) / buckets) for i in range(buckets)])
    tops = docs.agg(F.percentile_approx(id_col, shares, F.lit(20 * buckets))).first()[0]
    tops = np.unique(np.array(tops or [], dtype=np.int64))  # one id per range of the shuffle

    @F.pandas_udf("array<int>")
    def ranges(ids: pd.Series) -> pd.Series:
        """The range of each id; for a range's first document also the range that it follows."""
        out = []
        for i in ids:
            at = 0 if pd.isna(i) else int(np.searchsorted(tops, int(i)))
            first = len(tops) > 0 and not pd.isna(i) and tops[min(at, len(tops) - 1)] == int(i)
            out.append([at, (at + 1) % len(tops)] if first else [at])
        return pd.Series(out)

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"),
                       F.posexplode(ranges(docs[id_col].cast("long"))).alias("follows", "range"))
    rows = (rows.repartitionByRange(partitions, "range")
            .sortWithinPartitions("range", "follows", F.desc_nulls_last("id"), "text"))

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = (f"`{id_col}` {id_type}, n_chars long, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [id_col, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                 "near_edited", "near_next"]
        out: list[tuple] = []
        for row in _compared(batches, size):
            out.append(row)
            if len(out) == 1000:
                yield _batch(out, names)
                out = []
        if out:
            yield _batch(out, names)

    return rows.select("range", "follows", "id", "text").mapInArrow(run, schema)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(),
             pa.float64()]
    return pa.RecordBatch.from_arrays(
        [pa.array(values, type=kind) for values, kind in zip(zip(*rows), kinds)], names=names)


class _Read:
    """One document: its text, the phrases of its first half, and its signature."""

    def __init__(self, key, text: str | None, size: int):
        self.key, self.text, self.size = key, text or "", size
        self.kept = len(self.text) - len(self.text) // 2
        self.first_half = Phrases().read(self.text[:self.kept])
        self.signature = self.first_half.copy().read(self.text[self.kept:]).signature(size)

    def compared(self, following: _Read) -> tuple:
        added = following.text[:len(self.text) // 2]
        edited = self.first_half.copy().read(added).signature(self.size)
        digest = hashlib.sha256((self.text[:self.kept] + added).encode()).hexdigest()
        return (self.key, len(self.text), digest, as_text(self.signature), as_text(edited),
                likeness(self.signature, edited, self.size),
                likeness(self.signature, following.signature, self.size))


def _compared(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple]:
    """A row for each document of the ranges in ``batches``, once its next one is read."""
    current = first = held = None
    for batch in batches:
        for at, follows, key, text in zip(*(column for column in batch.columns)):
            at, follows = at.as_py(), follows.as_py()
            if at != current:
                if held:
                    yield held.compared(first)
                current, first, held = at, None, None
            elif follows and held is None:
                continue  # the range's next document is known already
            read = _Read(key.as_py(), text.as_py(), size)
            if held:
                yield held.compared(read)
            first = first or read
            held = None if follows else read
    if held:
        yield held.compared(first)
