"""Phrase collocations, mined in shards first and then counted over everything.

If a phrase occurs ``support`` times in all shards together, then at least one of them holds
``support / shards`` of these, rounded up. So the first pass mines every shard completely at
that lower support, on hashes. The union of what the shards find is small, as most phrases occur
once or twice. The second pass counts only these candidates, by their texts, in all documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wordtally.llm.tables import stored

SHARDS = 4
LONGEST = 3
FILTER_BITS = 1 << 27  # 16 MB, whatever the number of candidates
KEPT_WORDS, BYTES_AT_ONCE, ROWS_AT_ONCE = 200_000, 8 << 20, 100_000
# Ends of pieces become 0xFF, a byte that no UTF-8 text holds, and tabs become spaces.
_SEPARATORS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", b"\xff" * 10 + b" ")
_FACTOR, _END = np.uint64(0x9E3779B97F4A7C15), 0


class _Words(dict):
    """Numbers for words, given out as they are met; 0 stands for the end of a piece."""

    def __init__(self):
        super().__init__({b"\xff": _END})
        self.words, self.hashes = [b""], [0]

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self.words)
        self.words.append(word)
        self.hashes.append(xxh64_intdigest(word))
        return self[word]


def _word_codes(batches):
    """``(lang, known words, codes)`` for each language in every few megabytes of text."""
    known, waiting, size = _Words(), {}, 0
    for batch in batches:
        for lang, text in zip(batch.column("lang"), batch.column("text")):
            text = text.as_py()
            split = text.lower().translate(_SEPARATORS).replace(b"\xff", b" \xff ").split()
            split.append(b"\xff")
            waiting.setdefault(lang.as_py(), []).append(
                np.fromiter(map(known.__getitem__, split), np.int64, len(split)))
            size += len(text)
            if size >= BYTES_AT_ONCE:
                yield from ((lang, known, np.concatenate(parts)) for lang, parts in waiting.items())
                waiting, size = {}, 0
                if len(known) > KEPT_WORDS:
                    known = _Words()
    yield from ((lang, known, np.concatenate(parts)) for lang, parts in waiting.items())


def _phrase_keys(lang: str, known: _Words, codes: np.ndarray):
    """``(places, keys)`` per length: where phrases begin, and a 32-bit key for each."""
    hashes = np.array(known.hashes, dtype=np.uint64)[codes]
    places = np.flatnonzero(codes != _END)
    keys = np.full(len(places), xxh64_intdigest(lang), dtype=np.uint64)
    for length in range(1, LONGEST + 1):
        last = places + length - 1
        inside = last < len(codes)
        inside[inside] = codes[last[inside]] != _END
        places, keys = places[inside], keys[inside]
        keys = (keys ^ hashes[places + length - 1]) * _FACTOR
        keys ^= keys >> np.uint64(29)
        yield places, (keys >> np.uint64(32)).astype(np.uint32)


def _shard_counts(shards: int):
    def run(batches):
        shard = TaskContext.get().partitionId() % shards
        for found in _word_codes(batches):
            keys, n = np.unique(np.concatenate([k for _, k in _phrase_keys(*found)]),
                                return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(n), shard, np.int32)), pa.array(keys.view(np.int32)),
                 pa.array(n.astype(np.int32))], names=["shard", "key", "n"])
    return run


def _filter_of(keys: DataFrame) -> np.ndarray:
    """One bit for every place that a key of ``keys`` falls on.

    The bits are gathered per long in Spark, so at most ``FILTER_BITS`` of them come here.
    """
    place = F.col("key").bitwiseAND(FILTER_BITS - 1)
    rows = keys.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("i")).agg(
        F.bit_or(F.expr("shiftleft(1L, place & 63)")).alias("bits"))
    bits, found = np.zeros(FILTER_BITS // 64, dtype=np.int64), rows.toArrow()
    bits[found.column("i").to_numpy()] = found.column("bits").to_numpy()
    return bits


def _candidate_counts(shared):
    def run(batches):
        bits = shared.value
        for lang, known, codes in _word_codes(batches):
            yield _texts(lang, [b""], [np.count_nonzero(codes != _END)], 0)
            for length, (places, keys) in enumerate(_phrase_keys(lang, known, codes), start=1):
                at = (keys & np.uint32(FILTER_BITS - 1)).astype(np.int64)
                places = places[(bits[at >> 6] >> (at & 63)) & 1 == 1]
                # Equal numbers stand for equal phrases, one more word at a time.
                number = codes[places]
                for i in range(1, length):
                    number = np.unique((number << 32) | codes[places + i], return_inverse=True)[1]
                _, first, n = np.unique(number, return_index=True, return_counts=True)
                rows = codes[places[first][:, None] + np.arange(length)]
                for i in range(0, len(rows), ROWS_AT_ONCE):
                    texts = [b" ".join([known.words[c] for c in row])
                             for row in rows[i:i + ROWS_AT_ONCE].tolist()]
                    yield _texts(lang, texts, n[i:i + ROWS_AT_ONCE], length)
    return run


def _texts(lang, texts, counts, length):
    n = len(texts)
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * n, pa.string()), pa.array(texts, pa.binary()).cast(pa.string()),
         pa.array(np.full(n, length, np.int32)), pa.array(counts, pa.int64())],
        names=["lang", "phrase", "length", "n"])


def frequent_phrases(docs: DataFrame, support: int = 10, shards: int = SHARDS,
                     lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``(lang, phrase, length, n)``: phrases of up to 3 words found ``support`` times in a language.

    Counts are exact, over all documents, and overlapping occurrences all count. Words are
    lower-cased from A to Z and separated by spaces or tabs; a phrase never crosses one of
    ``.,;:!?`` or a line end. A null language is ``und``, a null text is empty. The row of
    length 0 has the number of all words of a language.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"),
                        F.col(text_col).cast("binary").alias("text")).where("text IS NOT NULL")
    local = -(-support // shards)
    mined = (texts.mapInArrow(_shard_counts(shards), "shard int, key int, n int")
             .groupBy("shard", "key").agg(F.sum("n").alias("n")).where(F.col("n") >= local))
    shared = docs.sparkSession.sparkContext.broadcast(_filter_of(mined))
    return (texts.mapInArrow(_candidate_counts(shared), "lang string, phrase string, length int, n long")
            .groupBy("lang", "phrase", "length").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= support) | (F.col("length") == 0)))


def collocations(docs: DataFrame, k: int = 2000, support: int = 10, inside_percent: int = 50,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the k closest phrases of each language.

    A phrase of 2 or 3 words that occurs ``a`` times is cut in two parts, which occur ``l`` and
    ``r`` times; its score is ``1000000 * a * a / (l * r)``, rounded down, at the cut with the
    lowest. A phrase that mostly (``inside_percent``) stands inside a longer one is left out.
    ``n`` is the number of words of the language. Ties go to the more frequent phrase, then to
    the first by code point. A table without texts gives no rows.
    """
    counted = stored(frequent_phrases(docs, support, lang_col=lang_col, text_col=text_col),
                     "frequent-phrases")
    words = F.split("phrase", " ")
    phrases = counted.where("length > 1").select("lang", "phrase", "length", F.col("n").alias("a"))

    longer = (phrases.where(F.col("length") == LONGEST)
              .select("lang", F.col("a").alias("of_longer"), F.explode(F.array(
                  F.array_join(F.slice(words, 1, 2), " "), F.array_join(F.slice(words, 2, 2), " ")))
                  .alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("of_longer").alias("of_longer")))
    kept = phrases.join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(F.col("of_longer") * 100 < F.col("a") * inside_percent, F.lit(True)))

    cuts = kept.select("lang", "phrase", "a", "length", words.alias("words"),
                       F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut",
        F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.col("length")), " ").alias("rest"))
    part = counted.where("length > 0")
    scored = (cuts.join(part.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")),
                        ["lang", "first"])
              .join(part.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")),
                    ["lang", "rest"]))
    # Products of counts can pass 64 bits; the quotient is 1000000 at most.
    exact = F.expr("(cast(1000000 as decimal(7)) * cast(a as decimal(15)) * cast(a as decimal(15)))"
                   " div (cast(l as decimal(18)) * cast(r as decimal(18)))")
    best = scored.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(exact.alias("score"), "cut", "l", "r")).alias("best"))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    top = (best.select("lang", "phrase", "a", "best.l", "best.r", "best.score")
           .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
    totals = counted.where("length = 0").select("lang", "n")
    return top.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"),
                                           "phrase", "a", "l", "r", "n", "score")
