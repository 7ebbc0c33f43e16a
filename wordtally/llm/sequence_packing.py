"""Token sequences of a fixed length, packed by the sum-of-squares rule.

Each document goes to the open sequence that keeps the counts of open sequences per
remaining gap as even as possible: the sum of their squares becomes smallest. Gaps of every
size then stay in supply, and later documents fill them exactly.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from struct import pack as pack_ids

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from wordtally.llm.tables import map_column

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
ITEMS_PER_TASK = 25_000
KEPT_WORDS = 800_000
# White space as the tokenizer's split pattern has it: Python's \s without U+001C to U+001F.
_SPACE, _OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
# Letters and digits up to white space or ASCII punctuation; else all up to white space. The
# first branch only finds the most frequent words faster.
_CHUNKS = re.compile(rf" [A-Za-z]++(?=[ ,.])|{_SPACE}*+[^\W_]++(?=[\s!-/:-@\[-`{{-~]|$)"
                     rf"|{_SPACE}*{_OTHER}+|{_SPACE}+")


def default_tokenizer_path() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize(docs: DataFrame, text_col: str = "text", ids_col: str = "ids",
             tokenizer_path: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``ids_col``: the token ids of each whole text, then the separator id 0.

    Ids are stored as little-endian unsigned 32-bit numbers in one binary value. A null or
    empty text has the separator only. Special tokens written in a text are ordinary text. A
    column already named ``ids_col`` is replaced.

    The tokenizer never merges across a change from other characters to white space, or from
    letters and digits to punctuation. So a text's ids are those of its words, each with the
    white space before it. A task keeps the ids of the words it met lately and tokenizes only
    new ones.
    """
    with open(tokenizer_path or default_tokenizer_path(), encoding="utf-8") as file:
        description = docs.sparkSession.sparkContext.broadcast(file.read())

    def start():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core belongs to this task
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(description.value)
        tokenizer.encode_special_tokens = True
        known: dict[str, bytes] = {}
        end = np.array([SEPARATOR], dtype="<u4").tobytes()

        def work(texts: pa.Array) -> list[pa.Array]:
            out = []
            for text in texts:
                words = _CHUNKS.findall(text.as_py() or "")
                if new := list(set(words).difference(known)):
                    if len(known) > KEPT_WORDS:
                        known.clear()
                        new = list(set(words))
                    for word, x in zip(new, tokenizer.encode_batch_fast(
                            new, add_special_tokens=False)):
                        known[word] = pack_ids(f"<{len(x.ids)}I", *x.ids)
                out.append(b"".join(map(known.__getitem__, words)) + end)
            return [pa.array(out, type=pa.binary())]

        return work

    return map_column(docs, text_col, f"`{ids_col}` binary", start, keep)


def cut(tokenized: DataFrame, capacity: int = SEQUENCE_TOKENS, ids_col: str = "ids") -> DataFrame:
    """One row per piece: documents longer than ``capacity`` are cut, the others are whole.

    Adds ``piece`` (from 0), ``start`` (tokens of the document before it) and ``length``, and
    puts the piece's own ids into ``ids_col``. All pieces but the first are full.
    """
    rest = tokenized.drop("piece", "start", "length")
    total = (F.octet_length(ids_col) / 4).cast("long")
    first = F.when(total <= capacity, total).otherwise((total - 1) % capacity + 1)
    return (
        rest.withColumn("piece", F.explode(F.sequence(F.lit(0), ((total - first) / capacity)
                                                      .cast("int"))))
        .withColumn("start", F.when(F.col("piece") == 0, F.lit(0).cast("long"))
                    .otherwise(first + (F.col("piece") - 1) * capacity))
        .withColumn("length", F.when(F.col("piece") == 0, first)
                    .otherwise(F.lit(capacity).cast("long")))
        .withColumn(ids_col, F.substring(ids_col, (F.col("start") * 4 + 1).cast("int"),
                                         (F.col("length") * 4).cast("int")))
    )


class OpenSequences:
    """Open sequences by their remaining gap, and the rule that picks one."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self._counts = np.zeros(capacity + 1, dtype=np.int64)
        self._by_gap: dict[int, list[int]] = defaultdict(list)
        self._used = 0

    def place(self, length: int) -> tuple[int, int]:
        """``(sequence, offset)`` for the next document of ``length`` tokens."""
        gap = self._best_gap(length)
        if gap is None:
            gap, sequence = self.capacity, self._used
            self._used += 1
        else:
            sequence = self._by_gap[gap].pop()
            self._counts[gap] -= 1
        if left := gap - length:
            self._by_gap[left].append(sequence)
            self._counts[left] += 1
        return sequence, self.capacity - gap

    def _best_gap(self, length: int) -> int | None:
        """The gap whose use makes the sum of squared counts smallest; None: none is left."""
        gaps = np.flatnonzero(self._counts[length:]) + length
        if not len(gaps):
            return None
        # Taking a gap out changes the sum by 1 - 2 n, putting in what remains by 1 + 2 m.
        change = -self._counts[gaps] + np.where(gaps > length, self._counts[gaps - length] + 0.5, 0)
        return int(gaps[np.argmin(change)])


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, length_col: str = "length",
         order_cols: tuple[str, ...] = ("doc_id", "piece"),
         items_per_task: int = ITEMS_PER_TASK, rows: int | None = None) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``, each sequence filled without gaps.

    Every task packs about ``items_per_task`` rows into sequences of its own, longest first,
    and keeps only the open gaps in memory. A new sequence is opened only if a row fits into
    none. Pass the approximate number of ``rows`` if it is known, or they are counted first.
    Rows are dealt by a hash of ``order_cols`` and sorted by length and these, so a task that
    runs again gives the same sequences. Lengths must be from 1 to ``capacity``; without rows
    the result is empty. Columns named sequence_id or offset are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    tasks = max(1, round((rows or pieces.count()) / items_per_task))
    dealt = (pieces.repartition(tasks, *order_cols)
             .sortWithinPartitions(F.desc(length_col), *order_cols)
             .withColumn("__task", F.spark_partition_id().cast("long")))
    schema = StructType(pieces.schema.fields).add("sequence_id", LongType()).add("offset", LongType())
    at = pieces.columns.index(length_col)

    def run(batches):
        sequences = OpenSequences(capacity)
        for batch in batches:
            if not batch.num_rows:
                continue
            task = batch.column(batch.num_columns - 1)[0].as_py()
            places = [sequences.place(n) for n in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([task << 32 | s for s, _ in places], pa.int64()),
                 pa.array([offset for _, offset in places], pa.int64())], names=schema.names)

    return dealt.mapInArrow(run, schema)
