"""Byte-level BPE encoding and decoding as a tree of concatenations.

Encoding is not a plain concatenation: the tokens of two halves can differ from those of the
whole near the cut. But no match of the split pattern spans a *seam*, a place where a
space follows a character that is not white space, and what stands on one side of a seam
never changes the matches on the other side. So the tokens of a text are those of its two
halves, with a window around the cut encoded again. The window grows outwards from the cut to
the nearest seam on either side; every token outside it is final. A text without seams is
one window and is encoded whole. Decoding is a plain concatenation up the same tree.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wordtally.llm.tables import map_column

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
LEAF_CHARS = 4096


def default_ranks_path() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class TreeBpe:
    """Encodes and decodes texts by halves, with the ranks of one vocabulary file."""

    def __init__(self, rank_lines: bytes, leaf_chars: int = LEAF_CHARS):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, rank_lines.splitlines())}
        self.leaf_chars = max(2, leaf_chars)
        self._bpe = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                      special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf_chars:
            return self._bpe.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def _encode(self, text: str, start: int, stop: int) -> list[int]:
        if stop - start <= self.leaf_chars:
            return self._bpe.encode_ordinary(text[start:stop])
        cut = (start + stop) // 2
        left, right = self._encode(text, start, cut), self._encode(text, cut, stop)
        return self._joined(text, start, cut, stop, left, right)

    def _joined(self, text, start, cut, stop, left, right) -> list[int]:
        low, high = _seam_before(text, start, cut), _seam_after(text, cut, stop)
        tokens = self._bpe.encode_ordinary
        final_left = len(left) - len(tokens(text[low:cut]))
        changed_right = len(tokens(text[cut:high]))
        return left[:final_left] + tokens(text[low:high]) + right[changed_right:]


def _seam_before(text: str, start: int, cut: int) -> int:
    """The last seam inside ``text[start:cut]``, or ``start``."""
    at = text.rfind(" ", start + 1, cut)
    while at > start and text[at - 1].isspace():
        at = text.rfind(" ", start + 1, at)
    return max(at, start)


def _seam_after(text: str, cut: int, stop: int) -> int:
    """The first seam inside ``text[cut:stop]``, or ``stop``."""
    at = text.find(" ", cut + 1, stop)
    while at >= 0 and text[at - 1].isspace():
        at = text.find(" ", at + 1, stop)
    return at if at >= 0 else stop


def _rank_lines(df: DataFrame, ranks_path: str | None):
    with open(ranks_path or default_ranks_path(), "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, text_col: str = "text", ids_col: str = "token_ids",
                 ranks_path: str | None = None, keep: list[str] | None = None,
                 leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """``docs`` with the token ids of each whole text as ``array<int>`` in ``ids_col``.

    A null or empty text has no tokens. The strings of special tokens are ordinary text. The
    vocabulary file is read on Spark's driver and broadcast; its size does not depend on
    the data. A column already named ``ids_col`` is replaced.
    """
    ranks = _rank_lines(docs, ranks_path)

    def start():
        bpe = TreeBpe(ranks.value, leaf_chars)

        def work(texts: pa.Array) -> list[pa.Array]:
            ids = [np.array(bpe.encode(t.as_py() or ""), dtype=np.int32) for t in texts]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            return [pa.ListArray.from_arrays(offsets, np.concatenate(ids))]

        return work

    return map_column(docs, text_col, f"`{ids_col}` array<int>", start, keep)


def decode_ids(docs: DataFrame, ids_col: str = "token_ids", bytes_col: str = "decoded",
               ranks_path: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the bytes that the token ids in ``ids_col`` stand for, in ``bytes_col``.

    Null and empty lists give no bytes. Ids cut from a longer text may end inside a
    character, so the result is binary, not a string.
    """
    ranks = _rank_lines(docs, ranks_path)

    def start():
        bpe = TreeBpe(ranks.value)
        return lambda lists: [pa.array([bpe.decode(x.as_py() or []) for x in lists],
                                       type=pa.binary())]

    return map_column(docs, ids_col, f"`{bytes_col}` binary", start, keep)
