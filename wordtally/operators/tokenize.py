"""Tokenize a corpus table into one row per token occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.functions.text import distinct_token_array, token_array


def tokenize(
    df: DataFrame,
    text_col: str = "text",
    keep: tuple[str, ...] | list[str] = (),
    word_col: str = "word",
    distinct_per_row: bool = False,
) -> DataFrame:
    """One row per token of ``text_col``, carrying the columns in ``keep``.

    Repeats are kept unless ``distinct_per_row``, which drops repeats inside one row
    (the right input for document-level counts). Null, empty or blank text emits no
    row. The plan is a single ``Generate`` over the scan: no shuffle.
    """
    tokens = distinct_token_array(text_col) if distinct_per_row else token_array(text_col)
    return df.select(*keep, F.explode(tokens).alias(word_col))
