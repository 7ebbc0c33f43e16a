"""Column expressions for turning text into words.

A token is a maximal run of characters other than the five separators of
``java.util.StringTokenizer``'s default delimiter set: space, TAB, LF, CR and FF.
Nothing is normalized: case, punctuation and Unicode stay as written, so ``The``,
``the`` and ``the,`` are three words, while vertical tab and U+00A0 are ordinary
token characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token characters: anything but space, TAB, LF, CR and FF (Java regex syntax).
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def token_array(text: Column | str) -> Column:
    """Array of the tokens of ``text`` in order, repeats kept.

    Null text gives null and empty or blank text an empty array, so ``explode`` of the
    result emits nothing for either.
    """
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), F.lit(0))


def distinct_token_array(text: Column | str) -> Column:
    """Tokens of ``text`` with repeats inside the same value removed.

    Used by document-level statistics: de-duplicating inside the row shrinks what
    ``explode`` emits before any shuffle.
    """
    return F.array_distinct(token_array(text))


def phrase_array(text: Column | str) -> Column:
    """Array of the phrases of ``text``: every two neighbouring tokens, joined by one space."""
    tokens = token_array(text)
    pairs = F.greatest(F.size(tokens) - 1, F.lit(0))
    return F.zip_with(F.slice(tokens, 1, pairs), F.slice(tokens, 2, pairs),
                      lambda a, b: F.concat_ws(" ", a, b))


def language_code(lang: Column | str) -> Column:
    """The primary language of a tag, cleaned: ``EN``, `` en`` and ``en-US`` all give ``en``.

    Null if nothing is left.
    """
    primary = F.btrim(F.regexp_extract(_col(lang), "^[^-_]*", 0), F.lit(" \t\n\r\f"))
    return F.nullif(F.lower(primary), F.lit(""))


def utc_day(time: Column | str) -> Column:
    """A timestamp's calendar day in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(time)) / 86400).cast("int"))


def utc_month(time: Column | str) -> Column:
    """The first day of a timestamp's calendar month in UTC, whatever the session's time zone."""
    return F.trunc(utc_day(time), "month")


def base_name(path: Column | str) -> Column:
    """The part of a ``/``-separated path after its last ``/`` (the whole path if none)."""
    return F.substring_index(_col(path), "/", -1)


def is_hidden_name(name: Column | str) -> Column:
    """True for file names that input scans skip: those starting with ``_`` or ``.``."""
    c = _col(name)
    return c.startswith("_") | c.startswith(".")


def valid_text(text: Column | str) -> Column:
    """Text with every ill-formed UTF-8 sequence replaced by U+FFFD."""
    return F.make_valid_utf8(_col(text))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
