"""Bring the written forms of a word together: ``The``, ``the,`` and ``(THE`` are one word."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtally.operators.counts import word_count_by_doc


@cache
def _outside() -> str:
    """Pattern of what surrounds a word: no letters, marks or numbers.

    A Java release may not know the newest characters, so those it takes for unassigned are looked
    up in a list.
    """
    codes = range(sys.maxunicode + 1)
    runs = [list(run) for kept, run in groupby(codes, lambda c: unicodedata.category(chr(c))[0] in "LMN") if kept]
    known = "".join(f"\\x{{{run[0]:x}}}-\\x{{{run[-1]:x}}}" for run in runs)
    other = rf"[^\p{{L}}\p{{M}}\p{{N}}[\p{{Cn}}&&[{known}]]]+"
    return f"^{other}|{other}$"


def base_word(word: Column | str) -> Column:
    """A token without the symbols around it, case-folded and composed; null if nothing is left.

    Letters, marks and numbers are kept, and so is anything between them: ``e.g.`` gives ``e.g``.
    Spark SQL has no full case folding of its own, so this calls the Unicode library it comes with.
    """
    kept = F.regexp_replace(word, _outside(), "")
    folded = F.java_method(F.lit("com.ibm.icu.lang.UCharacter"), F.lit("foldCase"), kept, F.lit(True))
    composed = F.java_method(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), folded, F.lit(False))
    return F.nullif(composed, F.lit(""))


def word_forms(corpus: DataFrame, doc_col: str = "doc", text_col: str = "text") -> DataFrame:
    """``(base_word, word_count, doc_count, form_count, main_form)``: one row per base word.

    ``main_form`` is the form with the most occurrences, at a tie the first by code point. Rows
    without a document count as occurrences only. Words are counted per document before they are
    folded, and each document is marked at one of a word's forms, so no step gathers a word's
    documents.
    """
    forms = (word_count_by_doc(corpus, doc_col, text_col)
             .withColumn("base_word", base_word("word")).where("base_word IS NOT NULL"))
    same_doc = Window.partitionBy("base_word", doc_col).orderBy("word")
    first = (F.row_number().over(same_doc) == 1) & F.col(doc_col).isNotNull()
    counted = (forms.withColumn("first", first.cast("long")).groupBy("base_word", "word")
               .agg(F.sum("n").alias("n"), F.sum("first").alias("docs")))
    best = F.min(F.struct(-F.col("n"), F.col("word")))
    return counted.groupBy("base_word").agg(
        F.sum("n").alias("word_count"), F.sum("docs").alias("doc_count"),
        F.count(F.lit(1)).alias("form_count"), best["word"].alias("main_form"))
