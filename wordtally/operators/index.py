"""Inverted index operators.

The index is stored in blocks: a word found in most documents has many rows, each with a bounded
list of documents. Lists are only put together where a caller asks for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.operators.counts import word_doc_pairs

DOCS_PER_BLOCK = 10_000


def posting_blocks(
    corpus: DataFrame, doc_col: str = "doc", text_col: str = "text", docs_col: str = "docs",
    one_row_per_doc: bool = False, docs_per_block: int = DOCS_PER_BLOCK,
) -> DataFrame:
    """``(word, block, first_doc, doc_count, docs)``: the documents of each word, in blocks.

    Documents are dealt to blocks by their hash, about ``docs_per_block`` to each, so a row never
    grows with the corpus and a common word is spread over many tasks. ``docs`` is sorted. How
    many blocks there are comes from an estimate of the number of documents, which reads ``doc_col``
    alone. ``one_row_per_doc`` is as for :func:`wordtally.operators.counts.word_doc_pairs`.
    """
    n_docs = corpus.agg(F.approx_count_distinct(doc_col)).first()[0]
    block = F.pmod(F.xxhash64(doc_col), F.lit(n_docs // docs_per_block + 1)).cast("int")
    return (
        word_doc_pairs(corpus, doc_col, text_col, one_row_per_doc)
        .withColumn("block", block)
        .repartition("word", "block")  # pairs are distinct: gathering them earlier saves nothing
        .groupBy("word", "block")
        .agg(F.sort_array(F.collect_list(doc_col)).alias(docs_col))
        .select("word", "block", F.element_at(docs_col, 1).alias("first_doc"),
                F.size(docs_col).cast("long").alias("doc_count"), docs_col)
    )


def whole_lists(blocks: DataFrame, docs_col: str = "docs") -> DataFrame:
    """``(word, docs)``: each word with all its documents, sorted, as one list.

    A list is one row, so it must fit in a task. Where it may not, read the blocks.
    """
    lists = F.flatten(F.collect_list(docs_col))
    return blocks.groupBy("word").agg(F.sort_array(lists).alias(docs_col))


def inverted_index(
    corpus: DataFrame, doc_col: str = "doc", text_col: str = "text", docs_col: str = "docs",
    one_row_per_doc: bool = False,
) -> DataFrame:
    """``(word, docs)``: the blocks of :func:`posting_blocks` put together by :func:`whole_lists`."""
    return whole_lists(posting_blocks(corpus, doc_col, text_col, docs_col, one_row_per_doc), docs_col)


def block_lengths(blocks: DataFrame) -> DataFrame:
    """``(word, doc_count)``: documents per word, summed over blocks without reading a list."""
    return blocks.groupBy("word").agg(F.sum("doc_count").cast("long").alias("doc_count"))


def posting_list_length(index: DataFrame, docs_col: str = "docs") -> DataFrame:
    """``(word, doc_count)``: the length of each whole list; a narrow projection."""
    return index.select("word", F.size(docs_col).cast("long").alias("doc_count"))
