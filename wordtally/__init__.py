"""wordtally: word statistics over large text collections, as Spark DataFrame jobs.

Given a folder of text files or any table with a text column, wordtally tokenizes the text,
counts word occurrences, builds inverted indexes, computes exact or approximate document
frequencies, and ranks the words found in the most documents. Every operator is a
``DataFrame -> DataFrame`` transformation built from Spark's own expressions, so Catalyst
plans the shuffles, partial aggregation and top-k for the cluster it runs on.
"""

from wordtally.functions.text import TOKEN_PATTERN, base_name, token_array
from wordtally.operators.tokenize import tokenize
from wordtally.operators.counts import (
    corpus_summary,
    doc_count_histogram,
    doc_frequency,
    token_count_by,
    tokens_per_doc,
    word_count,
    word_count_by_doc,
    word_doc_pairs,
    word_stats,
)
from wordtally.operators.index import inverted_index, posting_list_length
from wordtally.operators.ranking import (
    ascending,
    number_in_order,
    sort_by_word,
    top_k,
    top_k_per_group,
    top_k_with_ties,
    with_rank,
    words_by_count,
    words_by_count_pages,
)

__all__ = [
    "TOKEN_PATTERN",
    "ascending",
    "base_name",
    "corpus_summary",
    "doc_count_histogram",
    "doc_frequency",
    "inverted_index",
    "number_in_order",
    "posting_list_length",
    "sort_by_word",
    "token_array",
    "token_count_by",
    "tokenize",
    "tokens_per_doc",
    "top_k",
    "top_k_per_group",
    "top_k_with_ties",
    "with_rank",
    "word_count",
    "word_count_by_doc",
    "word_doc_pairs",
    "word_stats",
    "words_by_count",
    "words_by_count_pages",
]
