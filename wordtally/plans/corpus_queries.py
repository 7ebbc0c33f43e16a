"""Named queries over a folder of corpus tables.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the corpus tables
as ``<name>.parquet`` (``doc_lines``, ``doc_records``, ``documents``), and returns a
DataFrame. Queries that store an intermediate table write it under the shared
checkpoint folder and read it back, so the returned rows are the stored ones.

Conventions shared by every query: a token is a maximal run of characters other than
space, TAB, LF, CR and FF, compared exactly; in ``doc_lines`` a document is the base name
of ``path`` (equal base names in any folder and every version of a path are one
document) unless a query says otherwise; in ``doc_records`` and ``documents`` a document
is a ``doc_id``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.text import base_name, language_code, utc_month
from wordtally.operators import (
    approx,
    bursts,
    collocations,
    counts,
    forms,
    incremental,
    index,
    lookup,
    phrases,
    ranking,
    rolling,
    search,
    upsert,
    versions,
)
from wordtally.operators.tokenize import tokenize
from wordtally.plans.jobs import run_word_count_table, top_words_from_lines, write_top_words
from wordtally.session import scratch_path
from wordtally.sources.corpus import (
    lines_by_base_name,
    lines_by_path,
    read_table,
    record_bodies,
)
from wordtally.sources.sinks import load_table, read_tsv, save_table, write_tsv

# Incremental queries split doc_lines by arrival: run 1 reads rows before this instant.
INCREMENTAL_CUTOFF = datetime(2026, 4, 1, tzinfo=timezone.utc)


def _cutoff():
    return F.timestamp_seconds(F.lit(int(INCREMENTAL_CUTOFF.timestamp())))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines_by_base_name(read_table(spark, tables_dir, "doc_lines"))


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_bodies(read_table(spark, tables_dir, "doc_records"))


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def _doc_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.doc_frequency(_lines(spark, tables_dir))


# ---- doc_lines: tokens and counts ------------------------------------------------------

def tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token occurrence of every line: ``word``."""
    return tokenize(read_table(spark, tables_dir, "doc_lines"), "text")


def tokens_by_doc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token occurrence with its document: ``doc, word``."""
    return tokenize(_lines(spark, tables_dir), "text", keep=["doc"])


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word over all lines: ``word, word_count``."""
    return counts.word_count(read_table(spark, tables_dir, "doc_lines"))


def word_count_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts numbered in ascending word order: ``position, word, word_count``."""
    return ranking.sort_by_word(word_count(spark, tables_dir))


def word_count_by_doc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word in each document: ``doc, word, n``."""
    return counts.word_count_by_doc(_lines(spark, tables_dir))


def word_doc_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inverted index as flat distinct rows: ``word, doc``."""
    return counts.word_doc_pairs(_lines(spark, tables_dir))


def doc_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct documents holding each word: ``word, doc_count``."""
    return _doc_frequency(spark, tables_dir)


def doc_frequency_full_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency where every full path is a document: ``word, doc_count``."""
    return counts.doc_frequency(lines_by_path(read_table(spark, tables_dir, "doc_lines")))


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word with its sorted distinct documents: ``word, docs``."""
    return index.inverted_index(_lines(spark, tables_dir))


def posting_list_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency read off the inverted index: ``word, doc_count``."""
    return index.block_lengths(index.posting_blocks(_lines(spark, tables_dir)))


def word_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and documents per word in one table: ``word, word_count, doc_count``."""
    return counts.word_stats(_lines(spark, tables_dir))


def doc_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words occur in exactly n documents: ``doc_count, n_words``."""
    return counts.doc_count_histogram(_doc_frequency(spark, tables_dir))


def corpus_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: ``n_lines, n_documents, n_tokens, n_words, n_pairs``."""
    return counts.corpus_summary(_lines(spark, tables_dir))


def tokens_per_doc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: ``doc, n_lines, n_tokens, n_words``, documents without tokens too."""
    return counts.tokens_per_doc(_lines(spark, tables_dir))


# ---- doc_lines: rankings ---------------------------------------------------------------

def top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 words in the most documents: ``word, doc_count``."""
    return ranking.top_k(_doc_frequency(spark, tables_dir), "doc_count", 100)


def top_words_ascending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top 100 in output order, best word last: ``line_no, word, doc_count``."""
    return ranking.ascending(top_k(spark, tables_dir), "doc_count")


def words_by_doc_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-100 words gathered by document count: ``doc_count, words``."""
    return ranking.words_by_count(top_k(spark, tables_dir), "doc_count")


def words_by_doc_count_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole vocabulary by document count, in pages of at most 10000 sorted words:
    ``doc_count, page, words``."""
    return ranking.words_by_count_pages(_doc_frequency(spark, tables_dir), "doc_count", 10000)


def top_k_by_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent words by occurrences: ``word, word_count``."""
    return ranking.top_k(word_count(spark, tables_dir), "word_count", 100)


def top_k_with_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word with a document count at least the 100th word's: ``word, doc_count``."""
    return ranking.top_k_with_ties(_doc_frequency(spark, tables_dir), "doc_count", 100)


def top_k_large(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 10000 words by document count, ranked: ``word, doc_count, rank``."""
    top = ranking.top_k(_doc_frequency(spark, tables_dir), "doc_count", 10000)
    return ranking.with_rank(top, "doc_count")


def job_top_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 two-word phrases in the most documents: ``phrase, doc_count, rank``."""
    freq = counts.phrase_frequency(_lines(spark, tables_dir))
    top = ranking.top_k(freq, "doc_count", 100, word_col="phrase")
    return ranking.with_rank(top, "doc_count", word_col="phrase")


def job_top_words_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's top 100 words beside the top of the month before, to see which entered,
    rose, fell or dropped out: ``month, word, doc_count, rank, previous_rank``."""
    lines = read_table(spark, tables_dir, "doc_lines").select(
        base_name("path").alias("doc"), "text", utc_month("modified_at").alias("month"))
    return ranking.compare_months(counts.doc_frequency_by(lines, "month"), 100)


def job_autocomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every beginning that two words share, the ten such words in the most documents:
    ``prefix, rank, word, doc_count``."""
    freq = save_table(_doc_frequency(spark, tables_dir), scratch_path(spark, "vocabulary"))
    return lookup.completions(load_table(spark, freq))


def job_doc_frequency_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated documents per word in each week, and in the four weeks up to it, from stored daily
    summaries: ``week, word, week_docs_est, four_week_docs_est``."""
    lines = read_table(spark, tables_dir, "doc_lines").select(
        base_name("path").alias("doc"), "text", "modified_at")
    stored = save_table(rolling.daily_summaries(lines), scratch_path(spark, "daily-summaries"))
    return rolling.weekly_report(load_table(spark, stored)).withColumnRenamed(
        "recent_docs_est", "four_week_docs_est")


# ---- doc_lines: versions, replays and incremental runs -----------------------------------

def word_count_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over distinct ``(file_id, line_no)`` lines: ``word, word_count``."""
    lines = versions.distinct_lines(read_table(spark, tables_dir, "doc_lines"))
    return counts.word_count(lines)


def current_files_word_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics over each path's current version: ``word, word_count, doc_count``."""
    table = read_table(spark, tables_dir, "doc_lines")
    lines = lines_by_base_name(versions.current_lines(table))
    return counts.word_stats(lines, tasks=counts.tasks_for_words(table))


def job_folder_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, words and leading word of every folder, over each path's current version:
    ``folder, file_count, word_count, distinct_words, top_word, top_word_files``."""
    lines = versions.current_lines(read_table(spark, tables_dir, "doc_lines"))
    return counts.folder_report(lines)


def job_word_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word counted over all its written forms, such as 'The' and 'the,':
    ``base_word, word_count, doc_count, form_count, main_form``."""
    return forms.word_forms(_lines(spark, tables_dir))


def job_word_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods in which each word was used far more often than usual, copies of lines counted
    once: ``word, start_day, end_day, word_count, weight``."""
    return bursts.word_bursts(versions.distinct_lines(
        read_table(spark, tables_dir, "doc_lines").select("file_id", "line_no", "text", "modified_at")))


def word_count_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts stored after run 1 and merged with run 2 (run 2 applied twice)."""
    doc_lines = read_table(spark, tables_dir, "doc_lines")
    table = scratch_path(spark, "word-counts")
    incremental.merge_word_counts(counts.word_count(doc_lines.filter(F.col("read_at") < _cutoff())),
                                  table, "1")
    later = counts.word_count(doc_lines.filter(F.col("read_at") >= _cutoff()))
    incremental.merge_word_counts(later, table, "2")
    incremental.merge_word_counts(later, table, "2")
    return incremental.stored_word_counts(spark, table)


def doc_frequency_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequencies stored after run 1 and merged with run 2: ``word, doc_count``."""
    lines = _lines_with_time(spark, tables_dir)
    pairs_path = scratch_path(spark, "doc-pairs")
    freq_path = scratch_path(spark, "doc-frequency")
    early = lines.filter(F.col("read_at") < _cutoff())
    later = lines.filter(F.col("read_at") >= _cutoff())
    incremental.merge_doc_pairs(counts.word_doc_pairs(early), pairs_path, freq_path, "1")
    incremental.merge_doc_pairs(counts.word_doc_pairs(later), pairs_path, freq_path, "2")
    return incremental.stored_doc_frequency(spark, freq_path)


def _lines_with_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    doc_lines = read_table(spark, tables_dir, "doc_lines")
    return doc_lines.select(base_name("path").alias("doc"), "text", "read_at")


# ---- doc_lines: stored intermediates -------------------------------------------------------

def tsv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts written as ``word<TAB>count`` text and read back: ``word, word_count``."""
    path = scratch_path(spark, "word-count-tsv")
    write_tsv(word_count(spark, tables_dir), path, "word", "word_count", order_by=[F.col("word")])
    return read_tsv(spark, path, "word", "word_count")


def index_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inverted index saved as Parquet, in blocks, and reloaded: ``word, docs``."""
    blocks = index.posting_blocks(_lines(spark, tables_dir))
    return index.whole_lists(load_table(spark, save_table(blocks, scratch_path(spark, "index"))))


def word_doc_pairs_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat inverted index stored in (word, doc) order, so that later jobs can merge it with
    other sorted tables, and reloaded: ``word, doc``."""
    pairs = word_doc_pairs(spark, tables_dir).orderBy("word", "doc")
    return load_table(spark, save_table(pairs, scratch_path(spark, "sorted-pairs")))


def doc_frequency_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequencies saved as Parquet and reloaded: ``word, doc_count``."""
    path = save_table(_doc_frequency(spark, tables_dir), scratch_path(spark, "doc-frequency"))
    return load_table(spark, path)


# ---- doc_lines: approximate ----------------------------------------------------------------

def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated vocabulary and document count: ``n_words_est, n_documents_est``."""
    return approx.approx_distinct_words(_lines(spark, tables_dir))


def approx_doc_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated documents per word: ``word, doc_count_est``."""
    return approx.approx_doc_frequency(_lines(spark, tables_dir))


def approx_top_k_by_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated 100 most frequent words: ``word, word_count_est``."""
    return approx.approx_top_k_by_occurrences(read_table(spark, tables_dir, "doc_lines"))


def approx_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated 100 words in the most documents: ``word, doc_count_est``."""
    return approx.approx_top_k(_lines(spark, tables_dir))


# ---- doc_records ---------------------------------------------------------------------------

def tokens_by_doc_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every body with its document: ``doc_id, word``."""
    return tokenize(_records(spark, tables_dir), "text", keep=["doc_id"])


def word_count_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word over all bodies: ``word, word_count``."""
    return counts.word_count(_records(spark, tables_dir))


def inverted_index_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word with the sorted ids of documents holding it: ``word, doc_ids``."""
    return index.inverted_index(_records(spark, tables_dir), "doc_id", docs_col="doc_ids")


def doc_frequency_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct documents holding each word, versions counted once: ``word, doc_count``."""
    return counts.doc_frequency(_records(spark, tables_dir), "doc_id")


def job_word_count_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word-count job over bodies, stored as Parquet and read back."""
    path = run_word_count_table(_records(spark, tables_dir), scratch_path(spark, "records-wc"))
    return load_table(spark, path)


def job_top_words_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-100 job over documents, written lowest count first and read back."""
    top = top_words_from_lines(_records(spark, tables_dir), doc_col="doc_id", text_col="text")
    path = write_top_words(top, scratch_path(spark, "records-top"))
    return read_tsv(spark, path, "word", "doc_count")


def top_k_per_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language as written, the 100 words in the most documents:
    ``lang, word, doc_count, rank``."""
    return _top_per_lang(read_table(spark, tables_dir, "doc_records"), F.col("lang"))


def top_k_per_lang_canonical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language, however its code is written, the 100 words in the most documents:
    ``lang, word, doc_count, rank``."""
    return _top_per_lang(read_table(spark, tables_dir, "doc_records"), language_code("lang"))


def _top_per_lang(records: DataFrame, lang: Column) -> DataFrame:
    freq = counts.doc_frequency_by(records.select(lang.alias("lang"), "doc_id", "body"),
                                   "lang", "doc_id", "body")
    return ranking.top_k_per_group(freq, "lang", "doc_count", 100).select(
        "lang", "word", "doc_count", "rank")


def job_doc_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten repeated words that set each document's newest version apart, stored as a table:
    ``doc_id, rank, word, score``."""
    records = read_table(spark, tables_dir, "doc_records").select("doc_id", "version", "body")
    words = search.search_index(record_bodies(versions.latest_records(records)))
    stored = load_table(spark, save_table(words, scratch_path(spark, "record-words")))
    return load_table(spark, save_table(search.keywords(stored), scratch_path(spark, "keywords")))


def job_phrase_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document title, the ten documents where its words stand as a phrase or closest
    together, from a stored index of word places: ``doc_id, found_id, rank, phrase_count, span``."""
    records = versions.latest_records(read_table(spark, tables_dir, "doc_records")
                                      .select("doc_id", "version", "title", "body"))
    places = phrases.position_index(record_bodies(records))
    stored = load_table(spark, save_table(places, scratch_path(spark, "word-places")))
    return phrases.phrase_search(stored, records.select("doc_id", "title"))


def job_index_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words each document version adds or removes, stored as a table that another job can
    apply to a search index: ``doc_id, version, word, change``."""
    changes = versions.word_changes(read_table(spark, tables_dir, "doc_records"))
    return load_table(spark, save_table(changes, scratch_path(spark, "index-changes")))


def records_latest_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over each document's newest version: ``word, word_count``."""
    records = read_table(spark, tables_dir, "doc_records").select("doc_id", "version", "body")
    return counts.word_count(record_bodies(versions.latest_records(records)))


def records_latest_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored index upserted with the rows ingested before, then after, the cutoff:
    ``word, doc_ids`` over each document's newest version."""
    records = read_table(spark, tables_dir, "doc_records")
    path = scratch_path(spark, "postings")
    upsert.upsert_postings(records.filter(F.col("ingested_at") < _cutoff()), path)
    upsert.upsert_postings(records.filter(F.col("ingested_at") >= _cutoff()), path)
    return upsert.postings_index(spark, path)


# ---- documents -----------------------------------------------------------------------------

def word_count_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word over the documents table: ``word, word_count``."""
    return counts.word_count(_documents(spark, tables_dir))


def inverted_index_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word with the sorted ids of the documents holding it: ``word, doc_ids``."""
    return index.inverted_index(_documents(spark, tables_dir), "doc_id", docs_col="doc_ids",
                                one_row_per_doc=True)


def top_k_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 words in the most documents, lowest count first: ``line_no, word, doc_count``.

    Each document is one row with a unique id, so repeats are removed inside the row
    and a single exchange counts documents.
    """
    freq = counts.doc_frequency(_documents(spark, tables_dir), "doc_id", one_row_per_doc=True)
    return ranking.ascending(ranking.top_k(freq, "doc_count", 100), "doc_count")


def tokens_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token occurrences per source value (null is one group): ``source, n_tokens``."""
    docs = read_table(spark, tables_dir, "documents").select("source", "text")
    return counts.token_count_by(docs, "source", "text")


def job_search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that best match each text of ``benchmark``, from a stored word index:
    ``item_id, rank, doc_id, score``."""
    words = search.search_index(_documents(spark, tables_dir))
    stored = load_table(spark, save_table(words, scratch_path(spark, "document-words")))
    return search.search(stored, read_table(spark, tables_dir, "benchmark"))


def job_spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each word searched in ``benchmark`` that no document holds, the ten closest words that
    documents do hold: ``word, suggestion, rank, edits, doc_count``."""
    freq = counts.doc_frequency(_documents(spark, tables_dir), "doc_id", one_row_per_doc=True)
    stored = load_table(spark, save_table(freq, scratch_path(spark, "vocabulary")))
    return lookup.suggestions(tokenize(read_table(spark, tables_dir, "benchmark")), stored)


def job_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of words that stand within five tokens of each other more often than chance explains:
    ``left_word, right_word, pair_count, score``."""
    return collocations.collocations(_documents(spark, tables_dir))
