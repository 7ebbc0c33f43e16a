"""The operators of this package over whole tables of a folder, one function per query.

Each function takes ``(spark, tables_dir)`` and derives compact columns, such as counts and
digests, from what its operator returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm import (byte_bpe, collocations, embedding_index, html_templates, license_join,
                            ngram_join, phrase_fingerprint, pii_disclosure, quality_classifier,
                            secret_ledger, sequence_packing, shards)
from wordtally.llm.tables import read_table, stored
from wordtally.session import scratch_path

N_SHARDS = 40
GOOD_SCORE = 0.7


def held_out(id_col: str):
    """Whether a document is set apart for testing: no model learns from its label."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def joined_spans(spans):
    """Spans with a kind, start and end as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many near-duplicates every embedding has, and the group it belongs to."""
    return embedding_index.link_embeddings(read_table(spark, tables_dir, "embeddings"))


def private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of personal data in every document, and of the words that give it away."""
    found = pii_disclosure.private_spans(read_table(spark, tables_dir, "documents"))

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, pii_disclosure.PATTERNS),
                        F.sha2(joined_spans("spans"), 256).alias("base_sha256"),
                        joined_spans(F.concat("spans", "terms")).alias("spans"))


def phrase_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, and its likeness to an edited copy and to its neighbour."""
    return phrase_fingerprint.compare_with_next(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into token sequences of 2048, one row per piece."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = sequence_packing.cut(sequence_packing.tokenize(docs, keep=["doc_id"]))
    narrow = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return sequence_packing.pack(narrow)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, by a model that never saw the held-out labels."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out("doc_id"))
    scored = quality_classifier.score(docs, quality_classifier.fit(docs, labels), keep=["doc_id"])
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def license_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document says about its license."""
    found = license_join.scan_licenses(read_table(spark, tables_dir, "documents"))
    return found.withColumns({name: F.array_join(name, ",") for name in ("base_labels", "labels")})


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.9 on shingles of three words."""
    return ngram_join.near_duplicate_groups(read_table(spark, tables_dir, "documents"),
                                            words=3, percent=90)


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and place in it, for 40 contiguous shards of equal bytes."""
    docs = read_table(spark, tables_dir, "documents")
    sizes = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = shards.contiguous_shards(sizes, N_SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    docs = read_table(spark, tables_dir, "documents")
    encoded = byte_bpe.encode_texts(docs, keep=["doc_id"]).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256)
        .alias("ids_sha256"), "token_ids")
    decoded = byte_bpe.decode_ids(encoded, keep=["doc_id", "n_tokens", "ids_sha256"])
    return decoded.select("doc_id", "n_tokens", "ids_sha256",
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = html_templates.extract_main_text(read_table(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document, scanned through a new ledger of distinct texts."""
    docs = read_table(spark, tables_dir, "documents")
    found = secret_ledger.scan_versions(docs, scratch_path(spark, "secret-ledger"),
                                        path_col="doc_id")
    base = F.filter("findings", lambda f: f["kind"].isin("assign", "access", "hex"))

    def count(kind):
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")

    return found.select("doc_id", count("assign").alias("n_assign"),
                        count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(joined_spans(base), 256).alias("base_sha256"),
                        joined_spans("findings").alias("spans"))
