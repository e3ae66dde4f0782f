"""The text operators applied to whole tables of a folder, with production parameters.

Every job takes ``(spark, base)``, where ``base`` holds the Parquet tables, and
returns one row per document, page, piece or query.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    alignment,
    contamination,
    languages,
    near_duplicates,
    packing,
    periodic_runs,
    prefix_counts,
    pseudonyms,
    quality,
    repeated_text,
    token_files,
    vector_search,
    web_archives,
)


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_file() -> str:
    """The piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Pages written to ZIP-packaged web archives and read back, with each record's kind and payload digest."""
    folder = web_archives.write_archives(_table(spark, base, "pages"))
    return web_archives.read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents as token pieces packed into sequences of 1024, with a checksum of each piece's ids."""
    pieces = packing.token_pieces(_table(spark, base, "documents"), tokenizer_file(), end_id=2)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_file_index(spark: SparkSession, base: str) -> DataFrame:
    """Documents written as compressed token ids and read back, with their places and checksums."""
    folder = token_files.write_token_files(_table(spark, base, "documents"), tokenizer_file())
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Documents grouped by near-equal sets of 3-word shingles (Jaccard similarity of 0.85 or more)."""
    return near_duplicates.near_duplicates(_table(spark, base, "documents"), words=3, percent=85)


#: Grades of the ratings: toxic text, other text of low quality, good text.
TOXIC, POOR, GOOD = range(3)


def rated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Expected grade of every document and whether it is good enough to keep, learned from the ``labels`` table."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    grade = F.when(F.col("toxic") == 1, TOXIC).when(F.col("quality") == 0, POOR).when(F.col("quality") == 1, GOOD)
    ratings = _table(spark, base, "labels").select("doc_id", grade.alias("grade"))
    return quality.rate_documents(docs, quality.fit_quality(docs, ratings, grades=3), wanted=GOOD)


def _held_out() -> Column:
    """Documents whose language label is never learned from, to measure accuracy on."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside the held-out fold."""
    docs = _table(spark, base, "documents")
    models = languages.fit_languages(docs.where(~_held_out()))
    return languages.identify_languages(docs, models).withColumn("held_out", _held_out())


def neighbour_lists(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, by inner product over all others."""
    vectors = _table(spark, base, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold passages of the ``benchmark`` table, with the place and closeness of each match."""
    return contamination.find_contamination(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def pseudonym_key() -> bytes:
    """The secret key in the environment variable ``PSEUDONYM_KEY``; without one, a fixed key that protects nothing."""
    return os.environ.get("PSEUDONYM_KEY", "unprotected").encode()


def pseudonymous_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its personal data replaced by linked pseudonyms of the same format."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    return pseudonyms.replace_personal_data(docs, pseudonym_key())


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without 100-byte strings that occur earlier in the corpus."""
    found = repeated_text.remove_repeats(_table(spark, base, "documents"))
    length = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", length.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


#: Tokens that fit in one training example.
TOKEN_LIMIT = 4096


def document_lengths(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every whole document, and whether it is too long for one training example."""
    counted = prefix_counts.count_prefixes(_table(spark, base, "documents"), piece_file())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def run_reports(docs: DataFrame) -> DataFrame:
    """For every document: its number of repeating runs, the longest one, and checksums of all runs and of what is left.

    Of equally long runs, the first is named, then the one with the smaller period.
    """
    found = periodic_runs.collapse_runs(docs)
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    lines = F.concat(F.array_join(F.transform("runs", line), "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("longest"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    return found.withColumn("run", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "run.start", "run.length", "run.period",
        F.floor(1000 * F.col("run.length") / F.col("run.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def tokenizer_agreement(spark: SparkSession, base: str) -> DataFrame:
    """How two tokenizers cut every document: tokens, shared groups, links, and how usual the links are in the corpus."""
    aligned = alignment.align_tokens(_table(spark, base, "documents"), tokenizer_file(), piece_file())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = aligned.withColumn("groups_sha256", digest).drop("groups")
    return alignment.count_links(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
