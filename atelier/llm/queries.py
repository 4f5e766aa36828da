"""Queries over the corpus tables: each takes a session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm import (
    decontamination,
    fill_in_middle,
    language_id,
    mixing,
    near_duplicates,
    passage_dedup,
    quality_rules,
    sharding,
    source_divergence,
    substring_dedup,
    token_counts,
    web_archives,
    winnowing,
)
from atelier.llm.common import read_table
from atelier.session import workspace


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    A document is held out of the learning if the CRC-32 of its id leaves 2
    when divided by 4; ``held_out`` marks those, so that accuracy can be
    measured on them.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    trees = language_id.learn(docs.where(~held_out))
    return language_id.identify(docs, trees).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of near-equal bytes that together hold every document once."""
    placed = sharding.assign(read_table(spark, folder, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_length_report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens per encoded length, with totals for every context limit."""
    return token_counts.context_limits(token_counts.length_histogram(read_table(spark, folder, "documents")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document in a mix of all sources by weight, as long as the corpus."""
    return mixing.mix(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% or more of their three-word shingles, directly or over others."""
    how = near_duplicates.Similarity(words=3, percent=85)
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), how)


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and how near it stays when half of the text is replaced."""
    return winnowing.compare_edited(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its web archive holds it, after writing the archives and reading them back."""
    records = web_archives.round_trip(read_table(spark, folder, "pages"), workspace(spark, "archives"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of documents that are benchmark items, word for word or with a few edits."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left without strings of 100 bytes that occur earlier in the corpus."""
    left = substring_dedup.remove_repeated_bytes(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left without passages of 20 words that occur earlier in the corpus."""
    left = passage_dedup.remove_repeated_passages(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut in three between lines and rearranged, with digests of the output and of the text rebuilt from it."""
    made = fill_in_middle.fill_in_middle(read_table(spark, folder, "documents"))
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    digests = [F.sha2(text.cast("binary"), 256).alias(name) for text, name in ((F.col("output"), "output_sha256"), (back, "restored_sha256"))]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document's text, and whether it passes all quality rules.

    ``base_failed`` marks texts of fewer than 10 words and those with more than
    a fifth of their words in repeated windows.
    """
    judged = quality_rules.judge(read_table(spark, folder, "documents"))
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    kept = ~base_failed & F.col("failed_rule").isNull()
    return judged.select("doc_id", *quality_rules.MEASURES, base_failed.alias("base_failed"), kept.alias("kept"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source is from the others of its language, and the terms that set it apart."""
    return source_divergence.audit(read_table(spark, folder, "documents"))
