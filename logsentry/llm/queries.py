"""The corpus operators applied to a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsentry.llm import (byte_pairs, chat, decontaminate, filter_audit, language_id, lexical_search, line_quality, mixing, simhash, substring_dedup,
                           url_rules, warc)
from logsentry.llm.common import read, small, words
from logsentry.session import scratch_path

# Host, path below it, and what the rule says.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

BROADCAST_LABELS = 2_000_000


def _fold(folds: int) -> Column:
    """A fixed number below ``folds`` for each document id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _draw() -> Column:
    """A fixed number in [0, 1) for each document id."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to web archives, and returns what the archives hold for each page."""
    path = scratch_path(spark, "archives")
    warc.write_pages(read(spark, folder, "pages"), path)
    return warc.resolve_pages(warc.read_archives(spark, path))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from two thirds of them."""
    docs = read(spark, folder, "documents")
    samples = docs.filter(_fold(3) != 1).select("text", "lang", _draw().alias("draw"))
    return language_id.identify_languages(docs.select("doc_id", "text"), samples).select(
        "doc_id", F.coalesce(_fold(3) == 1, F.lit(True)).alias("held_out"), "lang_pred", "score")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words that benchmark items share with it, and whether it is contaminated."""
    found = decontaminate.find_contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document, with its source's size and target."""
    mixed = mixing.mix_sources(read(spark, folder, "documents"))
    return mixed.select("doc_id", "source", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and the quality verdict for each document."""
    judged = line_quality.judge_quality(read(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation once for each participant, with training masks."""
    return chat.rotate_perspectives(read(spark, folder, "conversations"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule that fits each page's URL best, and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.filter_urls(read(spark, folder, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of the others."""
    cleaned = substring_dedup.remove_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed",
                          F.sha2(F.array_join(words(F.col("text")), " "), 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the group of near-copies that it belongs to."""
    groups = simhash.group_near_copies(read(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def token_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encodes each document, decodes the tokens again, and returns digests of both.

    ``vocabulary`` is a file of ranked tokens; by default a multilingual one in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    known = byte_pairs.read_vocabulary(
        vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = read(spark, folder, "documents")
    encoded = docs.select("doc_id", byte_pairs.encode(spark, known, F.col("text")).alias("tokens"))
    decoded = encoded.withColumn("decoded", byte_pairs.decode(spark, known, F.col("tokens")))
    return decoded.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                          F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from the documents of each language, in every order."""
    return filter_audit.audit_orders(
        filter_audit.count_failures(read(spark, folder, "documents"), read(spark, folder, "labels")))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most weight of words with each benchmark item."""
    return lexical_search.rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
