"""Corpus preparation in stages: each one reads what the one before has kept.

Stages take ``(spark, docs, folder)`` and return the next documents; ``folder`` holds the other
tables.  ``run`` applies them to a folder's documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsentry.llm import decontaminate, line_quality, mixing, simhash, substring_dedup
from logsentry.llm.common import free_name, read, store


READ = ("doc_id", "text", "source")  # the columns that operators look at


def _set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with all other columns in one, so that none has the name of a column that an operator adds."""
    others = [c for c in docs.columns if c not in READ]
    return docs.select(*READ, *([F.struct(*others).alias("_others")] if others else []))


def _restore(docs: DataFrame, text: str = "text") -> list[Column]:
    """The columns of ``docs`` again, with texts from column ``text`` and their length as ``n_chars``."""
    new = {"text": F.col(text), "n_chars": F.char_length(text).cast("long")}
    return [new.get(c, F.col(c) if c in READ else F.col("_others")[c]).alias(c) for c in docs.columns]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail the quality rules, and lines that too many documents share.

    Null and empty texts fail.  Repeated rows share one fate.
    """
    judged = line_quality.judge_quality(_set_aside(docs)).filter("kept")
    return judged.select(*_restore(docs, "clean_text"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-copies, the one with the smallest id.

    Texts without words are near-copies of each other.  Of repeated rows one stays.
    """
    groups = simhash.group_near_copies(docs)
    row = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_mark")
    group = F.when(F.col("component_id").isNull(), F.col("fingerprint"))
    kept = groups.groupBy("component_id", group).agg(F.min(row).alias("kept")).select("kept.*")
    mark = free_name(docs, "mark")
    rows = docs.withColumn(mark, F.xxhash64("text"))
    rows = rows.join(kept, rows["doc_id"].eqNullSafe(kept["doc_id"]) & (rows[mark] == kept["text_mark"]), "left_semi")
    # Of repeated rows one stays; different texts without an id all do.
    return rows.dropDuplicates(["doc_id", mark]).drop(mark)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes passages out of documents that earlier ones hold, too; a text may end up empty."""
    cleaned = substring_dedup.remove_repeats(_set_aside(docs))
    return cleaned.select(*_restore(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that repeat benchmark passages; texts without words repeat none."""
    found = decontaminate.find_contamination(_set_aside(docs), read(spark, folder, "benchmark"))
    return found.filter("not contaminated").select(*_restore(docs))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or drops documents until each source has nearly its share of the words.

    A last column numbers the copies of a document: ``copy``, with underscores added if there is one already.
    """
    mixed = mixing.mix_sources(_set_aside(docs)).filter("copies > 0")
    return mixed.select(*_restore(docs), F.explode(F.sequence(F.lit(1), "copies")).alias(free_name(docs, "copy")))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
