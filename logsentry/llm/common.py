"""Helpers shared by the corpus operators: words, lower-casing, row keys and scratch tables."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsentry.session import configure, scratch_path

# Words between ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
# Runs of letters and digits; every character beyond ASCII counts as a letter.  Java looks listed
# characters up in a table, which is about ten times as fast as trying ranges one by one.
PLAIN_WORD = rf"[{string.digits}{string.ascii_lowercase}\x80-\x{{10FFFF}}]+"
ANY_CASE_WORD = rf"[{string.digits}{string.ascii_letters}\x80-\x{{10FFFF}}]+"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(os.path.join(folder, f"{table}.parquet"))


def words(text: Column, pattern: str = SPACED_WORD) -> Column:
    """All words of a text in order; a null text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z only.  Pure ASCII text takes the fast built-in path."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until it differs from every column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def store(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to the shared scratch folder and reads it back.

    This cuts the lineage: a lost executor costs no more than the tasks that read the table.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows, else unchanged.

    Use it on stored tables: the count then reads Parquet footers only.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
