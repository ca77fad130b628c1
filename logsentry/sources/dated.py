"""Stored tables that runs add to, with whole dates replaced when a run is repeated.

Each run writes its rows into a folder of its own and lists, as its last step, the partitions that
it replaces.  Readers take a partition from the newest run that lists it.  So a repeated run never
doubles rows, one that fails halfway changes nothing, and rows that others are reading stay in
place.  Nothing is deleted here: the folders of replaced and expired rows are left to the rules
that the storage has for old files.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import time

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logsentry.schemas import RETENTION
from logsentry.session import checkpoint_dir, configure, setting
from logsentry.sources.tables import to_utc

DATE = "event_date"
RUN = "run"
READ_SIZE = "16m"  # of stored files that one task reads to write rows by date


def tables_dir(spark: SparkSession, data_dir: str) -> str:
    """Where the jobs over ``data_dir`` keep their tables: the same folder in every application."""
    name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark).rstrip('/')}/tables-{name}"


def replace_dates(df: DataFrame, path: str, time_col: str, part: str = "", emptied: DataFrame | None = None) -> DataFrame:
    """Stores ``df``, in place of all rows that the table has of the same dates, and returns the stored rows.

    The date is that of ``time_col`` in UTC; rows without a time form a partition of their own.
    ``part`` names a share of the table, such as the rows of one source, whose dates are replaced
    apart from those of other shares.  ``emptied`` lists further dates (``event_date``) that this run
    leaves without rows.
    """
    spark = configure(df.sparkSession)
    # Names in the order of time, so that the newest run has the greatest one.
    run = f"r{time.time_ns():020d}-{os.urandom(4).hex()}"
    folder = f"{path}/rows/part={part or 'all'}/{RUN}={run}"
    # Each task sorts what it reads.  Log rows take many times their stored size in memory, so tasks read little.
    with setting(spark, "spark.sql.files.maxPartitionBytes", READ_SIZE):
        (df.withColumn(DATE, F.to_date(time_col)).sortWithinPartitions(DATE, time_col)
         .write.partitionBy(DATE).option("maxRecordsPerFile", 5_000_000).parquet(folder))
    stored = spark.read.schema(StructType([*df.schema]).add(DATE, "date")).parquet(folder)
    dates = stored.select(DATE)
    if emptied is not None:
        dates = dates.unionByName(emptied.select(DATE))
    (dates.distinct().select(DATE, F.lit(part or "all").alias("part"), F.lit(run).alias(RUN))
     .coalesce(1).write.mode("append").parquet(f"{path}/dates"))
    return stored.select(*df.columns)


def read_if_present(spark: SparkSession, schema: StructType | str, path: str) -> DataFrame | None:
    """The Parquet rows at ``path``; None if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _newest(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest run of each date and part; None for a table that no run has written."""
    listed = read_if_present(spark, f"{DATE} date, part string, {RUN} string", f"{path}/dates")
    return listed if listed is None else listed.groupBy(DATE, "part").agg(F.max(RUN).alias(RUN))


def read_dates(spark: SparkSession, path: str, schema: StructType, where: Column | None = None) -> DataFrame:
    """The present rows of a stored table with the columns of ``schema``.

    ``where`` is a condition on ``event_date`` and ``part``; other folders are not read.
    """
    newest = _newest(spark, path)
    if newest is None:
        return spark.createDataFrame([], schema)
    stored = StructType([*schema]).add(DATE, "date").add("part", "string").add(RUN, "string")
    rows = spark.read.schema(stored).option("basePath", f"{path}/rows").parquet(f"{path}/rows")
    if where is not None:
        rows, newest = rows.filter(where), newest.filter(where)
    newest = newest.select(F.col(DATE).alias("_date"), F.col("part").alias("_part"), F.col(RUN).alias("_run"))
    # One row for each date and part, so the join reads no more than the newest runs' folders.
    return rows.join(newest, (F.col(RUN) == F.col("_run")) & (F.col("part") == F.col("_part"))
                     & F.col(DATE).eqNullSafe(F.col("_date")), "left_semi").select(*schema.names)


def expire_dates(spark: SparkSession, path: str, schema: StructType, table: str, as_of) -> DataFrame:
    """Takes the rows older than the retention of ``table`` out of its stored rows, and returns the others.

    Dates before the cut end without being read.  The date that holds the cut is written anew with
    its later rows.  Rows without a time are older than nothing, but no reader of a time range can
    find them, so they go as well.
    """
    days, time_col = RETENTION[table]
    cut = to_utc(as_of) - dt.timedelta(days=days)
    newest = _newest(spark, path)
    if newest is not None:
        cut_day = F.lit(cut.date())
        old = newest.filter((F.col(DATE) <= cut_day) | F.col(DATE).isNull())
        for part in sorted(r[0] for r in old.select("part").distinct().collect()):  # one for each source
            own = F.col("part") == part
            later = read_dates(spark, path, schema, own & (F.col(DATE) == cut_day)).filter(F.col(time_col) >= F.lit(cut))
            replace_dates(later, path, time_col, part, emptied=old.filter(own))
    return read_dates(spark, path, schema)
