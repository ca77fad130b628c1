"""Tables that a stream corrects as late rows arrive.

Each micro-batch writes all rows of the windows it recomputed, and the list of those windows,
below its id.  Readers take a window from the newest batch that recomputed it, so that a window
can lose its rows again.  Replaying a batch replaces its own folders, so that a restart from the
checkpoint never counts twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsentry.operators.enrich import window_start


def write_version(df: DataFrame, time_col: str, path: str, batch_id: int, first: Column, end: Column) -> None:
    """Makes ``df`` the contents of all windows that start in [first, end); null bounds hold none."""
    step = F.expr("INTERVAL 5 MINUTES")
    windows = df.sparkSession.range(1).select(F.explode(F.sequence(first, end - step, step)).alias("_window"))
    rows = df.withColumn("_window", window_start(F.col(time_col)))
    rows.filter((F.col("_window") >= first) & (F.col("_window") < end)).write.mode("overwrite").parquet(
        f"{path}/rows/batch={int(batch_id)}")
    windows.write.mode("overwrite").parquet(f"{path}/windows/batch={int(batch_id)}")


def read_latest(spark: SparkSession, path: str, first: Column | None = None, end: Column | None = None) -> DataFrame:
    """The current rows of all windows, or of those that start in [first, end)."""
    def within(df: DataFrame) -> DataFrame:
        return df if first is None else df.filter((F.col("_window") >= first) & (F.col("_window") < end))

    latest = within(spark.read.parquet(f"{path}/windows")).groupBy("_window").agg(F.max("batch").alias("batch"))
    return within(spark.read.parquet(f"{path}/rows")).join(latest, ["_window", "batch"]).drop("_window", "batch")
