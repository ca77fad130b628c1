"""Shared pipeline stages over one data folder, materialized once per Spark application.

Many jobs read the same upstream tables (raw rows, normalized rows, enriched rows,
features).  Each stage is computed once and written as a Parquet table below the folder the
session names in ``spark.checkpoint.dir``, then read back.  The write cuts the lineage, so
later jobs and lost executors never recompute the chain, and the Parquet read gives later
queries column pruning and filter pushdown.  Tables with a time column are range-clustered
and sorted on it, so time-range filters skip whole files and row groups.  Stages that name a
stored table are written there by date (``sources.dated``), where later applications find them.
"""

from __future__ import annotations

import os
import threading
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from logsentry.session import configure, scratch_path
from logsentry.sources.dated import replace_dates, tables_dir

_LOCK = threading.RLock()
_STAGES: dict[tuple, DataFrame] = {}


def _key(spark: SparkSession, data_dir: str, name: str, params: tuple) -> tuple:
    return (spark.sparkContext.applicationId, os.path.abspath(data_dir) if "://" not in data_dir else data_dir,
            name, params)


@contextmanager
def expression_codegen(spark: SparkSession):
    """Compiles each expression on its own while the block runs.

    Very wide projections (the normalization) exceed the JVM's method size when fused into one
    generated function; compiled by expression, they split into methods instead.
    """
    key = "spark.sql.codegen.wholeStage"
    previous = spark.conf.get(key, "true")
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def materialize(df: DataFrame, name: str, time_col: str | None = None, whole_stage: bool = True) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    ``whole_stage=False`` writes it under ``expression_codegen``.
    """
    spark = df.sparkSession
    path = scratch_path(spark, f"stage-{name}")
    out = df
    if time_col is not None:
        out = out.repartitionByRange(time_col).sortWithinPartitions(time_col)
    with nullcontext() if whole_stage else expression_codegen(spark):
        out.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage(spark: SparkSession, data_dir: str, name: str, build, params: tuple = (),
          time_col: str | None = None, whole_stage: bool = True, table: str | None = None, part: str = "") -> DataFrame:
    """The materialized result of ``build()`` for this folder, computed on first use.

    With ``table``, its rows replace those of the same dates (of ``time_col``) in that stored table.
    """
    configure(spark)
    key = _key(spark, data_dir, name, params)
    with _LOCK:
        df = _STAGES.get(key)
        if df is None:
            if table is None:
                df = materialize(build(), name, time_col, whole_stage)
            else:
                df = replace_dates(build(), f"{tables_dir(spark, data_dir)}/{table}", time_col, part)
            _STAGES[key] = df
        return df


def clear(spark: SparkSession | None = None) -> None:
    with _LOCK:
        if spark is None:
            _STAGES.clear()
        else:
            app = spark.sparkContext.applicationId
            for k in [k for k in _STAGES if k[0] == app]:
                del _STAGES[k]
