"""Session settings every job relies on, and where stage tables are materialized."""

from __future__ import annotations

import os
import tempfile
from contextlib import contextmanager

from pyspark.sql import SparkSession

_LOCAL_CHECKPOINTS: dict[str, str] = {}

# From when on a join deals the rows of a frequent key, such as the empty address, to several tasks.  Spark's own
# limits are 256 MB and five times the median, which lets one task grow with the logs for long.
SPLIT_FROM = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
              "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}


def _ship_package_code() -> None:
    """Pickle this package's Python helpers (pandas UDFs, grouped-map functions) by value,
    so Python workers run them without the package being installed on executors."""
    from pyspark import cloudpickle

    import logsentry

    try:
        cloudpickle.register_pickle_by_value(logsentry)
    except ValueError:
        pass


def configure(spark: SparkSession) -> SparkSession:
    """UTC time, last-wins duplicate JSON keys, and adaptive execution that splits frequent keys.

    Limits for splitting that the session already has are kept.
    """
    _ship_package_code()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    for key, value in SPLIT_FROM.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Gives a session setting another value while the block runs."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage.  Only a local-mode session without
    the setting (tests, notebooks) gets a private folder under the system temp directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    key = sc.applicationId
    if key not in _LOCAL_CHECKPOINTS:
        _LOCAL_CHECKPOINTS[key] = tempfile.mkdtemp(prefix="logsentry-ckpt-")
    return _LOCAL_CHECKPOINTS[key]


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path below the checkpoint directory for tables written by one run.

    The folder is named here and created by Spark's writer, so that it lies in the file system
    that the setting names and never on one machine's disk.
    """
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{os.urandom(8).hex()}"
