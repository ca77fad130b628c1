"""Reading input tables with declared schemas; writing, scanning and ageing stored tables."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from logsentry.schemas import INPUT_SCHEMAS, NORMALIZED_COLUMNS, RETENTION
from logsentry.session import configure, setting


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference, columns in declared order)."""
    configure(spark)
    schema = INPUT_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(data_dir, name))
    if schema is not None:
        df = df.select(*[c.strip().split(" ")[0] for c in _split_top(schema)])
    return df


def _split_top(schema: str) -> list[str]:
    """Split a DDL column list on top-level commas."""
    out, depth, cur = [], 0, []
    for ch in schema:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    return out




def write_partitioned(df: DataFrame, path: str, fmt: str = "parquet", date_col: str = "event_date", *finer: str) -> None:
    """Write by date partition, replacing only the partitions present in ``df``.

    ``finer`` names columns that divide a date further, such as its windows.

    Dynamic partition overwrite makes reruns idempotent: a retried batch rewrites the
    dates it touches instead of appending duplicates, and other dates stay as they are.
    """
    spark = df.sparkSession
    configure(spark)
    # No shuffle by date: a day can hold a large share of the rows, so each task writes its own
    # rows, sorted by date so it keeps one open file per partition, with a cap per file.
    writer = (df.sortWithinPartitions(date_col, *finer).write.mode("overwrite").partitionBy(date_col, *finer)
              .option("maxRecordsPerFile", 5_000_000))
    if fmt == "json":
        writer.json(path)
    else:
        writer.parquet(path)


WINDOW = dt.timedelta(minutes=5)
WRITTEN_BY = "written_by"  # a column with the id of the write that a window's rows come from
WRITE_SIZE = "16m"  # of shuffled rows that one task sorts and writes by window


def write_windows(df: DataFrame, path: str, time_col: str, first: dt.datetime, end: dt.datetime,
                  delay: dt.timedelta = dt.timedelta(0)) -> None:
    """Makes the rows of ``df`` the whole contents of the five-minute windows in [first, end).

    A row belongs to the window that holds its ``time_col`` less ``delay``.  Each window is a
    partition below its date.  A window that had rows before and has none now gets one row of
    nulls in their place, which ``read_windows`` leaves out.
    """
    spark = df.sparkSession
    at = F.col(time_col) - F.lit(delay)
    rows = df.filter((at >= F.lit(first)) & (at < F.lit(end))).withColumns({
        "event_date": F.to_date(at), "event_window": F.date_format(F.window(at, "5 minutes")["start"], "'w'HHmm")})
    run = uuid.uuid4().hex
    rows = rows.withColumn(WRITTEN_BY, F.lit(run))
    # Gathers the rows of a window into one file, but splits what is too much for one task.
    rows = rows.hint("rebalance", "event_date", "event_window")
    new = _stored_dates(spark, path, df.schema, first, end) is None
    # Even few rows go to all cores, as each window has a folder to write.
    with (setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", WRITE_SIZE),
          setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")):
        write_partitioned(rows, path, "parquet", "event_date", "event_window")
    if not new:
        stored = _stored_dates(spark, path, df.schema, first, end)
        # What another run has written to these windows was not replaced, as they have no rows now.
        low, high = (x.strftime("%Y-%m-%d w%H%M") for x in (first, end))
        place = F.concat_ws(" ", "event_date", "event_window")
        stale = stored.filter((place >= low) & (place < high) & (F.col(WRITTEN_BY) != run)).select("event_date", "event_window").distinct()
        nothing = stale.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema], F.lit(run).alias(WRITTEN_BY),
                               "event_date", "event_window")
        # At most one row a window comes here, as the write must not replace files that it still reads.
        gone = nothing.collect()
        if gone:
            write_partitioned(spark.createDataFrame(gone, nothing.schema), path, "parquet", "event_date", "event_window")


def _stored_dates(spark: SparkSession, path: str, schema, first: dt.datetime, end: dt.datetime) -> DataFrame | None:
    """The stored partitions of all dates from ``first`` to ``end``; other dates are not even listed."""
    days = (end.date() - first.date()).days + 1
    dates = ",".join(str(first.date() + dt.timedelta(days=i)) for i in range(days))
    try:
        return spark.read.schema(StructType([*schema, StructField(WRITTEN_BY, StringType())])).option("basePath", path).parquet(f"{path}/event_date={{{dates}}}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_windows(spark: SparkSession, path: str, schema, time_col: str, first: dt.datetime, end: dt.datetime,
                 delay: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    """What ``write_windows`` has stored for the windows in [first, end), with the given columns."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    rows = _stored_dates(spark, path, schema, first, end)
    if rows is None:
        return spark.createDataFrame([], schema)
    at = F.col(time_col)
    return rows.select(*schema.names).filter((at >= F.lit(first + delay)) & (at < F.lit(end + delay)))


def stored_logs_for_write(raw: DataFrame) -> DataFrame:
    """Raw rows as stored: whole-second UTC timestamps, payloads always JSON objects."""
    payload = F.col("payload")
    wrapped = F.when(
        F.try_parse_json(payload).isNotNull() & F.ltrim(payload).startswith("{"), payload
    ).otherwise(F.to_json(F.struct(payload.alias("_raw"))))
    return (raw.withColumn("timestamp", F.date_trunc("second", F.col("timestamp")))
            .withColumn("payload", wrapped)
            .withColumn("event_date", F.to_date("timestamp")))


def write_partitioned_logs(raw: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write raw log rows by UTC date and return (event_date, rows) of the written partitions."""
    spark = raw.sparkSession
    rows = stored_logs_for_write(raw)
    write_partitioned(rows, path, fmt)
    reader = spark.read.format("json" if fmt == "json" else "parquet")
    if fmt == "json":
        reader = reader.schema(", ".join(
            ["timestamp timestamp"] + [f"{c} string" for c in
                                       ["project", "cluster", "namespace", "service", "pod", "severity",
                                        "user", "method", "ip", "resource", "payload"]] + ["event_date date"]))
    stored = reader.load(path)
    touched = rows.select("event_date").distinct()
    return (stored.join(touched, "event_date", "left_semi").groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("rows")).orderBy("event_date"))


def apply_retention(df: DataFrame, table: str, as_of) -> DataFrame:
    """Rows of ``table`` whose time column is at or after ``as_of`` minus its retention."""
    days, col = RETENTION[table]
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    cut = as_of - dt.timedelta(days=days)
    return df.filter(F.col(col) >= F.lit(cut).cast("timestamp"))


def expire_partitions(spark: SparkSession, path: str, table: str, as_of, out_path: str,
                      date_col: str = "event_date") -> DataFrame:
    """Write the retained version of a date-partitioned table to ``out_path``.

    Whole dates before the cut are left out without being read (partition pruning on
    ``date_col``); the date holding the cut keeps only its rows at or after it.  The stored
    table is not modified in place: the new version replaces it by pointing readers at
    ``out_path``.  Returns (event_date, rows) of the retained partitions.
    """
    configure(spark)
    days, col = RETENTION[table]
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    cut = as_of - dt.timedelta(days=days)
    stored = spark.read.parquet(path)
    kept = stored.filter((F.col(date_col) >= F.lit(cut.date())) & (F.col(col) >= F.lit(cut).cast("timestamp")))
    write_partitioned(kept, out_path, date_col=date_col)
    return (spark.read.parquet(out_path).groupBy(date_col).agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(date_col))


def scan_range(enriched: DataFrame, start=None, end=None, service: str | None = None,
               namespace: str | None = None, as_of=None, time_col: str = "timestamp",
               inclusive_end: bool = False) -> DataFrame:
    """Half-open time range with optional exact service and namespace filters.

    ``start``/``end`` are epoch milliseconds or ISO 8601 text.  Without both, the range is the
    six hours before an explicit ``as_of``; with neither, every row is returned.
    """
    lo, hi = resolve_range(start, end, as_of)
    t = F.col(time_col)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (t >= F.lit(lo).cast("timestamp"))
    if hi is not None:
        cond = cond & ((t <= F.lit(hi).cast("timestamp")) if inclusive_end else (t < F.lit(hi).cast("timestamp")))
    if service is not None:
        cond = cond & (F.col("service") == service)
    if namespace is not None:
        cond = cond & (F.col("namespace") == namespace)
    return enriched.filter(cond)


def to_utc(x) -> dt.datetime | None:
    """A time given as epoch milliseconds, ISO 8601 text or datetime; without a zone it is UTC."""
    if x is None:
        return None
    if isinstance(x, dt.datetime):
        return x if x.tzinfo else x.replace(tzinfo=dt.timezone.utc)
    if isinstance(x, (int, float)) or (isinstance(x, str) and x.strip().lstrip("-").isdigit()):
        return dt.datetime.fromtimestamp(int(x) / 1000.0, tz=dt.timezone.utc)
    t = dt.datetime.fromisoformat(str(x).strip().replace("Z", "+00:00"))
    return t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)


def resolve_range(start=None, end=None, as_of=None, hours: int = 6):
    lo, hi = to_utc(start), to_utc(end)
    if lo is None and hi is None and as_of is not None:
        hi = to_utc(as_of)
        lo = hi - dt.timedelta(hours=hours)
    return lo, hi


def conform_schema(current: DataFrame, older: DataFrame | None = None) -> DataFrame:
    """Union current and older normalized rows by name, giving older rows the later columns."""
    defaults: dict[str, Column] = {
        "message": F.lit(""), "status_code": F.lit(0).cast("int"), "is_success": F.lit(0).cast("int"),
        "error_signature": F.lit(""),
    }

    def fill(df: DataFrame) -> DataFrame:
        for name, value in defaults.items():
            if name not in df.columns:
                df = df.withColumn(name, value)
        if "pod_instance" not in df.columns:
            df = df.withColumn("pod_instance", F.col("pod"))
        return df.select(*NORMALIZED_COLUMNS)

    out = fill(current)
    if older is not None:
        out = out.unionByName(fill(older))
    return out
