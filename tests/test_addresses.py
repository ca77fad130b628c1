import ipaddress
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logsentry.functions.ipaddr import address_info
from logsentry.operators.enrich import geo_enrich
from logsentry.operators.host_rules import host_pattern_matches
from logsentry.schemas import INPUT_SCHEMAS, NORMALIZED_COLUMNS
from logsentry.sources.lookups import Lookups, usable_ranges

V4 = st.tuples(*[st.integers(0, 255)] * 4).map(lambda t: ".".join(map(str, t)))
V6 = st.integers(0, 2**128 - 1).map(lambda n: ipaddress.IPv6Address(n).exploded.upper())
JUNK = st.sampled_from(["", " ", "bad-ip", "999.1.1.1", "010.001.002.003", "1.2.3", "::ffff:1.2.3.4",
                        " 81.2.65.9 ", "FE80::1%eth0", "2001:db8::1", "1:2:3:4:5:6:7:8:9", "0.0.0.0"])


def test_public_ranges(spark):
    cases = {"8.8.8.8": True, "10.1.1.1": False, "192.0.0.9": True, "192.0.0.8": False, "100.64.0.1": True,
             "224.0.0.1": True, "255.255.255.255": False, "198.51.100.77": False, "2001:db8::1": False,
             "2a0c:5b80::1f": True, "2001:1::1": True, "2001:2::1": False, "fe80::1": False, "::1": False,
             "": False}
    df = spark.createDataFrame([(k,) for k in cases], "ip string")
    got = {r["ip"]: r["p"] for r in df.select("ip", address_info(F.col("ip"))["public"].alias("p")).collect()}
    assert got == cases


def test_rows_without_an_address_are_split_over_tasks(spark):
    size = "spark.sql.adaptive."
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.shuffle.partitions": "16", size + "advisoryPartitionSizeInBytes": "4k",
             size + "skewJoin.skewedPartitionThresholdInBytes": "4k"}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        text = {c: F.concat(F.lit(c), F.sha2(F.col("id").cast("string"), 256)) for c in NORMALIZED_COLUMNS}
        logs = spark.range(0, 8000, 1, 16).select(*[
            F.when(F.col("id") % 10 == 0, F.concat(F.lit("8.8.4."), F.col("id") / 10 % 250).cast("string")).otherwise("").alias(c)
            if c == "ip" else value.alias(c) for c, value in text.items()])
        ranges = spark.createDataFrame([(1, "8.8.0.0/16", "US", "r", "c", "o", 1, 0.0, 0.0)], INPUT_SCHEMAS["geo_cidrs"])
        placed = geo_enrich(logs, Lookups(usable_ranges(ranges), None, None))
        tasks = [r["count"] for r in placed.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(tasks) == 8000 and max(tasks) < 4000
    finally:
        for key, value in small.items():
            spark.conf.unset(key)
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_python_parses_no_event_rows(spark):
    ranges = spark.createDataFrame([(1, "8.8.0.0/16", "FR", "r", "c", "o", 1, 0.0, 0.0), (2, "2a00::/16", "DE", "r", "c", "o", 1, 0.0, 0.0)],
                                   INPUT_SCHEMAS["geo_cidrs"])
    # Made-up logins.
    events = spark.range(6).selectExpr("id as event_id", "timestamp'2026-06-01 12:00:00' as ts", "'h' as host", "'p' as program", "1 as pid",
                                       "'INFO' as severity", "'u' as identity", "array(' 8.8.4.4 ', '2A00::1', '8.8.4.4', null, 'x:y', '08.8.4.4')[id] as src_ip",
                                       "null as file_path", "'login' as message")
    found = host_pattern_matches(events, usable_ranges(ranges))
    assert "EvalPython" not in found._jdf.queryExecution().toString()
    assert {r["event_id"]: r["country"] for r in found.collect()} == {0: "FR", 1: "DE", 2: "FR"}
