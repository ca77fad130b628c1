"""Lookups: address ranges (geo and ASN), threat indicators and service owners."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsentry.functions.ipaddr import cidr_info
from logsentry.functions.json import strip
from logsentry.schemas import INPUT_SCHEMAS

# Indicator types the enrichment understands.
INDICATOR_TYPES = ("ip", "user", "service")
RANGE_COLUMNS = ["ordinal", "cidr", "ip_version", "prefix_len", "country", "region", "city", "asn", "as_org"]


@dataclass
class Lookups:
    ranges: DataFrame       # usable address ranges with prefix bits, file order kept
    indicators: DataFrame   # (indicator_type, indicator, tag) of the known types
    owners: DataFrame       # (service, team) as given; 'default' is the fallback


def usable_ranges(cidrs: DataFrame) -> DataFrame:
    """Rows whose cidr parses strictly as a network, with canonical text, family, prefix and bits."""
    info = cidr_info(F.col("cidr"))
    return (cidrs.select("*", info.alias("_n")).filter(F.col("_n.cidr").isNotNull())
            .select("ordinal", F.col("_n.cidr").alias("cidr"), F.col("_n.ip_version").alias("ip_version"),
                    F.col("_n.prefix_len").alias("prefix_len"), "country", "region", "city",
                    F.coalesce(F.col("asn"), F.lit(0)).cast("bigint").alias("asn"), "as_org",
                    "latitude", "longitude", F.col("_n.bits").alias("bits")))


def invalid_range_count(cidrs: DataFrame) -> DataFrame:
    info = cidr_info(F.col("cidr"))
    return cidrs.select(info.alias("_n")).agg(F.count_if(F.col("_n.cidr").isNull()).alias("invalid_ranges"))


def indicator_lookup(indicators: DataFrame) -> DataFrame:
    t = F.lower(strip(F.col("indicator_type")))
    return (indicators.select(t.alias("indicator_type"), "indicator", "tag")
            .filter(F.col("indicator_type").isin(*INDICATOR_TYPES)))


def load_lookups(spark: SparkSession, data_dir: str) -> Lookups:
    """Lookups from a folder; a missing table gives an empty lookup (owners: default -> unknown)."""
    def read(name):
        try:
            return spark.read.schema(INPUT_SCHEMAS[name]).parquet(os.path.join(data_dir, f"{name}.parquet"))
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], INPUT_SCHEMAS[name])

    cidrs, inds, owners = read("geo_cidrs"), read("threat_indicators"), read("service_owners")
    if owners.isEmpty():
        owners = spark.createDataFrame([("default", "unknown")], INPUT_SCHEMAS["service_owners"])
    return Lookups(usable_ranges(cidrs), indicator_lookup(inds), owners.select("service", "team"))
