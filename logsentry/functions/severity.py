"""Severity ranks of the canonical level names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical level names and their numeric ranks; any other text ranks 0.
SEVERITY_RANKS = {
    "DEFAULT": 0,
    "DEBUG": 10,
    "INFO": 20,
    "NOTICE": 25,
    "WARNING": 30,
    "ERROR": 40,
    "CRITICAL": 50,
    "ALERT": 60,
    "EMERGENCY": 70,
}

FAILURE_RANK = 40


def upper_severity(severity: Column) -> Column:
    """Upper-cased severity, not trimmed; NULL or empty gives DEFAULT."""
    return F.when(severity.isNull() | (severity == ""), F.lit("DEFAULT")).otherwise(F.upper(severity))


def severity_rank(severity_u: Column) -> Column:
    ranks = F.create_map(*[x for k, v in SEVERITY_RANKS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(ranks, severity_u), F.lit(0)).cast("int")
