"""URL filter: allow and block rules for a host, its subdomains and the paths below a prefix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsentry.llm.common import ascii_lower, free_name, small, store

PREFIX_HEX = 8
BROADCAST_RULES = 1_000_000


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, lower-cased."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block).  A rule fits its host and
    all subdomains where the path of the URL starts with the rule's path.  The longest fitting
    rule decides; of equally long ones a block comes first, then the smaller text.  Without a
    fitting rule, ``rule`` is null and the verdict is ``default``.

    Each distinct URL is expanded into its host suffixes, up to as many labels as rules have, and
    the path prefixes of those lengths that rules have.  Expressions meet rules on the first 32 bits
    of a digest, and the full digest confirms.  Null URLs and URLs without ``://`` have an empty host
    and path, which only a rule with an empty host can fit.  Repeated rules count once, repeated pages stay.
    """
    known = store(
        rules.select(F.lower(F.coalesce("host", F.lit(""))).alias("h"), F.coalesce("path", F.lit("")).alias("p"),
                     F.col("verdict").alias("v")).distinct()
        .select(_digest(F.col("h"), F.col("p")).alias("full"), F.concat("h", "p").alias("rule"), "v",
                F.char_length("p").alias("length"), F.size(F.split("h", r"\.")).alias("labels")), "url-rules")
    # At most one number for each possible length of a path.
    lengths, labels = known.agg(F.sort_array(F.collect_set("length")), F.coalesce(F.max("labels"), F.lit(1))).first()
    known = known.drop("length", "labels").withColumn("short", F.substring("full", 1, PREFIX_HEX))

    link = free_name(pages, "url_key")
    rows = pages.withColumn(link, F.coalesce(F.col(url), F.lit("")))
    parts = F.split("h", r"\.")
    suffixes = F.transform(F.sequence(F.greatest(F.lit(1), F.size(parts) - labels + 1), F.size(parts)),
                           lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    prefixes = F.transform(F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"),
                                    lambda n: n <= F.char_length("p")),
                           lambda n: F.substring(F.col("p"), F.lit(1), n))
    expressions = (rows.select(F.col(link).alias("u")).distinct()
                   .select("u", url_host(F.col("u")).alias("h"), url_path(F.col("u")).alias("p"))
                   .select("u", F.explode(F.array_union(suffixes, F.array(F.lit("")))).alias("s"), "p")
                   .select("u", "s", F.explode(prefixes).alias("q"))
                   .select("u", _digest(F.col("s"), F.col("q")).alias("found")))
    order = F.struct(-F.char_length("rule"), F.col("v") != "block", F.col("rule"))
    best = (expressions.join(small(known, BROADCAST_RULES), F.substring("found", 1, PREFIX_HEX) == F.col("short"))
            .filter(F.col("found") == F.col("full"))
            .groupBy("u").agg(F.min_by(F.struct("rule", "v"), order).alias("best")))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return (rows.join(best, F.col(link) == F.col("u"), "left")
            .select(*kept, url_host(F.col(link)).alias("host"), url_path(F.col(link)).alias("path"),
                    F.col("best.rule").alias("rule"), F.coalesce("best.v", F.lit(default)).alias("verdict")))
