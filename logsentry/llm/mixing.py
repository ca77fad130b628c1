"""Mixes sources to target weights by entropy balancing, then rounds the rates to copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsentry.llm.common import free_name, small, store, words

BROADCAST_SOURCES = 100_000
BINS = 65_536
LIMIT = 40.0  # beyond this tilt a rate equals 0 or the most copies in double precision


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """(source, source_size, target) from (source, size) rows.

    Sources in code-point order, null last, take the weights in turn and share all words in
    proportion.  A target stops at ``most`` times the source's size, and the others share the
    excess.  In order of size over weight, the first source that its share doesn't fill sets the
    level for all that follow.  One row per source is all that this orders.
    """
    every = Window.orderBy(F.col("source").isNull(), "source")
    rows = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", F.array(*map(F.lit, weights))[(F.row_number().over(every) - 1) % len(weights)])
            .withColumn("cap", F.col("source_size") * most))
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    rest = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(by_need.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    share = rows.withColumn("level", (total - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(rest))
    open_level = F.when(F.col("cap") > F.col("level") * F.col("weight"), F.col("level"))
    level = F.first(open_level, ignorenulls=True).over(by_need.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return share.select("source", "source_size", F.least(
        F.col("cap").cast("double"), F.coalesce(level * F.col("weight"), F.col("cap").cast("double"))).alias("target"))


def _rate(prior: Column, tilt: Column, most: int) -> Column:
    """Prior rate times ``exp(tilt)``, held between 0 and ``most`` by the logistic form."""
    lifted = prior * F.exp(tilt)
    return most * lifted / (most - prior + lifted)


def solve_tilts(sizes: DataFrame, targets: DataFrame, most: int, rounds: int = 30, close: float = 1e-6) -> DataFrame:
    """Adds ``tilt`` to each target: the dual variable of the source's word constraint.

    The rates that stay nearest to the documents' priors, in relative entropy over words, and
    give each source its target are the tilted priors.  The dual is convex and has one variable
    per source.  Each Newton step sums its gradient and curvature over (source, prior) groups.
    """
    mass = store(sizes.groupBy("source", "prior").agg(F.sum("size").alias("size")), "mixing-mass")
    state = store(targets.withColumn("tilt", F.lit(0.0)), "mixing-tilts")
    for _ in range(rounds):
        tilts = state.select(F.col("source").alias("s"), "tilt")
        rate = _rate(F.col("prior"), F.col("tilt"), most)
        sums = (mass.join(small(tilts, BROADCAST_SOURCES), F.col("source").eqNullSafe(F.col("s"))).groupBy("s")
                .agg(F.sum(F.col("size") * rate).alias("now"), F.sum(F.col("size") * rate * (1 - rate / most)).alias("slope")))
        step = F.greatest(F.lit(-3.0), F.least(F.lit(3.0), (F.col("target") - F.col("now")) / F.col("slope")))
        done = (F.abs(F.col("target") - F.col("now")) <= close * F.col("source_size")) | (F.abs("tilt") >= LIMIT)
        full = F.col("target") >= most * F.col("source_size")
        state = store(state.join(sums, F.col("source").eqNullSafe(F.col("s"))).select(
            "source", "source_size", "target", done.alias("done"),
            F.when(full, F.lit(LIMIT)).when(done | F.col("slope").isNull() | (F.col("slope") <= 0), F.col("tilt"))
            .otherwise(F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.col("tilt") + step))).alias("tilt")), "mixing-tilts")
        if state.filter("not done and source_size > 0").isEmpty():
            break
    return state.drop("done")


def _round_rates(sizes: DataFrame, solved: DataFrame, most: int, repairs: int = 3) -> DataFrame:
    """Adds ``cut`` and ``extra``: which documents take one copy above the whole part of their rate.

    Documents stand in the order of a fixed random number over the fraction of their rate.  The
    first ones take the copy, up to the last that the target has room for.  Then the largest
    document that fits into what is missing takes one, too, a few times over.  Only sums by bins of that order
    and the rows of one bin are ordered by source.
    """
    on = lambda a, b: a["source"].eqNullSafe(b["source"])
    rows = sizes.join(small(solved, BROADCAST_SOURCES), on(sizes, solved)).select(
        sizes["source"], "size", "target", "u", _rate(F.col("prior"), F.col("tilt"), most).alias("rate"))
    rows = rows.select("source", "size", "target", whole_copies(F.col("rate")).alias("whole"), order_key(F.col("u"), F.col("rate")).alias("v"))
    rows = rows.withColumn("bin", F.least(F.lit(BINS - 1), F.floor(F.col("v") * (BINS // 2))).cast("int"))
    bins = store(rows.groupBy("source", "target", "bin").agg(
        F.sum(F.when(F.col("v").isNotNull(), F.col("size")).otherwise(0)).alias("size"),
        F.sum(F.col("whole") * F.col("size")).alias("whole")), "mixing-bins")
    source = Window.partitionBy("source")
    upto = source.orderBy(F.col("bin").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    edge = (bins.withColumn("need", F.col("target") - F.sum("whole").over(source)).withColumn("sum", F.sum("size").over(upto))
            .filter(F.col("bin").isNotNull() & (F.col("sum") > F.col("need")))
            .groupBy("source").agg(F.min(F.struct("bin", (F.col("need") - F.col("sum") + F.col("size")).alias("room"))).alias("e"))
            .select("source", "e.bin", "e.room"))
    edge = store(edge, "mixing-edges")
    near = rows.select("source", "bin", "v", "size").join(
        small(edge.withColumnsRenamed({"source": "s", "bin": "b"}), BROADCAST_SOURCES),
        F.col("source").eqNullSafe(F.col("s")) & (F.col("bin") == F.col("b")))
    in_bin = near.groupBy("source", "room", "v").agg(F.sum("size").alias("size")).withColumn(
        "sum", F.sum("size").over(Window.partitionBy("source").orderBy("v")))
    last = in_bin.filter(F.col("sum") <= F.col("room")).groupBy("source").agg(F.max("v").alias("v"), F.max("sum").alias("sum"))
    cuts = store(edge.join(last, on(edge, last), "left").select(
        edge["source"], F.coalesce(last["v"], (F.col("bin") / (BINS // 2)) - 1e-12).alias("cut"),
        (F.col("room") - F.coalesce("sum", F.lit(0))).alias("missing"), F.array().cast("array<double>").alias("extra")), "mixing-cuts")
    for _ in range(repairs):
        groups = rows.filter("v is not null and size > 0").join(
            small(cuts.withColumnRenamed("source", "s"), BROADCAST_SOURCES), F.col("source").eqNullSafe(F.col("s"))).filter(
            (F.col("v") > F.col("cut")) & ~F.array_contains("extra", F.col("v")) & (F.col("size") <= F.col("missing")))
        best = groups.groupBy("source").agg(F.min(F.struct(
            F.abs(F.col("missing") - F.col("size")).alias("off"), "v", "size")).alias("best"))
        cuts = store(cuts.join(best, on(cuts, best), "left").select(
            cuts["source"], "cut", (F.col("missing") - F.coalesce("best.size", F.lit(0))).alias("missing"),
            F.when(F.col("best").isNull(), F.col("extra")).otherwise(F.concat("extra", F.array("best.v"))).alias("extra")), "mixing-cuts")
    return solved.join(cuts, on(solved, cuts), "left").select(
        solved["source"], "source_size", "target", "tilt", "cut", "extra")


def whole_copies(rate: Column) -> Column:
    return F.floor(rate + 1e-9)


def order_key(u: Column, rate: Column) -> Column:
    """The random number over the fraction of the rate; null without a fraction."""
    part = rate - whole_copies(rate)
    return F.when(part > 1e-9, u / part)


def mix_sources(documents: DataFrame, source: str = "source", text: str = "text", key: str = "doc_id",
                prior: str | None = None, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Adds ``size``, ``source_size``, ``target`` and ``copies`` to every document.

    ``size`` is the number of words.  All words together are shared among the sources by weight
    (``source_targets``).  ``copies``, 0 to ``most``, says how often the mix takes a document;
    the copies' words of a source add up to nearly its target.  Documents of a source have equal
    rates unless ``prior`` names a column of rates, above 0 and below ``most``, to start from.

    A null text has size 0, a null source is a source of its own, a null prior is 1.  The choice
    hangs on the id and the text alone, so that reruns agree and repeated rows share their fate.
    An empty table gives an empty result.
    """
    u = (F.shiftrightunsigned(F.xxhash64(F.col(key), F.col(text)), 11)) / float(1 << 53)
    start = F.coalesce(F.col(prior).cast("double"), F.lit(1.0)) if prior else F.lit(1.0)
    size = F.size(words(F.col(text))).cast("long")
    sizes = store(documents.select(F.col(source).alias("source"), size.alias("size"), u.alias("u"), start.alias("prior")), "mixing-sizes")
    targets = store(source_targets(sizes, weights, most), "mixing-targets")
    plan = store(_round_rates(sizes, solve_tilts(sizes, targets, most), most), "mixing-plan")

    new = ("size", "source_size", "target", "copies")
    n, p = free_name(documents, "word_count"), plan.select(F.struct(*plan.columns).alias("plan"))
    rows = documents.withColumn(n, size)
    rows = rows.join(small(p, BROADCAST_SOURCES), rows[source].eqNullSafe(F.col("plan.source")), "left")
    rate = _rate(start, F.col("plan.tilt"), most)
    v = order_key(u, rate)
    more = F.coalesce((v <= F.col("plan.cut")) | F.array_contains("plan.extra", v), F.lit(False))
    return rows.select(*[rows[c] for c in documents.columns if c not in new], rows[n].alias("size"), "plan.source_size",
                       "plan.target", (whole_copies(rate) + more.cast("long")).cast("int").alias("copies"))
