"""Benchmark decontamination: which document words lie in passages of benchmark items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsentry.llm.common import ANY_CASE_WORD, PLAIN_WORD, ascii_lower, free_name, small, store, words

BROADCAST_WINDOWS = 200_000


def _tokens(text: Column) -> Column:
    return words(ascii_lower(text), PLAIN_WORD)


def item_windows(benchmark: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """(item, tokens): every run of ``window`` words of an item, or all words of a shorter one."""
    return (benchmark.select(F.col(item).cast("string").alias("item"), _tokens(F.col(text)).alias("w"))
            .filter(F.size("w") > 0)
            .select("item", "w", F.explode(F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1)))).alias("i"))
            .select("item", F.slice("w", F.col("i"), F.lit(window)).alias("tokens")).distinct())


def _rare_words(windows: DataFrame) -> DataFrame:
    """Each window with its rarest word (``key``) and where it stands (``at``).

    A document that holds the whole window holds every word of it, so that a prefix of one word
    is enough to find it.  The word that the fewest windows hold comes first, of equal ones the
    longest.  So each word of a document meets few windows, however often documents use it.
    """
    spread = windows.select("id", F.posexplode("tokens").alias("at", "key"))
    counts = spread.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    rarest = spread.join(counts, "key").groupBy("id").agg(
        F.min(F.struct("n", -F.length("key"), "key", "at")).alias("k"))
    return windows.join(rarest, "id").select("id", "tokens", "k.key", "k.at")


def _occurrences(docs: DataFrame, keys: DataFrame, window: int) -> DataFrame:
    """(document, window id, start, end) of every exact occurrence of a window."""
    start = F.col("pos") - F.col("at")
    if keys.count() <= BROADCAST_WINDOWS:
        near, first = docs.select("doc", "mark", "w", F.posexplode("w").alias("pos", "key")), F.lit(0)
        keys = F.broadcast(keys)
    else:  # the words around each word travel with it, instead of the whole document
        near = (docs.select("doc", "mark", "w", F.posexplode("w").alias("pos", "key"))
                .withColumn("first", F.greatest(F.col("pos") - window + 1, F.lit(0)))
                .withColumn("w", F.slice("w", F.col("first") + 1, F.lit(2 * window - 1))))
        first = F.col("first")
    fits = (start >= 0) & (start - first + F.size("tokens") <= F.size("w"))
    same = F.slice("w", F.greatest(start - first, F.lit(0)) + 1, F.size("tokens")) == F.col("tokens")
    return (near.join(keys, "key").filter(F.when(fits, same).otherwise(False))
            .select("doc", "mark", "id", start.alias("start"), (start + F.size("tokens")).alias("end")).distinct())


def find_contamination(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", window: int = 13,
                       least_share: int = 20) -> DataFrame:
    """Adds ``n_words``, ``n_hit``, ``items`` and ``contaminated`` to every document.

    Words are runs of letters and digits with A-Z lower-cased.  A window is ``window`` words in
    a row of a benchmark item; a shorter item is one window.  ``n_hit`` counts the document's
    words inside any occurrence of a window, ``items`` lists the items with such windows, sorted
    as text.  A document is contaminated if at least one word in ``least_share`` is hit.

    Each window is looked up by its rarest word, then compared word by word at its place.  Few
    windows are broadcast after a count of their rows; more of them are joined by a shuffle.

    Null and empty texts have no words and no hits, items without words have no windows.
    Repeated documents get equal results, equal ids with different texts their own ones.
    """
    # The text's hash keeps apart rows that share an id.
    docs = documents.select(F.col(doc_id).alias("doc"), F.xxhash64(F.col(text)).alias("mark"),
                            _tokens(F.col(text)).alias("w"))
    member = store(item_windows(benchmark, item_id, item_text, window)
                   .withColumn("id", F.xxhash64("tokens", F.reverse("tokens"))), "benchmark-windows")
    keys = store(_rare_words(member.select("id", "tokens").distinct()), "window-keys")
    hits = store(_occurrences(docs, keys, window), "window-hits")

    row = ["doc", "mark"]
    before = F.max("end").over(Window.partitionBy(*row).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    covered = (hits.groupBy(*row, "start").agg(F.max("end").alias("end"))
               .withColumn("from", F.greatest("start", F.coalesce(before, F.lit(0))))
               .groupBy(*row).agg(F.sum(F.greatest(F.col("end") - F.col("from"), F.lit(0))).alias("n_hit")))
    items = (hits.select(*row, "id").distinct().join(small(member.select("id", "item"), BROADCAST_WINDOWS), "id")
             .groupBy(*row).agg(F.sort_array(F.collect_set("item")).alias("items")))
    found = covered.join(items, covered["doc"].eqNullSafe(items["doc"]) & (covered["mark"] == items["mark"])).select(
        covered["doc"].alias("hit_doc"), covered["mark"].alias("hit_mark"), "n_hit", "items")

    new = ("n_words", "n_hit", "items", "contaminated")
    n, mark = free_name(documents, "word_count"), free_name(documents, "text_mark")
    base = (documents.withColumn(n, F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(ANY_CASE_WORD)).cast("long"))
            .withColumn(mark, F.xxhash64(F.col(text))))
    kept = [base[c] for c in documents.columns if c not in new]
    hit = F.coalesce(found["n_hit"], F.lit(0)).cast("long")
    return (base.join(found, base[doc_id].eqNullSafe(found["hit_doc"]) & (base[mark] == found["hit_mark"]), "left")
            .select(*kept, base[n].alias("n_words"), hit.alias("n_hit"),
                    F.coalesce(found["items"], F.array().cast("array<string>")).alias("items"),
                    ((hit > 0) & (hit * least_share >= base[n])).alias("contaminated")))
