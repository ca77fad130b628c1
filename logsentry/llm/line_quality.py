"""Quality rules: text measures, and lines that many documents of one host share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsentry.llm.common import free_name, let, small, store, words

BROADCAST_LINES = 1_000_000
BROADCAST_TEXTS = 200_000
OWN_SHARE = 0.04  # of a text's word pairs; one changed word makes two new pairs, 4% of a text of 50 words
BLANKS = " \t\r\x0b\f"


def _windows(w: Column) -> Column:
    """Sorted longs, one per three-word window: hash bits above, the window's position below."""
    bits = F.length(F.bin(F.size(w)))
    return F.sort_array(F.transform(
        F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))),
        lambda x, i: F.call_function("shiftleft", F.xxhash64(x, w[i + 1], w[i + 2]), bits).bitwiseOR(i.cast("long"))))


def repeated_words(w: Column) -> Column:
    """Words inside three-word windows that the text holds twice or more."""
    bits = F.length(F.bin(F.size(w)))
    key = lambda x: F.call_function("shiftright", x, bits)

    def covered(s: Column) -> Column:
        again = F.filter(s, lambda x, i: ((i > 0) & (key(F.get(s, i - 1)) == key(x)))
                         | F.coalesce(key(F.get(s, i + 1)) == key(x), F.lit(False)))
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        at = F.sort_array(F.transform(again, lambda x: x.bitwiseAND(mask)))
        # Each window adds the words up to the next one, three at most.
        return let(at, lambda p: F.aggregate(F.transform(
            p, lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(p, i + 1) - x, F.lit(3).cast("long")))),
            F.lit(0).cast("long"), lambda a, b: a + b))

    return let(_windows(w), covered)


def _lines(text: Column) -> Column:
    """Lines with at least one word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")


def _line_key(line: Column) -> Column:
    """Hash of a line without case and outer white space."""
    return F.xxhash64(F.lower(F.btrim(line, F.lit(BLANKS))))


def text_measures(w: Column, text: Column) -> Column:
    """Struct of the word and line counts of one text, whose words are ``w``."""
    lines = _lines(text)
    return F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda l: F.size(l) - F.size(F.array_distinct(l))).cast("long").alias("n_dup_lines"),
        repeated_words(w).alias("n_repeat_words"))


def _pairs(text: Column) -> Column:
    """Hashes of all two words in a row."""
    return let(F.split(text, " "), lambda w: F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1))))


def _sketch(text: Column) -> Column:
    """A number that near-copies mostly share, but other similar texts may, too: the smallest and largest hash of its word pairs."""
    return let(_pairs(text), lambda h: F.xxhash64(F.array_min(h), F.array_max(h)))


def near_copies(documents: DataFrame, text: str, marks: DataFrame) -> DataFrame:
    """(content, copy_of): which document each text is, among the texts of ``marks`` with its sketch.

    ``marks`` has a text's hash, its sketch and how many texts share that (``content``, ``sketch``,
    ``texts``).  Pages of one template share most of their text and so often a sketch.  Therefore
    the texts of a sketch are compared by the word pairs that at most half of them hold.  A text is
    a document of its own if it alone holds more than ``OWN_SHARE`` of its pairs.  Else it is a
    copy: of the text that most of the sketch's texts repeat, or, if more than that share of its
    pairs is rare, of the text that has the same rare pairs.
    """
    texts = documents.select(F.xxhash64(F.col(text)).alias("content"), F.col(text).alias("text"))
    pairs = (texts.join(small(marks, BROADCAST_TEXTS), "content").dropDuplicates(["content"])
             .select("content", "sketch", "texts", F.array_distinct(_pairs(F.col("text"))).alias("pairs"))
             .select("content", "sketch", "texts", F.size("pairs").alias("size"), F.explode("pairs").alias("pair")))
    rare = (pairs.groupBy("sketch", "pair").agg(F.count(F.lit(1)).alias("holders"), F.max("texts").alias("of"))
            .filter("2 * holders <= of").drop("of"))
    found = pairs.join(rare, ["sketch", "pair"]).groupBy("content").agg(
        F.max("size").alias("size"), F.count(F.lit(1)).alias("rare"), F.count_if(F.col("holders") == 1).alias("own"),
        F.min(F.when(F.col("holders") > 1, F.col("pair"))).alias("mark"))
    most = OWN_SHARE * F.col("size")
    return marks.join(found, "content", "left").select("content", F.when(F.col("own") > most, F.col("content")).when(
        F.col("rare") > most, F.xxhash64("sketch", "mark")).otherwise(F.col("sketch")).alias("copy_of"))


def frequent_lines(documents: DataFrame, host: str, text: str, least_documents: int, least_share: float,
                   most_documents: int) -> DataFrame:
    """(host, line): hashes of the lines that too many documents of a host have.

    Copies and near-copies of a text count as one document, or a large group of them would lose
    all its lines.  That can only lower a line's count, so near-copies are looked for just among
    the texts that hold a line over the limits.  A host has as many documents as its texts have
    sketches: a few less than there are, as some different texts share one.
    """
    keys = F.array_distinct(F.transform(_lines(F.col(text)), _line_key))
    texts = store(documents.select(F.col(host).alias("host"), F.xxhash64(F.col(text)).alias("content"),
                                   _sketch(F.coalesce(F.col(text), F.lit(""))).alias("sketch"), keys.alias("keys")).distinct(), "lines-of-texts")
    total = texts.select("host", "sketch").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("documents"))
    limit = F.least(F.greatest(F.lit(least_documents), least_share * F.col("documents")), F.lit(most_documents))
    total = total.select(F.col("host").alias("of"), limit.alias("limit"))
    lines = texts.select("host", "content", "sketch", F.explode("keys").alias("line"))
    counts = lines.groupBy("host", "line").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > min(least_documents, most_documents))
    common = store(counts.join(total, F.col("host").eqNullSafe(F.col("of"))).filter("n > limit")
                   .select(F.col("host").alias("of"), F.col("line").alias("common"), "limit"), "common-lines")
    holders = store(lines.join(small(common, BROADCAST_LINES), F.col("host").eqNullSafe(F.col("of")) & (F.col("line") == F.col("common")))
                    .select("host", "line", "limit", "content", "sketch"), "texts-with-common-lines")
    marks = holders.select("content", "sketch").distinct()
    shared = marks.groupBy("sketch").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1")
    copies = near_copies(documents, text, store(marks.join(shared, "sketch"), "shared-sketches"))
    held = holders.join(copies, "content", "left").select("host", "line", "limit", F.coalesce("copy_of", "content").alias("document"))
    return held.distinct().groupBy("host", "line", "limit").agg(F.count(F.lit(1)).alias("n")).filter("n > limit").select("host", "line")


def judge_quality(documents: DataFrame, host: str = "source", text: str = "text", least_words: int = 50,
                  most_repeated: float = 0.5, least_documents: int = 10, least_share: float = 0.05,
                  most_documents: int = 100_000, least_left: float = 0.3) -> DataFrame:
    """Adds text measures, ``clean_text``, ``base_failed`` and ``kept`` to every document.

    A text fails the base rules with fewer than ``least_words`` words, or with more than
    ``most_repeated`` of them in repeated three-word windows.  Lines that more than
    ``least_documents`` documents and ``least_share`` of the host's documents have, or more than
    ``most_documents`` in any case, are taken out of ``clean_text``.  A document is kept if it passes the base rules and at least
    ``least_left`` of its words are left.

    Null and empty texts have no words and fail; a null host is a host of its own.  Repeated rows
    get equal results and, like other copies of a text, count as one document.
    """
    lines = store(frequent_lines(documents, host, text, least_documents, least_share, most_documents), "frequent-lines")
    frequent = lines.groupBy(F.col("host").alias("frequent_host")).agg(F.collect_list("line").alias("frequent_keys"))
    frequent = F.broadcast(frequent) if lines.count() <= BROADCAST_LINES else frequent
    m, r = free_name(documents, "measures"), free_name(documents, "removed_words")
    rows = documents.join(frequent, documents[host].eqNullSafe(frequent["frequent_host"]), "left")
    lines = F.split(F.col(text), "\n")
    frequent_line = lambda x: F.coalesce(F.array_contains("frequent_keys", _line_key(x)), F.lit(False))
    clean = F.array_join(F.filter(lines, lambda x: ~frequent_line(x)), "\n")
    removed = F.size(words(F.array_join(F.filter(lines, frequent_line), "\n")))
    new = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text", "base_failed", "kept")
    kept = [c for c in documents.columns if c not in new]
    failed = (F.col(f"{m}.n_words") < least_words) | (
        F.col(f"{m}.n_repeat_words") > most_repeated * F.col(f"{m}.n_words"))
    left = F.col(f"{m}.n_words") - F.col(r)
    return (rows.select(*[documents[c] for c in kept], let(words(documents[text]), lambda w: text_measures(w, documents[text])).alias(m),
                        clean.alias("clean_text"), removed.alias(r))
            .select(*kept, f"{m}.*", "clean_text", failed.alias("base_failed"),
                    (~failed & (left >= least_left * F.col(f"{m}.n_words"))).alias("kept")))
