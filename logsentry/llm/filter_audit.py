"""How text filters act together: what each removes in every order in which they can be applied.

Documents are first counted by the set of filters that they fail, so that their number no longer
matters.  A walk over all subsets of filters then turns one filter on or off at a time.  What a
filter removes in any order is the difference of two of the states met on that walk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsentry.llm.tokens import blocks

TEXT_FILTERS = "ABCDE"
_CAPITALS = bytes(range(65, 91))
_SYMBOLS = b"#$%&*|"
_INSIDE = bytes(range(128, 192))  # UTF-8 bytes that continue a character


def failed_filters(text: str, least_words: int = 200, least_distinct: int = 50, most_capitals: int = 3) -> int:
    """Bits of the failed filters: too few words, too few distinct ones, many capitals, and symbols.

    ``least_distinct`` and ``most_capitals`` are percentages, of the words and of the characters.
    """
    n, distinct, capitals, characters, symbols = 0, set(), 0, 0, False
    for block in blocks(text.encode()):
        words = block.split()
        n += len(words)
        distinct.update(words)
        capitals += len(block) - len(block.translate(None, _CAPITALS))
        characters += len(block.translate(None, _INSIDE))
        symbols = symbols or len(block.translate(None, _SYMBOLS)) < len(block)
    return ((n < least_words) | (100 * len(distinct) < least_distinct * n) << 1
            | (100 * capitals > most_capitals * characters) << 2 | symbols << 3)


def count_failures(documents: DataFrame, labels: DataFrame, part: str = "lang", text: str = "text") -> DataFrame:
    """(part, mask, documents, good, toxic): documents counted by the ``TEXT_FILTERS`` that they fail.

    The fifth filter is failed by a text that a document of smaller ``doc_id`` has, too.  A null
    text is empty, and a null part is the empty string.  Each repeated row counts; those of the
    smallest id of a text, and rows without an id, are no copies.  A document is good or toxic if
    any of its labels says so.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x.as_py() or "" for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(map(failed_filters, texts), pa.int32()),
                pa.array((hashlib.sha256(x.encode()).digest() for x in texts), pa.binary())],
                names=["doc_id", "part", "mask", "content"])

    rows = documents.select("doc_id", F.coalesce(F.col(part), F.lit("")).alias("part"), text).mapInArrow(
        judge, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, part string, mask int, content binary")
    marks = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    rows = rows.join(marks, "doc_id", "left").na.fill(False, ["good", "toxic"])
    # Copies are counted by kind before the smallest id of their text is looked for, so that no text has many rows.
    kind = ("content", "part", "mask", "good", "toxic")
    kinds = rows.groupBy("doc_id", *kind).agg(F.count(F.lit(1)).alias("n")).groupBy(*kind).agg(
        F.sum("n").alias("n"), F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("nameless"))
    first = F.col("first.doc_id") == F.min("first.doc_id").over(Window.partitionBy("content"))
    kinds = kinds.withColumn("originals", F.col("nameless") + F.when(first, F.col("first.n")).otherwise(0))
    copy = 1 << TEXT_FILTERS.index("E")
    cells = kinds.select("part", "good", "toxic", F.explode(F.array(
        F.struct("mask", F.col("originals").alias("n")),
        F.struct(F.col("mask").bitwiseOR(copy).alias("mask"), (F.col("n") - F.col("originals")).alias("n")))).alias("cell"))
    n = F.col("cell.n")
    return cells.filter(n > 0).groupBy("part", "cell.mask").agg(
        F.sum(n).alias("documents"), *[F.sum(F.when(F.col(c), n).otherwise(0)).alias(c) for c in ("good", "toxic")])


def _survivors(masks: np.ndarray, sizes: np.ndarray, filters: int) -> np.ndarray:
    """What is left under each subset of filters; each step of the walk turns one filter on or off."""
    states = np.zeros((1 << filters, sizes.shape[1]), dtype=np.int64)
    states[0] = left = sizes.sum(axis=0)
    failures, active = np.zeros(len(masks), dtype=np.int64), 0
    for step in range(1, 1 << filters):
        bit = step & -step  # the one in which two Gray codes in a row differ
        active ^= bit
        change = np.where(masks & bit, 1 if active & bit else -1, 0)
        left = left - sizes[(failures == 0) & (change > 0)].sum(axis=0)
        failures += change
        left = left + sizes[(failures == 0) & (change < 0)].sum(axis=0)
        states[active] = left
    return states


def audit_orders(cells: DataFrame, filters: str = TEXT_FILTERS) -> DataFrame:
    """What each filter does in every order of ``filters``, one row per part, order and step.

    ``cells`` has the columns of ``count_failures``, with one row for each part and set of failed
    filters.  A step's ``removed`` documents fail its filter and none before it; ``redundant`` ones
    fail it, but were gone already.  ``unique_fails`` fail no other filter.  ``good_lost`` and
    ``toxic_lost`` are among the removed.  ``shapley`` is what the filter removes in all orders
    together.  Without documents there are no parts and no rows.
    """
    def walk(group: pd.DataFrame) -> pd.DataFrame:
        masks, sizes = group["mask"].to_numpy(), group[["documents", "good", "toxic"]].to_numpy(dtype=np.int64)
        states = _survivors(masks, sizes, len(filters))
        rows = []
        for order in permutations(range(len(filters))):
            active = 0
            for step, f in enumerate(order, 1):
                lost = states[active] - states[active | 1 << f]
                active |= 1 << f
                rows.append((f, "".join(filters[i] for i in order), step, states[active][0], *lost))
        out = pd.DataFrame(rows, columns=["f", "filter_order", "step", "kept", "removed", "good_lost", "toxic_lost"])
        fails = np.array([sizes[masks >> f & 1 == 1, 0].sum() for f in range(len(filters))])
        alone = np.array([sizes[masks == 1 << f, 0].sum() for f in range(len(filters))])
        out["redundant"] = fails[out["f"]] - out["removed"]
        out["unique_fails"] = alone[out["f"]]
        out["shapley"] = out.groupby("f")["removed"].transform("sum")
        return out.assign(part=group["part"].iloc[0])[[c.split()[0] for c in schema.split(", ")]]

    schema = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
              "good_lost long, toxic_lost long, shapley long")
    return cells.groupBy("part").applyInPandas(walk, schema)
