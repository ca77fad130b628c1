"""Ranked search for whole texts: the documents that share most weight of words with each item.

A document's score depends only on how often it holds the items' words and on its length.  So
each text shrinks to a bag of these words, equal bags of equal length form a class, and classes
are scored once.  Only the classes that reach an item's best results are turned back into
documents.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsentry.llm.common import store
from logsentry.llm.tokens import LOWER, PLAIN, blocks

ITEM_CHARS = 32_000_000  # items whose words are searched for in one pass over the documents
MATCHES = 1_000_000  # matches of a word and an item that a task scores at once

# Lower-cases A-Z and turns all bytes outside of words into spaces.
_TERMS = bytes(int(LOWER[b]) if PLAIN[b] else 32 for b in range(256))


def count_terms(text: str | None) -> Counter[bytes]:
    """How often a text holds each run of letters and digits; characters beyond ASCII are letters."""
    found: Counter[bytes] = Counter()
    for block in blocks((text or "").encode().translate(_TERMS)):
        found.update(block.split())
    return found


class Items:
    """The words of all items, and for each word the items that hold it."""

    def __init__(self, texts: list[str | None]):
        counts = [count_terms(text) for text in texts]
        self.number = len(texts)
        self.terms = {term: i for i, term in enumerate(sorted(set(chain.from_iterable(counts))))}
        holders = sorted((self.terms[term], item, n) for item, found in enumerate(counts) for term, n in found.items())
        term, self.item, self.times = np.array(holders, dtype=np.int64).reshape(-1, 3).T
        self.start = np.searchsorted(term, np.arange(len(self.terms) + 1))


def _pairs(bags: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All (word, count) pairs of some bags, and the n + 1 offsets of the bags among them."""
    bags = bags.cast(pa.large_binary())
    offsets = np.frombuffer(bags.buffers()[1], dtype=np.int64)[bags.offset:bags.offset + len(bags) + 1]
    data = np.frombuffer(bags.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data.view("<u4").reshape(-1, 2).astype(np.int64), (offsets - offsets[0]) // 8


def count_bags(documents: DataFrame, items: Items, text: str = "text") -> DataFrame:
    """(doc_id, n, bag): each text's number of words, and its counts of the items' words."""
    shared = documents.sparkSession.sparkContext.broadcast(items.terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sizes, bags = [], []
            for value in batch.column(1):
                found: Counter[int | None] = Counter()
                for block in blocks((value.as_py() or "").encode().translate(_TERMS)):
                    found.update(map(known.get, block.split()))
                sizes.append(found.total())
                found.pop(None, None)
                bags.append(array("I", chain.from_iterable(sorted(found.items()))).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())],
                                             names=["doc_id", "n", "bag"])

    return documents.select(F.col("doc_id").cast("long"), text).mapInArrow(run, "doc_id long, n long, bag binary")


def count_holders(bags: DataFrame, terms: int) -> np.ndarray:
    """For each word of the items, the number of documents that hold it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, dtype=np.int64)
        for batch in batches:
            total += np.bincount(_pairs(batch.column(0))[0][:, 0], minlength=terms)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["term", "n"])

    found = bags.select("bag").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(terms, dtype=np.int64)
    out[found["term"].to_numpy()] = found["n"].to_numpy()
    return out


def _best(rows: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` best rows (item, score, first, mark) of each item; equal scores go by ``first``."""
    rows = rows[np.lexsort((rows[:, 3], rows[:, 2], -rows[:, 1], rows[:, 0]))]
    return rows[np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0]) < most]


def score_classes(classes: DataFrame, items: Items, weights: np.ndarray, most: int) -> DataFrame:
    """(item, score, first, mark): the best classes of each item, found per task."""
    shared = classes.sparkSession.sparkContext.broadcast((items, weights))

    def scores(m: np.ndarray, pairs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        items, weights = shared.value
        row = np.repeat(np.arange(len(m)), np.diff(offsets))
        term, count = pairs.T
        value = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * m[row]))
        holders = items.start[term + 1] - items.start[term]
        pair = np.repeat(np.arange(len(term)), holders)
        at = np.arange(len(pair)) + np.repeat(items.start[term] - np.cumsum(holders) + holders, holders)
        cell, value = row[pair] * items.number + items.item[at], value[pair] * items.times[at]
        # Sums of doubles are exact below 2 to the 53rd, so the upper and lower bits are added apart.
        high, low = (np.bincount(cell, x, len(m) * items.number).astype(np.int64) for x in (value >> 26, value & (1 << 26) - 1))
        return ((high << 26) + low).reshape(len(m), items.number)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value[0]
        best, least = np.zeros((0, 4), dtype=np.int64), np.ones(items.number, dtype=np.int64)
        for batch in batches:
            mark, m, first = (batch.column(i).to_numpy() for i in range(3))
            pairs, offsets = _pairs(batch.column(3))
            work = np.concatenate([[0], np.cumsum((items.start[1:] - items.start[:-1])[pairs[:, 0]])])[offsets]
            work = work + np.arange(len(work)) * items.number
            a = 0
            while a < len(m):
                b = max(a + 1, int(np.searchsorted(work, work[a] + MATCHES, side="right")) - 1)
                found = scores(m[a:b], pairs[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                row, item = np.nonzero(found >= least)
                best = _best(np.concatenate([best, np.stack([item, found[row, item], first[a + row], mark[a + row]], axis=1)]), most)
                full, n = np.unique(best[:, 0], return_counts=True)
                least[full[n == most]] = best[np.cumsum(n) - 1, 1][n == most]
                a = b
        yield pa.RecordBatch.from_arrays([pa.array(best[:, i]) for i in range(4)], names=["item", "score", "first", "mark"])

    return classes.select("mark", "m", "first", "bag").mapInArrow(run, "item long, score long, first long, mark long")


def _search(documents: DataFrame, items: Items, text: str, most: int) -> DataFrame:
    """(item, rank, doc_id, score) for one block of items."""
    bags = store(count_bags(documents, items, text), "bags-of-words")
    total = bags.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    holders = count_holders(bags, len(items.terms))
    weights = np.array([math.floor(1000 * math.log((2 * total["documents"] + 2) / (2 * int(n) + 1))) for n in holders], dtype=np.int64)

    length = F.expr(f"25 + (75 * n * {total['documents']}L) div {max(1, total['words'])}L")
    named = bags.filter("doc_id is not null and octet_length(bag) > 0").withColumn("m", length)
    named = named.withColumn("mark", F.xxhash64("bag", "m"))
    # The hash finds the classes, and the bag and length among the keys verify them.
    same = ["mark", "m", "bag"]
    classes = named.groupBy(*same).agg(F.min("doc_id").alias("first"))
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "first", "mark"))
    chosen = store(score_classes(classes, items, weights, most).withColumn("place", place).filter(F.col("place") <= most)
                   .drop("place"), "best-classes")

    order = Window.partitionBy(*same).orderBy("doc_id")
    members = (named.join(F.broadcast(chosen.select("mark").distinct()), "mark")
               .withColumn("place", F.row_number().over(order)).withColumn("first", F.min("doc_id").over(order))
               .filter(F.col("place") <= most).select("mark", "first", "doc_id"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return (members.join(chosen, ["mark", "first"]).withColumn("rank", rank).filter(F.col("rank") <= most)
            .select("item", "rank", "doc_id", "score"))


def rank_documents(documents: DataFrame, items: DataFrame, most: int = 10, text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``most`` best documents for each item, with scores above 0.

    Equal scores go by ascending ``doc_id``.  Null and empty texts have no words: such items have
    no results.  Documents without an id count in the word statistics but can't be results.
    Repeated documents are results of their own; a repeated item is answered once.  Items are
    searched for in blocks of ``ITEM_CHARS`` characters, each against all documents.
    """
    spark = documents.sparkSession
    items = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).distinct()
    size = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    parts = 1 + size // ITEM_CHARS
    out = None
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(rows)],
                                      f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        found = _search(documents, Items([row["text"] for row in rows]), text, most)
        found = found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
        out = found if out is None else out.unionByName(found)
    return out
