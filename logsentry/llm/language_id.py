"""Language identification with Bloom filters that answer for all languages at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsentry.llm.common import free_name
from logsentry.llm.tokens import LOWER, PLAIN, mix, slices, texts

SLOTS = 1 << 20
GRAM = 4  # bytes
LETTERS = np.where(PLAIN & ~np.isin(np.arange(256), np.frombuffer(b"0123456789", dtype=np.uint8)), LOWER, 32).astype(np.uint64)


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of the texts as numbers, and the n + 1 places where each text's ones begin.

    Letters are lower-cased, all else is a space.  Texts come padded, so that each text of n
    bytes has n - 3 n-grams of its own.
    """
    x = LETTERS[data]
    n = max(0, len(x) - GRAM + 1)
    grams = np.zeros(n, dtype=np.uint64)
    for i in range(GRAM):
        grams = grams << np.uint64(8) | x[i:n + i]
    ok = np.ones(len(data), dtype=bool)
    ends = offsets[1:][np.diff(offsets) > 0]
    for i in range(1, GRAM):  # n-grams that reach into the next text
        ok[ends - i] = False
    return grams[ok[:n]], np.concatenate([[0], np.cumsum(np.maximum(np.diff(offsets) - GRAM + 1, 0))])


def _slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    h = mix(grams)
    return h & np.uint64(SLOTS - 1), h >> np.uint64(40) & np.uint64(SLOTS - 1)


def _padded(text: Column) -> Column:
    return F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit("   "))


def learn_languages(samples: DataFrame, per_language: int = 5_000, least_share: float = 2e-5) -> tuple[list[str], np.ndarray]:
    """Languages, most frequent first, and a filter with one row of language bits per slot.

    ``samples`` has ``text``, ``lang`` and ``draw``, a number that is uniform in [0, 1).  About
    ``per_language`` texts of each language are read, those with the smallest draws.  An n-gram
    belongs to a language if it makes up more than ``least_share`` of the language's n-grams.
    """
    samples = samples.filter("lang is not null")
    # One row for each language.
    counts = samples.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    langs = [r["lang"] for r in counts]
    blocks = -(-len(langs) // 64)
    table = np.zeros((SLOTS, max(1, blocks)), dtype=np.uint64)
    if not langs:
        return langs, table
    limits = samples.sparkSession.createDataFrame(
        [(r["lang"], i, min(1.0, per_language / r["count"])) for i, r in enumerate(counts)], "lang string, id int, limit double")
    chosen = samples.join(F.broadcast(limits), "lang").filter("draw < limit").select("id", _padded(F.col("text")).alias("text"))

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                grams, begin = _grams(*texts(part.column("text")))
                lang = np.repeat(part.column("id").to_numpy().astype(np.uint64), np.diff(begin))
                found, n = np.unique(lang << np.uint64(32) | grams, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array((found >> np.uint64(32)).view(np.int64)), pa.array(
                    (found & np.uint64(0xFFFFFFFF)).view(np.int64)), pa.array(n)], names=["id", "gram", "n"])

    grams = chosen.mapInArrow(run, "id long, gram long, n long").groupBy("id", "gram").agg(F.sum("n").alias("n"))
    totals = grams.groupBy("id").agg(F.sum("n").alias("total"))

    def place(batches):
        for batch in batches:
            for slot in _slots(batch.column("gram").to_numpy().view(np.uint64)):
                yield pa.RecordBatch.from_arrays([pa.array(slot.view(np.int64)), batch.column("id")], names=["slot", "id"])

    bits = (grams.join(F.broadcast(totals), "id").filter(F.col("n") > least_share * F.col("total")).select("id", "gram")
            .mapInArrow(place, "slot long, id long").groupBy("slot", F.floor(F.col("id") / 64).alias("block"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("id") % 64).cast("int"))).alias("bits"))).toArrow()
    table[bits["slot"].to_numpy(), bits["block"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    return langs, table


def identify_languages(documents: DataFrame, samples: DataFrame, text: str = "text", per_language: int = 5_000) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` to every document.

    Each n-gram of four bytes gets the bits of all languages that hold it, from one lookup.  The
    hits of each language are counted over the whole text and corrected for the share that its
    filter lets through by mistake; the language with most hits wins, and ``score`` is its share
    of all hits.  Of equal languages the one with more samples wins, even without any hits.

    Null texts and texts without a letter are ``und`` with score 0, as are all texts if there
    are no samples.  ``samples`` is described at ``learn_languages``.
    """
    langs, table = learn_languages(samples, per_language)
    chance = np.array([(table[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)).mean() ** 2 for i in range(len(langs))])
    shared = documents.sparkSession.sparkContext.broadcast(table)
    padded = free_name(documents, "padded_text")
    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    rows = documents.withColumn(padded, F.when(lettered, _padded(F.col(text))))
    names = [c for c in documents.columns if c not in ("lang_pred", "score")]

    def run(batches):
        for batch in batches:
            for part in slices(batch, padded):
                grams, begin = _grams(*texts(part.column(padded)))
                a, b = _slots(grams)
                hits = np.zeros((len(langs), part.num_rows))
                for block in range(shared.value.shape[1]):
                    masks = shared.value[a, block] & shared.value[b, block]
                    for i in range(64 * block, min(64 * block + 64, len(langs))):
                        total = np.concatenate([[0], np.cumsum(masks >> np.uint64(i % 64) & np.uint64(1))]).astype(np.int64)
                        hits[i] = total[begin[1:]] - total[begin[:-1]]
                n = np.diff(begin)
                known = part.column(padded).is_valid().to_numpy(zero_copy_only=False) & bool(langs)
                if langs:
                    hits = np.maximum(0, (hits - n * chance[:, None]) / (1 - np.minimum(chance, 0.99))[:, None])
                    best, top, every = hits.argmax(axis=0), hits.max(axis=0), hits.sum(axis=0)
                    score = np.where(known & (every > 0), top / np.maximum(every, 1e-9), 0.0)
                else:
                    best, score = np.zeros(part.num_rows, dtype=int), np.zeros(part.num_rows)
                pred = [langs[i] if ok else "und" for i, ok in zip(best, known)]
                yield pa.RecordBatch.from_arrays([part.column(c) for c in names] + [pa.array(pred, pa.string()), pa.array(score)],
                                                 names=[*names, "lang_pred", "score"])

    schema = "".join(f"`{c}` {documents.schema[c].dataType.simpleString()}, " for c in names)
    return rows.select(*names, padded).mapInArrow(run, schema + "lang_pred string, score double")
