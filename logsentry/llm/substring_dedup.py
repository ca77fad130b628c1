"""Removes word sequences that documents repeat from each other, by compacted word paths.

Every window of 20 words is an edge of the De Bruijn graph of 19-word nodes.  Windows in a row
that share their anchor, the 5 words with the smallest hash, form a path piece, one row for up
to 16 edges.  Pieces whose anchor occurs once in all documents cannot repeat and are left out.
Of pieces with equal contents, all but the first are repeats as a whole.  Only where an anchor
has several contents, and the graph so branches, are first pieces opened into single windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsentry.llm.bitmaps import bitmap, has
from logsentry.llm.common import free_name, store
from logsentry.llm.tokens import hash_words, mix, run_hashes, slices, texts, word_bounds

WINDOW, ANCHOR = 20, 5  # words; 16 anchors a window, a power of two
SEGMENT = 1 << 20  # words of one long text that are worked on at once
BASE = 0xA0761D6478BD642F
# A place in a document: word position, number of windows (5 bits), 23 bits of the text's hash.
POSITION, COUNT, TAG = 28, 23, (1 << 23) - 1


def path_pieces(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
    """First and last window of each piece with its anchor's hash; ``rows`` is each word's text."""
    n = len(words) - WINDOW + 1
    if n <= 0:
        return (np.zeros(0, dtype=np.int64),) * 2 + (np.zeros(0, dtype=np.uint64),) * 2
    low = np.zeros(len(words) - ANCHOR + 1, dtype=np.uint64)
    for i in range(ANCHOR):
        low = low * np.uint64(BASE) + words[i:len(low) + i]
    low, at = mix(low), np.arange(len(low))
    for step in (1, 2, 4, 8):  # the leftmost smallest of 16
        later = low[step:] < low[:-step]
        low, at = np.where(later, low[step:], low[:-step]), np.where(later, at[step:], at[:-step])
    whole = rows[:n] == rows[WINDOW - 1:]
    new = np.concatenate([[True], (at[1:] != at[:-1]) | (rows[1:n] != rows[:n - 1])])
    first = np.flatnonzero(whole & new)
    last = np.flatnonzero(whole & np.concatenate([new[1:] | ~whole[1:], [True]]))
    content = run_hashes(words, first, last + WINDOW, BASE) ^ mix((at[first] - first).astype(np.uint64))
    return first, last, low[first], content


def _pieces(batches, text: str):
    """(batch part, texts of pieces, their places in the text, words, pieces) for each part of the batches."""
    for batch in batches:
        for part in slices(batch, text):
            data, offsets = texts(part.column(text))
            starts, ends = word_bounds(data, offsets)
            bounds = np.searchsorted(starts, offsets)
            words, rows = hash_words(data, starts, ends), np.repeat(np.arange(part.num_rows), np.diff(bounds))
            size = SEGMENT if part.num_rows == 1 else max(1, len(words))
            for a in range(0, len(words), size):
                own = slice(a, a + size + WINDOW - 1)
                first, last, anchor, content = path_pieces(words[own], rows[own])
                row = rows[own][first]
                yield part, row, first + a - bounds[row], words[own], first, last, anchor, content


def _arrow(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c.view(np.int64)) for c in columns.values()],
                                      names=list(columns))


def _place(part: pa.RecordBatch, row: np.ndarray, position: np.ndarray, count) -> np.ndarray:
    return (position << POSITION) | (count << COUNT) | part.column("tag").to_numpy()[row]


def _repeated_anchors(docs: DataFrame) -> DataFrame:
    def run(batches):
        for *_, anchor, _ in _pieces(batches, "text"):
            found, n = np.unique(anchor, return_counts=True)
            yield _arrow(anchor=found, n=n)

    return docs.select("text").mapInArrow(run, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).filter("n > 1")


def _pieces_with(docs: DataFrame, anchors) -> DataFrame:
    def run(batches):
        for part, row, position, _, first, last, anchor, content in _pieces(batches, "text"):
            ok = has(anchors.value, anchor)
            yield _arrow(anchor=anchor[ok], content=content[ok], doc=part.column("doc").take(pa.array(row[ok])),
                         at=_place(part, row[ok], position[ok], (last - first + 1)[ok]))

    return docs.mapInArrow(run, "anchor long, content long, doc long, at long")


def _windows_of(docs: DataFrame, pieces) -> DataFrame:
    """The single windows of those pieces whose content and place are in the bitmap."""
    def run(batches):
        for part, row, position, words, first, last, anchor, content in _pieces(batches, "text"):
            doc = part.column("doc").fill_null(0).to_numpy()[row]
            ok = has(pieces.value, content ^ doc.view(np.uint64) ^ (position.astype(np.uint64) << np.uint64(8)))
            first, n = first[ok], (last - first + 1)[ok]
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            start, row = np.repeat(first, n) + step, np.repeat(row[ok], n)
            yield _arrow(anchor=np.repeat(anchor[ok], n), content=run_hashes(words, start, start + WINDOW, BASE),
                         doc=part.column("doc").take(pa.array(row)), at=_place(part, row, np.repeat(position[ok], n) + step, 1))

    return docs.mapInArrow(run, "anchor long, content long, doc long, at long")


def _position(at: Column) -> Column:
    return F.shiftright(at, POSITION)


def _firsts(pieces: DataFrame) -> DataFrame:
    return pieces.groupBy("anchor", "content").agg(F.min(F.struct("doc", "at")).alias("first"), F.count(F.lit(1)).alias("n"))


def _later(pieces: DataFrame, firsts: DataFrame) -> DataFrame:
    """Places whose contents also start at an earlier place, the source."""
    source = F.col("first.doc").eqNullSafe(F.col("doc")) & (_position(F.col("first.at")) == _position(F.col("at")))
    return pieces.join(firsts.filter("n > 1"), ["anchor", "content"]).filter(~source).select("doc", "at")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc, at) of all windows in (doc, tag, text) rows whose words also start earlier."""
    anchors = bitmap(store(_repeated_anchors(docs).select("anchor"), "repeated-anchors"), "anchor")
    pieces = store(_pieces_with(docs, anchors), "path-pieces")
    firsts = store(_firsts(pieces), "first-pieces")
    branching = firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("contents")).filter("contents > 1")
    place = F.col("content").bitwiseXOR(F.coalesce("first.doc", F.lit(0))).bitwiseXOR(F.shiftleft(_position(F.col("first.at")), 8))
    opened = bitmap(store(firsts.join(branching, "anchor").select(place.alias("place")), "branching-pieces"), "place")
    windows = store(_windows_of(docs, opened), "branch-windows")
    return _later(pieces, firsts).union(_later(windows, _firsts(windows)))


def _packed(rows: DataFrame, text: str) -> DataFrame:
    """``rows`` with compressed texts, which halves what the join with the spans moves."""
    def run(batches):
        for batch in batches:
            values = [None if v is None else len(v).to_bytes(8) + pa.compress(v, "zstd", asbytes=True)
                      for v in batch.column(text).cast(pa.large_binary()).to_pylist()]
            yield batch.set_column(batch.schema.get_field_index(text), text, pa.array(values, pa.binary()))

    return rows.mapInArrow(run, ", ".join(f"`{f.name}` {'binary' if f.name == text else f.dataType.simpleString()}"
                                          for f in rows.schema.fields))


def _unpacked(batch: pa.RecordBatch, text: str, rows: int = 256):
    """A batch in small parts with their texts decompressed."""
    for i in range(0, batch.num_rows, rows):
        part = batch.slice(i, rows)
        values = [None if v is None else pa.decompress(v[8:], int.from_bytes(v[:8]), "zstd", asbytes=True)
                  for v in part.column(text).to_pylist()]
        yield part.set_column(part.schema.get_field_index(text), text, pa.array(values, pa.binary()).cast(pa.string()))


def remove_repeats(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Takes repeated passages out of ``text`` and adds ``n_words`` and ``n_removed``.

    Words stand between white space.  A word goes if it lies in a window of 20 words that also
    starts earlier: in a document with a smaller id, or before in the same one.  All windows are
    judged on the given texts.  The white space after a removed word goes with it.

    Null texts have no words and stay null, texts below 20 words stay as they are.  Ids are
    integers; a null id comes before all others.  Rows with equal ids count as one document, so
    that repeated rows all keep what they hold first.
    """
    tag, key = F.xxhash64(F.col(text)).bitwiseAND(TAG), free_name(documents, "text_tag")
    docs = documents.select(F.col(doc_id).cast("long").alias("doc"), tag.alias("tag"), F.col(text).alias("text"))
    spans = (repeated_spans(docs).groupBy("doc", F.col("at").bitwiseAND(TAG).alias("span_tag"))
             .agg(F.collect_list("at").alias("spans")))
    joined = _packed(documents.withColumn(key, tag), text)
    joined = joined.join(spans.withColumnRenamed("doc", "span_doc"), joined[doc_id].cast("long").eqNullSafe(F.col("span_doc"))
                         & (joined[key] == F.col("span_tag")), "left")
    found = free_name(documents, "found_spans")
    names = [c for c in documents.columns if c not in ("n_words", "n_removed")]
    rows = joined.select(*names, F.col("spans").alias(found))

    def cut(data: np.ndarray, starts: np.ndarray, spans: np.ndarray) -> tuple[bytes, int]:
        """The text without the words in the spans, and how many those are."""
        depth = np.zeros(len(starts) + 1, dtype=np.int64)
        begin = spans >> POSITION
        np.add.at(depth, begin, 1)
        np.add.at(depth, begin + ((spans >> COUNT) & 31) + WINDOW - 1, -1)
        gone = np.cumsum(depth)[:-1] > 0
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
        places = np.concatenate([[0], np.append(starts, len(data))[edges], [len(data)]])
        return b"".join(data[a:b].tobytes() for a, b in zip(places[::2], places[1::2])), int(gone.sum())

    def run(batches):
        for batch in batches:
            for part in _unpacked(batch, text):
                data, offsets = texts(part.column(text))
                starts, _ = word_bounds(data, offsets)
                bounds = np.searchsorted(starts, offsets)
                values, removed = part.column(text).to_pylist(), np.zeros(part.num_rows, dtype=np.int64)
                for i in np.flatnonzero(part.column(found).is_valid().to_numpy(zero_copy_only=False)):
                    spans = part.column(found)[int(i)].values.to_numpy()
                    kept, removed[i] = cut(data[offsets[i]:offsets[i + 1]], starts[bounds[i]:bounds[i + 1]] - offsets[i], spans)
                    values[i] = kept.decode()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, pa.string()) if c == text else part.column(c) for c in names]
                    + [pa.array(np.diff(bounds).astype(np.int64)), pa.array(removed)], names=[*names, "n_words", "n_removed"])

    schema = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in names)
    return rows.mapInArrow(run, f"{schema}, n_words long, n_removed long")
