"""Near-copies by SimHash: fingerprints of word shingles, linked where few bits differ."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsentry.llm.common import small, store
from logsentry.llm.components import connected_components
from logsentry.llm.tokens import slices, texts

SEED = 42
LEAF = 16  # fingerprints in a leaf of the index, and leaves in an upper node
BUCKET = 8_192  # fingerprints that one task compares at once
BROADCAST_BUCKETS = 1_000_000


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of one text: bits that more than half of its shingles' hashes have set."""
    import xxhash

    text = b" ".join(text.lower().split())
    if not text:
        return 0
    gaps = np.flatnonzero(np.frombuffer(text, dtype=np.uint8) == 32)
    starts = np.concatenate([[0], gaps + 1])
    ends = np.concatenate([gaps, [len(text)]])[shingle - 1:]
    spans = list(zip(starts.tolist(), ends.tolist())) or [(0, len(text))]
    counts = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(spans), 1 << 15):
        h = np.array([digest(text[a:b], SEED) for a, b in spans[i:i + (1 << 15)]], dtype="<u8")
        bits = np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(spans), bitorder="little").view("<u8")[0])


def add_fingerprints(rows: DataFrame, text: str, shingle: int) -> DataFrame:
    """Replaces the text column by ``fingerprint``, a long of the same 64 bits."""
    others = [f for f in rows.schema.fields if f.name != text]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in others] + ["fingerprint long"])

    def run(batches):
        for batch in batches:
            for part in slices(batch, text):
                data, at = texts(part.column(text))
                prints = np.array([fingerprint(data[a:b].tobytes(), shingle) for a, b in zip(at[:-1], at[1:])], dtype=np.uint64)
                yield pa.RecordBatch.from_arrays([part.column(f.name) for f in others] + [pa.array(prints.view(np.int64))],
                                                 names=[f.name for f in others] + ["fingerprint"])

    return rows.mapInArrow(run, schema)


def gray_rank(x: np.ndarray) -> np.ndarray:
    """Position of each number in the Gray code, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(shift))
    return x


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Gives the groups that the pairs join the smallest label among them."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        low = np.minimum(x, y)
        np.minimum.at(label, x, low)
        np.minimum.at(label, y, low)
        while (label[label] != label).any():
            label[:] = label[label]


class _Level:
    """Nodes over runs of fingerprints: which bits a node's members share, and their values."""

    def __init__(self, shared: np.ndarray, values: np.ndarray):
        cuts = np.arange(0, len(values), LEAF)
        every, some = np.bitwise_and.reduceat(values, cuts), np.bitwise_or.reduceat(values, cuts)
        self.shared = np.bitwise_and.reduceat(shared, cuts) & ~(every ^ some)
        self.values = every & self.shared

    def near(self, i: np.ndarray, j: np.ndarray, most: int) -> np.ndarray:
        """Pairs of nodes whose shared bits don't yet differ too often."""
        return np.bitwise_count((self.values[i] ^ self.values[j]) & self.shared[i] & self.shared[j]) <= most


def _children(i: np.ndarray, j: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of members of the paired nodes, each pair once."""
    a, b = np.divmod(np.arange(LEAF * LEAF), LEAF)
    x, y = (i[:, None] * LEAF + a).ravel(), (j[:, None] * LEAF + b).ravel()
    ok = (x < n) & (y < n) & (x <= y)
    return x[ok], y[ok]


def link_bucket(prints: np.ndarray, label: np.ndarray, most: int) -> None:
    """Joins the labels of all fingerprints in Gray order that differ in ``most`` bits or fewer.

    Upper nodes hold the bits that all fingerprints below them share.  Where two nodes differ in
    too many of those, everything below both is skipped.
    """
    full = np.full(len(prints), ~np.uint64(0))
    leaves = _Level(full, prints)
    upper = _Level(leaves.shared, leaves.values)
    n = len(upper.values)
    for row in range(n):
        j = np.arange(row, n)
        i = np.full(len(j), row)
        ok = upper.near(i, j, most)
        x, y = _children(i[ok], j[ok], len(leaves.values))
        ok = leaves.near(x, y, most)
        x, y = x[ok], y[ok]
        for k in range(0, len(x), 4096):
            a, b = _children(x[k:k + 4096], y[k:k + 4096], len(prints))
            ok = (np.bitwise_count(prints[a] ^ prints[b]) <= most) & (a < b)
            _merge(label, a[ok], b[ok])


def _links(keys: np.ndarray, prints: np.ndarray, most: int) -> np.ndarray:
    """For each row, sorted by key and Gray rank, the first row that it is linked to."""
    label = np.arange(len(keys))
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.concatenate([starts, [len(keys)]]))
    room = np.repeat(starts + sizes, sizes)
    rows = np.flatnonzero(np.repeat(sizes <= 4 * LEAF, sizes))
    for step in range(1, 4 * LEAF):  # all small buckets at once
        rows = rows[rows + step < room[rows]]
        if not len(rows):
            break
        ok = np.bitwise_count(prints[rows] ^ prints[rows + step]) <= most
        _merge(label, rows[ok], rows[ok] + step)
    for a, n in zip(starts[sizes > 4 * LEAF], sizes[sizes > 4 * LEAF]):
        own = np.arange(n)
        link_bucket(prints[a:a + n], own, most)
        label[a:a + n] = own + a
    return label


def near_fingerprints(nodes: DataFrame, most: int) -> DataFrame:
    """Edges (a, b) between the ids of (id, fingerprint) rows that connect all near fingerprints.

    The top of the index are masked bit patterns.  The 64 bits are cut into blocks, more than
    ``most``; fingerprints with at most that many differing bits agree in all other blocks, so
    that each pair meets under one pattern at least.  More fingerprints take more blocks, which
    keeps the buckets small.  A crowded bucket is cut into parts, and each pair of parts is
    compared in a task of its own.
    """
    count = nodes.count()
    blocks = most + 1 + (count > 1 << 24) + (count > 1 << 32)
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    bits = [(1 << b) - (1 << a) for a, b in zip(cuts[:-1], cuts[1:])]
    masks = [sum(m) for m in combinations(bits, blocks - most)]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    rows = nodes.select("id", "fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(signed(m)).cast("long")).alias("bits"))
        for i, m in enumerate(masks)])).alias("k")).select("id", "fingerprint", "k.*")
    crowded = store(rows.groupBy("mask", "bits").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > BUCKET), "crowded-buckets")
    parts = F.coalesce(F.ceil(F.col("n") / (BUCKET // 2)), F.lit(1))
    own = F.pmod(F.xxhash64("id"), parts)
    rows = (rows.join(small(crowded, BROADCAST_BUCKETS), ["mask", "bits"], "left")
            .select("id", "fingerprint", "mask", "bits", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
            .select("id", "fingerprint", F.xxhash64("mask", "bits", F.least("own", "other"), F.greatest("own", "other")).alias("key")))

    def run(batches):
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks()
            keys = table["key"].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            rest = table.slice(cut).combine_chunks().to_batches()[0] if len(keys) else None
            yield from edges(table.slice(0, cut))
        if rest is not None:
            yield from edges(pa.Table.from_batches([rest]))

    def edges(table):
        if table.num_rows < 2:
            return
        keys, ids = table["key"].to_numpy(), table["id"].to_numpy()
        prints = table["fingerprint"].to_numpy().view(np.uint64)
        order = np.lexsort((gray_rank(prints), keys))
        label = _links(keys[order], prints[order], most)
        linked = label != np.arange(len(label))
        yield pa.RecordBatch.from_arrays([pa.array(ids[order][linked]), pa.array(ids[order][label[linked]])], names=["a", "b"])

    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


def group_near_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                      most_bits: int = 3) -> DataFrame:
    """(doc_id, text_mark, fingerprint, component_id) for every document.

    A fingerprint is the SimHash of the shingles of ``shingle`` words between white space, with
    A-Z lower-cased and repeats counted; shorter texts are one shingle, null and blank texts have
    fingerprint 0.  Documents whose fingerprints differ in ``most_bits`` bits or fewer are linked,
    and ``component_id`` is the smallest integer id reachable.  ``text_mark``, a hash of the text,
    tells rows with equal ids apart.

    Documents without an id take the component of the fingerprint that they share with others
    (null if there are none), and link nothing.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_mark"), F.col(text).alias("text"))
    prints = store(add_fingerprints(rows, "text", shingle), "fingerprints")
    nodes = store(prints.filter("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("id")), "distinct-fingerprints")
    roots = connected_components(near_fingerprints(nodes, most_bits))
    groups = nodes.join(roots, F.col("id") == F.col("node"), "left").select("fingerprint", F.coalesce("root", "id").alias("component_id"))
    return prints.join(groups, "fingerprint", "left").select("doc_id", "text_mark", "fingerprint", "component_id")
