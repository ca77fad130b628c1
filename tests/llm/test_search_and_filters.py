"""Ranked search and the filter audit against plain versions, on small made-up texts."""

import math
import random
import re
from collections import Counter
from itertools import permutations

import pytest

from logsentry.llm import filter_audit, lexical_search

WORD = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts(rng: random.Random, n: int) -> list[str | None]:
    words = ["alpha", "Beta", "GAMMA", "Éclair", "éclair", "x1", "$5", "a|b", "delta", "so", "so-so", "中文"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 30))) for _ in range(n)]
    return texts + texts[:n // 2] + [None, "", "...", "ALPHA\x0bbeta so", "so " * 400_000, " ".join(f"w{i}" for i in range(300))]


def ranked(documents, items, most):
    terms = lambda text: Counter(WORD.findall((text or "").translate(LOWER)))
    bags = [(doc_id, terms(text)) for doc_id, text in documents]
    n, size = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    holders = Counter(t for _, b in bags for t in b)
    out = []
    for item_id, text in set(items):
        found = []
        for doc_id, bag in bags:
            m = 25 + 75 * bag.total() * n // size
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1)))
                        * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t, times in terms(text).items() if t in bag)
            if score and doc_id is not None:
                found.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("item_chars", [32_000_000, 40])
def test_search_ranks_like_a_plain_scan(spark, monkeypatch, item_chars):
    monkeypatch.setattr(lexical_search, "ITEM_CHARS", item_chars)
    monkeypatch.setattr(lexical_search, "MATCHES", 50)
    texts = made_up_texts(random.Random(3), 60)
    documents = [(1000 - i, text) for i, text in enumerate(texts)] + [(None, "alpha alpha"), (1000, texts[0])]
    items = [(1, "alpha Éclair 5"), (2, "so so so $$$ gamma"), (3, None), (4, "unknown"), (5, "中文 x1"), (1, "alpha Éclair 5")]
    got = lexical_search.rank_documents(spark.createDataFrame(documents, "doc_id long, text string"),
                                        spark.createDataFrame(items, "item_id long, text string"), most=4)
    assert sorted(map(tuple, got.collect())) == ranked(documents, items, 4)


def test_search_without_documents_or_items(spark):
    documents = spark.createDataFrame([(1, "alpha")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "alpha")], "item_id long, text string")
    assert lexical_search.rank_documents(documents.limit(0), items).count() == 0
    assert lexical_search.rank_documents(documents, items.limit(0)).count() == 0


def audited(documents, labels):
    words = re.compile("[^\x20\x09-\x0D]+")
    first = {}
    for doc_id, text, _ in documents:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    parts = {}
    for doc_id, text, lang in documents:
        text = text or ""
        found = words.findall(text)
        fails = {"A": len(found) < 200, "B": 100 * len(set(found)) < 50 * len(found),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": doc_id is not None and first[text] < doc_id}
        marks = [(q, t) for i, q, t in labels if i == doc_id and i is not None]
        parts.setdefault(lang or "", []).append((fails, any(q == 1 for q, _ in marks), any(t == 1 for _, t in marks)))
    out = {}
    for part, rows in parts.items():
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if r[0][f]], [r for r in left if not r[0][f]]
                shapley[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(r[0][f] for r in rows) - len(gone),
                    sum(r[0][f] and sum(r[0].values()) == 1 for r in rows), sum(r[1] for r in gone), sum(r[2] for r in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return out


def test_audit_counts_like_filtering_in_every_order(spark):
    rng = random.Random(5)
    texts = made_up_texts(rng, 40)
    documents = [(i, text, rng.choice(["en", "de", None, ""])) for i, text in enumerate(texts)]
    documents += [documents[3], documents[3], (None, texts[4], "en"), (None, "new", "de")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 60, 2)] + [(2, 1, 1), (None, 1, 1)]
    cells = filter_audit.count_failures(spark.createDataFrame(documents, "doc_id long, text string, lang string"),
                                        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {(r["part"], r["filter_order"], r["step"]): list(r)[3:] for r in filter_audit.audit_orders(cells).collect()}
    assert got == audited(documents, labels)
    assert filter_audit.audit_orders(cells.limit(0)).count() == 0
