"""Byte-pair encoding against the tiktoken library, with made-up texts."""

import os
import random

import numpy as np
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from logsentry.llm import byte_pairs

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.read_vocabulary(PATH)


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("own", pat_str=byte_pairs.PIECES, mergeable_ranks=vocabulary.ranks, special_tokens={})


def made_up(rng: random.Random, most: int) -> str:
    return "".join(rng.choice(["a", "be", "tion", "the", " ", "  ", "\n", "'re", "É", "中", "🙂", "==", "12", "\t"])
                   for _ in range(rng.randrange(most)))


def test_texts_round_trip_with_the_librarys_tokens(spark, vocabulary, library, monkeypatch):
    rng = random.Random(1)
    texts = [None, "", "<|endoftext|>", "a" * 50_000, " " * 3000 + "x", "it'", "ends with spaces  "]
    texts += [made_up(rng, 80) for _ in range(300)] + [made_up(rng, 3000) for _ in range(5)]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    rows = rows.withColumn("tokens", byte_pairs.encode(spark, vocabulary, F.col("text")))
    rows = rows.withColumn("decoded", byte_pairs.decode(spark, vocabulary, F.col("tokens"))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = row["text"] or ""
        assert np.frombuffer(row["tokens"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()
    monkeypatch.setattr(byte_pairs, "LONG_TEXT", 100)
    assert all(vocabulary.encode(row["text"] or "") == bytes(row["tokens"]) for row in rows)


def test_appends_and_edits_keep_the_table_exact(vocabulary):
    rng = random.Random(2)
    for _ in range(200):
        piece, more = made_up(rng, 60).encode(), made_up(rng, 10).encode()
        last = vocabulary.last_tokens(piece)
        assert vocabulary.last_tokens(piece + more, last) == vocabulary.last_tokens(piece + more)
        start = rng.randrange(len(piece) + 1)
        end = rng.randrange(start, len(piece) + 1)
        changed, table = vocabulary.replace(piece, last, start, end, more)
        assert changed == piece[:start] + more + piece[end:]
        assert table == vocabulary.last_tokens(changed)


def test_faster_split_gives_the_same_pieces():
    every = [chr(c) for c in range(0x10000) if not 0xD800 <= c < 0xE000]
    rng = random.Random(5)
    texts = ["".join(every), "".join(a + "a " for a in every), "".join(rng.choices(every[:0x250] + [" ", "'s", "\n"] * 90, k=50_000))]
    plain = byte_pairs._spelled_out(byte_pairs.PIECES)
    for text in texts:
        assert plain.findall(text) == regex.findall(byte_pairs.PIECES, text)


def test_pairs_stay_apart_as_merging_says(vocabulary):
    rng = random.Random(6)
    short = [token for token in vocabulary.merged if len(token) < 4]
    pairs = [(rng.choice(short), rng.choice(short)) for _ in range(20_000)]
    apart = [vocabulary.may_follow(vocabulary.ranks[a], vocabulary.ranks[b]) for a, b in pairs]
    assert apart == [vocabulary._merge(a + b) == [a, b] for a, b in pairs]
    assert len(set(apart)) == 2


def test_frequent_pieces_are_encoded_once(vocabulary, monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 100)
    encoded = []
    own = byte_pairs.Vocabulary.encode_piece
    monkeypatch.setattr(byte_pairs.Vocabulary, "encode_piece", lambda self, piece: encoded.append(piece) or own(self, piece))
    vocabulary._forget()
    for i in range(1000):
        vocabulary.encode(f" frequent {i}")
    assert encoded.count(b" frequent") == 1
    assert len(vocabulary._pieces) + len(vocabulary._pieces.older) <= 100


def test_results_handed_back_in_parts_keep_their_rows(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(byte_pairs, "RESULTS", 7)
    rows = spark.range(0, 100, 1, 2).withColumn("text", F.concat(F.lit("row "), "id"))
    tokens = byte_pairs.encode(spark, vocabulary, F.col("text"))
    decoded = rows.select("text", byte_pairs.decode(spark, vocabulary, tokens).alias("decoded")).collect()
    assert len(decoded) == 100 and all(bytes(row["decoded"]).decode() == row["text"] for row in decoded)
