"""Byte-pair encoding of texts, and its decoding, by the last token of every byte prefix.

Merging a piece of text leaves, for each of its prefixes, exactly one possible last token: the
one that may follow the last token of the prefix before it.  A table of these tokens is filled
from left to right in one pass, however long the piece is.  It stays right when bytes are
appended, and an edit changes it only from the edit to shortly behind it.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator
from itertools import batched

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Contractions, then words, numbers and signs with at most one space before them, then white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

REMEMBERED = 200_000  # pieces, and pairs of tokens, that a Python process keeps results for
RESULTS = 500  # rows that a Python process hands back at once
LONG_TEXT = 1_000_000  # characters from which a text's pieces are taken in parts


_ASTRAL = re.compile("[\U00010000-\U0010FFFF]")


def _ranges(kind: str) -> str:
    """The characters up to U+FFFF that ``kind`` matches, as the inside of a character class."""
    codes = [ord(c) for c in regex.findall(kind, "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)])))]
    starts = [c for before, c in zip([-2, *codes], codes) if c != before + 1]
    ends = [c for c, after in zip(codes, [*codes[1:], -2]) if after != c + 1]
    return "".join(f"\\u{start:04x}-\\u{end:04x}" for start, end in zip(starts, ends))


def _spelled_out(pattern: str) -> re.Pattern:
    """``pattern`` for texts without characters beyond U+FFFF.

    ``re`` knows no classes such as letters but splits much faster than ``regex``, so they are listed.
    """
    parts, inside = [], False
    for part in re.split(r"(\[|\]|\\p\{\w+\}|\\[sS])", pattern):
        if part in ("[", "]"):
            inside = part == "["
        elif part.startswith((r"\p{", r"\s", r"\S")):
            part = _ranges(part) if inside else f"[{_ranges(part)}]"
        parts.append(part)
    return re.compile("".join(parts))


class _Pieces(dict):
    """Encoded pieces, each encoded when first asked for.

    When half of what may be remembered is new, the older half goes, save the pieces asked for since.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary, self.older = vocabulary, {}

    def __missing__(self, piece: str) -> bytes:
        tokens = self.older.pop(piece, None)
        if tokens is None:
            found = self.vocabulary.encode_piece(piece.encode())
            tokens = struct.pack(f"<{len(found)}I", *found)
        if len(self) >= REMEMBERED // 2:
            self.older = self.copy()
            self.clear()
        if len(piece) < 100:
            self[piece] = tokens
        return tokens


class Vocabulary:
    """The tokens of a byte-level vocabulary with their ranks; the pair of lowest rank merges first."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PIECES):
        self.ranks, self.pattern = ranks, pattern
        self.tokens = {rank: token for token, rank in ranks.items()}
        # A token that merging never gives can only stand for a whole piece.
        halves = {token: self._merge(token, 2) for token in ranks}
        self.merged = {token: ranks[token] for token, parts in halves.items() if len(parts) <= 2}
        self.longest = max(map(len, self.merged))
        # The two tokens that the last merge of a token joins.
        self.halves = {rank: (ranks[halves[token][0]], ranks[halves[token][1]])
                       for token, rank in self.merged.items() if len(token) > 1}
        self.joined = {pair: rank for rank, pair in self.halves.items()}
        self._forget()

    def __getstate__(self):
        return {name: value for name, value in self.__dict__.items() if not name.startswith("_")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._forget()

    def _forget(self) -> None:
        self._pairs: dict[tuple[int, int], bool] = {}
        self._pieces = _Pieces(self)
        self._split, self._split_plain = regex.compile(self.pattern), _spelled_out(self.pattern)
        # Finds all tokens that end at each byte.
        self._endings = ahocorasick.Automaton()
        for token, rank in self.merged.items():
            self._endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self._endings.make_automaton()

    def _merge(self, data: bytes, least: int = 1) -> list[bytes]:
        """Byte-pair merging by its definition, for a few bytes, until ``least`` parts are left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        none = len(self.ranks)
        while len(parts) > least:
            ranks = [self.ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == none:
                break
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def may_follow(self, before: int, token: int) -> bool:
        """Whether merging the bytes of both tokens gives these two tokens again."""
        known = self._pairs.get((before, token))
        if known is None:
            if len(self._pairs) >= REMEMBERED:
                self._pairs.clear()
            known = self._pairs[before, token] = self._stay_apart(before, token)
        return known

    def _stay_apart(self, a: int, b: int) -> bool:
        """Undoes the merges beside the border of two tokens, the latest first.

        The tokens stay apart unless two parts at the border would have merged before what was undone.
        Of equal merges the left one comes first.
        """
        halves, joined = self.halves, self.joined
        limit = none = len(self.ranks)
        while joined.get((a, b), none) >= limit:
            if a in halves and (a > b or b not in halves):
                limit, a = a, halves[a][1]
            elif b in halves:
                limit, b = b + 1, halves[b][0]
            else:
                return True
        return False

    def last_tokens(self, piece: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of every byte prefix; ``known`` has those of the first ones, as before an append."""
        last = list(known or ())
        filled, pairs = len(last), self._pairs
        for end, (token, size) in self._endings.iter(piece.decode("latin-1"), max(0, filled - self.longest)):
            if end == filled:
                fits = size > end or pairs.get((last[end - size], token))
                if fits or fits is None and self.may_follow(last[end - size], token):
                    last.append(token)
                    filled += 1
        return last

    def replace(self, piece: bytes, last: list[int], start: int, end: int, new: bytes) -> tuple[bytes, list[int]]:
        """``piece`` with ``new`` in place of its bytes from ``start`` to ``end``, and its last tokens.

        A last token depends only on the ``longest`` bytes and tokens before it.  Once that many
        tokens behind the edit are the old ones, so are all others.
        """
        changed = piece[:start] + new + piece[end:]
        moved = len(changed) - len(piece)
        out = last[:start]
        while len(out) < len(changed):
            begin = len(out)
            out = self.last_tokens(changed[:begin + self.longest], out)
            if begin >= start + len(new) and out[begin:] == last[begin - moved:len(out) - moved]:
                return changed, out + last[len(out) - moved:]
        return changed, out

    def encode_piece(self, piece: bytes) -> list[int]:
        """The tokens of one piece, read backwards from its last one."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        last, out, end = self.last_tokens(piece), [], len(piece)
        while end:
            out.append(last[end - 1])
            end -= len(self.tokens[out[-1]])
        return out[::-1]

    def encode(self, text: str) -> bytes:
        """The tokens of a text as little-endian unsigned 32-bit numbers."""
        split = self._split_plain if text.isascii() or not _ASTRAL.search(text) else self._split
        if len(text) < LONG_TEXT:
            return b"".join(map(self._pieces.__getitem__, split.findall(text)))
        found = (match.group() for match in split.finditer(text))
        return b"".join(b"".join(map(self._pieces.__getitem__, part)) for part in batched(found, LONG_TEXT // 10))

    def decode(self, tokens: bytes) -> bytes:
        return _spell(self.tokens, tokens)


def _spell(spellings: dict[int, bytes], tokens: bytes) -> bytes:
    return b"".join(map(spellings.__getitem__, memoryview(tokens).cast("I")))


def read_vocabulary(path: str, pattern: str = PIECES) -> Vocabulary:
    """A vocabulary from lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}, pattern)


def _per_value(spark: SparkSession, known: Vocabulary | dict[int, bytes], apply, column: Column) -> Column:
    # The broadcast object stays in reused Python processes, and with it the pieces it remembers.
    shared = spark.sparkContext.broadcast(known)

    @F.arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for start in range(0, len(values), RESULTS):
                part = values.slice(start, RESULTS)
                yield pa.array((apply(shared.value, x.as_py()) for x in part), pa.binary(), size=len(part))

    return run(column)


def encode(spark: SparkSession, vocabulary: Vocabulary, text: Column) -> Column:
    """The tokens of each text as little-endian unsigned 32-bit numbers, the form that training loaders read.

    Null and empty texts have no tokens.  No text is cut, and no special token is added or
    recognised.  Letters and digits are those of the installed ``regex`` package.
    """
    return _per_value(spark, vocabulary, lambda v, x: v.encode(x or ""), text)


def decode(spark: SparkSession, vocabulary: Vocabulary, tokens: Column) -> Column:
    """The bytes that the tokens stand for; null tokens give no bytes."""
    # Processes that only decode need no more than the tokens.
    return _per_value(spark, vocabulary.tokens, lambda known, x: _spell(known, x or b""), tokens)
