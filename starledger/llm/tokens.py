"""Exact token counts of whole texts under a byte-level BPE vocabulary.

A piece of text is encoded by prefix dynamic programming: for every prefix the
last token of its encoding is the one vocabulary entry that ends there and that
may follow the last token of the shorter prefix.  So the exact token count of
every prefix is known at once, and questions about truncation and budgets need
no second encoding.  Counts of pieces that recur are kept in each worker.
"""

from __future__ import annotations

import gc
import json
import os
import re
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from starledger.llm.textbatch import append_columns, utf8

#: The split of byte-level BPE vocabularies into pieces that tokens never cross.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A blank before a visible character always starts a piece, so texts can be cut there first.
CUT = re.compile(r" (?=\S)")
VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
#: Counts that a worker keeps, and the longest piece in characters whose count is kept.
KEPT_COUNTS, KEPT_LENGTH = 500_000, 48


@cache
def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file, with its byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class PrefixCounter:
    """Token counts at every prefix of a piece, and of whole texts."""

    def __init__(self, vocabulary: str):
        """``vocabulary``: the content of a tokenizer's JSON file (byte-level BPE without a normalizer)."""
        data = json.loads(vocabulary)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.special = [t["content"] for t in data["added_tokens"]]
        merges = [m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"]]
        self.ranks = {(as_bytes(a), as_bytes(b)): k for k, (a, b) in enumerate(merges)}
        tokens = dict.fromkeys([bytes([b]) for b in range(256)] + [a + b for a, b in self.ranks])
        number = {token: k for k, token in enumerate(tokens)}
        self.tokens = list(tokens)
        #: By token number: the rank of the merge that forms it, and the numbers of both parts.
        self.formed: list[tuple[int, int, int] | None] = [None] * len(number)
        self.rank_of: dict[int, int] = {}
        for (a, b), rank in self.ranks.items():
            self.rank_of[number[a] << 32 | number[b]] = rank
            if self.formed[number[a + b]] is None:
                self.formed[number[a + b]] = rank, number[a], number[b]
        #: Every ending of a token, with the token's number where the ending is itself one, else -1.
        self.endings = {t[i:]: -1 for t in tokens for i in range(1, len(t))} | number
        self.whole: dict[int, bool] = {}
        self.follows: dict[int, bool] = {}
        self.pieces: dict[str, int] = {}
        self.rest: dict[str, int] = {}

    def merge(self, piece: bytes) -> list[bytes]:
        """The encoding of a short piece by applying merges in rank order."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, 1 << 60), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stands(self, token: int) -> bool:
        """Whether a text of just this token's bytes is encoded as the token."""
        if (known := self.whole.get(token)) is None:
            content = self.tokens[token]
            known = self.whole[token] = self.merge(content) == [content]
        return known

    def may_follow(self, left: int, right: int) -> bool:
        """Whether no merge across the border of two neighbouring tokens comes before those that form them.

        Goes back in time from the finished tokens: the merge that came last is
        undone, and the parts then at the border must not merge earlier.
        """
        if left << 32 | right in self.rank_of or not self.stands(right):
            return False
        while True:
            ends, begins = self.formed[left], self.formed[right]
            if ends is None and begins is None:
                return True
            if begins is None or ends is not None and ends[0] > begins[0]:
                # At equal rank the merge further left comes first, here the one inside the left token.
                left, least = ends[2], ends[0]
            else:
                right, least = begins[1], begins[0] + 1
            if self.rank_of.get(left << 32 | right, least) < least:
                return False

    def prefix_counts(self, piece: bytes) -> list[int]:
        """The number of tokens of each prefix of a piece, from the empty one to the whole."""
        counts, last = [0], [-1]
        endings, follows = self.endings, self.follows
        for end in range(1, len(piece) + 1):
            found = []
            for start in range(end - 1, -1, -1):
                token = endings.get(piece[start:end])
                if token is None:
                    break
                if token >= 0:
                    found.append((start, token))
            for start, token in reversed(found):
                if start:
                    key = last[start] << 32 | token
                    if (fits := follows.get(key)) is None:
                        if len(follows) >= KEPT_COUNTS:
                            follows.clear()
                        fits = follows[key] = self.may_follow(last[start], token)
                else:
                    fits = self.stands(token)
                if fits:
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
        return counts

    def piece_count(self, piece: str) -> int:
        """The number of tokens of a whole piece, kept for its next occurrence."""
        count = self.pieces.get(piece)
        if count is None:
            if len(self.pieces) >= KEPT_COUNTS:
                self.pieces.clear()
            count = self.prefix_counts(piece.encode("utf-8"))[-1]
            if len(piece) <= KEPT_LENGTH:
                self.pieces[piece] = count
        return count

    def _count(self, text: str) -> int:
        return sum(map(self.piece_count, PIECE.findall(text)))

    def count(self, text: str) -> int:
        """Tokens of a whole text; each special token written out in it counts as one."""
        for token in self.special:
            if token in text:
                parts = text.split(token)
                return sum(map(self.count, parts)) + len(parts) - 1
        first, *rest = CUT.split(text)
        known = self.rest
        try:
            return self._count(first) + sum([known[x] for x in rest])
        except KeyError:
            if len(known) >= KEPT_COUNTS:
                known.clear()
            total = self._count(first)
            for x in rest:
                if (count := known.get(x)) is None:
                    count = self._count(" " + x)
                    if len(x) <= KEPT_LENGTH:
                        known[x] = count
                total += count
            return total

    def fitting(self, text: str, limit: int) -> int:
        """Characters of the longest run of whole pieces from the start, and of the next piece, within ``limit`` tokens."""
        used = at = 0
        parts = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text) if self.special else [text]
        for part in parts:
            if part in self.special:
                if used == limit:
                    return at
                used, at = used + 1, at + len(part)
                continue
            for found in PIECE.finditer(part):
                piece = found.group()
                count = self.piece_count(piece)
                if used + count > limit:
                    counts = self.prefix_counts(piece.encode("utf-8"))
                    size = fits = 0
                    for k, letter in enumerate(piece, 1):
                        size += len(letter.encode("utf-8"))
                        fits = k if used + counts[size] <= limit else fits
                    return at + fits
                used, at = used + count, at + len(piece)
        return at


_counters: dict[int, PrefixCounter] = {}


def token_counts(docs: DataFrame, vocabulary_path: str, limit: int = TOKEN_LIMIT, text_col: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_bytes, n_tokens, over_limit`` and ``fit_chars``.

    ``fit_chars`` is how many leading characters stay within ``limit`` tokens.
    A NULL text counts as empty: 0 bytes, 0 tokens.  Rows are counted one by
    one, so repeated rows give repeated results.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        content = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(content)  # one vocabulary file

    def compute(texts: pa.Array) -> list[pa.Array]:
        counter = _counters.get(hash(shared.value))
        if counter is None:
            counter = _counters[hash(shared.value)] = PrefixCounter(shared.value)
            gc.freeze()  # the tables hold no cycles, and scanning them again and again doubles the time
        sizes = utf8(texts)[1]
        strings = [t.as_py() or "" for t in texts]
        counts = [counter.count(t) for t in strings]
        fits = [len(t) if n <= limit else counter.fitting(t, limit) for t, n in zip(strings, counts)]
        return [pa.array(sizes[1:] - sizes[:-1], pa.int64()), pa.array(counts, pa.int64()),
                pa.array([n > limit for n in counts], pa.bool_()), pa.array(fits, pa.int64())]

    return append_columns(docs, text_col, {"n_bytes": "long", "n_tokens": "long", "over_limit": "boolean",
                                           "fit_chars": "long"}, compute, keep)


def document_tokens(spark: SparkSession, base_path: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents."""
    docs = spark.read.parquet(f"{base_path}/documents.parquet").select("doc_id", "text")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(docs, os.path.join(folder, VOCABULARY), keep=["doc_id"])
