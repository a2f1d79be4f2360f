"""Encode texts into byte-level BPE tokens, and tokens back into bytes, by tree reduction.

Encodings form a monoid: two neighbouring strings are encoded apart and then
joined.  A join encodes a window of tokens around the border again.  Whether two
tokens may stand side by side depends on these two alone, so once the outermost
tokens of the window come out as they were, everything outside it is settled;
until then the window doubles.  Long pieces are cut into short leaves, which are
joined two by two up the tree.  Decoding joins the bytes of the tokens.

Each distinct word of an Arrow batch is encoded once, all leaves together in NumPy;
its tokens are then copied to all its places.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.textbatch import append_columns, row_pieces, text_pieces
from starledger.llm.tokens import PIECE

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
LEAF_BYTES = 64
#: Above every rank.
NEVER = (1 << 31) - 1
#: Bytes of text whose distinct words are held at a time.
STRETCH_BYTES = 1 << 20
#: Tokens that are decoded at a time.
STRETCH_TOKENS = 1 << 18
#: Bytes that surely begin a visible character; others may begin one of Unicode's blanks.
VISIBLE = np.zeros(256, bool)
VISIBLE[[*range(0x21, 0x7F), *(b for b in range(0xC3, 0xF5) if b not in (0xE1, 0xE2, 0xE3))]] = True


def read_ranks(content: bytes) -> dict[bytes, int]:
    """The vocabulary of a rank file: a token in base64 and its rank, which is also its id, on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def copy_runs(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts``, one after another."""
    ends = np.cumsum(counts)
    return values[np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]


class TreeEncoder:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.letters = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = sorted((left << 32 | right, rank) for token, rank in ranks.items() for i in range(1, len(token))
                       if (left := ranks.get(token[:i])) is not None and (right := ranks.get(token[i:])) is not None)
        #: All pairs of tokens that merge, as one number each, and the rank of what they become.
        self.pairs, self.merged = np.array([(-1, NEVER), *pairs], np.int64).T.copy()

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of what each pair of tokens merges into, or ``NEVER``."""
        wanted = left << 32 | right
        at = np.searchsorted(self.pairs, wanted, "right") - 1
        return np.where(self.pairs[at] == wanted, self.merged[at], NEVER)

    def merge_leaves(self, leaves: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of short strings, none of them empty, and how many each has.

        Each step makes the next merge of every leaf that still has one: the
        neighbours of lowest rank, the leftmost first.
        """
        leaf = np.arange(len(leaves))
        sizes = np.fromiter(map(len, leaves), np.int64, len(leaves))
        ids = self.letters[np.frombuffer(b"".join(leaves), np.uint8)]
        ranks = self.pair_ranks(ids, np.append(ids[1:], 0))
        done = [(leaf[:0], sizes[:0], ids[:0])]
        while len(leaf):
            ends = np.cumsum(sizes)
            ranks[ends - 1] = NEVER
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), ends - sizes)
            merges = best >> 32 < NEVER
            stays = np.repeat(merges, sizes)
            done.append((leaf[~merges], sizes[~merges], ids[~stays]))
            best = best[merges]
            at = best & 0xFFFFFFFF
            ids[at] = best >> 32
            stays[at + 1] = False
            at = np.cumsum(stays)[at] - 1
            ids, ranks, leaf, sizes = ids[stays], ranks[stays], leaf[merges], sizes[merges] - 1
            for left in (at, np.maximum(at - 1, 0)):
                ranks[left] = self.pair_ranks(ids[left], ids[np.minimum(left + 1, len(ids) - 1)])
        leaf, sizes, ids = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(leaf)
        return copy_runs(ids, (np.cumsum(sizes) - sizes)[order], sizes[order]), sizes[order]

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one string of any length, by the same merges in the same order."""
        size, rank = len(piece), self.ranks.get
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        pairs = [(r, i, i + 2) for i in range(size - 1) if (r := rank(piece[i:i + 2])) is not None]
        heapify(pairs)
        while pairs:
            _, start, end = heappop(pairs)
            middle = after[start]
            if not middle or middle >= size or after[middle] != end:
                continue  # one of the two parts has been merged since
            after[start], after[middle] = end, 0
            if end < size:
                before[end] = start
                if (r := rank(piece[start:after[end]])) is not None:
                    heappush(pairs, (r, start, after[end]))
            if start and (r := rank(piece[before[start]:end])) is not None:
                heappush(pairs, (r, before[start], end))
        ids, at = [], 0
        while at < size:
            ids.append(self.ranks[piece[at:after[at]]])
            at = after[at]
        return ids

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two neighbouring strings from the encodings of both."""
        reach = 1
        while True:
            first, last = max(len(left) - reach, 0), min(reach, len(right))
            window = self.merge(b"".join(self.tokens[i] for i in left[first:] + right[:last]))
            if (not first or window[0] == left[first]) and (last == len(right) or window[-1] == right[last - 1]):
                return left[:first] + window + right[last:]
            reach *= 2

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of pieces, none of them empty, and how many each has."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        leaves = -(-lengths // LEAF_BYTES)
        cut = pieces if leaves.max(initial=1) == 1 else [
            p[i:i + LEAF_BYTES] for p in pieces for i in range(0, len(p), LEAF_BYTES)]
        ids, sizes = self.merge_leaves(cut)
        if cut is pieces:
            return ids, sizes
        ends = np.append(0, np.cumsum(sizes))
        first = np.cumsum(leaves) - leaves
        whole = []
        for begin, count in zip(first.tolist(), leaves.tolist()):
            if count == 1:
                whole.append(ids[ends[begin]:ends[begin + 1]])
                continue
            level = [ids[ends[k]:ends[k + 1]].tolist() for k in range(begin, begin + count)]
            while len(level) > 1:
                level = [self.join(*level[k:k + 2]) if k + 1 < len(level) else level[k] for k in range(0, len(level), 2)]
            whole.append(np.array(level[0], np.int64))
        return np.concatenate(whole), np.fromiter(map(len, whole), np.int64, len(whole))


@lru_cache(maxsize=1)
def tree_encoder(vocabulary: bytes) -> TreeEncoder:
    """The encoder of a rank file's content, made once in each Python worker."""
    return TreeEncoder(read_ranks(vocabulary))


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each row starts, and each blank before a visible character, which always starts a piece."""
    blank = np.flatnonzero((data[:-1] == 0x20) & VISIBLE[data[1:]])
    first = np.zeros(len(data), bool)
    first[blank] = True
    # The blank and the character after it may belong to different rows.
    ends = offsets[1:-1]
    first[ends[ends > 0] - 1] &= data[ends[ends > 0] - 1] != 0x20
    first[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(first)


def encode_rows(encoder: TreeEncoder, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all rows in one array, and how many each row has."""
    starts = word_starts(data, offsets)
    if not len(starts):
        return np.zeros(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
    split = [PIECE.findall(w.decode("utf-8")) for w in words.dictionary.to_pylist()]
    ids, sizes = encoder.encode([piece.encode("utf-8") for pieces in split for piece in pieces])
    last = np.cumsum(np.fromiter(map(len, split), np.int64, len(split)))
    ends = np.cumsum(sizes)[last - 1]
    begins = np.append(0, ends[:-1])
    place = words.indices.to_numpy()
    counts = (ends - begins)[place]
    bounds = np.append(0, np.cumsum(counts))[np.searchsorted(starts, offsets)]
    return copy_runs(ids.astype(np.int32), begins[place], counts), bounds[1:] - bounds[:-1]


def encode_texts(docs: DataFrame, vocabulary_path: str, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns in ``keep``) with ``token_ids``, the whole text's tokens without special ones.

    NULL and empty texts have no tokens.  A column named ``token_ids`` is
    replaced.  ``vocabulary_path`` names a rank file with all 256 single bytes.
    """
    with open(vocabulary_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())  # one vocabulary file

    def compute(texts: pa.Array) -> list[pa.Array]:
        encoder = tree_encoder(shared.value)
        parts = [encode_rows(encoder, data, offsets) for _, data, offsets in text_pieces(texts, STRETCH_BYTES)]
        ids = np.concatenate([np.zeros(0, np.int32), *(p[0] for p in parts)])
        ends = np.cumsum(np.concatenate([[0], *(p[1] for p in parts)]))
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))]

    return append_columns(docs, text_col, {"token_ids": "array<int>"}, compute, keep)


def decode_tokens(encoded: DataFrame, vocabulary_path: str, ids_col: str = "token_ids",
                  keep: list[str] | None = None) -> DataFrame:
    """``encoded`` (or its columns in ``keep``) with ``decoded``, the bytes of its tokens one after another.

    NULL and empty lists give no bytes, and neither do ids that the vocabulary
    lacks.  The bytes need not be valid UTF-8: a list may begin or end inside a
    character.
    """
    with open(vocabulary_path, "rb") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())  # one vocabulary file
    held: list[pa.Array] = []

    def compute(rows: pa.Array) -> list[pa.Array]:
        if not held:
            ranks = read_ranks(shared.value)
            by_id = [b""] * (max(ranks.values()) + 2)  # the last place serves unknown ids
            for token, rank in ranks.items():
                by_id[rank] = token
            held.append(pa.array(by_id, pa.large_binary()))
        unknown = len(held[0]) - 1
        ends = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(rows), 0).to_numpy()))
        values, parts = rows.flatten(), []
        for first, last in row_pieces(ends, STRETCH_TOKENS):
            ids = pc.fill_null(values.slice(ends[first], ends[last] - ends[first]), -1).to_numpy()
            found = held[0].take(pa.array(np.where((ids < 0) | (ids > unknown), unknown, ids)))
            # Joining neighbours up to whole rows only drops the borders between tokens.
            _, borders, content = found.buffers()
            borders = np.frombuffer(borders, np.int64)[:len(ids) + 1] if len(ids) else np.zeros(1, np.int64)
            parts.append(pa.LargeBinaryArray.from_buffers(pa.large_binary(), last - first, [
                None, pa.py_buffer(borders[ends[first:last + 1] - ends[first]]), content or pa.py_buffer(b"")]).cast(pa.binary()))
        return [pa.concat_arrays(parts) if parts else pa.array([], pa.binary())]

    return append_columns(encoded, ids_col, {"decoded": "binary"}, compute, keep)


def token_round_trip(spark: SparkSession, base_path: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = spark.read.parquet(f"{base_path}/documents.parquet").select("doc_id", "text")
    decoded = decode_tokens(encode_texts(docs, vocabulary, keep=["doc_id"]), vocabulary)
    listed = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
