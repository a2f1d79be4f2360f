"""Find benchmark passages in documents by multi-pattern search over words.

Every run of ten consecutive words of a benchmark item is a pattern.  The
search steps through a document's words with a shift table over blocks of two
words: where a block occurs in no pattern, no match can cover it and the search
jumps ahead by almost a whole pattern.  Where a pattern may end, the hash of its
last block selects the patterns that end so, and their words are compared.  All
starting points of an Arrow batch take their steps together in NumPy.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.textbatch import (JOIN, append_columns, byte_class, lower_ascii, mix, shingle_hashes, text_pieces,
                                      word_bounds, word_hashes)

WINDOW = 10
#: Bytes that no word holds once A-Z are lower case.
BETWEEN_WORDS = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
IS_WORD = byte_class(outside=BETWEEN_WORDS)
TO_BLANKS = bytes(b if IS_WORD[b] else 0x20 for b in range(256))
#: Benchmark text that one search holds in memory; a larger benchmark is searched for in several steps.
BLOCK_BYTES = 16 << 20
TABLE_BITS = 26
#: Patterns whose blocks are looked up at once.
SLICE = 1 << 18
HEADS = np.array([(1 << 8 * k) - 1 for k in range(8)] + [(1 << 64) - 1], np.uint64)


def word_heads(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for each word from its first eight bytes and its length."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = data
    eights = np.ndarray((len(data) + 1,), "<u8", buffer=padded, strides=(1,))
    size = ends - starts
    return mix((eights[starts] & HEADS[np.minimum(size, 8)]) + size.astype(np.uint64) * JOIN)


class Patterns:
    """The patterns of one length in words, with their shift table and ending buckets.

    A pattern is kept as the place of its first word in the benchmark's words;
    equal patterns form one group with the items that hold it.
    """

    def __init__(self, length: int, begin: np.ndarray, item: np.ndarray, code: np.ndarray, heads: np.ndarray):
        self.length, self.block = length, min(2, length)
        self.stride = length - self.block + 1
        # Sparse while the benchmark is small, TABLE_BITS at most.
        self.bits = np.uint64(64 - min(max(12, (min(len(begin) * length, len(heads)) * 64).bit_length()), TABLE_BITS))
        self.shift = np.full(1 << (64 - int(self.bits)), self.stride, np.int8 if length < 1 << 7 else np.int64)
        place = np.empty(len(begin), np.int32)
        for end in range(self.block, length + 1):
            for at in range(0, len(begin), SLICE):
                last = begin[at:at + SLICE] + (end - 1)
                place[at:at + SLICE] = self.blocks(heads[last - 1] if self.block == 2 else None, heads[last])
            self.shift[place] = length - end  # smaller at each step
        order = np.lexsort((code, place))
        place, code = place[order], code[order]
        new = np.ones(len(order), bool)
        new[1:] = (place[1:] != place[:-1]) | (code[1:] != code[:-1])
        first = np.flatnonzero(new)
        self.places, self.begin = place[first], begin[order[first]]
        self.items, self.upto = item[order], np.append(first, len(order))

    def blocks(self, before: np.ndarray | None, last: np.ndarray) -> np.ndarray:
        return (mix(last if before is None else before * JOIN + last) >> self.bits).astype(np.int64)

    def ends(self, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words at which a pattern may end, with the table place of the block there."""
        at = np.arange(self.length - 1, len(heads), self.stride)
        until = np.minimum(at + self.stride, len(heads))
        found, places = [], []
        while len(at):
            place = self.blocks(heads[at - 1] if self.block == 2 else None, heads[at])
            step = self.shift[place]
            hit = step == 0
            found.append(at[hit])
            places.append(place[hit])
            at = at + np.maximum(step, 1)
            more = at < until
            at, until = at[more], until[more]
        return np.concatenate(found or [at]), np.concatenate(places or [at])


def plain_words(text: bytes) -> bytes:
    """The words of a lower-case text with one blank between them."""
    return b" ".join(text.translate(TO_BLANKS).split())


class Searcher:
    """All patterns of a part of the benchmark, in arrays that take a few times the size of its text."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.ids = [i for i, _ in items]
        texts, starts, ends, heads = [], [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], [np.zeros(0, np.uint64)]
        found: dict[int, list] = defaultdict(list)
        n_bytes = n_words = 0
        for row, data, offsets in text_pieces(pa.array([text for _, text in items], pa.string())):
            data = lower_ascii(data)
            start, end = word_bounds(data, offsets, IS_WORD)
            first, word = np.searchsorted(start, offsets), np.arange(len(start))
            own = np.searchsorted(first, word, "right") - 1
            size, hashes = np.minimum(np.diff(first), window)[own], word_hashes(data, start, end)
            for length in np.unique(size).tolist():
                begin = np.flatnonzero((size == length) & (word + length <= first[own + 1]))
                found[length].append(((begin + n_words).astype(np.int32), (own[begin] + row).astype(np.int32),
                                      shingle_hashes(hashes, length)[begin]))
            texts.append(data.tobytes())
            starts.append((start + n_bytes).astype(np.int32))
            ends.append((end + n_bytes).astype(np.int32))
            heads.append(word_heads(data, start, end))
            n_bytes, n_words = n_bytes + len(data), n_words + len(start)
        self.text, self.starts, self.ends = b"".join(texts), np.concatenate(starts), np.concatenate(ends)
        heads = np.concatenate(heads)
        self.patterns = [Patterns(length, *(np.concatenate(x) for x in zip(*found.pop(length))), heads)
                         for length in sorted(found)]

    def phrase(self, patterns: Patterns, group: int) -> bytes:
        begin = int(patterns.begin[group])
        return plain_words(self.text[self.starts[begin]:self.ends[begin + patterns.length - 1]])

    def search(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, dict[int, list], dict[int, set]]:
        """Words of each row; by row, the word spans of all matches and the items that they belong to."""
        data = lower_ascii(data)
        starts, ends = word_bounds(data, offsets, IS_WORD)
        first = np.searchsorted(starts, offsets)
        spans, items = defaultdict(list), defaultdict(set)
        heads, content = word_heads(data, starts, ends), data.tobytes()
        for patterns in self.patterns:
            at, places = patterns.ends(heads)
            begin = at - patterns.length + 1
            row = np.searchsorted(first, at, "right") - 1
            low, high = (np.searchsorted(patterns.places, places, side) for side in ("left", "right"))
            inside = (begin >= first[row]) & (low < high)
            groups = defaultdict(set)
            for b, e, r, lo, hi in zip(*(x[inside].tolist() for x in (begin, at, row, low, high))):
                phrase = plain_words(content[starts[b]:ends[e]])
                for group in range(lo, hi):
                    if phrase == self.phrase(patterns, group):
                        spans[r].append((b - int(first[r]), e + 1 - int(first[r])))
                        groups[r].add(group)
            for r, held in groups.items():
                for group in held:
                    items[r].update(patterns.items[patterns.upto[group]:patterns.upto[group + 1]].tolist())
        return first[1:] - first[:-1], spans, items


def union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def mark_benchmark_words(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text_col: str = "text",
                         keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_words, n_hit, hit_spans`` (word spans ``[start, end)``) and ``hit_items`` (sorted item ids).

    A document word counts as hit when it lies inside any occurrence of
    ``window`` consecutive words of an item, or of the whole item where that is
    shorter.  NULL and empty texts have no words and match nothing; so do items
    without words.  An item without an id hits words but is not listed.  Items
    that repeat count once each by id.  An empty benchmark hits nothing.
    """
    spark = docs.sparkSession
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    steps = size // BLOCK_BYTES + 1
    pairs = benchmark.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")),
                             F.pmod(F.xxhash64("item_id", "text"), F.lit(steps)).alias("step"))
    columns = docs.columns if keep is None else keep
    for step in range(steps):
        # About BLOCK_BYTES of benchmark text.
        shared = spark.sparkContext.broadcast([(r[0], r[1]) for r in pairs.where(F.col("step") == step).collect()])
        last = step == steps - 1
        docs = _search_step(docs, shared, window, text_col, columns if last else [*dict.fromkeys([*columns, text_col])],
                            step > 0)
    return docs


def _search_step(docs: DataFrame, shared, window: int, text_col: str, keep: list[str], merge: bool) -> DataFrame:
    """One search; with ``merge`` the spans and items found by earlier steps are taken over."""
    held: list[Searcher] = []
    joined = F.struct(F.col(text_col).alias("text"),
                      *([F.col("hit_spans").alias("spans"), F.col("hit_items").alias("items")] if merge else []))

    def compute(rows: pa.Array) -> list[pa.Array]:
        if not held:
            held.append(Searcher(shared.value, window))
        searcher, texts = held[0], rows.field("text")
        words, spans, items = [], [[] for _ in range(len(rows))], [set() for _ in range(len(rows))]
        if merge:
            spans = [[(s["start"], s["end"]) for s in x] for x in rows.field("spans").to_pylist()]
            items = [set(x) for x in rows.field("items").to_pylist()]
        for begin, data, offsets in text_pieces(texts):
            count, found, of = searcher.search(data, offsets)
            words += count.tolist()
            for row, new in found.items():
                spans[begin + row] += new
                items[begin + row] |= {searcher.ids[k] for k in of[row]} - {None}
        spans = [union(x) for x in spans]
        return [pa.array(words, pa.int64()), pa.array([sum(e - s for s, e in x) for x in spans], pa.int64()),
                pa.array([[{"start": s, "end": e} for s, e in x] for x in spans],
                         pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                pa.array([sorted(x) for x in items], pa.list_(pa.string()))]

    fields = {"n_words": "long", "n_hit": "long", "hit_spans": "array<struct<start:int,end:int>>",
              "hit_items": "array<string>"}
    return append_columns(docs.withColumn("_search", joined), "_search", fields, compute, keep)


def benchmark_overlap(spark: SparkSession, base_path: str) -> DataFrame:
    """Benchmark words and items in each document."""
    docs = spark.read.parquet(f"{base_path}/documents.parquet").select("doc_id", "text")
    marked = mark_benchmark_words(docs, spark.read.parquet(f"{base_path}/benchmark.parquet"), keep=["doc_id"])
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        "hit_spans")
