"""Rank documents for many search texts at once, working out what they share only once.

A document's score for a text is the sum of one number per term of the text, so
texts with common terms have common partial sums.  Sets of terms that two or
more texts share are found first, by joining neighbouring terms again and again
while some pair recurs.  They form a graph without cycles: each set is the sum
of two smaller ones.  For a stretch of documents every partial sum is made once,
level by level, and each text adds up the few that cover it.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.best import NO_ID, best_rows, first_places
from starledger.llm.textbatch import byte_class, lower_ascii, text_pieces, word_bounds, word_hashes
from starledger.session import ship_package

BEST = 20
IS_TERM = byte_class(outside=bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
#: Search text that one pass over the documents serves.
BLOCK_BYTES = 1 << 20
#: Partial sums that are held at a time, over all documents of a stretch.
CELLS = 1 << 21


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each term of all rows, and where each row's terms begin."""
    data = lower_ascii(data)
    starts, ends = word_bounds(data, offsets, IS_TERM)
    return word_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def share_sums(texts: list[list[int]], n_terms: int) -> tuple[list[tuple[np.ndarray, np.ndarray, np.ndarray]], list[list[int]]]:
    """``levels`` of new sums ``(sum, left part, right part)``, and for each text the sums and terms that cover it.

    Terms are numbered from 0 and may repeat.  Each text's terms are ordered by
    the number of texts that have them, so that frequent sets become neighbours.
    """
    spread = Counter(t for text in texts for t in set(text))
    covers = [sorted(text, key=lambda t: (-spread[t], t)) for text in texts]
    levels, count = [], n_terms
    while True:
        found = Counter(pair for cover in covers for pair in set(zip(cover, cover[1:])))
        shared = {pair for pair, n in found.items() if n > 1}
        made: dict[tuple[int, int], int] = {}
        for k, cover in enumerate(covers):
            joined, i = [], 0
            while i < len(cover):
                pair = tuple(cover[i:i + 2])
                if pair in shared:
                    joined.append(made.setdefault(pair, count + len(made)))
                    i += 2
                else:
                    joined.append(cover[i])
                    i += 1
            covers[k] = joined
        if not made:
            return levels, covers
        parts = np.array(list(made), np.int64)
        levels.append((np.arange(count, count + len(made)), parts[:, 0], parts[:, 1]))
        count += len(made)


@dataclass
class Search:
    """Search texts with their shared sums.  ``hashes`` holds the texts' terms in ascending order."""

    ids: list
    hashes: np.ndarray
    levels: list
    sums: int
    cover: np.ndarray
    starts: np.ndarray
    likely: np.ndarray

    @staticmethod
    def of(items: list[tuple[object, str]]) -> Search | None:
        """Texts without terms are left out; ``None`` if no text has any."""
        found = [(i, terms(np.frombuffer(t.encode("utf-8"), np.uint8), np.array([0, len(t.encode("utf-8"))]))[0])
                 for i, t in items if t]
        found = [(i, h) for i, h in found if len(h)]
        if not found:
            return None
        hashes = np.unique(np.concatenate([h for _, h in found]))
        levels, covers = share_sums([np.searchsorted(hashes, h).tolist() for _, h in found], len(hashes))
        sizes = np.array([len(c) for c in covers])
        likely = np.zeros(1 << 16, bool)
        likely[hashes >> np.uint64(48)] = True
        return Search([i for i, _ in found], hashes, levels, len(hashes) + sum(len(level[0]) for level in levels),
                      np.concatenate(covers).astype(np.int64), np.cumsum(sizes) - sizes, likely)

    def occurrences(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``row, term, times`` for each search term that a row holds."""
        at = np.flatnonzero(self.likely[words >> np.uint64(48)])
        term = np.minimum(np.searchsorted(self.hashes, words[at]), len(self.hashes) - 1)
        real = self.hashes[term] == words[at]
        row = np.searchsorted(first, at[real], "right") - 1
        pairs, times = np.unique(row * len(self.hashes) + term[real], return_counts=True)
        return pairs // len(self.hashes), pairs % len(self.hashes), times

    def scores(self, row: np.ndarray, term: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
        """The score of each text (down) in each of ``rows`` documents (across) from their terms' values."""
        sums = np.zeros((self.sums, rows), np.int64)
        sums[term, row] = value
        for new, left, right in self.levels:
            sums[new] = sums[left] + sums[right]
        return np.add.reduceat(sums[self.cover], self.starts, axis=0)


def search_documents(docs: DataFrame, items: DataFrame, best: int = BEST, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``item_col, rank, id_col, score``: the ``best`` documents with a score above 0 for each search text.

    Words are runs of letters, digits and non-ASCII characters, with A-Z read as
    a-z.  A term weighs more the fewer documents have it, and its repeats in a
    document count less and less, the less so in long documents; all sums are
    whole numbers, so results don't depend on how the documents are divided.
    Equal scores rank by ascending id (a whole number), missing ids last.  NULL
    texts have no terms; texts without terms find nothing.  Repeated rows of
    ``docs`` are documents of their own; repeated rows of ``items`` are one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    wanted = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).distinct()
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    steps = size // BLOCK_BYTES + 1
    wanted = wanted.withColumn("step", F.pmod(F.xxhash64("item", "text"), F.lit(steps)))
    source = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"), F.col(text_col).alias("text"))
    found = None
    for step in range(steps):
        # About BLOCK_BYTES of search text.
        search = Search.of([(r[0], r[1]) for r in wanted.where(F.col("step") == step).collect()])
        if search is not None:
            part = _search_block(source, search, best).join(
                F.broadcast(spark.createDataFrame(list(enumerate(search.ids)), wanted.select(
                    F.lit(0).alias("k"), "item").schema)), "k").select("item", "rank", "doc", "score")
            found = part if found is None else found.unionByName(part)
    if found is None:
        found = wanted.limit(0).selectExpr("item", "0 AS rank", "0L AS doc", "0L AS score")
    return found.select(F.col("item").alias(item_col), "rank", F.nullif("doc", F.lit(NO_ID)).alias(id_col), "score")


def _search_block(source: DataFrame, search: Search, best: int) -> DataFrame:
    """The best documents for the texts of one search: ``k`` (the text's number), ``rank, doc, score``."""
    context = source.sparkSession.sparkContext
    shared = context.broadcast(search)  # grows with BLOCK_BYTES only

    def count(batches):
        search = shared.value
        held, with_terms, size = np.zeros(len(search.hashes), np.int64), 0, 0
        for batch in batches:
            for _, data, offsets in text_pieces(batch.column(0)):
                words, first = terms(data, offsets)
                held += np.bincount(search.occurrences(words, first)[1], minlength=len(held))
                with_terms += int((first[1:] > first[:-1]).sum())
                size += len(words)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, [-1, -2])), pa.array(np.append(held[some], [with_terms, size]))],
                                         names=["term", "n"])

    # One number per term of the search and two totals.
    counts = dict(source.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect())
    n_docs, size = counts.get(-1, 0), max(counts.get(-2, 0), 1)
    weights = context.broadcast(np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * counts.get(t, 0) + 1)))
                                          for t in range(len(search.hashes))]))

    def rank(batches):
        search, weight = shared.value, weights.value
        width = max(CELLS // search.sums, 1)
        kept = np.zeros((3, 0), np.int64)
        least = np.ones(len(search.ids), np.int64)  # what a document needs to be among the best so far
        for batch in batches:
            docs = batch.column(0).to_numpy()
            for begin, data, offsets in text_pieces(batch.column(1)):
                words, first = terms(data, offsets)
                row, term, times = search.occurrences(words, first)
                norm = 75 + 25 * (first[1:] - first[:-1]) * n_docs // size
                value = weight[term] * (1_000_000_000 * times // (1000 * times + 12 * norm[row]))
                for low in range(0, len(offsets) - 1, width):
                    high = min(low + width, len(offsets) - 1)
                    a, b = np.searchsorted(row, [low, high])
                    if a == b:
                        continue
                    score = search.scores(row[a:b] - low, term[a:b], value[a:b], high - low)
                    text, at = np.nonzero(score >= least[:, None])
                    kept = np.concatenate([kept, [text, score[text, at], docs[begin + low + at]]], axis=1)
                    if kept.shape[1] > 4 * best * len(least):
                        kept = kept[:, first_places(*kept, best)]
                        full = np.bincount(kept[0], minlength=len(least)) == best
                        lowest = np.full(len(least), NO_ID)
                        np.minimum.at(lowest, kept[0], kept[1])
                        least = np.where(full, lowest, 1)
        kept = kept[:, first_places(*kept, best)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in kept], names=["k", "score", "doc"])

    places = source.mapInArrow(rank, "k bigint, score bigint, doc bigint")
    return best_rows(places, "k", "doc", best)


def benchmark_search(spark: SparkSession, base_path: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    docs = spark.read.parquet(f"{base_path}/documents.parquet").select("doc_id", "text")
    return search_documents(docs, spark.read.parquet(f"{base_path}/benchmark.parquet"))
