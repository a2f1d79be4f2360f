"""Join documents whose word-shingle sets have a high Jaccard similarity.

Two sets of such similarity must share one of their first shingles, whatever
order all shingles are put in.  The first order puts the shingles that many
documents share last, so that common lines don't bring unrelated texts
together; it makes the candidates.  They must also share first shingles under
two more orders before their sets are compared in full.  Documents that one
leading copy already connects are not compared with each other again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.llm.components import components
from starledger.llm.lines import IN_WORD
from starledger.llm.textbatch import (JOIN, append_columns, lower_ascii, mix, shingle_hashes, text_pieces, word_bounds,
                                      word_hashes)
from starledger.operators.ordered import group_table
from starledger.session import discard, ship_package, stored

SHINGLE_WORDS = 5
#: Least similarity in hundredths.
SIMILARITY = 75
#: A shingle counts as frequent from so many copies; the most frequent are put last, the rest keep their hash order.
FREQUENT = 32
FREQUENT_SHINGLES = 1_000_000
ORDERS = (np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F))


def shingle_sets(column: pa.Array, size: int):
    """The sorted set of shingle hashes of each text; a shorter text is one shingle."""
    for _, data, offsets in text_pieces(column):
        data = lower_ascii(data)
        starts, ends = word_bounds(data, offsets, IN_WORD)
        words = word_hashes(data, starts, ends)
        shingles, first = shingle_hashes(words, size), np.searchsorted(starts, offsets)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= size:
                yield np.unique(shingles[a:b - size + 1])
            else:
                yield shingle_hashes(words[a:b], b - a) + np.uint64(b - a) if b > a else np.zeros(0, np.uint64)


def prefix_length(n: int, similarity: int) -> int:
    """How many first shingles hold at least one that every similar set shares."""
    return n - -(-similarity * n // 100) + 1


def frequent_shingles(docs: DataFrame, text_col: str, size: int) -> DataFrame:
    """``shingle, copies`` of the shingles with many copies, counted over all documents."""
    def count(batches):
        for batch in batches:
            found, copies = np.unique(np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch.column(0), size)]),
                                      return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(copies)], names=["shingle", "copies"])

    counts = docs.select(text_col).mapInArrow(count, "shingle bigint, copies bigint")
    # Most shingles are rare, so counting them again before the shuffle would only cost memory.
    return counts.repartition("shingle").groupBy("shingle").agg(F.sum("copies").alias("copies")).where(F.col("copies") >= FREQUENT)


def _signatures(frequent: Broadcast, size: int, similarity: int):
    def compute(texts: pa.Array) -> list[pa.Array]:
        known, copies = frequent.value
        counts, keys, prefixes = [], [], []
        for found in shingle_sets(texts, size):
            n = len(found)
            counts.append(n)
            if not n:
                keys.append(None)
                prefixes.append(found)
                continue
            at = np.minimum(np.searchsorted(known, found), len(known) - 1)
            often = known[at] == found if len(known) else np.zeros(n, bool)
            rare, take = found[~often], prefix_length(n, similarity)
            if len(rare) < take:
                order = np.lexsort((found[often], copies[at[often]]))
                rare = np.concatenate([rare, found[often][order]])
            # Sets without shingles of their own get the smallest keys and lead their group.
            own = min(int(n - often.sum()).bit_length(), 7)
            digest = int(mix(np.array([(mix(found ^ JOIN).sum() + np.uint64(n))], np.uint64))[0])
            keys.append(own << 60 | digest >> 4)
            prefixes.append(rare[:take])
        offsets = np.cumsum([0] + [len(p) for p in prefixes]).astype(np.int32)
        flat = np.concatenate([np.zeros(0, np.uint64), *prefixes]).view(np.int64)
        return [pa.array(counts, pa.int64()), pa.array(keys, pa.int64()),
                pa.ListArray.from_arrays(offsets, pa.array(flat))]
    return compute


def shared_least(n: Column, m: Column, similarity: int) -> Column:
    """How many of their first shingles two sets of these sizes share at least if they are similar enough; NULL if they can't be.

    Sets with ``k`` shingles in common share ``j`` of the first ``size - k + j``.
    """
    common = F.ceil((n + m) * similarity / (100 + similarity))
    larger, smaller = F.greatest(n, m), F.least(n, m)
    return F.when(smaller * 100 >= larger * similarity, common - F.ceil(larger * similarity / 100) + 1)


def same_first(a: np.ndarray, b: np.ndarray, order: np.uint64, similarity: int) -> bool:
    """Whether two sets share one of their first shingles under another order of all shingles."""
    x, y = np.sort(mix(a ^ order)), np.sort(mix(b ^ order))
    return len(np.intersect1d(x[:prefix_length(len(x), similarity)], y[:prefix_length(len(y), similarity)], True)) > 0


def verified(pairs: DataFrame, signed: DataFrame, texts: DataFrame, similarity: int, size: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets are similar enough.  Only sets that occur in a pair are made."""
    def pack(column: pa.Array) -> list[pa.Array]:
        return [pa.array([s.tobytes() for s in shingle_sets(column, size)], pa.binary())]

    def run(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = 0
                if all(same_first(x, y, order, similarity) for order in ORDERS):
                    both = len(np.intersect1d(x, y, True))
                keep.append(100 * both >= similarity * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    paired = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    chosen = signed.join(paired, "key").groupBy("key").agg(F.min(F.struct("id", "own")).alias("of"))
    chosen = group_table(chosen.select("key", F.col("of.id").alias("chosen_id"), F.col("of.own").alias("chosen_own")))
    picked = texts.join(chosen, F.col("id").eqNullSafe(F.col("chosen_id")) & (F.col("own") == F.col("chosen_own")))
    sets = stored(append_columns(picked.select("key", "text"), "text", {"shingles": "binary"}, pack, ["key"])
                  .dropDuplicates(["key"]), "shingle-sets")
    left, right = (sets.select(F.col("key").alias(k), F.col("shingles").alias(f"{k}_set")) for k in "ab")
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "a_set", "b_set")
    links = stored(joined.mapInArrow(run, "a bigint, b bigint"), "similar-pairs")
    discard(sets)
    return links


def link_similar(docs: DataFrame, similarity: int = SIMILARITY, size: int = SHINGLE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col, n_shingles, component_id``: the set size, and the smallest id that links lead to.

    Words are cut at white space, A-Z count as a-z.  NULL and empty texts have
    no shingles and link with nothing.  Equal sets are compared once; repeated
    rows fall into one component.  Only exact set sizes decide a link.
    """
    spark = docs.sparkSession
    ship_package(spark)
    often = stored(frequent_shingles(docs, text_col, size), "frequent-shingles")
    table = often.orderBy(F.desc("copies"), "shingle").limit(FREQUENT_SHINGLES).toArrow()
    known = table["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(known)
    frequent = spark.sparkContext.broadcast((known[order], table["copies"].to_numpy()[order]))  # FREQUENT_SHINGLES at most
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("own"), F.col(text_col).alias("text"))
    with_firsts = stored(append_columns(texts, "text", {"n": "bigint", "key": "bigint", "first": "array<bigint>"},
                                        _signatures(frequent, size, similarity), ["id", "own"]), "shingle-signatures")

    # Equal sets have equal first shingles, so one row of each set stands for all.
    firsts = with_firsts.where("n > 0").select("key", F.col("n").cast("int").alias("n"), F.posexplode("first").alias("at", "shingle"))
    firsts = firsts.repartition("shingle")
    shared = firsts.groupBy("shingle").agg(F.min("key").alias("leader"), F.max("key").alias("last")).where("leader != last")
    shared = stored(firsts.join(shared.select("shingle", "leader"), "shingle").distinct(), "shared-shingles")
    signed = stored(with_firsts.drop("first"), "shingle-signatures")
    discard(with_firsts)
    sizes = shared.select(F.col("key").alias("b"), F.col("n").alias("m")).distinct()
    # A leader stands for part of the shared shingles only; what this leaves out is compared later.
    led = stored(shared.where("key != leader").groupBy(F.col("key").alias("a"), F.col("leader").alias("b")).agg(
        F.count("*").alias("shared"), F.first("n").alias("n")).join(sizes, "b")
        .where(F.col("shared") * 4 >= shared_least(F.col("n"), F.col("m"), similarity)).select("a", "b"), "led-pairs")

    links = verified(led, signed, texts, similarity, size)

    # What the leaders left apart is compared across their groups.
    groups = components(links).withColumnRenamed("node", "key")
    placed = stored(shared.join(groups, "key", "left").select("shingle", "key", "n", "at", F.coalesce("component", "key").alias("group")),
                    "grouped-shingles")
    mixed = placed.groupBy("shingle").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x != y").select("shingle")
    # Two similar sets share some of their first shingles, so each has at least as many that other groups have too.
    placed = placed.join(mixed, "shingle").withColumn("met", F.count("*").over(Window.partitionBy("key")))
    enough = F.least("x.met", "y.met") >= shared_least(F.col("x.n"), F.col("y.n"), similarity)
    common = F.ceil((F.col("x.n") + F.col("y.n")) * similarity / (100 + similarity))
    # The first shingle that two similar sets share has all the others behind it.
    early = lambda side: F.col(f"{side}.at") <= F.col(f"{side}.n") - common
    rest = (placed.alias("x").join(placed.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.key") > F.col("y.key"))
                                   & (F.col("x.group") != F.col("y.group")) & enough & early("x") & early("y"))
            .select(F.col("x.key").alias("a"), F.col("y.key").alias("b")).distinct().join(led, ["a", "b"], "left_anti"))
    more = verified(stored(rest, "other-pairs"), signed, texts, similarity, size)
    groups = components(links.unionByName(more)).withColumnRenamed("node", "key")
    keyed = signed.select("id", "n", "key").join(groups, "key", "left").withColumn("group", F.coalesce("component", "key"))
    least = keyed.where("n > 0").groupBy(F.col("group").alias("of")).agg(F.min("id").alias("least"))
    return keyed.join(least, F.col("group") == F.col("of"), "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("least", "id").alias("component_id"))


def similar_documents(spark: SparkSession, base_path: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return link_similar(spark.read.parquet(f"{base_path}/documents.parquet").select("doc_id", "text"))
