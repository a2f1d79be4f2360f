"""Mix sources to target weights by hash thresholds.

Every document has a fixed hash.  A source that has to give a share of its
words keeps the documents whose hash lies below a threshold, and the threshold
comes from a histogram of words by hash bucket: the bucket in which the budget
runs out is split into finer buckets, again and again, so no document is ever
sorted.  Budgets are nested: a larger one keeps all that a smaller one keeps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.session import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Relative weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: A source gives at most so many times its own words.
MOST_REPEATS = 3
BUCKET_BITS = 12
LEVELS = 3


def word_count(text: Column) -> Column:
    """Words of a text, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def source_order(sizes: DataFrame) -> DataFrame:
    """Add ``position``, the 0-based rank of each source by code point, NULL last, without one task sorting them all."""
    spark = sizes.sparkSession
    ordered = stored(sizes.orderBy(F.col("source").asc_nulls_last())
                     .withColumn("place", F.monotonically_increasing_id()), "mix-sources")
    part = F.shiftright("place", 33)
    # One row per partition of the sort.
    before = (ordered.groupBy(part.alias("part")).agg(F.count("*").alias("rows"))
              .withColumn("before", F.coalesce(F.sum("rows").over(
                  Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .select("part", "before"))
    spread = ordered.withColumn("part", part).join(before, "part")
    return spread.withColumn("position", F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)).drop(
        "part", "before", "place")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """``source, source_size, target``: the words that each source should give.

    All words are shared out by weight.  A source whose share is above ``most``
    times its size gets that bound, and the excess goes to the others by weight,
    until none is above its bound.
    """
    position = F.col("position") % len(weights)
    weight = reduce(lambda rest, k: F.when(position == k, float(weights[k])).otherwise(rest),
                    range(len(weights)), F.lit(None).cast("double"))
    weighted = stored(source_order(sizes).withColumn("weight", weight), "mix-weights")
    bound = F.col("source_size") * float(most)
    rate, capped = 0.0, -1
    while True:
        above = F.col("weight") * rate > bound
        row = weighted.agg(
            F.sum("source_size").alias("words"), F.sum(F.when(above, bound).otherwise(0.0)).alias("fixed"),
            F.sum(F.when(above, 0.0).otherwise(F.col("weight"))).alias("free"),
            F.count_if(above).alias("capped")).first()
        if row.capped == capped or not row.free:
            break
        capped, rate = row.capped, (row.words - row.fixed) / row.free
    return weighted.select("source", "source_size", F.least(F.col("weight") * rate, bound).alias("target"))


def _bucket(level: int) -> Column:
    """The hash bits that tell the buckets of one level apart."""
    return F.shiftrightunsigned("hash", 64 - BUCKET_BITS * (level + 1)).bitwiseAND((1 << BUCKET_BITS) - 1)


def _prefix(level: int) -> Column:
    """All hash bits above those of a level; 0 at the first."""
    return F.shiftrightunsigned("hash", 64 - BUCKET_BITS * level) if level else F.lit(0).cast("long")


def hash_thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to each source its ``copies`` of every document and the ``edge`` below which a document comes once more.

    ``edge`` is the number of leading hash values (of ``BUCKET_BITS * LEVELS``
    bits) that the rest of the target after whole copies pays for.
    """
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.withColumn("copies", copies.cast("long")).withColumn(
        "budget", F.col("target") - F.col("copies") * F.col("source_size")).withColumn(
        "edge", F.lit(0).cast("long"))
    for level in range(LEVELS):
        known = state.select(F.col("source").alias("of"), F.col("edge").alias("boundary"), "budget")
        part = (sized.join(known, F.col("source").eqNullSafe(F.col("of")))
                .where(_prefix(level) == F.col("boundary"))
                .groupBy("source", "budget", _bucket(level).alias("bucket")).agg(F.sum("size").alias("words")))
        # At most 2^BUCKET_BITS rows per source.
        running = part.withColumn("upto", F.sum("words").over(Window.partitionBy("source").orderBy("bucket")))
        fits = F.col("upto") <= F.col("budget")
        found = running.groupBy(F.col("source").alias("of")).agg(
            F.max(F.when(fits, F.col("upto"))).alias("spent"), F.min(F.when(~fits, F.col("upto"))).alias("over"),
            F.min(F.when(~fits, F.col("bucket"))).alias("cut"), F.max("bucket").alias("last"))
        spent = F.coalesce("spent", F.lit(0))
        edge = F.coalesce("cut", F.col("last") + 1, F.lit(0))
        if level == LEVELS - 1:
            # What is left in the last boundary bucket is taken if that comes closer to the target.
            edge = edge + F.coalesce((F.col("over") - F.col("budget") < F.col("budget") - spent)
                                     & F.col("cut").isNotNull(), F.lit(False)).cast("long")
        state = stored(
            state.join(found, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("source", "source_size", "target", "copies", (F.col("budget") - spent).alias("budget"),
                    (F.col("edge") * (1 << BUCKET_BITS) + edge).alias("edge")), f"mix-level-{level}")
    return state.drop("budget")


ADDED = ("mix_size", "mix_source_size", "mix_target", "mix_copies")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """All columns of ``docs`` with ``mix_size, mix_source_size, mix_target`` and ``mix_copies``.

    ``mix_copies`` (0 to ``most``) says how often the mix takes the document.
    Texts that are NULL or have no word count 0 words; a NULL source is a source
    of its own, the last one.  Rows with the same id are taken alike.  An empty
    table gives an empty result.  Columns of ``docs`` with one of the new names
    are replaced.
    """
    digest = F.xxhash64(F.col(id_col))
    sized = stored(docs.select(F.col(source_col).alias("source"), digest.alias("hash"),
                               word_count(F.col(text_col)).alias("size")), "mix-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    table = hash_thresholds(sized, source_targets(sizes, weights, most)).select(
        F.struct("source", "source_size", "target", "copies", "edge").alias("_mix"))
    joined = docs.join(table, F.col(source_col).eqNullSafe(F.col("_mix.source")))
    leading = F.shiftrightunsigned(digest, 64 - BUCKET_BITS * LEVELS)
    copies = F.col("_mix.copies") + (leading < F.col("_mix.edge")).cast("long")
    return joined.select(*[docs[c] for c in docs.columns if c not in ADDED], word_count(docs[text_col]).alias("mix_size"),
                         F.col("_mix.source_size").alias("mix_source_size"), F.col("_mix.target").alias("mix_target"),
                         F.least(copies, F.lit(most)).alias("mix_copies"))


def source_mix(spark: SparkSession, base_path: str) -> DataFrame:
    """How many words of each document a mix by source weight takes."""
    docs = spark.read.parquet(f"{base_path}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), (F.col("mix_copies") * F.col("mix_size")).alias("taken"),
        F.col("mix_copies").alias("copies"), "source")
