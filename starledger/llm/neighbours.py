"""Link embeddings of high cosine similarity by an epsilon grid order join.

Unit vectors of cosine c lie at most sqrt(2 - 2c) apart.  The vectors are turned
to their principal directions and sorted by the cells of a grid of that width
on the leading ones.  Intervals of the sorted sequence are joined recursively:
partitions, then blocks, then halves of blocks inside a task; a pair of
intervals whose bounding boxes are further apart holds no link and is skipped.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.components import components
from starledger.session import ship_package, stored

COSINE = 0.95
GRID_DIMENSIONS = 6
BLOCK_VECTORS = 4096
LEAF_VECTORS = 512
#: Vectors that the principal directions come from; any directions give the same links.
SAMPLE_VECTORS = 4096


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def unit(rows: np.ndarray) -> np.ndarray:
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def gap(low_a, high_a, low_b, high_b) -> float:
    """The distance between two boxes."""
    return math.sqrt((np.maximum(0, np.maximum(low_a - high_b, low_b - high_a)) ** 2).sum())


def merge_links(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees in ``root`` that the links connect; each root is the smallest place of its tree."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (up := root[root]).tobytes() != root.tobytes():
            root[:] = up


def join_intervals(left: np.ndarray, right: np.ndarray, same: bool, weights: tuple[np.ndarray, np.ndarray],
                   cosine: float, slack: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weighted links of each row on both sides, and for left then right rows the place of their tree's root."""
    n, m = len(left), len(right)
    counts, root = (np.zeros(n, np.int64), np.zeros(m, np.int64)), np.arange(n + m)
    pending = [(0, n, 0, m)]
    while pending:
        a, b, c, d = pending.pop()
        if same and c >= b or a >= b or c >= d:
            continue
        x, y = left[a:b], right[c:d]
        if gap(x.min(0), x.max(0), y.min(0), y.max(0)) > slack:
            continue
        if b - a > LEAF_VECTORS or d - c > LEAF_VECTORS:
            middle, split = (a + b + 1) // 2, (c + d + 1) // 2
            pending += [(a, middle, c, split), (a, middle, split, d), (middle, b, c, split), (middle, b, split, d)]
            continue
        i, j = np.nonzero(x @ y.T >= cosine)
        i, j = i + a, j + c
        if same:
            apart = i > j
            i, j = i[apart], j[apart]
        counts[0][:] += np.bincount(i, weights[1][j], n).astype(np.int64)
        counts[1][:] += np.bincount(j, weights[0][i], m).astype(np.int64)
        merge_links(root, i, j if same else n + j)
    return *counts, root


def link_vectors(vectors: DataFrame, cosine: float = COSINE, id_col: str = "vec_id", vector_col: str = "embedding",
                 block: int = BLOCK_VECTORS) -> DataFrame:
    """``id_col, n_links, component_id`` for every row of ``vectors``.

    ``n_links`` counts the other rows at ``cosine`` or more, ``component_id`` is
    the smallest id that links lead to.  Vectors that are NULL, zero or hold
    NULL or non-finite numbers have no links.  Vectors of different lengths
    link with nothing of another length.  Equal vectors are compared once;
    repeated rows link with each other.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    value = F.col(vector_col)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).alias("id"), F.when(usable, F.struct(
        F.xxhash64(value), F.hash(value), F.size(value))).alias("same"), F.when(usable, value).alias("vector"))
    equal = stored(rows.where("same IS NOT NULL").groupBy("same").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "vectors")
    partial = [_link_length(equal.where(F.size("vector") == r.n), cosine, block)
               for r in equal.select(F.size("vector").alias("n")).distinct().orderBy("n").collect()]  # lengths, not rows
    empty = spark.createDataFrame([], "id bigint, links bigint, root bigint")
    found = stored(_union([empty, *partial]), "vector-links")
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "of")
    counts = found.groupBy(F.col("id").alias("linked")).agg(F.sum("links").alias("links"))
    classes = (equal.join(counts, F.col("id") == F.col("linked"), "left").join(groups, F.col("id") == F.col("of"), "left")
               .select(F.col("same").alias("class"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    return rows.select("id", "same").join(classes, F.col("same") == F.col("class"), "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def _link_length(equal: DataFrame, cosine: float, block: int) -> DataFrame:
    """Links among different vectors of one length: ``id, links, root`` by joined pair of blocks."""
    width = math.sqrt(max(0.0, 2 - 2 * cosine))
    slack = width + 1e-9
    sample = equal.select("vector").orderBy(F.xxhash64("id")).limit(SAMPLE_VECTORS).toArrow()["vector"].combine_chunks()
    directions = np.linalg.svd(unit(matrix(sample)), full_matrices=True)[2].T
    leading = min(GRID_DIMENSIONS, directions.shape[1])

    def place(batches):
        for batch in batches:
            turned = unit(matrix(batch.column(2))) @ directions
            cells = np.floor(turned[:, :leading] / max(width, 1e-3)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.FixedSizeListArray.from_arrays(cells.ravel(), leading).cast(pa.list_(pa.int32())),
                 pa.FixedSizeListArray.from_arrays(turned.ravel(), turned.shape[1]).cast(pa.list_(pa.float64()))],
                names=["id", "copies", "cell", "turned"])

    def number(batches):
        row = 0
        for batch in batches:
            blocks = (row + np.arange(batch.num_rows)) // block
            row += batch.num_rows
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(blocks, pa.int64())],
                                             names=[*batch.schema.names, "block"])

    placed = equal.select("id", "copies", "vector").mapInArrow(
        place, "id bigint, copies bigint, cell array<int>, turned array<double>")
    shares = max(1, math.ceil(equal.count() / (4 * block)))
    ordered = placed.repartitionByRange(shares, "cell", "id").sortWithinPartitions("cell", "id").withColumn(
        "part", F.spark_partition_id().cast("long"))
    kept = stored(ordered.select("id", "copies", "turned", "part").mapInArrow(
        number, "id bigint, copies bigint, turned array<double>, part bigint, block bigint"), "vector-order")

    box = [f"{f}(turned[{k}]) AS {n}{k}" for k in range(leading) for f, n in (("min", "low"), ("max", "high"))]
    near = lambda a, b: sum((F.pow(F.greatest(F.lit(0.0), F.col(f"{a}.low{k}") - F.col(f"{b}.high{k}"),
                                              F.col(f"{b}.low{k}") - F.col(f"{a}.high{k}")), 2)
                             for k in range(leading)), F.lit(0.0)) <= slack * slack
    blocks = kept.groupBy("part", "block").agg(*map(F.expr, box)).checkpoint()
    parts = kept.groupBy("part").agg(*map(F.expr, box))
    # One row per range partition, then one per block of the partitions that lie near each other.
    close = parts.alias("a").join(parts.alias("b"), (F.col("a.part") >= F.col("b.part")) & near("a", "b")).select(
        F.col("a.part").alias("p"), F.col("b.part").alias("q"))
    pairs = close.join(blocks.alias("a"), F.col("p") == F.col("a.part")).join(blocks.alias("b"), F.col("q") == F.col("b.part"))
    pairs = stored(pairs.where(((F.col("p") > F.col("q")) | (F.col("a.block") >= F.col("b.block"))) & near("a", "b")).select(
        "p", F.col("a.block").alias("i"), "q", F.col("b.block").alias("j")), "block-pairs")
    sides = pairs.select("p", "i", "q", "j", F.explode(F.when(
        (F.col("p") == F.col("q")) & (F.col("i") == F.col("j")), F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1)))).alias("side"))
    members = sides.withColumn("part", F.when(F.col("side") == 0, F.col("p")).otherwise(F.col("q"))).withColumn(
        "block", F.when(F.col("side") == 0, F.col("i")).otherwise(F.col("j"))).join(kept, ["part", "block"])

    def join_pair(table: pa.Table) -> pa.Table:
        side = table["side"].to_numpy()
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        rows = matrix(table["turned"].combine_chunks())
        order = np.lexsort((ids, *np.floor(rows[:, :leading].T[::-1] / max(width, 1e-3)), side))
        ids, copies, rows = ids[order], copies[order], rows[order]
        n, same = int((side == 0).sum()), not side.any()
        left, right = slice(0, n), slice(0, n) if same else slice(n, None)
        a, b, root = join_intervals(rows[left], rows[right], same, (copies[left], copies[right]), cosine, slack)
        links = a + b if same else np.concatenate([a, b])
        some = np.flatnonzero(links)
        return pa.table({"id": ids[some], "links": links[some], "root": ids[root[some]]})

    return members.select("p", "i", "q", "j", "side", "id", "copies", "turned").groupBy("p", "i", "q", "j").applyInArrow(
        join_pair, "id bigint, links bigint, root bigint")


def near_vectors(spark: SparkSession, base_path: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    linked = link_vectors(spark.read.parquet(f"{base_path}/embeddings.parquet"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))
