"""Mine hard negatives for training embeddings by threshold joins over an inverted index.

An anchor's positives are the rows of its label that score highest with it; the
hard negatives of a positive are rows of other labels that score high, but
clearly below it.  Both are windows of scores to be filled from the top.  Each
window starts with a high threshold.  A pass over the rows finds all that reach
it: the index holds an anchor's leading dimensions only, as many as are needed
so that the norm of the others can't reach the threshold alone; partial scores
are added up and dropped once the remaining norms can't lift them far enough.
Windows that stay short get a lower threshold and another pass.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.best import NO_ID, best_rows, first_places
from starledger.session import ship_package, stored

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
#: Least and greatest share in percent that a negative's score has of the positive's.
SHARE = 30, 90
#: Anchors whose windows are filled together.
BLOCK_ANCHORS = 4096
#: Rows that the first thresholds are estimated from; any thresholds give the same windows.
SAMPLE_ROWS = 1024
STRETCH_ROWS = 1024
STEP = 8
LOWEST = -(1 << 62)


def scaled(column: pa.Array, width: int) -> np.ndarray:
    """A column of lists as rows of ``width`` whole numbers; shorter lists end in zeros."""
    sizes = column.value_lengths().to_numpy()
    flat = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def tails(rows: np.ndarray) -> np.ndarray:
    """The norm of each row from each dimension on."""
    squares = np.cumsum((rows * rows)[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.append(squares, np.zeros((len(rows), 1)), axis=1))


class AnchorIndex:
    """Anchors by dimension, strongest dimensions first, each with the least score that it looks for."""

    def __init__(self, anchors: np.ndarray, least: np.ndarray):
        self.order = np.argsort(-(anchors * anchors).sum(axis=0), kind="stable")
        self.anchors, self.least = anchors[:, self.order], least
        self.tails = tails(self.anchors)

    def reach(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``row, anchor, score`` of all pairs with at least the anchor's least score."""
        rows = rows[:, self.order]
        rest, width = tails(rows), rows.shape[1]
        # Bounds get some room, as norms are rounded; scores are whole numbers and exact.
        goal = self.least - 0.5 - 1e-9 * self.tails[:, 0] * rest.max()
        covered = self.tails * rest[:, :1].max() < goal[:, None]
        depth = np.where(covered.any(axis=1), covered.argmax(axis=1), width)
        depth = np.minimum(-(-depth // STEP) * STEP, width)
        by_depth = np.argsort(-depth, kind="stable")
        depth, goal, least = depth[by_depth], goal[by_depth], self.least[by_depth]
        anchors, behind = self.anchors[by_depth], self.tails[by_depth]
        score = np.zeros((len(rows), len(depth)))
        for at in range(0, width, STEP):
            listed = int(np.searchsorted(-depth, -at))  # anchors whose index reaches this dimension
            score[:, :listed] += rows[:, at:at + STEP] @ anchors[:listed, at:at + STEP].T
        row, anchor = np.nonzero(score + rest[:, depth] * behind[np.arange(len(depth)), depth] >= goal)
        score = score[row, anchor]
        for at in range(int(depth.min(initial=width)), width, STEP):
            left_out = depth[anchor] <= at
            x, y = row[left_out], anchor[left_out]
            score[left_out] += np.einsum("ij,ij->i", rows[x, at:at + STEP], anchors[y, at:at + STEP])
            after = np.maximum(depth[anchor], min(at + STEP, width))
            near = score + rest[row, after] * behind[anchor, after] >= goal[anchor]
            row, anchor, score = row[near], anchor[near], score[near]
        found = score >= least[anchor]
        return row[found], by_depth[anchor[found]], score[found].astype(np.int64)


@dataclass
class Windows:
    """Ranges of scores to fill from the top: of which anchor, for rows of its label or of others, and from where to where."""

    anchor: np.ndarray
    same: bool
    low: np.ndarray
    high: np.ndarray
    need: int

    def take(self, places: np.ndarray) -> Windows:
        return Windows(self.anchor[places], self.same, self.low[places], self.high[places], self.need)

    def thresholds(self, scores: np.ndarray, alike: np.ndarray, share: float) -> np.ndarray:
        """A score for each window that about twice the needed rows should reach, judged by a ``share`` of all rows.

        ``scores`` has the sample's scores by anchor, ``alike`` whether labels agree.
        """
        place = max(math.ceil(2 * self.need * share), 1)
        if place > scores.shape[1]:
            return self.low
        least = np.empty(len(self.low), np.int64)
        for at in range(0, len(least), BLOCK_ANCHORS):
            part = slice(at, at + BLOCK_ANCHORS)
            seen = scores[self.anchor[part]]
            seen = np.where((alike[self.anchor[part]] == self.same) & (seen <= self.high[part, None]), seen, LOWEST)
            least[part] = np.partition(seen, -place, axis=1)[:, -place]
        return np.maximum(least, self.low)


def fill_windows(rows: DataFrame, anchors: dict[str, np.ndarray], windows: Windows, sample: tuple[np.ndarray, np.ndarray],
                 share: float) -> tuple[DataFrame, np.ndarray]:
    """The best rows of each window: ``w, pass, rank, id, score``; only those of the window's own pass in the array count."""
    passes = np.zeros(len(windows.anchor), np.int64)
    pending = np.arange(len(passes))
    found = rows.sparkSession.createDataFrame([], "w bigint, score bigint, id bigint, rank int, pass bigint")
    number = 0
    while len(pending):
        part = windows.take(pending)
        least = part.thresholds(*sample, share * 8 ** number)
        filled = stored(best_rows(_reaching(rows, anchors, part, least, pending), "w", "id", windows.need), "windows")
        sizes = filled.groupBy("w").count().toArrow()  # one number for each window of this block
        count = np.zeros(len(passes), np.int64)
        count[sizes["w"].to_numpy()] = sizes["count"].to_numpy()
        done = (count[pending] >= windows.need) | (least <= part.low)
        passes[pending[done]] = number
        found = found.unionByName(filled.withColumn("pass", F.lit(number).cast("long")))
        pending, number = pending[~done], number + 1
    return found, passes


def _reaching(rows: DataFrame, anchors: dict[str, np.ndarray], windows: Windows, least: np.ndarray,
              names: np.ndarray) -> DataFrame:
    """``w, score, id``: for each window, by its name, each task's best rows between its threshold and its upper end."""
    order = np.argsort(windows.anchor, kind="stable")
    used, first, size = np.unique(windows.anchor[order], return_index=True, return_counts=True)
    shared = rows.sparkSession.sparkContext.broadcast({  # at most BLOCK_ANCHORS anchors with their windows
        "ids": anchors["id"][used], "labels": anchors["label"][used], "vectors": anchors["vector"][used],
        "least": np.minimum.reduceat(least[order], first), "first": first, "size": size,
        "from": least[order], "to": windows.high[order], "names": names[order]})
    same, need = windows.same, windows.need

    def scan(batches):
        a = shared.value
        index = AnchorIndex(a["vectors"], a["least"])
        best = np.zeros((3, 0), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, STRETCH_ROWS):
                part = batch.slice(at, STRETCH_ROWS)
                ids, labels = part.column(0).to_numpy(), part.column(1).to_numpy()
                row, anchor, score = index.reach(scaled(part.column(2), a["vectors"].shape[1]))
                fits = (labels[row] == a["labels"][anchor]) == same
                fits &= ids[row] != a["ids"][anchor]
                row, anchor, score = row[fits], anchor[fits], score[fits]
                new = [best]
                for k in range(int(a["size"].max())):
                    w = a["first"][anchor] + np.minimum(k, a["size"][anchor] - 1)
                    inside = (k < a["size"][anchor]) & (score >= a["from"][w]) & (score <= a["to"][w])
                    new.append(np.array([a["names"][w[inside]], score[inside], ids[row[inside]]]))
                best = np.concatenate(new, axis=1)
                best = best[:, first_places(*best, need)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], names=["w", "score", "id"])

    return rows.mapInArrow(scan, "w bigint, score bigint, id bigint")


def mine_negatives(vectors: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   share: tuple[int, int] = SHARE, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for all rows where ``anchors`` is true.

    Scores are inner products of the vectors in whole 256ths, rounded down.  An
    anchor's positives are its best other rows of the same label; a positive's
    negatives are the best rows of other labels whose score is ``share`` percent
    of the positive's.  Equal scores rank by ascending id, missing ids last.

    Rows take no part if the label, the vector or a component is missing, if a
    component is not finite, or if one is beyond 16,384, as sums would no longer
    be exact.  Shorter vectors end in zeros.  Rows with the anchor's id are the
    anchor itself.  An anchor alone with its label has no positives, a positive
    without negatives no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    value = F.col(vector_col)
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= 16384)) & F.col(label_col).isNotNull()
    all_rows = vectors.where(usable).select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                                            F.col(label_col).cast("long").alias("label"), value.alias("vector"),
                                            F.coalesce(anchors, F.lit(False)).alias("anchor"))
    rows = all_rows.drop("anchor")
    n, width, n_anchors = all_rows.agg(F.count("*"), F.max(F.size("vector")), F.count_if("anchor")).first()
    result = spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
                                       "positive_score bigint, negative_score bigint")
    if not n_anchors or not width:
        return result
    sample = rows.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).toArrow().combine_chunks()
    seen = scaled(sample["vector"].combine_chunks(), width)
    steps = -(-n_anchors // BLOCK_ANCHORS)
    block = F.pmod(F.xxhash64("id"), F.lit(steps))
    for step in range(steps):
        table = all_rows.where(F.col("anchor") & (block == step)).distinct().toArrow().combine_chunks()  # about BLOCK_ANCHORS rows
        if not table.num_rows:
            continue
        chosen = {"id": table["id"].to_numpy(), "label": table["label"].to_numpy(),
                  "vector": scaled(table["vector"].combine_chunks(), width)}
        scores = (chosen["vector"] @ seen.T).astype(np.int64)
        known = scores, chosen["label"][:, None] == sample["label"].to_numpy()
        every = np.arange(table.num_rows)
        found, passes = fill_windows(rows, chosen, Windows(every, True, np.full(len(every), LOWEST), np.full(len(every), -LOWEST),
                                                           positives), known, len(seen) / n)
        near = found.toArrow().combine_chunks()  # the positives of this block's anchors
        near = near.filter(pa.array(near["pass"].to_numpy() == passes[near["w"].to_numpy()]))
        anchor, positive, top = (near[c].to_numpy() for c in ("w", "id", "score"))
        low, high = -(-share[0] * top // 100), share[1] * top // 100
        some = low <= high
        anchor, positive, top, low, high = (x[some] for x in (anchor, positive, top, low, high))
        found, passes = fill_windows(rows, chosen, Windows(anchor, False, low, high, negatives), known, len(seen) / n)
        named = spark.createDataFrame(pa.table({"w": np.arange(len(anchor)), "pass": passes, "anchor_id": chosen["id"][anchor],
                                                "positive_id": positive, "positive_score": top}))
        result = result.unionByName(found.join(F.broadcast(named), ["w", "pass"]).select(
            "anchor_id", F.nullif("positive_id", F.lit(NO_ID)).alias("positive_id"), "rank",
            F.nullif("id", F.lit(NO_ID)).alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    return result
