"""Exact ranks, running sums and percentiles that scale to huge groups.

``Window.partitionBy(g).orderBy(x)`` sends every row of a group to one task,
and ``Window.orderBy(x)`` sends the whole table to one task.  When a group may
hold a third of all rows, that task is the job.  ``rank_rows`` avoids it:

1. Range-partition on (group, order) keys and sort within partitions.  Spark
   samples the keys to pick balanced boundaries, so every partition holds a
   contiguous slice of the global order of bounded size, whatever the skew.
2. One pass over each sorted partition (Arrow batches) numbers the rows and
   accumulates the requested sums per group, carrying across batches.
3. The result is written once to the shared work folder, which fixes the
   partition numbers and cuts lineage, so a lost executor cannot renumber rows.
4. A group can span several partitions only where a partition boundary cuts
   it, so at most ``partitions - 1`` (partition, group) pieces need an offset.
   That offset table is bounded by the partition count and is broadcast.

The result is exact whatever boundaries the sampler chose.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.session import new_work_dir, ship_package, work_root

PART = "_part"
LRANK = "_lrank"


GROUP_TABLE_ROWS = 200_000


def group_table(df: DataFrame, max_rows: int = GROUP_TABLE_ROWS, bound=None) -> DataFrame:
    """A table with a few rows per group, prepared for a join to row-level data.

    Such a table grows with the number of groups, not with the rows.  While it
    holds at most ``max_rows`` rows it is broadcast, so the row side keeps its
    partitioning instead of shuffling on the group key (with few groups, that
    shuffle would leave each group in one task).  Beyond that the join is left
    to Spark, which shuffles both sides and splits skewed partitions.

    ``bound`` caps the rows: a number, or a cheap table with at least as many
    rows (such as a ranking's group sizes), which is counted instead.  Without
    it the table is stored once in the checkpoint folder and counted there, so
    it is computed only once.
    """
    if bound is None:
        work_root(df.sparkSession)
        df = df.checkpoint()
        rows = df.count()
    else:
        rows = bound if isinstance(bound, int) else bound.count()
    return F.broadcast(df) if rows <= max_rows else df


@dataclass
class Ranked:
    """Rows with their rank and running sums, plus per-group sizes and totals."""

    rows: DataFrame
    sizes: DataFrame
    by: list[str]
    rank_col: str


def _order_columns(order) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def _same(a, b) -> bool:
    a_na = a is None or (isinstance(a, float) and np.isnan(a)) or a is pd.NaT
    b_na = b is None or (isinstance(b, float) and np.isnan(b)) or b is pd.NaT
    if a_na or b_na:
        return a_na and b_na
    return bool(a == b)


def _scan_partition(by: list[str], sums: list[str], is_int: list[bool], flags: list[str]):
    """Number rows, accumulate sums and track the last flagged row per group."""

    def scan(batches):
        carry_key = None
        carry_rank = 0
        carry_sums = [0] * len(sums)
        carry_last = [0] * len(flags)
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            change = np.zeros(n, dtype=bool)
            for c in by:
                s = pdf[c]
                prev = s.shift(1)
                differs = ~((s == prev) | (s.isna() & prev.isna()))
                change |= differs.to_numpy(dtype=bool)
            first_key = tuple(pdf[c].iloc[0] for c in by)
            continues = carry_key is not None and all(_same(a, b) for a, b in zip(first_key, carry_key))
            change[0] = not continues
            run = np.cumsum(change)
            idx = np.arange(n)
            starts = np.maximum.accumulate(np.where(change, idx, 0))
            lrank = (idx - starts + 1).astype(np.int64)
            cont = (run == run[0]) if continues else np.zeros(n, dtype=bool)
            lrank = lrank + np.where(cont, carry_rank, 0)
            pdf[LRANK] = lrank
            for j, c in enumerate(sums):
                vals = pdf[c].fillna(0)
                vals = vals.astype(np.int64) if is_int[j] else vals.astype(np.float64)
                cum = vals.groupby(run).cumsum().to_numpy()
                cum = cum + np.where(cont, carry_sums[j], 0)
                pdf[f"_lcum_{c}"] = cum
                carry_sums[j] = cum[-1]
            for j, c in enumerate(flags):
                marks = pd.Series(np.where(pdf[c].fillna(False).to_numpy(dtype=bool), lrank, 0))
                through = marks.groupby(run).cummax()
                before = through.groupby(run).shift(1).to_numpy()
                start = np.where(cont, carry_last[j], 0)
                before = np.where(np.isnan(before), start, np.maximum(np.nan_to_num(before), start)).astype(np.int64)
                pdf[f"_llast_{c}"] = before
                carry_last[j] = int(max(through.iloc[-1], carry_last[j] if cont[-1] else 0))
            carry_key = tuple(pdf[c].iloc[-1] for c in by)
            carry_rank = int(lrank[-1])
            yield pdf

    wanted = list(dict.fromkeys([*by, *sums, *flags]))
    kinds = {LRANK: pa.int64()}
    kinds |= {f"_lcum_{c}": pa.int64() if whole else pa.float64() for c, whole in zip(sums, is_int)}
    kinds |= {f"_llast_{c}": pa.int64() for c in flags}

    def attach(batches):
        """Add the new columns to each batch; the others never pass through pandas, which would round large integers."""
        current = []

        def frames():
            for batch in batches:
                if batch.num_rows:
                    current[:] = [batch]
                    frame = pa.Table.from_batches([batch]).select(wanted).to_pandas()
                    yield frame if wanted else pd.DataFrame(index=range(batch.num_rows))

        for frame in scan(frames()):
            batch = current[0]
            new = [pa.array(frame[c].to_numpy()).cast(kind) for c, kind in kinds.items()]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, *kinds])

    return attach


def rank_rows(df: DataFrame, by, order, sums=(), rank_col: str = "rank",
              partitions: int | None = None, label: str = "ranked", last_true=()) -> Ranked:
    """Rank rows 1..n within each ``by`` group in ``order`` and add running sums.

    ``order`` lists column names (ascending, NULL first) or sort Columns such
    as ``F.desc("x")``; make it a total order when ties must rank stably.
    Each name in ``sums`` gives a column ``cum_<name>``: the inclusive running
    sum (NULL read as 0).  Each boolean column in ``last_true`` gives
    ``last_<name>``: the rank of the latest earlier row of the group where it
    was true, 0 when there is none.  ``sizes`` holds ``n`` and
    ``total_<name>`` per group.  Without ``partitions`` the range partitioning
    starts from ``spark.sql.shuffle.partitions`` and adaptive execution may
    merge neighbouring ranges to fit the data; merged ranges stay contiguous,
    so the ranks are unchanged.
    """
    spark = df.sparkSession
    ship_package(spark)
    by = list(by)
    sums = list(sums)
    flags = list(last_true)
    keys = [F.col(c).asc_nulls_first() for c in by] + _order_columns(order)
    is_int = [isinstance(df.schema[c].dataType, T.IntegralType) for c in sums]

    fields = list(df.schema.fields) + [T.StructField(PART, T.IntegerType()), T.StructField(LRANK, T.LongType())]
    for c, integral in zip(sums, is_int):
        fields.append(T.StructField(f"_lcum_{c}", T.LongType() if integral else T.DoubleType()))
    for c in flags:
        fields.append(T.StructField(f"_llast_{c}", T.LongType()))
    scanned = (
        (df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys))
        .sortWithinPartitions(*keys)
        .withColumn(PART, F.spark_partition_id())
        .mapInArrow(_scan_partition(by, sums, is_int, flags), T.StructType(fields))
    )
    path = new_work_dir(spark, label)
    scanned.write.parquet(path)
    table = spark.read.parquet(path)

    # One row per (partition, group) piece: small, and used for both the
    # offsets and the group sizes, so it is stored once in the checkpoint folder.
    pieces = table.groupBy(PART, *by).agg(
        F.count(F.lit(1)).alias("_cnt"), *[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(f"_tot_{c}") for c in sums],
        *[F.max(F.when(F.col(c), F.col(LRANK))).alias(f"_mx_{c}") for c in flags],
    ).checkpoint()
    earlier = Window.partitionBy(*by).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    with_n = pieces.withColumn("_off_n", F.sum("_cnt").over(earlier))
    offsets = with_n.select(
        F.col(PART).alias("_o_part"),
        *[F.col(c).alias(f"_o_{c}") for c in by],
        "_off_n",
        *[F.sum(f"_tot_{c}").over(earlier).alias(f"_off_{c}") for c in sums],
        *[F.max(F.col(f"_mx_{c}") + F.coalesce(F.col("_off_n"), F.lit(0))).over(earlier).alias(f"_offl_{c}")
          for c in flags],
    ).where(F.col("_off_n").isNotNull())
    cond = [table[PART] == offsets["_o_part"]] + [table[c].eqNullSafe(offsets[f"_o_{c}"]) for c in by]
    joined = table.join(F.broadcast(offsets), cond, "left")
    out_cols = [F.col(f.name) for f in df.schema.fields]
    out_cols.append((F.col(LRANK) + F.coalesce(F.col("_off_n"), F.lit(0))).alias(rank_col))
    for c in sums:
        out_cols.append((F.col(f"_lcum_{c}") + F.coalesce(F.col(f"_off_{c}"), F.lit(0))).alias(f"cum_{c}"))
    for c in flags:
        local = F.col(f"_llast_{c}")
        shifted = local + F.coalesce(F.col("_off_n"), F.lit(0))
        out_cols.append(F.when(local > 0, shifted).otherwise(F.coalesce(F.col(f"_offl_{c}"), F.lit(0)))
                        .cast("long").alias(f"last_{c}"))
    rows = joined.select(*out_cols)

    sizes = pieces.groupBy(*by).agg(
        F.sum("_cnt").alias("n"), *[F.sum(f"_tot_{c}").alias(f"total_{c}") for c in sums]
    )
    return Ranked(rows=rows, sizes=sizes, by=by, rank_col=rank_col)


def interpolated_percentiles(ranked: Ranked, value: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact percentiles per group by linear interpolation at position q(n-1).

    Only two ranks per requested quantile are looked up, so no group is ever
    buffered in memory.  ``ranked`` must be ordered ascending by ``value``.
    """
    by = ranked.by
    specs = F.array(*[F.struct(F.lit(name).alias("q_name"), F.lit(float(q)).alias("q"))
                      for name, q in quantiles.items()])
    targets = (
        ranked.sizes.select(*by, "n", F.explode(specs).alias("t"))
        .select(*by, "n", F.col("t.q_name").alias("q_name"), F.col("t.q").alias("q"))
        .withColumn("_pos", F.col("q") * (F.col("n") - 1).cast("double"))
        .withColumn("_lo", F.floor("_pos"))
        .withColumn("_frac", F.col("_pos") - F.col("_lo").cast("double"))
        .withColumn("_r_lo", F.col("_lo") + 1)
        .withColumn("_r_hi", F.least(F.col("_lo") + 2, F.col("n")))
    )
    lookups = targets.select(
        *by, "q_name", "_frac",
        F.explode(F.array(
            F.struct(F.lit("lo").alias("role"), F.col("_r_lo").alias("r")),
            F.struct(F.lit("hi").alias("role"), F.col("_r_hi").alias("r")),
        )).alias("l"),
    ).select(*by, "q_name", "_frac", F.col("l.role").alias("role"), F.col("l.r").alias(ranked.rank_col))
    values = ranked.rows.select(*by, ranked.rank_col, value)
    bound = ranked.sizes.count() * 2 * len(quantiles)
    picked = values.join(group_table(lookups, bound=bound), on=by + [ranked.rank_col], how="inner")
    per_q = picked.groupBy(*by, "q_name", "_frac").agg(
        F.max(F.when(F.col("role") == "lo", F.col(value))).alias("_v_lo"),
        F.max(F.when(F.col("role") == "hi", F.col(value))).alias("_v_hi"),
    ).withColumn("_v", F.col("_v_lo") + F.col("_frac") * (F.col("_v_hi") - F.col("_v_lo")))
    return per_q.groupBy(*by).agg(*[F.max(F.when(F.col("q_name") == name, F.col("_v"))).alias(name)
                                    for name in quantiles])


def percentiles(df: DataFrame, by, value: str, quantiles: dict[str, float],
                label: str = "percentiles") -> DataFrame:
    """Exact interpolated percentiles of ``value`` per group, NULL values left out."""
    by = list(by)
    clean = df.select(*by, value).where(F.col(value).isNotNull())
    ranked = rank_rows(clean, by, [value], label=label)
    return interpolated_percentiles(ranked, value, quantiles).join(ranked.sizes.select(*by, "n"), on=by)



def competition_rank(df: DataFrame, value: str, descending: bool = True, rank_col: str = "rank",
                     label: str = "competition-rank") -> DataFrame:
    """SQL ``RANK()`` over the whole table by ``value``: ties share a rank and leave a gap after them.

    A row's rank is one plus the number of rows ranked strictly before it.
    Rows are first counted per distinct value (a partial aggregate, so a value
    held by a third of all rows shrinks to one row per task), the distinct
    values are ranked by ``rank_rows`` with a running count, and the rank
    joins back by value.  No task ever holds the whole table.
    """
    per_value = df.groupBy(value).agg(F.count(F.lit(1)).alias("_cnt"))
    order = [F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_first()]
    ranked = rank_rows(per_value, [], order, sums=["_cnt"], label=label).rows
    starts = ranked.select(F.col(value).alias("_rank_value"),
                           (F.col("cum__cnt") - F.col("_cnt") + 1).cast("int").alias(rank_col))
    return df.join(starts, df[value].eqNullSafe(starts["_rank_value"]), "left").drop("_rank_value")
