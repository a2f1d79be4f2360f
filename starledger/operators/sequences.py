"""Ordered sequences: running means, tallies, streaks and first breaches.

``order`` must be unique within each group.  All running quantities come from
``rank_rows``, so a group holding a large share of all rows is spread over
many tasks rather than windowed in one.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.operators.asof import asof_join
from starledger.operators.distributions import with_group_values
from starledger.operators.ordered import group_table, percentiles, rank_rows
from starledger.session import stored


def running_mean(df: DataFrame, by, order, x: str, keep=(), scale: float = 1.0,
                 target: float | None = None) -> DataFrame:
    """scale x the mean of x over the first k rows, its error against a target and a target +- 1/sqrt(k) band.

    A boolean x gives a running proportion.  The target is ``target`` when
    given (a known true value), else scale x the group's final mean.
    """
    by = list(by)
    if isinstance(df.schema[x].dataType, T.BooleanType):
        df = df.withColumn(x, F.col(x).cast("long"))
    ranked = rank_rows(df.select(*by, *[c for c in dict.fromkeys(list(order) + list(keep)) if c not in by], x),
                       by, order, sums=[x], label="running-mean")
    k = F.col("rank")
    rate = F.lit(float(scale)) * F.col(f"cum_{x}") / k
    if target is None:
        sizes = ranked.sizes.select(*by, (F.lit(float(scale)) * F.col(f"total_{x}") / F.col("n")).alias("_target"))
        if by:
            rows = ranked.rows.join(group_table(sizes, bound=ranked.sizes), by)
        else:
            first = sizes.first()
            rows = ranked.rows.withColumn("_target", F.lit(first["_target"] if first else None).cast("double"))
    else:
        rows = ranked.rows.withColumn("_target", F.lit(float(target)))
    err = F.abs(rate - F.col("_target"))
    return rows.select(
        *by, k.alias("k"), *keep,
        rate.alias("running_rate"),
        err.alias("abs_error"),
        F.when(F.col("_target") != 0, err / F.col("_target")).alias("rel_error"),
        (F.col("_target") - F.lit(1.0) / F.sqrt(k)).alias("band_low"),
        (F.col("_target") + F.lit(1.0) / F.sqrt(k)).alias("band_high"),
    )


def running_median(rows: DataFrame, position: str, x: str, checkpoints, buckets: int = 4096) -> DataFrame:
    """Exact median of x over the rows at positions 1..k, for each checkpoint k.

    ``position`` numbers the rows 1..n without gaps.  Copying each row to every
    checkpoint at or after it would multiply the table by the number of
    checkpoints it precedes, so the medians come from counting instead:

    1. Rank the values once and cut the value ranks into at most ``buckets``
       equal-count buckets (ties are split by position, so a repeated value
       cannot make a bucket larger than the rest).
    2. Count rows per (checkpoint segment, bucket) with a partial aggregate.
       The grid has at most ``len(checkpoints) * buckets`` cells, whatever n.
    3. Running counts over segments and then buckets give, for each
       checkpoint, the bucket holding each middle value and its rank there.
    4. Only the rows of those buckets (at most two per checkpoint, each about
       n / buckets rows) are ranked again, and the exact value is picked.
    """
    spark = rows.sparkSession
    ks = sorted({int(k) for k in checkpoints if int(k) >= 1})
    if not ks:
        return spark.createDataFrame([], "k bigint, median double")
    n = ks[-1]
    width = -(-n // min(buckets, n))
    n_buckets = -(-n // width)
    segments = len(ks)

    base = rows.select(F.col(position).cast("long").alias("_pos"), F.col(x).cast("double").alias("_x")) \
        .where(F.col("_pos") <= n)
    by_value = rank_rows(base, [], ["_x", "_pos"], rank_col="_v", label="median-values").rows
    # Segment i holds positions ks[i-1] + 1 .. ks[i]; the Bucketizer finds it by binary search.
    splits = [1.0] + [float(k) + 1.0 for k in ks] + [float("inf")]
    placed = Bucketizer(splits=splits, inputCol="_pos_d", outputCol="_seg_d").transform(
        by_value.withColumn("_pos_d", F.col("_pos").cast("double"))
    ).select("_pos", "_x", "_v", F.col("_seg_d").cast("int").alias("_seg"),
             F.expr(f"(_v - 1) div {width}").cast("int").alias("_b"))

    counts = placed.groupBy("_seg", "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    cells = spark.range(segments * n_buckets).select(
        F.expr(f"id div {n_buckets}").cast("int").alias("_seg"),
        F.expr(f"id % {n_buckets}").cast("int").alias("_b"))
    grid = cells.join(counts, ["_seg", "_b"], "left").fillna(0, ["_cnt"])
    in_bucket = F.sum("_cnt").over(Window.partitionBy("_b").orderBy("_seg")
                                   .rowsBetween(Window.unboundedPreceding, 0))
    grid = grid.withColumn("_in", in_bucket)
    upto = F.sum("_in").over(Window.partitionBy("_seg").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0))
    k = F.element_at(F.array(*[F.lit(v).cast("long") for v in ks]), F.col("_seg") + 1)
    grid = grid.withColumn("_upto", upto).withColumn("_below", F.col("_upto") - F.col("_in")).withColumn("_k", k)
    lo = F.expr("(_k + 1) div 2")
    hi = F.expr("_k div 2 + 1")

    def within(m: Column) -> Column:
        return F.when((F.col("_below") < m) & (m <= F.col("_upto")), m - F.col("_below"))

    # At most two cells per checkpoint: a bounded table, safe to broadcast.
    targets = grid.select("_seg", "_b", "_k", within(lo).alias("_t_lo"), within(hi).alias("_t_hi")) \
        .where(F.col("_t_lo").isNotNull() | F.col("_t_hi").isNotNull())
    candidates = placed.join(F.broadcast(targets), "_b").where(F.col("_pos") <= F.col("_k")) \
        .select("_k", "_b", "_v", "_x", "_t_lo", "_t_hi")
    ranked = rank_rows(candidates, ["_k", "_b"], ["_v"], rank_col="_t", label="median-picks").rows
    picked = ranked.where((F.col("_t") == F.col("_t_lo")) | (F.col("_t") == F.col("_t_hi"))).groupBy("_k").agg(
        F.max(F.when(F.col("_t") == F.col("_t_lo"), F.col("_x"))).alias("_lo"),
        F.max(F.when(F.col("_t") == F.col("_t_hi"), F.col("_x"))).alias("_hi"))
    return picked.select(F.col("_k").alias("k"),
                         (F.col("_lo") + F.lit(0.5) * (F.col("_hi") - F.col("_lo"))).alias("median"))


ROWS_PER_BUCKET = 64


def running_medians(rows: DataFrame, by, position: str, x: str, checkpoints: DataFrame, buckets: int = 4096) -> DataFrame:
    """``by, k, median``: per group, the exact median of x over the rows at positions 1..k for each of its checkpoints.

    ``position`` numbers each group's rows from 1 without gaps;
    ``checkpoints(by, k)`` may differ by group; NULL groups are left out.  This is ``running_median``
    with a count grid for each group, sized by the group: one bucket for every
    64 values, at most ``buckets``.  So all grids together stay in proportion
    to the rows, and many small groups cost no more than one large one.
    """
    by = list(by)
    ks = checkpoints.select(*by, F.col("k").cast("long").alias("k")).where("k >= 1").distinct()
    ends = ks.groupBy(*by).agg(F.max("k").alias("_n"))
    per_group = ends.withColumn("_buckets", F.least(F.lit(buckets), F.ceil(F.col("_n") / ROWS_PER_BUCKET))).withColumn(
        "_width", F.ceil(F.col("_n") / F.col("_buckets")))
    base = with_group_values(rows.select(*by, F.col(position).cast("long").alias("_pos"), F.col(x).cast("double").alias("_x")),
                             per_group, by).where(F.col("_pos") <= F.col("_n"))
    valued = rank_rows(base, by, ["_x", "_pos"], rank_col="_v", label="median-values").rows
    # Each row first counts at the next checkpoint, found by merging both in falling order.
    placed = asof_join(valued.withColumn("_b", F.floor((F.col("_v") - 1) / F.col("_width"))).withColumn("_back", -F.col("_pos")),
                       ks.withColumn("_back_k", -F.col("k")), by, "_back", "_back_k", ["k"], name="_next", label="median-segments")
    placed = stored(placed.select(*by, "_pos", "_x", "_v", "_b", F.col("_next.k").alias("k")), "median-buckets")
    counts = placed.groupBy(*by, "k", "_b").agg(F.count("*").alias("_cnt"))
    cells = with_group_values(ks, per_group, by).select(*by, "k", F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1)).alias("_b"))
    grid = cells.join(counts, [*by, "k", "_b"], "left").fillna(0, ["_cnt"])
    first = Window.unboundedPreceding, 0
    grid = grid.withColumn("_in", F.sum("_cnt").over(Window.partitionBy(*by, "_b").orderBy("k").rowsBetween(*first)))
    grid = grid.withColumn("_upto", F.sum("_in").over(Window.partitionBy(*by, "k").orderBy("_b").rowsBetween(*first)))
    below = F.col("_upto") - F.col("_in")
    within = lambda m: F.when((below < m) & (m <= F.col("_upto")), m - below)
    targets = grid.select(*by, F.col("k").alias("_k"), "_b", within(F.expr("(k + 1) div 2")).alias("_t_lo"),
                          within(F.expr("k div 2 + 1")).alias("_t_hi")).where("_t_lo IS NOT NULL OR _t_hi IS NOT NULL")
    near = placed.join(group_table(targets), [*by, "_b"]).where(F.col("_pos") <= F.col("_k"))
    ranked = rank_rows(near.select(*by, "_k", "_b", "_v", "_x", "_t_lo", "_t_hi"), [*by, "_k", "_b"], ["_v"], rank_col="_t",
                       label="median-picks").rows
    pick = lambda side: F.max(F.when(F.col("_t") == F.col(side), F.col("_x")))
    picked = ranked.groupBy(*by, F.col("_k").alias("k")).agg(pick("_t_lo").alias("_lo"), pick("_t_hi").alias("_hi"))
    return picked.select(*by, "k", (F.col("_lo") + (F.col("_hi") - F.col("_lo")) / 2).alias("median"))


def error_scaling(rows: DataFrame, position: str, x: str, sizes, by=()) -> DataFrame:
    """Population std of the means of disjoint, complete batches, for each batch size m.

    ``position`` numbers the rows of each ``by`` group 1..n; batch j of size m holds positions
    j*m + 1 .. (j+1)*m, and an incomplete last batch is left out.  Beside
    each std: 1/sqrt(m), and that curve rescaled to pass through the first
    size's std.  Batch means are a partial aggregate, so no batch is ever
    collected.
    """
    sizes = [int(m) for m in sizes]
    exploded = rows.select(*by, position, x, F.explode(F.array(*[F.lit(m) for m in sizes])).alias("size"))
    batched = exploded.withColumn("batch", F.expr(f"({position} - 1) div size"))
    means = batched.groupBy(*by, "size", "batch").agg(F.avg(x).alias("_mean"), F.count(F.lit(1)).alias("_cnt"))
    per = means.where(F.col("_cnt") == F.col("size")).groupBy(*by, "size").agg(
        F.count(F.lit(1)).alias("n_batches"), F.stddev_pop("_mean").alias("std_of_means"))
    # One row per group and batch size.
    ref = F.max(F.when(F.col("size") == sizes[0], F.col("std_of_means"))).over(Window.partitionBy(*by))
    return per.select(
        *by, F.col("size").cast("int").alias("size"), "n_batches", "std_of_means",
        (F.lit(1.0) / F.sqrt(F.col("size").cast("double"))).alias("inv_sqrt"),
        (ref * F.sqrt(F.lit(float(sizes[0])) / F.col("size"))).alias("scaled_reference"))


def running_tally(df: DataFrame, by, order, flag: str, keep=()) -> DataFrame:
    """Counts of each outcome before every row, their imbalance and which side trails."""
    by = list(by)
    cols = [c for c in dict.fromkeys(list(order) + list(keep)) if c not in by]
    ranked = rank_rows(df.select(*by, *cols, F.col(flag).cast("long").alias("_x")), by, order, sums=["_x"],
                       label="tally")
    yes = F.col("cum__x") - F.col("_x")
    no = F.col("rank") - 1 - yes
    return ranked.rows.select(
        *keep, *by,
        yes.alias("signed_before"), no.alias("other_before"), (yes - no).alias("imbalance"),
        F.when(yes < no, "signed").when(yes > no, "other").otherwise("tie").alias("trailing"),
    )


def failure_streaks(df: DataFrame, by, order, failed: str, base: float, factor: float, cap: int,
                    keep=()) -> DataFrame:
    """Consecutive failures just before each row (reset by a success) and the escalated exposure."""
    by = list(by)
    cols = [c for c in dict.fromkeys(list(order) + list(keep)) if c not in by]
    prepared = df.select(*by, *cols, F.col(failed).alias("_failed"), (~F.col(failed)).alias("_ok"))
    ranked = rank_rows(prepared, by, order, last_true=["_ok"], label="streaks")
    streak = (F.col("rank") - 1 - F.col("last__ok")).cast("int")
    return ranked.rows.select(
        *keep, *by, F.col("rank").alias("step"), F.col("_failed").alias(failed),
        streak.alias("streak_before"),
        (F.lit(base) * F.pow(F.lit(factor), F.least(streak, F.lit(cap)))).alias("exposure"),
    )


def ledger_path(df: DataFrame, by, order, delta_cents: str, keep=()):
    """Running balance per group in integer cents, so that sums are exact."""
    by = list(by)
    cols = [c for c in dict.fromkeys(list(order) + list(keep)) if c not in by]
    ranked = rank_rows(df.select(*by, *cols, delta_cents), by, order, sums=[delta_cents], label="ledger")
    return ranked.rows.withColumn("_before", F.col(f"cum_{delta_cents}") - F.col(delta_cents))


def first_breach(path: DataFrame, by, delta_cents: str, opening_cents: int = 0,
                 required_cents: int = 0, max_steps: int | None = None) -> DataFrame:
    """Per group: breached, steps survived and final balance (cents) of a running balance.

    The breach test runs on the balance *before* each row, so a loss on the
    last row does not breach; rows after the first breach do not matter.
    With ``max_steps`` a run ends after that many rows even without a breach.
    A partial aggregate per group keeps the hot group cheap.
    """
    by = list(by)
    if max_steps is not None:
        path = path.where(F.col("rank") <= F.lit(int(max_steps)))
    before = F.col("_before") + F.lit(opening_cents)
    breach = before < F.lit(required_cents)
    agg = path.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.when(breach, F.struct(F.col("rank").alias("r"), before.alias("b")))).alias("_first"),
        F.sum(delta_cents).alias("_total"),
    )
    breached = F.col("_first").isNotNull()
    return agg.select(
        *by,
        breached.alias("breached"),
        F.when(breached, F.col("_first.r") - 1).otherwise(F.col("_n")).cast("long").alias("steps_survived"),
        F.when(breached, F.col("_first.b")).otherwise(F.col("_total") + F.lit(opening_cents)).alias("final_cents"),
    )


def cohort_outcomes(per_entity: DataFrame, cohort: str, failed: str, steps: str, final: str) -> DataFrame:
    """Failed and surviving counts, failure rate, mean steps of failures, mean and median finals."""
    zero = F.lit(0.0)
    agg = per_entity.groupBy(cohort).agg(
        F.count(F.lit(1)).alias("ledgers"),
        F.count_if(F.col(failed)).alias("breached_count"),
        F.count_if(~F.col(failed)).alias("surviving_count"),
        F.coalesce(F.avg(F.when(F.col(failed), F.col(steps))), zero).alias("mean_steps_breached"),
        F.coalesce(F.avg(final), zero).alias("mean_final_all"),
        F.coalesce(F.avg(F.when(~F.col(failed), F.col(final))), zero).alias("mean_final_survivors"),
    )
    medians = percentiles(per_entity, [cohort], final, {"median_final": 0.5}, label="cohort-median")
    return agg.join(medians.select(cohort, "median_final"), cohort, "left").select(
        cohort, "ledgers", "breached_count", "surviving_count",
        (F.col("breached_count") / F.col("ledgers")).alias("breach_rate"),
        "mean_steps_breached", "mean_final_all", "mean_final_survivors",
        F.coalesce(F.col("median_final"), zero).alias("median_final"),
    )


def exemplar_entities(per_entity: DataFrame, cohort_cols, entity: str, limits: dict[str, int],
                      outcome: Column) -> DataFrame:
    """The first k entities (smallest key) of each (cohort, outcome); k per outcome in ``limits``.

    ``row_number() <= k`` is planned as a per-partition top-k before the
    shuffle, so only k rows per partition and cohort move.
    """
    cohort_cols = list(cohort_cols)
    labelled = per_entity.select(*cohort_cols, entity, outcome.alias("outcome"))
    w = Window.partitionBy(*cohort_cols, "outcome").orderBy(entity)
    limit = None
    for name, k in limits.items():
        cond = F.col("outcome") == name
        limit = F.when(cond, F.lit(k)) if limit is None else limit.when(cond, F.lit(k))
    ranked = labelled.withColumn("_rn", F.row_number().over(w))
    top = max(limits.values())
    return ranked.where(F.col("_rn") <= top).where(F.col("_rn") <= limit.otherwise(F.lit(0))).drop("_rn")
