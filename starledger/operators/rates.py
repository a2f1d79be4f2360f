"""Stratified success rates and Simpson's paradox.

Input is ``(entity, stratum, successes, trials)`` at stratum grain; use
``stratum_counts`` to build it from raw rows with a partial aggregate.  Rates
are compared by cross-multiplying integer counts, never as rounded doubles.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.session import work_root


def stratum_counts(rows: DataFrame, entity: str, stratum: Column, success: Column, trial: Column) -> DataFrame:
    """Successes and trials per (entity, stratum), keeping strata with trials."""
    return (
        rows.select(F.col(entity).alias("entity"), stratum.alias("stratum"),
                    F.when(trial & success, 1).otherwise(0).alias("_s"),
                    F.when(trial, 1).otherwise(0).alias("_t"))
        .groupBy("entity", "stratum")
        .agg(F.sum("_s").cast("long").alias("successes"), F.sum("_t").cast("long").alias("trials"))
        .where(F.col("trials") > 0)
    )


def compare_strata(counts: DataFrame, a, b, by=()) -> DataFrame:
    """Two entities side by side per ``by`` group and stratum; ``a`` wins only on a strictly higher rate."""
    two = counts.where(F.col("entity").isin(a, b))
    side = lambda who, col: F.coalesce(F.sum(F.when(F.col("entity") == who, F.col(col))), F.lit(0)).cast("long")
    wide = two.groupBy(*by, "stratum").agg(
        side(a, "successes").alias("a_successes"), side(a, "trials").alias("a_trials"),
        side(b, "successes").alias("b_successes"), side(b, "trials").alias("b_trials"),
    )
    a_wins = (F.col("a_trials") > 0) & (F.col("b_trials") > 0) & (
        F.col("a_successes") * F.col("b_trials") > F.col("b_successes") * F.col("a_trials")
    )
    return wide.select(
        *by, "stratum", "a_successes", "a_trials",
        F.try_divide(F.col("a_successes").cast("double"), F.col("a_trials").cast("double")).alias("a_rate"),
        "b_successes", "b_trials",
        F.try_divide(F.col("b_successes").cast("double"), F.col("b_trials").cast("double")).alias("b_rate"),
        F.when(a_wins, "a").otherwise("b").alias("winner"),
    )


def pooled_rates(counts: DataFrame, by=()) -> DataFrame:
    """Per ``by`` group and entity: pooled rate and the unweighted mean of its stratum rates."""
    return counts.groupBy(*by, "entity").agg(
        F.sum("successes").cast("long").alias("successes"),
        F.sum("trials").cast("long").alias("trials"),
        (F.sum("successes") / F.sum("trials")).alias("pooled_rate"),
        F.avg(F.col("successes") / F.col("trials")).alias("mean_stratum_rate"),
        F.count(F.lit(1)).alias("n_strata"),
    )


def rate_decomposition(counts: DataFrame, by=()) -> DataFrame:
    """Within each ``by`` group and entity, each stratum's trial share, cumulative share (by stratum name) and contribution."""
    whole = Window.partitionBy(*by, "entity")
    running = Window.partitionBy(*by, "entity").orderBy("stratum").rowsBetween(Window.unboundedPreceding, 0)
    share = F.col("trials") / F.sum("trials").over(whole)
    return counts.select(
        *by, "entity", "stratum", "trials", "successes",
        share.alias("trial_share"),
        (F.sum("trials").over(running) / F.sum("trials").over(whole)).alias("cumulative_share"),
        (F.col("successes") / F.col("trials")).alias("stratum_rate"),
        (share * (F.col("successes") / F.col("trials"))).alias("contribution"),
    )


PAIRS_PER_TASK = 2048


def standardised_rates(counts: DataFrame, by) -> DataFrame:
    """Per entity: its pooled rate, and its rate had it had the stratum mix of its whole ``by`` group.

    A stratum weighs as many as the trials that the group has in it; strata in
    which the entity has none are left out.
    """
    by = list(by)
    mix = counts.groupBy(*by, "stratum").agg(F.sum("trials").alias("_weight"))
    weighed = counts.join(F.broadcast(mix) if not by else mix, [*by, "stratum"])
    return weighed.groupBy(*by, "entity").agg(
        F.sum("trials").cast("long").alias("trials"), (F.sum("successes") / F.sum("trials")).alias("pooled_rate"),
        (F.sum(F.col("_weight") * F.col("successes") / F.col("trials")) / F.sum("_weight")).alias("adjusted_rate"))


def _wide(c: str) -> Column:
    """Counts as decimals, so that products of large counts cannot overflow."""
    return F.col(c).cast("decimal(20,0)")


def simpson_reversals(counts: DataFrame, min_shared: int = 2, salt_buckets: int | None = None, by=(),
                      pairs: DataFrame | None = None) -> DataFrame:
    """Ordered pairs (x, y): x wins every shared stratum, yet loses on the pooled shared strata.

    Entities meet per stratum, with the x side salted over several tasks, so
    no task pairs a whole stratum with itself.  The work is quadratic in the
    entities of a stratum (of the aggregate, never of raw rows).  ``by`` names
    columns of ``counts`` within whose values alone entities are compared;
    ``pairs``, a table ``(x, y)``, names the ordered pairs to judge, and no
    others are formed.  A NULL stratum or group is one of its own.
    """
    spark, by = counts.sparkSession, list(by)
    # The aggregate is read several times below, so it is stored once in the checkpoint folder.
    work_root(spark)
    counts = counts.select(*by, "entity", "stratum", "successes", "trials").checkpoint()
    keys = [*by, "stratum"]
    x = counts.select(*keys, F.col("entity").alias("x"), F.col("successes").alias("sx"), F.col("trials").alias("tx"))
    y = counts.select(*[F.col(k).alias(f"_y_{k}") for k in keys], F.col("entity").alias("y"),
                      F.col("successes").alias("sy"), F.col("trials").alias("ty"))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_y_{k}")) for k in keys])
    if pairs is None:
        widest = counts.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        buckets = salt_buckets or max(1, min(parts, -(-widest // PAIRS_PER_TASK)))
        x = x.withColumn("_salt", F.pmod(F.hash("x"), F.lit(buckets)))
        y = y.withColumn("_y_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
        met = x.join(y, same & (F.col("_salt") == F.col("_y_salt")) & (F.col("x") != F.col("y")))
    else:
        wanted = pairs.select("x", F.col("y").alias("_other")).where("x != _other").distinct()
        met = x.join(wanted, "x").join(y, same & (F.col("_other") == F.col("y")))
    x_wins = _wide("sx") * _wide("ty") > _wide("sy") * _wide("tx")
    agg = met.groupBy(*by, "x", "y").agg(
        F.count(F.lit(1)).alias("n_shared_strata"), F.bool_and(x_wins).alias("_x_wins_all"),
        F.sum("sx").alias("_sx"), F.sum("tx").alias("_tx"), F.sum("sy").alias("_sy"), F.sum("ty").alias("_ty"))
    pooled_loses = _wide("_sx") * _wide("_ty") < _wide("_sy") * _wide("_tx")
    return agg.where((F.col("n_shared_strata") >= min_shared) & F.col("_x_wins_all") & pooled_loses).select(
        *by, F.col("x").alias("stratum_winner"), F.col("y").alias("pooled_winner"), "n_shared_strata",
        (F.col("_sx") / F.col("_tx")).alias("stratum_winner_pooled_rate"),
        (F.col("_sy") / F.col("_ty")).alias("pooled_winner_pooled_rate"),
    )
