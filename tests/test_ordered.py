import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from starledger.operators.bayes import belief_trajectory
from starledger.operators.ordered import competition_rank, group_table, percentiles, rank_rows
from starledger.session import durable_root


def _skewed_rows(n=3000, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # a third of the rows sit in one hot group; values have heavy ties
        g = "hot" if i % 3 == 0 else rng.choice(["a", "b", "c", None])
        rows.append((g, rng.randint(0, 20), i, float(rng.randint(-5, 5))))
    return rows


def test_rank_rows_matches_plain_window(spark):
    df = spark.createDataFrame(_skewed_rows(), "g string, v int, id long, x double").repartition(5)
    ranked = rank_rows(df, ["g"], ["v", "id"], sums=["x", "v"], partitions=7)
    got = {r["id"]: (r["rank"], r["cum_x"], r["cum_v"]) for r in ranked.rows.collect()}
    w = Window.partitionBy("g").orderBy("v", "id")
    want = df.select("id", F.row_number().over(w).alias("rank"),
                     F.sum("x").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cx"),
                     F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cv")).collect()
    assert len(got) == len(want)
    for r in want:
        rank, cx, cv = got[r["id"]]
        assert rank == r["rank"]
        assert abs(cx - r["cx"]) < 1e-9
        assert cv == r["cv"]
    sizes = {r["g"]: r["n"] for r in ranked.sizes.collect()}
    assert sum(sizes.values()) == 3000


def test_rank_rows_without_groups_and_descending(spark):
    df = spark.createDataFrame([(i, float(i % 10)) for i in range(500)], "id long, x double")
    ranked = rank_rows(df, [], [F.desc("x"), F.asc("id")], partitions=4)
    got = sorted((r["rank"], r["x"], r["id"]) for r in ranked.rows.collect())
    assert [g[0] for g in got] == list(range(1, 501))
    expect = sorted(((float(i % 10), i) for i in range(500)), key=lambda t: (-t[0], t[1]))
    assert [(g[1], g[2]) for g in got] == expect


def test_empty_input(spark):
    df = spark.createDataFrame([], "g string, v int")
    ranked = rank_rows(df, ["g"], ["v"])
    assert ranked.rows.count() == 0
    assert ranked.sizes.count() == 0


def test_percentiles_interpolate_like_numpy(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 4.0), ("a", 10.0), ("b", 7.0)],
                               "g string, x double")
    out = {r["g"]: r for r in percentiles(df, ["g"], "x", {"p05": 0.05, "q1": 0.25, "med": 0.5, "p95": 0.95}).collect()}
    a = out["a"]
    assert abs(a["p05"] - 1.2) < 1e-12 and a["q1"] == 2.0 and a["med"] == 3.0 and abs(a["p95"] - 8.8) < 1e-12
    assert out["b"]["med"] == 7.0 and out["b"]["n"] == 1


def test_small_arrow_batches_carry_across(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        test_rank_rows_matches_plain_window(spark)
        test_last_true_matches_window(spark)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_last_true_matches_window(spark):
    rng = random.Random(11)
    rows = [("hot" if i % 2 else rng.choice(["a", "b"]), i, rng.random() < 0.3) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, id long, flag boolean").repartition(3)
    ranked = rank_rows(df, ["g"], ["id"], last_true=["flag"], partitions=6)
    got = {r["id"]: r["last_flag"] for r in ranked.rows.collect()}
    w = Window.partitionBy("g").orderBy("id")
    want = df.withColumn("rk", F.row_number().over(w)).withColumn(
        "lt", F.coalesce(F.max(F.when(F.col("flag"), F.col("rk"))).over(w.rowsBetween(Window.unboundedPreceding, -1)),
                         F.lit(0))).collect()
    for r in want:
        assert got[r["id"]] == r["lt"], r


def test_competition_rank_matches_sql_rank(spark):
    df = spark.createDataFrame(_skewed_rows(), "g string, v int, id long, x double").repartition(5)
    df = df.withColumn("x", F.when(F.col("id") % 17 == 0, F.lit(None)).otherwise(F.col("x")))
    for descending in (True, False):
        got = {r["id"]: r["rk"] for r in
               competition_rank(df, "x", descending=descending, rank_col="rk").select("id", "rk").collect()}
        order = F.col("x").desc_nulls_last() if descending else F.col("x").asc_nulls_first()
        want = df.select("id", F.rank().over(Window.orderBy(order)).alias("rk")).collect()
        assert len(got) == len(want)
        for r in want:
            assert got[r["id"]] == r["rk"], (descending, r)


def test_rank_rows_when_adaptive_execution_merges_ranges(spark):
    df = spark.createDataFrame(_skewed_rows(), "g string, v int, id long, x double").repartition(5)
    settings = {"spark.sql.shuffle.partitions": "23", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
                "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        ranked = rank_rows(df, ["g"], ["v", "id"], sums=["x"])
        got = {r["id"]: (r["rank"], r["cum_x"]) for r in ranked.rows.collect()}
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    w = Window.partitionBy("g").orderBy("v", "id")
    want = df.select("id", F.row_number().over(w).alias("rank"),
                     F.sum("x").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cx")).collect()
    assert len(got) == len(want)
    for r in want:
        assert got[r["id"]][0] == r["rank"] and abs(got[r["id"]][1] - r["cx"]) < 1e-9


def test_group_table_gives_the_same_join_on_both_sides_of_the_bound(spark):
    data = _skewed_rows()
    rows = spark.createDataFrame(data, "g string, v int, id long, x double")
    per_group = rows.groupBy("g").agg(F.max("v").alias("top"))
    tops = {}
    for g, v, _, _ in data:
        if g is not None:
            tops[g] = max(tops.get(g, v), v)
    want = sorted((i, tops[g]) for g, _, i, _ in data if g is not None)
    # a broadcast under the bound, a plain join over it, and both with a given bound
    for kwargs in ({}, {"max_rows": 0}, {"bound": 4}, {"bound": 4, "max_rows": 2}):
        joined = rows.join(group_table(per_group, **kwargs), "g")
        assert sorted((r["id"], r["top"]) for r in joined.collect()) == want, kwargs


def test_large_integers_beside_nulls_stay_exact(spark):
    rows = spark.createDataFrame([("a", 1, 9007199254740993), ("a", 2, None)], "g string, k int, carried bigint")
    ranked = rank_rows(rows, ["g"], ["k"]).rows.orderBy("rank").collect()
    assert [r.carried for r in ranked] == [9007199254740993, None]


def test_belief_that_starts_certain_stays_so(spark):
    events = spark.createDataFrame([("x", 1, True), ("x", 2, False)], "e string, i int, negative boolean")
    for prior in (0, 1):
        steps = belief_trajectory(events, "e", ["i"], "i", F.col("negative"), prior, 0.5, 0.1, F.lit(True)).collect()
        assert [r.belief for r in steps] == [prior] * 3


def test_durable_folder_depends_on_job_and_input_only(spark):
    assert durable_root(spark, "job", "/data/a") == durable_root(spark, "job", "/data/a/")
    assert durable_root(spark, "job", "/data/a") != durable_root(spark, "job", "/data/b")
    # Spark's own checkpoint folder changes with every application, so nothing durable may lie in it.
    assert not durable_root(spark, "job", "/data/a").startswith(spark.sparkContext.getCheckpointDir())
