"""Operators on small hand-made inputs with answers worked out by hand."""

import math
import random
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starledger.functions.calendar import calendar_dim
from starledger.functions.distributions import (beta_cdf, beta_quantile, binomial_pmf, cauchy_cdf, cauchy_pdf,
                                                 cauchy_quantile, normal_cdf, poisson_pmf)
from starledger.operators import bayes, distributions, inequality, rates, reports, sequences
from starledger.operators.load import assign_keys, derive_measures, weighted_assign


def approx(a, b, tol=1e-6):
    return a is not None and abs(a - b) <= tol


@pytest.fixture
def batting(spark):
    # 1995-1997 hits and at-bats of two batters, the textbook Simpson's paradox case
    rows = [("Jeter", 1995, 12, 48), ("Jeter", 1996, 183, 582), ("Jeter", 1997, 190, 654),
            ("Justice", 1995, 104, 411), ("Justice", 1996, 45, 140), ("Justice", 1997, 163, 495)]
    return spark.createDataFrame(rows, "entity string, stratum int, successes long, trials long")


def test_compare_strata_and_pooled_rates(batting):
    cmp = {r["stratum"]: r for r in rates.compare_strata(batting, "Justice", "Jeter").collect()}
    assert all(r["winner"] == "a" for r in cmp.values())
    pooled = {r["entity"]: r for r in rates.pooled_rates(batting).collect()}
    assert approx(pooled["Jeter"]["pooled_rate"], 0.299844) and approx(pooled["Justice"]["pooled_rate"], 0.298279)
    assert approx(pooled["Jeter"]["mean_stratum_rate"], 0.284984)
    assert approx(pooled["Justice"]["mean_stratum_rate"], 0.301254)


def test_rate_decomposition_sums_to_pooled(batting):
    rows = [r for r in rates.rate_decomposition(batting).collect() if r["entity"] == "Jeter"]
    shares = sorted((r["stratum"], r["trial_share"]) for r in rows)
    assert [round(s, 6) for _, s in shares] == [0.037383, 0.453271, 0.509346]
    assert approx(sum(r["contribution"] for r in rows), 385 / 1284)
    assert approx(max(r["cumulative_share"] for r in rows), 1.0)


def test_simpson_reversal_found_once(batting):
    out = rates.simpson_reversals(batting).collect()
    assert [(r["stratum_winner"], r["pooled_winner"]) for r in out] == [("Justice", "Jeter")]


def _brute_force_reversals(rows, min_shared=2):
    by_entity = {}
    for e, s, succ, tr in rows:
        by_entity.setdefault(e, {})[s] = (succ, tr)
    out = set()
    for x, cx in by_entity.items():
        for y, cy in by_entity.items():
            shared = [s for s in cx if s in cy]
            if x == y or len(shared) < min_shared:
                continue
            if all(cx[s][0] * cy[s][1] > cy[s][0] * cx[s][1] for s in shared):
                sx, tx = sum(cx[s][0] for s in shared), sum(cx[s][1] for s in shared)
                sy, ty = sum(cy[s][0] for s in shared), sum(cy[s][1] for s in shared)
                if sx * ty < sy * tx:
                    out.add((x, y, len(shared)))
    return out


@pytest.mark.parametrize("salts", [None, 3])
def test_simpson_reversals_match_brute_force(spark, salts):
    import random
    rng = random.Random(5)
    rows = []
    for e in range(14):
        for s in ["a", "b", "c", "d", None]:
            if rng.random() < 0.75:
                tr = rng.choice([1, 3, 10, 40, 200])
                rows.append((f"e{e}", s, rng.randint(0, tr), tr))
    df = spark.createDataFrame(rows, "entity string, stratum string, successes long, trials long")
    got = {(r["stratum_winner"], r["pooled_winner"], r["n_shared_strata"])
           for r in rates.simpson_reversals(df, salt_buckets=salts).collect()}
    want = _brute_force_reversals(rows)
    assert want and got == want
    x, y, _ = min(want)
    pairs = spark.createDataFrame([(x, y), (y, x), (x, x)], "x string, y string")
    only = rates.simpson_reversals(df, pairs=pairs).collect()
    assert [(r["stratum_winner"], r["pooled_winner"]) for r in only] == [(x, y)]


def test_simpson_reversals_stay_within_groups(spark, batting):
    leagues = batting.withColumn("league", F.lit("both")).unionByName(
        batting.withColumn("league", F.when(F.col("entity") == "Jeter", "east").otherwise("west")))
    out = rates.simpson_reversals(leagues, by=["league"]).collect()
    assert [(r["league"], r["stratum_winner"], r["pooled_winner"]) for r in out] == [("both", "Justice", "Jeter")]


def test_posterior_after_positives(spark):
    df = spark.createDataFrame([(0.001,), (0.1,)], "p double")
    got = df.select("p", bayes.posterior_after(F.col("p"), 0.97, 0.05, 1).alias("k1"),
                    bayes.posterior_after(F.col("p"), 0.97, 0.05, 2).alias("k2")).collect()
    by_p = {r["p"]: r for r in got}
    assert approx(by_p[0.001]["k1"], 0.019049) and approx(by_p[0.001]["k2"], 0.273645)
    assert approx(by_p[0.1]["k1"], 0.683099) and approx(by_p[0.1]["k2"], 0.976645)


def test_belief_trajectory_and_order_independence(spark):
    rows = [(1, 1, "rejection"), (1, 2, "rejection"), (1, 3, "interview"), (2, 1, None)]
    ev = spark.createDataFrame(rows, "entity long, t long, outcome string")
    out = bayes.belief_trajectory(ev, "entity", ["t"], "t", F.col("outcome") == "rejection", 0.2, 0.55, 0.92,
                                  F.col("outcome").isNotNull())
    path = sorted((r["step"], r["belief"]) for r in out.collect() if r["entity"] == 1)
    assert [round(b, 6) for _, b in path] == [0.2, 0.130024, 0.082021, 0.334482]
    assert [r["step"] for r in out.collect() if r["entity"] == 2] == [0]
    flipped = ev.withColumn("t", 10 - F.col("t"))
    out2 = bayes.belief_trajectory(flipped, "entity", ["t"], "t", F.col("outcome") == "rejection", 0.2, 0.55,
                                   0.92, F.col("outcome").isNotNull())
    last = max((r for r in out2.collect() if r["entity"] == 1), key=lambda r: r["step"])
    assert approx(last["belief"], 0.334482)


def test_reach_curve(spark):
    seg = spark.createDataFrame([("a", 0.20), ("b", 0.10), ("c", 0.08)], "segment string, prior double")
    out = {(r["segment"], r["n"]): r for r in bayes.reach_curve(seg, ["segment"], "prior", 0.45, 0.08).collect()}
    assert approx(out[("a", 1)]["rate"], 0.154) and approx(out[("b", 1)]["rate"], 0.117)
    assert approx(out[("c", 1)]["rate"], 0.1096)
    assert [out[(s, 1)]["attempts_needed"] for s in "abc"] == [10, 13, 14]
    assert approx(out[("a", 20)]["reach"], 1 - (1 - 0.154) ** 20)


def test_root_cause_posteriors(spark):
    rows = [("A", i < 25) for i in range(250)] + [("B", i < 21) for i in range(350)] + [("C", i < 28) for i in range(400)]
    df = spark.createDataFrame(rows, "source string, failed boolean")
    out = {r["source"]: r for r in bayes.root_cause(df, "source", F.col("failed")).collect()}
    assert approx(out["A"]["overall_rate"], 0.074)
    assert [round(out[s]["posterior"], 6) for s in "ABC"] == [0.337838, 0.283784, 0.378378]
    assert approx(sum(r["posterior"] for r in out.values()), 1.0)
    summed = df.groupBy("source", "failed").agg(F.count(F.lit(1)).alias("parts"))
    assert {r["source"]: r for r in bayes.root_cause(summed, "source", F.col("failed"), "parts").collect()} == out


def test_confusion_matrix_matches_stated_rates(spark):
    counts = {(True, True): 97, (True, False): 3, (False, True): 4995, (False, False): 94905}
    rows = [(t, p) for (t, p), n in counts.items() for _ in range(n)]
    df = spark.createDataFrame(rows, "truth boolean, predicted boolean")
    m = bayes.confusion_matrix(df, [], F.col("truth"), F.col("predicted"))
    r = m.collect()[0]
    assert approx(r["precision"], 0.019049) and approx(r["positive_rate"], 0.05092)
    gaps = bayes.observed_vs_expected(m, [], 0.001, 0.97, 0.05).collect()
    assert all(abs(g["gap"]) < 1e-9 for g in gaps if g["metric"] != "precision")
    assert all(abs(g["gap"]) < 1e-6 for g in gaps)


@pytest.fixture
def five(spark):
    return spark.createDataFrame([("g", float(v)) for v in (1, 2, 3, 4, 10)], "g string, x double")


def test_moments_box_and_inequality(five):
    m = distributions.moments(five, ["g"], "x").collect()[0]
    assert m["mean"] == 4 and approx(m["var_pop"], 10)
    b = distributions.box_summary(five, ["g"], "x").collect()[0]
    assert [round(b[k], 6) for k in ("p05", "q1", "median", "q3", "p95")] == [1.2, 2, 3, 4, 8.8]
    ranked = inequality.rank_values(five, ["g"], "x")
    assert approx(inequality.gini(ranked, "x").collect()[0]["gini"], 0.4)
    lorenz = sorted((r["rank"], r["value_share"]) for r in inequality.lorenz_curve(ranked, "x", every=1).collect())
    assert [round(v, 6) for _, v in lorenz] == [0.05, 0.15, 0.3, 0.5, 1.0]
    assert approx(inequality.top_share_threshold(ranked, "x", 0.99).collect()[0]["top_share"], 0.5)
    assert approx(inequality.top_share_rank(ranked, "x", 0.01).collect()[0]["top_share"], 0.5)


def test_gini_is_scale_free_and_zero_for_equal_values(spark):
    equal = spark.createDataFrame([("g", 100.0)] * 50, "g string, x double")
    r = inequality.rank_values(equal, ["g"], "x")
    assert approx(inequality.gini(r, "x").collect()[0]["gini"], 0.0)
    assert approx(inequality.top_share_threshold(r, "x").collect()[0]["top_share"], 1.0)
    assert approx(inequality.top_share_rank(r, "x").collect()[0]["top_share"], 1 / 50)
    assert inequality.pareto_tail(r, "x").collect()[0]["alpha"] is None
    vals = spark.createDataFrame([("g", float(v)) for v in (3, 1, 4, 1, 5, 9, 2, 6)], "g string, x double")
    scaled = vals.withColumn("x", F.col("x") * 1000)
    g1 = inequality.gini(inequality.rank_values(vals, ["g"], "x"), "x").collect()[0]["gini"]
    g2 = inequality.gini(inequality.rank_values(scaled, ["g"], "x"), "x").collect()[0]["gini"]
    assert approx(g1, g2, 1e-12)


def test_pareto_tail_fit(spark):
    df = spark.createDataFrame([("g", float(v)) for v in (1, 10, 20, 40, 80)], "g string, x double")
    r = inequality.pareto_tail(inequality.rank_values(df, ["g"], "x"), "x", 0.2).collect()[0]
    assert r["m"] == 4 and r["x_m"] == 10 and approx(r["alpha"], 0.961797)
    fit = spark.createDataFrame([("g", 10.0, 2.0, 0.5), ("flat", 10.0, None, 0.5)],
                                "g string, x_m double, alpha double, tail_fraction double")
    values = spark.createDataFrame([("g", 5.0), ("g", 10.0), ("g", 20.0), ("g", None), ("flat", 5.0)], "g string, x double")
    got = {(r["g"], r["x"]): (r["survival"], r["population_survival"])
           for r in inequality.pareto_survival(values, fit, ["g"], "x").collect()}
    assert got == {("g", 5.0): (1.0, None), ("g", 10.0): (1.0, 0.5), ("g", 20.0): (0.25, 0.125),
                   ("g", None): (None, None), ("flat", 5.0): (None, None)}


def test_measures_follow_category_rules(spark):
    facts = spark.createDataFrame([(1, "loan", 1000.0, 12, 1.5), (2, "fund", 99.99, 12, 1.0), (3, "loan", 10.0, 0, None),
                                   (4, "other", 10.0, 1, 1.0)], "id int, kind string, worth double, months int, f double")
    rules = [("loan", 0.015, True), ("fund", 0.5, False)]
    plain = {r["id"]: (r["standard_commission"], r["premium_monthly"])
             for r in derive_measures(facts, rules, "kind", "worth", "months").collect()}
    assert plain == {1: (Decimal("15.00"), Decimal("83.33")), 2: (Decimal("50.00"), None), 3: (Decimal("0.15"), None)}
    scaled = {r["id"]: r["standard_commission"] for r in derive_measures(facts, rules, "kind", "worth", "months", "f").collect()}
    assert scaled == {1: Decimal("22.50"), 2: Decimal("50.00"), 3: None}


def test_quintile_group_sizes(spark):
    df = spark.createDataFrame([("g", float(v)) for v in range(12)], "g string, x double")
    out = sorted((r["quintile"], r["clients"]) for r in
                 inequality.quantile_shares(inequality.rank_values(df, ["g"], "x"), "x", 5).collect())
    assert [c for _, c in out] == [3, 3, 2, 2, 2]


def test_bins_follow_explicit_edges(spark):
    df = spark.createDataFrame([(0, 0.0), (0, 0.2), (0, 0.6), (0, 1.0)], "batch long, x double")
    m = sorted((r["bin"], r["count"]) for r in distributions.bin_count_matrix(df, "batch", "x", 5).collect())
    assert [c for _, c in m] == [1, 1, 1, 0, 1]


def test_histogram_counts_sum_to_n_and_constant_group(spark):
    df = spark.createDataFrame([("a", float(i)) for i in range(37)] + [("b", 5.0)] * 3, "g string, x double")
    h = distributions.histogram(df, ["g"], "x", 20).collect()
    assert sum(r["count"] for r in h if r["g"] == "a") == 37
    b = sorted((r for r in h if r["g"] == "b"), key=lambda r: r["bin"])
    assert len(b) == 20 and sum(r["count"] for r in b) == 3 and b[0]["bin_low"] == 4.5


def test_count_frequencies_fill_gaps(spark):
    df = spark.createDataFrame([(1,), (1,), (4,)], "c long")
    out = sorted((r["k"], r["clients"]) for r in distributions.count_frequencies(df, "c").collect())
    assert out == [(1, 2), (2, 0), (3, 0), (4, 1)]


def test_distribution_functions(spark):
    r = spark.range(1).select(
        cauchy_pdf(F.lit(0.0), 0.0, 2.0).alias("pdf0"), cauchy_cdf(F.lit(1.0), 0.0, 2.0).alias("cdf1"),
        cauchy_quantile(F.lit(0.75), 0.0, 2.0).alias("q75"), beta_cdf(F.lit(0.5), 2, 5).alias("b05"),
        beta_quantile(F.lit(0.890625), 2, 5).alias("bq"), normal_cdf(F.lit(1.0)).alias("n1")).collect()[0]
    assert approx(r["pdf0"], 1 / math.pi) and approx(r["cdf1"], 0.75) and approx(r["q75"], 1.0)
    assert approx(r["b05"], 0.890625) and approx(r["bq"], 0.5, 1e-9)
    assert approx(r["n1"], 0.841345, 1e-6)


def test_calendar_counts(spark):
    cal = calendar_dim(spark, "2020-01-01", "2026-12-31")
    assert cal.count() == 2557
    assert cal.where("is_weekend").count() == 730
    assert cal.where("is_month_end").count() == 84
    jan = cal.where("date_sk = 20200101").collect()[0]
    assert jan["day_of_week"] == 3 and jan["day_name"] == "Mittwoch" and jan["month_name"] == "Januar"


def test_calendar_names_by_locale(spark):
    de = calendar_dim(spark, "2024-03-04", "2024-03-04").collect()[0]
    en = calendar_dim(spark, "2024-03-04", "2024-03-04", locale="en").collect()[0]
    assert (de["month_name"], de["day_name"]) == ("März", "Montag")
    assert (en["month_name"], en["day_name"], en["day_of_week"]) == ("March", "Monday", 1)
    with pytest.raises(ValueError):
        calendar_dim(spark, locale="fr")


def test_age_counts_year_boundaries(spark):
    client = spark.createDataFrame([(1, "2000-12-31")], "client_sk long, date_of_birth string").withColumn(
        "date_of_birth", F.to_date("date_of_birth"))
    fact = spark.createDataFrame([], "client_sk long, contract_value decimal(18,2)")
    out = reports.age_buckets(client, fact, "2030-01-01").collect()
    assert [(r["age_group"], r["clients"], r["contracts_signed"], r["total_value_eur"]) for r in out] == \
        [("30-44", 1, 0, None)]


def test_streaks_and_first_breach(spark):
    # fourteen losses in a row on one entity, then a win
    rows = [(1, i, i <= 14) for i in range(1, 16)]
    df = spark.createDataFrame(rows, "entity long, step long, failed boolean")
    s = {r["step"]: r for r in sequences.failure_streaks(df, ["entity"], ["step"], "failed", 0.10, 2.0, 30).collect()}
    assert s[14]["streak_before"] == 13 and approx(s[14]["exposure"], 819.20)
    assert s[1]["streak_before"] == 0 and s[15]["streak_before"] == 14
    ledger = spark.createDataFrame([(1, i, d) for i, d in enumerate([500, -300, -300, 1000, -5000], 1)],
                                   "entity long, step long, delta long")
    path = sequences.ledger_path(ledger, ["entity"], ["step"], "delta")
    b = sequences.first_breach(path, ["entity"], "delta").collect()[0]
    assert b["breached"] and b["steps_survived"] == 3 and b["final_cents"] == -100
    last_loss = spark.createDataFrame([(1, 1, 100), (1, 2, -500)], "entity long, step long, delta long")
    b2 = sequences.first_breach(sequences.ledger_path(last_loss, ["entity"], ["step"], "delta"), ["entity"],
                                "delta").collect()[0]
    assert not b2["breached"] and b2["steps_survived"] == 2 and b2["final_cents"] == -400


def test_running_tally_and_mean(spark):
    df = spark.createDataFrame([(1, i, f) for i, f in enumerate([True, False, False, True], 1)],
                               "g long, t long, flag boolean")
    tally = sorted((r["t"], r["signed_before"], r["other_before"], r["trailing"]) for r in
                   sequences.running_tally(df, ["g"], ["t"], "flag", keep=["t"]).collect())
    assert tally == [(1, 0, 0, "tie"), (2, 1, 0, "other"), (3, 1, 1, "tie"), (4, 1, 2, "signed")]
    xs = df.withColumn("x", F.col("flag").cast("double"))
    mean = sorted((r["k"], r["running_rate"]) for r in sequences.running_mean(xs, ["g"], ["t"], "x").collect())
    assert [round(v, 6) for _, v in mean] == [1.0, 0.5, 0.333333, 0.5]


@pytest.mark.parametrize("buckets", [1, 3, 7, 4096])
def test_running_median_matches_brute_force(spark, buckets):
    # one value holds a third of the rows; the others repeat and include negatives
    values = [5.0 if i % 3 == 0 else float((i * 37) % 11 - 4) for i in range(1, 62)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values, 1)], "pos long, x double")
    ks = [1, 2, 3, 4, 5, 8, 13, 21, 34, 55, 60, 61]
    got = {r["k"]: r["median"] for r in sequences.running_median(df, "pos", "x", ks, buckets=buckets).collect()}
    assert sorted(got) == ks
    for k in ks:
        prefix = sorted(values[:k])
        want = (prefix[(k - 1) // 2] + prefix[k // 2]) / 2
        assert approx(got[k], want), (k, got[k], want)


def test_running_median_single_checkpoint(spark):
    df = spark.createDataFrame([(1, 2.5), (2, -1.0)], "pos long, x double")
    assert [(r["k"], r["median"]) for r in sequences.running_median(df, "pos", "x", [1]).collect()] == [(1, 2.5)]
    assert sequences.running_median(df, "pos", "x", []).count() == 0


def test_histogram_shared_bounds_and_log_scale(spark):
    df = spark.createDataFrame([("g", v) for v in (0.5, 1.0, 2.0, 3.0, 9.0, 15.0)], "g string, x double")
    fixed = sorted((r["bin"], r["count"], r["density"]) for r in
                   distributions.histogram(df, ["g"], "x", 2, bounds=(0.0, 10.0)).collect())
    assert [(b, c) for b, c, _ in fixed] == [(0, 4), (1, 1)]
    assert approx(fixed[0][2], 4 / 25) and approx(fixed[1][2], 1 / 25)
    logs = spark.createDataFrame([(v,) for v in (1.0, 10.0, 100.0, 1000.0, -1.0, 0.0)], "x double")
    out = sorted((r["bin"], r["bin_low"], r["bin_high"], r["count"]) for r in
                 distributions.histogram(logs, [], "x", 3, log10=True).collect())
    assert [c for *_, c in out] == [1, 1, 2]
    assert all(approx(a, b, 1e-9) for a, b in zip([o[1] for o in out], [1.0, 10.0, 100.0]))
    assert approx(out[-1][2], 1000.0, 1e-9)


def test_trim_and_bands_with_fixed_cuts(spark):
    df = spark.createDataFrame([("g", float(v)) for v in (1, 2, 3, 4, 5)], "g string, x double")
    report, kept = distributions.trim_tails(df, ["g"], "x", bounds=(1.0, 5.0))
    r = report.collect()[0]
    assert (r["n"], r["kept"], r["tail"], r["lower"], r["upper"]) == (5, 3, 2, 1.0, 5.0)
    assert sorted(k["x"] for k in kept.collect()) == [2.0, 3.0, 4.0]
    bands = {b["band"]: b["clients"] for b in distributions.cohort_bands(df, ["g"], "x", cuts=(2.0, 4.0)).collect()}
    assert bands == {"low": 1, "middle": 3, "high": 1}
    with pytest.raises(ValueError):
        distributions.trim_tails(df, ["g"], "x")


def test_running_mean_scale_and_known_target(spark):
    df = spark.createDataFrame([(i, f) for i, f in enumerate([True, False, True, True], 1)], "t long, hit boolean")
    out = sorted((r["k"], r["running_rate"], r["abs_error"], r["band_low"]) for r in
                 sequences.running_mean(df, [], ["t"], "hit", scale=4.0, target=3.0).collect())
    assert [round(v, 6) for _, v, _, _ in out] == [4.0, 2.0, 2.666667, 3.0]
    assert [round(e, 6) for _, _, e, _ in out] == [1.0, 1.0, 0.333333, 0.0]
    assert approx(out[3][3], 3.0 - 0.5)
    final = sorted((r["k"], r["abs_error"]) for r in sequences.running_mean(df, [], ["t"], "hit").collect())
    assert approx(final[-1][1], 0.0)


def test_pit_of_exact_quantiles_is_flat(spark):
    n = 1000
    # x_i are the exact exponential(scale 2) quantiles of (i - 0.5) / n
    xs = [-2.0 * math.log1p(-(i - 0.5) / n) for i in range(1, n + 1)]
    df = spark.createDataFrame([(v,) for v in xs], "x double")
    out = distributions.pit_uniformity(df, [], "x", "exponential", {"scale": 2.0}, bins=10).collect()
    assert sorted(r["count"] for r in out) == [100] * 10
    assert all(approx(r["density"], 1.0, 1e-9) for r in out)


def test_model_fit_curve_for_uniform_values(spark):
    df = spark.createDataFrame([((i + 0.5) / 100,) for i in range(100)] + [(None,)], "x double")
    out = sorted(distributions.model_fit_curve(df, [], "x", "uniform", bins=4, bounds=(0.0, 1.0)).collect(),
                 key=lambda r: r["bin"])
    assert [r["count"] for r in out] == [25] * 4
    assert [round(r["observed_cdf"], 9) for r in out] == [0.25, 0.5, 0.75, 1.0]
    assert all(approx(r["model_cdf"], r["observed_cdf"]) and approx(r["model_pdf"], 1.0) for r in out)
    with pytest.raises(ValueError):
        distributions.model_fit_curve(df, [], "x", "gamma")


def test_quantile_map_families(spark):
    df = spark.createDataFrame([(0.5,), (0.975,), (0.75,)], "u double")
    got = {r["u"]: r for r in distributions.quantile_map(
        distributions.quantile_map(df, "u", "normal"), "u", "cauchy", {"x0": 0.0, "gamma": 2.0}).collect()}
    assert approx(got[0.5]["normal"], 0.0, 1e-6) and approx(got[0.975]["normal"], 1.959964, 1e-5)
    assert approx(got[0.75]["cauchy"], 1.0, 1e-9)


def test_first_breach_max_steps_and_error_scaling(spark):
    # balance before each step: 0, -1 (breach at step 2 only when the run is long enough)
    rows = [("a", 1, -1), ("a", 2, -5), ("a", 3, 4)]
    df = spark.createDataFrame(rows, "g string, t long, delta long")
    path = sequences.ledger_path(df, ["g"], ["t"], "delta")
    full = sequences.first_breach(path, ["g"], "delta").collect()[0]
    assert (full["breached"], full["steps_survived"], full["final_cents"]) == (True, 1, -1)
    short = sequences.first_breach(path, ["g"], "delta", max_steps=1).collect()[0]
    assert (short["breached"], short["steps_survived"], short["final_cents"]) == (False, 1, -1)
    seq = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 3, 5, 7, 2, 2, 9], 1)], "pos long, x double")
    out = {r["size"]: r for r in sequences.error_scaling(seq, "pos", "x", [2, 3]).collect()}
    # batch means: size 2 -> 2, 6, 2 (the lone 9 is an incomplete batch); size 3 -> 3, 11/3
    assert out[2]["n_batches"] == 3 and approx(out[2]["std_of_means"], math.sqrt(32 / 9))
    assert out[3]["n_batches"] == 2 and approx(out[3]["std_of_means"], 1 / 3)
    assert approx(out[3]["scaled_reference"], math.sqrt(32 / 9) * math.sqrt(2 / 3))


def test_inequality_timeline_chosen_periods(spark):
    rows = [("q1", float(v)) for v in (1, 2, 3, 4, 10)] + [("q2", 5.0), ("q2", 5.0)]
    df = spark.createDataFrame(rows, "period string, x double")
    out = {r["period"]: r for r in inequality.inequality_timeline(df, "period", "x").collect()}
    assert approx(out["q1"]["gini"], 0.4) and out["q1"]["median"] == 3 and approx(out["q1"]["mean_over_median"], 4 / 3)
    assert approx(out["q2"]["gini"], 0.0)
    only = inequality.inequality_timeline(df, "period", "x", periods=["q2"]).collect()
    assert [r["period"] for r in only] == ["q2"]


def test_keys_and_assignment_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(f"ID-{i:03d}",) for i in (5, 3, 9, 3, 1)], "client_id string")
    keys = sorted((r["client_id"], r["new_sk"], r["new_id"]) for r in assign_keys(df.repartition(3), "client_id", "CUS-", 9).collect())
    assert keys == [("ID-001", 1, "CUS-000000001"), ("ID-003", 2, "CUS-000000002"),
                    ("ID-005", 3, "CUS-000000003"), ("ID-009", 4, "CUS-000000004")]
    ids = spark.range(2000).select(F.col("id").alias("k"))
    a = {r["k"]: r["arm"] for r in weighted_assign(ids, "k", {"A": 5, "B": 3, "C": 2}, 42).collect()}
    b = {r["k"]: r["arm"] for r in weighted_assign(ids.repartition(7), "k", {"A": 5, "B": 3, "C": 2}, 42).collect()}
    assert a == b
    share_a = sum(1 for v in a.values() if v == "A") / len(a)
    assert 0.45 < share_a < 0.55


def test_hashed_uniform_matches_python_md5(spark):
    import hashlib
    from starledger.functions.hashing import hashed_uniform
    got = spark.range(5).select("id", hashed_uniform(F.col("id"), 7).alias("u")).collect()
    for r in got:
        want = int(hashlib.md5(f"7:{r['id']}".encode()).hexdigest()[:13], 16) / 2 ** 52
        assert r["u"] == want


def test_running_medians_of_skewed_groups_match_plain_medians(spark):
    draw = random.Random(3)
    values = {"hot": [draw.choice([1.0, 2.0, draw.random() * 9]) for _ in range(3000)], "one": [5.0],
              None: [draw.random() for _ in range(70)]}
    rows = [(g, i, v) for g, vs in values.items() for i, v in enumerate(vs, 1)]
    marks = [(g, k) for g, vs in values.items() for k in {1, 2, 7, len(vs) // 2, len(vs)} if 1 <= k <= len(vs)]
    out = sequences.running_medians(spark.createDataFrame(rows, "g string, pos long, x double"), ["g"], "pos", "x",
                                    spark.createDataFrame(marks, "g string, k long"), buckets=16)
    got = {(r.g, r.k): r["median"] for r in out.collect()}
    assert set(got) == {m for m in marks if m[0] is not None}
    assert all(approx(v, statistics.median(values[g][:k]), 1e-12) for (g, k), v in got.items())


def test_count_models_of_large_and_small_counts(spark):
    ks = spark.createDataFrame([(k,) for k in (-1, 0, 1, 15, 16, 17, 18, 10_000_000)], "k long")
    got = {r.k: r for r in ks.select("k", binomial_pmf("k", 17, 0.3).alias("b"), poisson_pmf("k", 12.5).alias("p"),
                                     binomial_pmf("k", 20_000_000, 0.5).alias("large")).collect()}
    for k in (0, 1, 15, 16, 17):
        assert math.isclose(got[k].b, math.comb(17, k) * 0.3 ** k * 0.7 ** (17 - k), rel_tol=1e-12)
        assert math.isclose(got[k].p, math.exp(-12.5) * 12.5 ** k / math.factorial(k), rel_tol=1e-12)
    assert got[-1].b == got[18].b == got[-1].p == 0
    # The middle of a symmetric binomial by Stirling's series.
    assert math.isclose(got[10_000_000].large, (1 - 1 / 8e7) / math.sqrt(math.pi * 1e7), rel_tol=1e-9)


def test_causes_of_several_dimensions_each_sum_to_one(spark):
    rows = [("a", "x", True, 3), ("a", None, False, 5), ("b", "x", True, 1), ("b", "y", None, 1)]
    out = bayes.root_causes(spark.createDataFrame(rows, "p string, q string, bad boolean, w int"), ["p", "q"], F.col("bad"), "w")
    got = {(r.dimension, r.source): (r.total, r.failed, r.share, r.posterior) for r in out.collect()}
    assert got == {("p", "a"): (8, 3, 0.8, 0.75), ("p", "b"): (2, 1, 0.2, 0.25), ("q", "x"): (4, 4, 0.4, 1.0),
                   ("q", "y"): (1, 0, 0.1, 0.0), ("q", "unknown"): (5, 0, 0.5, 0.0)}


def test_beliefs_from_listed_outcomes(spark):
    ratio = bayes.log_likelihood_ratio(F.col("o"), {"no": (0.2, 0.8), "maybe": (0.5, 0.5)}, default=(0.9, 0.3))
    df = spark.createDataFrame([("no", 0.5), ("maybe", 0.5), (None, 0.5), ("no", 0.0), ("no", 1.0)], "o string, prior double")
    got = [r[0] for r in df.select(bayes.updated_belief(F.col("prior"), ratio)).collect()]
    assert all(map(approx, got, [0.2, 0.5, 0.75, 0.0, 1.0]))


def test_grouped_operators_equal_ungrouped_ones_on_each_group(spark, batting):
    draw = random.Random(11)
    rows = [(draw.choice("ab"), i // 10, i, draw.random(), draw.randint(0, 6)) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, batch long, i long, x double, k long")
    placed = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy("i")))
    two = batting.withColumn("g", F.lit("a")).unionByName(batting.withColumn("g", F.lit("b")).withColumn("trials", F.col("trials") + 9))
    cases = [
        (df, lambda d, **by: distributions.bin_count_matrix(d, "batch", "x", 4, **by)),
        (df, lambda d, **by: distributions.count_frequencies(d, "k", **by)),
        (df, lambda d, **by: distributions.count_model_fit(d, "k", 6, 0.5, **by)),
        (df, lambda d, **by: distributions.correlation_matrix(d, ["x", "k", "i"], [0, 1, 2], **by)),
        (placed, lambda d, **by: sequences.error_scaling(d, "pos", "x", [2, 5], **by)),
        (df, lambda d, **by: bayes.root_cause(d, "k", F.col("x") < 0.3, **by)),
        (two, lambda d, **by: rates.compare_strata(d, "Justice", "Jeter", **by)),
        (two, lambda d, **by: rates.pooled_rates(d, **by)),
        (two, lambda d, **by: rates.rate_decomposition(d, **by)),
    ]
    flat = lambda rows: sorted([tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows], key=str)
    for data, run in cases:
        both = run(data, by=["g"])
        for group in "ab":
            one = run(data.where(F.col("g") == group))
            assert flat(both.where(F.col("g") == group).drop("g").collect()) == flat(one.collect())
