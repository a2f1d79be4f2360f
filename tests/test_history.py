"""Latest earlier rows, as-of joins and the jobs built on them."""

import random

import pytest
from pyspark.sql import functions as F

from starledger.operators.asof import asof_join, latest_earlier
from starledger.plans import history
from tests.oracle import assert_matches, duck


@pytest.mark.parametrize("name,sql", [("contract_status_history", history.CONTRACT_STATUS_HISTORY_SQL),
                                      ("signing_attribution", history.SIGNING_ATTRIBUTION_SQL),
                                      ("contract_persistency", history.CONTRACT_PERSISTENCY_SQL)])
def test_job_matches_reference_sql(spark, table_dir, name, sql):
    assert assert_matches(getattr(history, name)(spark, table_dir), duck(table_dir), sql) > 0


@pytest.fixture(scope="module")
def events(spark):
    """One group with most rows, so that it spans many partitions; a NULL group; marked rows are rare."""
    draw = random.Random(7)
    rows = [(draw.choice(["hot"] * 8 + ["a", None]), i, draw.random() < 0.01, f"v{i}") for i in range(4000)]
    return rows, spark.createDataFrame(rows, "g string, t int, marked boolean, v string").repartition(5)


def test_latest_marked_row_crosses_partitions(events):
    rows, df = events
    last, wanted = {}, {}
    for g, t, marked, v in rows:
        wanted[t] = last.get(g)
        if marked:
            last[g] = v
    got = {r.t: r.latest and r.latest.v for r in latest_earlier(df, ["g"], ["t"], ["v"], F.col("marked")).collect()}
    assert got == wanted and len(set(wanted.values())) > 10


def test_lead_and_empty_input(events, spark):
    rows, df = events
    following, wanted = {}, {}
    for g, t, _, _ in reversed(rows):
        wanted[t] = following.get(g)
        following[g] = t
    got = {r.t: r.latest and r.latest.t for r in latest_earlier(df, ["g"], [F.desc("t")], ["t"]).collect()}
    assert got == wanted
    assert latest_earlier(df.limit(0), ["g"], ["t"], ["v"]).count() == 0


@pytest.mark.parametrize("inclusive,wanted", [(True, {1: "late", 2: None, 3: None, 4: None, 5: "old"}),
                                              (False, {1: "old", 2: None, 3: None, 4: None, 5: "old"})])
def test_asof_join_of_ties_and_missing_keys(spark, inclusive, wanted):
    left = spark.createDataFrame([(1, "a", 10), (2, "b", 10), (3, None, 10), (4, "a", None), (5, "a", 9)], "id int, g string, at int")
    right = spark.createDataFrame([("a", 3, 1, "old"), ("a", 10, 1, "early"), ("a", 10, 2, "late"), (None, 1, 1, "x"),
                                   ("a", None, 9, "y"), ("c", 1, 1, "z")], "g string, since int, n int, v string")
    out = asof_join(left, right, ["g"], "at", "since", ["v"], order=["n"], inclusive=inclusive)
    assert {r.id: r.match and r.match.v for r in out.collect()} == wanted
