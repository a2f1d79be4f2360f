import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from starledger.plans import ledger as ledger_plans
from starledger.plans import warehouse
from starledger.sources.versioned import read_current
from starledger.streaming import contracts as contract_streams
from starledger.streaming import ledger as ledger_streams
from starledger.streaming import state
from tests.oracle import assert_matches, duck

CASES = [
    (ledger_streams.payment_ledger_ingest, ledger_plans.CLEAN_LEDGER_SQL),
    (ledger_streams.payment_collections_stream, ledger_streams.PAYMENT_COLLECTIONS_SQL),
    (state.contract_status_stream, warehouse.CONTRACT_STATUS_SQL),
    (state.prospect_belief_stream, state.PROSPECT_BELIEF_SQL),
    (contract_streams.contract_ingest_stream, contract_streams.CONTRACT_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_final_result_matches_reference_sql(spark, table_dir, job, sql):
    root = tempfile.mkdtemp(prefix="stream-test-")
    assert_matches(job(spark, table_dir, root=root), duck(table_dir), sql)


def test_status_upsert_matches_reference_sql(spark, table_dir):
    root = tempfile.mkdtemp(prefix="upsert-test-")
    out = warehouse.contract_status_upsert(spark, table_dir, root=root)
    assert_matches(out, duck(table_dir), warehouse.CONTRACT_STATUS_SQL)
    raw = spark.read.parquet(os.path.join(table_dir, "contracts.parquet")).distinct()
    stored = read_current(spark, root, "contracts")
    assert stored.columns == raw.columns and stored.count() == raw.count()
    assert stored.drop("status").exceptAll(raw.drop("status")).isEmpty()
    status = stored.select("contract_sk", F.col("status").alias("final_status")).distinct()
    assert status.exceptAll(out.select("contract_sk", "final_status")).isEmpty()


def _split_copy(spark, src_dir, dst_dir, table, parts):
    """A copy of the input folder where one table is a folder of several shuffled files."""
    for name in os.listdir(src_dir):
        if name != f"{table}.parquet":
            os.symlink(os.path.join(src_dir, name), os.path.join(dst_dir, name))
    df = spark.read.parquet(os.path.join(src_dir, f"{table}.parquet"))
    staged = os.path.join(dst_dir, f"_{table}_staged")
    df.repartition(parts).write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    target = os.path.join(dst_dir, f"{table}.parquet")
    os.makedirs(target)
    return staged, files, target


@pytest.mark.parametrize("job,table,sql", [
    (ledger_streams.payment_ledger_ingest, "premium_payments", ledger_plans.CLEAN_LEDGER_SQL),
    (ledger_streams.payment_collections_stream, "premium_payments", ledger_streams.PAYMENT_COLLECTIONS_SQL),
    (state.contract_status_stream, "contract_updates", warehouse.CONTRACT_STATUS_SQL),
    (state.prospect_belief_stream, "consultations", state.PROSPECT_BELIEF_SQL),
    (contract_streams.contract_ingest_stream, "contracts", contract_streams.CONTRACT_INGEST_SQL),
], ids=["ledger", "collections", "status", "belief", "contracts"])
def test_stream_survives_restart_and_small_batches(spark, odd_dir, job, table, sql):
    base = tempfile.mkdtemp(prefix="stream-input-")
    staged, files, target = _split_copy(spark, odd_dir, base, table, 4)
    root = tempfile.mkdtemp(prefix="stream-state-")
    half = len(files) // 2
    for f in files[:half]:
        shutil.copy(os.path.join(staged, f), os.path.join(target, f))
    job(spark, base, root=root, max_files_per_trigger=1)
    for f in files[half:]:
        shutil.copy(os.path.join(staged, f), os.path.join(target, f))
    out = job(spark, base, root=root, max_files_per_trigger=1)
    again = job(spark, base, root=root, max_files_per_trigger=1)
    assert_matches(out, duck(odd_dir), sql)
    assert_matches(again, duck(odd_dir), sql)


PAYMENT = "payment_id long, contract_sk long, kind string, amount double, outcome string, due_date date, booked_at timestamp_ntz, " \
          "received_at timestamp_ntz, remittance string"


def test_late_payments_raise_the_late_count_of_an_emitted_day(spark):
    """Made-up payments in three deliveries: on time, past the day's allowance, and a copy of the first."""
    base, root = tempfile.mkdtemp(prefix="late-in-"), tempfile.mkdtemp(prefix="late-")
    def deliver(*rows):
        values = [(i, 1, "premium", 10.0, "paid", None, dt.datetime(2024, 1, 3), dt.datetime(2024, *received), None) for i, received in rows]
        spark.createDataFrame(values, PAYMENT).coalesce(1).write.mode("append").parquet(f"{base}/premium_payments.parquet")
        result = ledger_streams.payment_collections_stream(spark, base, root=root).collect()
        stored = ledger_streams.emitted_days(ledger_streams.BatchLog(spark, root)).collect()
        return [tuple(r)[1:] for r in result], [tuple(r)[1:] for r in stored]

    assert deliver((1, (1, 4)), (2, (1, 10))) == ([(2, 20.0, 0)], [])
    assert deliver((3, (1, 11))) == ([(2, 20.0, 1)],) * 2
    assert deliver((1, (2, 20)), (4, (2, 21))) == ([(2, 20.0, 2)],) * 2
    ledger = ledger_streams.ledger_table(spark, root)
    assert ledger.read(ledger.manifest()["periods"]).count() == 4


@pytest.mark.parametrize("job", [state.contract_status_stream, state.prospect_belief_stream], ids=lambda job: job.__name__)
def test_state_is_kept_without_a_python_call_per_key(spark, sf001, monkeypatch, job):
    plans = []
    monkeypatch.setattr(state, "run_available", lambda stream, *_, **__: plans.append(
        stream._jdf.queryExecution().analyzed().toString()))
    job(spark, sf001, root=tempfile.mkdtemp(prefix="plan-"))
    assert plans and not any("Pandas" in plan or "Python" in plan for plan in plans)


CONSULTATION = "consultation_id long, client_sk long, adviser_sk int, channel string, topic string, held_at timestamp_ntz, outcome string"


def test_belief_is_the_same_for_any_order_of_arrival(spark):
    """Made-up consultations of one client, one a file, in time order and reversed, with a copy of the first at the end."""
    outcomes = ["declined", "signed", "Declined ", None, "follow-up", "declined", "declined"]
    rows = [(i, 1, 1, "web", "pension", dt.datetime(2024, 1, i + 1), outcome) for i, outcome in enumerate(outcomes)]

    def final(order):
        base = tempfile.mkdtemp(prefix="order-in-")
        root = tempfile.mkdtemp(prefix="order-")
        for part in (order[:3], order[3:], order[:1]):
            spark.createDataFrame(part, CONSULTATION).coalesce(1).write.mode("append").parquet(f"{base}/consultations.parquet")
            result = state.prospect_belief_stream(spark, base, root=root).collect()
        return [tuple(r) for r in result]

    forwards = final(rows)
    assert forwards == final(rows[::-1])
    assert forwards[0][1] == 6 and forwards[0][3] == 6
