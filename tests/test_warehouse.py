import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starledger.plans import loading, warehouse
from starledger.sources import versioned
from tests.oracle import assert_matches, duck


def test_constraint_check_matches_reference_sql(spark, table_dir):
    got = loading.contract_constraint_check(spark, table_dir)
    assert_matches(got, duck(table_dir), loading.CONTRACT_CONSTRAINT_CHECK_SQL)


def test_full_refresh_counts_match_reference_sql(spark, table_dir):
    root = tempfile.mkdtemp(prefix="wh-")
    got = warehouse.warehouse_full_refresh(spark, table_dir, root=root)
    assert_matches(got, duck(table_dir), warehouse.WAREHOUSE_FULL_REFRESH_SQL)


def test_repeats_are_not_quarantined_and_long_genders_are(spark, odd_dir):
    """The client table is replaced by small made-up rows: one repeated, one with an overlong gender, one clean."""
    base = tempfile.mkdtemp(prefix="wh-in-")
    for name in os.listdir(odd_dir):
        if name != "client_profiles.parquet":
            os.symlink(os.path.join(odd_dir, name), os.path.join(base, name))
    clients = spark.read.parquet(f"{odd_dir}/client_profiles.parquet")
    row = clients.where("date_of_birth IS NOT NULL AND country IS NOT NULL").limit(1)
    named = lambda k, gender: row.withColumn("client_sk", F.lit(k).cast("long")).withColumn(
        "client_id", F.lit(f"CL-{k}")).withColumn("gender", F.lit(gender))
    made = named(1, "Female").unionByName(named(1, "Female")).unionByName(named(2, "x" * 11)).unionByName(named(3, None))
    made.write.parquet(f"{base}/client_profiles.parquet")
    counts = {r.table_name: r for r in warehouse.warehouse_full_refresh(spark, base, root=tempfile.mkdtemp(prefix="wh-")).collect()}
    assert tuple(counts["dim_client"])[1:] == (4, 2, 1)
    rules = loading.contract_constraint_check(spark, base).where("rule = 'max_length' AND column_name = 'gender'").collect()
    assert [(r.table_name, r.violations) for r in rules] == [("client_profiles", 1)]


def test_rerun_publishes_identical_tables_and_keeps_old_version(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="wh-")
    first = warehouse.refresh_warehouse(spark, odd_dir, root)
    before = versioned.read_current(spark, root, "fact_contracts")
    second = warehouse.refresh_warehouse(spark, odd_dir, root)
    after = versioned.read_current(spark, root, "fact_contracts")
    assert first != second
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
    old = spark.read.parquet(f"{root}/versions/{first}/fact_contracts")
    assert old.count() == after.count()


def test_missing_input_fails_before_writing(spark, odd_dir):
    partial = tempfile.mkdtemp(prefix="wh-in-")
    for name in os.listdir(odd_dir):
        if name != "product_catalog.parquet":
            os.symlink(os.path.join(odd_dir, name), os.path.join(partial, name))
    root = tempfile.mkdtemp(prefix="wh-")
    with pytest.raises(FileNotFoundError):
        warehouse.refresh_warehouse(spark, partial, root)
    assert not os.path.exists(os.path.join(root, "versions"))
    assert versioned.current_version(spark, root) is None


def test_failed_publish_leaves_previous_version_readable(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="wh-")
    good = warehouse.refresh_warehouse(spark, odd_dir, root)
    writer = versioned.VersionWriter(spark, root)
    writer.write("dim_adviser", spark.range(3))
    # the run stops before commit: the old set stays current
    assert versioned.current_version(spark, root) == good
    assert versioned.read_current(spark, root, "dim_adviser").count() > 0


def test_quarantine_rows_carry_their_rule(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="wh-")
    version = warehouse.refresh_warehouse(spark, odd_dir, root)
    q = spark.read.parquet(f"{root}/versions/{version}/quarantine_fact_contracts")
    assert q.where(F.col("broken_rule").isNull()).count() == 0
    published = versioned.read_current(spark, root, "fact_contracts")
    assert published.groupBy("contract_sk").count().where("count > 1").count() == 0
    statuses = {r["status"] for r in published.select("status").distinct().collect()}
    assert statuses <= {"Active", "Completed", "Cancelled"} | {s for s in statuses if s and s[0].isupper()}


def test_report_refresh_writes_each_report(spark, odd_dir):
    out = {r["report_name"]: r["rows_written"] for r in warehouse.warehouse_report_refresh(
        spark, odd_dir, root=tempfile.mkdtemp(prefix="wh-"), reports_root=tempfile.mkdtemp(prefix="rp-")).collect()}
    assert len(out) == 10 and out["book_snapshot"] == 1
    assert out["age_buckets"] <= 4 and out["top_advisers"] <= 10


def test_csv_export_round_trip_is_exact(spark, table_dir):
    got = warehouse.star_csv_export(spark, table_dir, root=tempfile.mkdtemp(prefix="csv-"))
    assert_matches(got, duck(table_dir), warehouse.STAR_CSV_EXPORT_SQL)


def test_load_reconciliation_agrees_with_refresh(spark, odd_dir):
    rec = {r["table_name"]: r for r in warehouse.load_reconciliation(spark, odd_dir, root=tempfile.mkdtemp()).collect()}
    ref = {r["table_name"]: r for r in warehouse.warehouse_full_refresh(spark, odd_dir, root=tempfile.mkdtemp()).collect()}
    assert set(rec) == {"dim_adviser", "dim_product", "dim_client", "fact_contracts"}
    for name, r in rec.items():
        assert r["target_rows"] == ref[name]["loaded_rows"]
        assert r["matches"] == (r["difference"] == 0)
