"""Incremental loads of small made-up master and contract rows."""

import datetime as dt
import tempfile

import pytest

from starledger.plans.deliveries import apply_delivery, compare_versions
from starledger.sources import versioned
from starledger.sources.tables import RAW_SCHEMAS


def rows(spark, advisers=(), products=(), clients=(), contracts=()):
    """Raw tables with the given keys; contracts are (contract, adviser, client, product)."""
    day = dt.date(1990, 1, 1)
    made = {
        "dim_adviser": [(k, f"ADV-{k}", "A", "B", "Nord", "Senior", day, 1) for k in advisers],
        "dim_product": [(k, f"PRD-{k}", "P", "Pension", "X", "Low") for k in products],
        "dim_client": [(k, f"CL-{k}", name, "D", day, None, "Bonn", "Germany", "Web") for k, name in clients],
        "fact_contracts": [(k, f"C-{k}", a, c, p, 20240105, 100.0, 5.0, float("nan"), 12, " active") for k, a, c, p in contracts],
    }
    raw = dict(zip(made, ("adviser_roster", "product_catalog", "client_profiles", "contracts")))
    return {name: spark.createDataFrame(data, RAW_SCHEMAS[raw[name]]) for name, data in made.items()}


def test_deliveries_release_withdraw_and_repeat(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    first = apply_delivery(spark, root, rows(spark, [1], [1], [(1, "Ann"), (2, "Bea")], [(1, 1, 1, 1), (2, 1, 3, 1), (3, 1, 2, 1)]))
    # Client 3 comes late; another row claims the key of client 2, whose contract loses its master.
    later = rows(spark, clients=[(3, "Cyd"), (2, "Eve")], contracts=[(4, 1, 1, 1)])
    second = apply_delivery(spark, root, {name: later[name] for name in ("dim_client", "fact_contracts")})
    got = {r.table_name: tuple(r)[1:] for r in compare_versions(spark, root, first, second).collect()}
    assert got == {"dim_adviser": (1, 0, 0, 0, 1), "dim_product": (1, 0, 0, 0, 1), "dim_client": (2, 1, 0, 1, 2),
                   "fact_contracts": (2, 2, 1, 1, 3)}
    third = apply_delivery(spark, root, later)
    again = compare_versions(spark, root, second, third).collect()
    assert all(r.added == r.withdrawn == 0 for r in again)
    held = versioned.read_current(spark, root, "quarantine_fact_contracts").collect()
    assert [(r.contract_sk, r.broken_rule) for r in held] == [(3, "foreign_key:client_sk")]


def test_first_delivery_must_be_whole(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    with pytest.raises(ValueError, match="every table"):
        apply_delivery(spark, root, {"dim_client": rows(spark)["dim_client"]})
    with pytest.raises(ValueError, match="dim_other"):
        apply_delivery(spark, root, {"dim_other": rows(spark)["dim_client"]})
    assert versioned.current_version(spark, root) is None
