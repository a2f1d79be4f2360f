import pytest

from starledger.plans import clients as c
from starledger.plans import loading as ld
from tests.oracle import assert_matches, duck

CASES = [
    (c, "client_book_summary", c.CLIENT_BOOK_SUMMARY_SQL),
    (c, "adviser_scorecard", c.ADVISER_SCORECARD_SQL),
    (ld, "normalize_missing", ld.NORMALIZE_MISSING_SQL),
    (ld, "conform_contracts", ld.CONFORM_CONTRACTS_SQL),
    (ld, "orphan_keys", ld.ORPHAN_KEYS_SQL),
    (ld, "client_surrogate_keys", ld.CLIENT_SURROGATE_KEYS_SQL),
    (ld, "derive_measures", ld.DERIVE_MEASURES_SQL),
    (ld, "weighted_assignment", ld.WEIGHTED_ASSIGNMENT_SQL),
    (ld, "stratified_sample", ld.STRATIFIED_SAMPLE_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[x[1] for x in CASES])
def test_matches_reference_sql(spark, table_dir, module, name, sql):
    assert_matches(getattr(module, name)(spark, table_dir), duck(table_dir), sql)
