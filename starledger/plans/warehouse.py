"""Warehouse loads: full refresh with quarantine, reconciliation, report refresh, CSV export, status merge.

Published sets live under a root folder (by default in the session's shared
work folder) and are replaced all together (see ``sources.versioned``).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.calendar import calendar_dim
from starledger.functions.cleaning import canon_status, trim_space
from starledger.operators import load, reports
from starledger.plans.common import tables
from starledger.plans.warehouse_spec import SOURCES
from starledger.session import durable_root
from starledger.sources import versioned
from starledger.sources.csv import read_csv, write_csv
from starledger.sources.tables import RAW_SCHEMAS, table_path

REPORTS_AS_OF = "2026-12-31"


def stored_status(c) -> F.Column:
    """Status trimmed, first letter upper-case and the rest lower-case."""
    s = trim_space(c)
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substr(s, F.lit(2))))


def conform(raw: DataFrame, published: str) -> DataFrame:
    spec = SOURCES[published][1]
    if published == "dim_adviser":
        raw = raw.withColumn("is_active", F.col("is_active") != 0)
    if published == "fact_contracts":
        raw = raw.withColumn("status", stored_status("status"))
    return load.conform_schema(raw, spec)


def _flag_rules(df: DataFrame, published: str, masters: dict[str, DataFrame] | None = None) -> DataFrame:
    """Add ``broken_rule``: the first declared rule a row breaks, or NULL."""
    spec = SOURCES[published][1]
    checks = []
    for c in spec.columns:
        if not c.nullable:
            checks.append((F.col(c.name).isNull(), f"not_null:{c.name}"))
    for c in spec.columns:
        if c.max_length is not None:
            checks.append((F.char_length(F.col(c.name)) > c.max_length, f"max_length:{c.name}"))
    flagged = df
    for rule, key in ([("primary_key", spec.primary_key)] if spec.primary_key else []) + [("unique", u) for u in spec.unique]:
        clash = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                 .where(F.col("_n") > 1).select(key, F.lit(True).alias(f"_clash_{key}")))
        flagged = flagged.join(clash, key, "left")
        checks.append((F.coalesce(F.col(f"_clash_{key}"), F.lit(False)), f"{rule}:{key}"))
    for fk, master in (masters or {}).items():
        known = master.select(F.col(master.columns[0]).alias(fk)).distinct().withColumn(f"_known_{fk}", F.lit(True))
        flagged = flagged.join(known, fk, "left")
        checks.append((F.col(f"_known_{fk}").isNull(), f"foreign_key:{fk}"))
    rule = None
    for cond, name in checks:
        cond = F.coalesce(cond, F.lit(False))
        rule = F.when(cond, F.lit(name)) if rule is None else rule.when(cond, F.lit(name))
    out = flagged.withColumn("broken_rule", rule if rule is not None else F.lit(None).cast("string"))
    return out.select(*df.columns, "broken_rule")


def refresh_warehouse(spark: SparkSession, base_path: str, root: str | None = None) -> str:
    """Rebuild and publish the star; returns the published version.

    Fails before writing anything if an input is missing.  Dimensions are
    written first, the fact is validated against the written dimensions,
    quarantined rows are written with their broken rule, and only then does
    the new version become current.
    """
    root = root or durable_root(spark, "warehouse", base_path)
    missing = [raw for raw, _ in SOURCES.values() if not versioned.exists(spark, table_path(base_path, raw))]
    if missing:
        raise FileNotFoundError(f"missing warehouse inputs: {', '.join(missing)}")
    t = tables(spark, base_path)
    return publish_star(spark, root, {name: conform(getattr(t, raw), name) for name, (raw, _) in SOURCES.items()})


def publish_star(spark: SparkSession, root: str, rows: dict[str, DataFrame]) -> str:
    """Publish conformed rows as one version: those that break no rule, the others in quarantine."""
    writer = versioned.VersionWriter(spark, root)
    published: dict[str, DataFrame] = {}
    for name in ("dim_adviser", "dim_product", "dim_client"):
        published[name] = _write_split(writer, name, _flag_rules(rows[name].distinct(), name))
    published["dim_date"] = writer.write("dim_date", calendar_dim(spark))
    masters = {"adviser_sk": published["dim_adviser"], "client_sk": published["dim_client"],
               "product_sk": published["dim_product"], "signing_date_sk": published["dim_date"]}
    _write_split(writer, "fact_contracts", _flag_rules(rows["fact_contracts"].distinct(), "fact_contracts", masters))
    return writer.commit()


def _write_split(writer: versioned.VersionWriter, name: str, flagged: DataFrame) -> DataFrame:
    """Write the rows that break no rule as ``name`` and the rest as ``quarantine_<name>``.

    The flagged rows are kept (memory, then disk) while both tables are
    written, so the checks run once rather than once per output; a lost
    block is recomputed from its lineage.
    """
    flagged = flagged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = writer.write(name, flagged.where(F.col("broken_rule").isNull()).drop("broken_rule"))
        writer.write(f"quarantine_{name}", flagged.where(F.col("broken_rule").isNotNull()))
    finally:
        flagged.unpersist()
    return accepted


PUBLISHED = ["dim_adviser", "dim_product", "dim_client", "dim_date", "fact_contracts"]


def _published_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows in each current table, and rows held back from it because they break a rule."""
    out = None
    for name in PUBLISHED:
        table = versioned.read_current(spark, root, name).select(F.lit(0).alias("_held"))
        if name in SOURCES:
            table = table.unionByName(versioned.read_current(spark, root, f"quarantine_{name}").select(F.lit(1).alias("_held")))
        part = table.agg(F.count_if(F.col("_held") == 0).alias("loaded_rows"), F.count_if(F.col("_held") == 1).alias("quarantined_rows"))
        part = part.select(F.lit(name).alias("table_name"), "loaded_rows", "quarantined_rows")
        out = part if out is None else out.unionByName(part)
    return out


def _source_counts(spark: SparkSession, base_path: str) -> DataFrame:
    t = tables(spark, base_path)
    out = calendar_dim(spark).agg(F.count(F.lit(1)).alias("source_rows")).select(
        F.lit("dim_date").alias("table_name"), "source_rows")
    for name, (raw, _) in SOURCES.items():
        part = getattr(t, raw).agg(F.count(F.lit(1)).alias("source_rows")).select(
            F.lit(name).alias("table_name"), "source_rows")
        out = out.unionByName(part)
    return out


def warehouse_full_refresh(spark: SparkSession, base_path: str, root: str | None = None) -> DataFrame:
    """Rebuild the star and report rows read, published and held back per table; the rest were repeats."""
    root = root or durable_root(spark, "warehouse", base_path)
    refresh_warehouse(spark, base_path, root)
    counts = _source_counts(spark, base_path).join(_published_counts(spark, root), "table_name")
    return counts.select("table_name", "source_rows", "loaded_rows", "quarantined_rows")


def load_reconciliation(spark: SparkSession, base_path: str, root: str | None = None) -> DataFrame:
    """Input row counts beside the counts read back from the published star."""
    root = root or durable_root(spark, "warehouse", base_path)
    refresh_warehouse(spark, base_path, root)
    t = tables(spark, base_path)
    sources = {name: getattr(t, raw) for name, (raw, _) in SOURCES.items()}
    targets = {name: versioned.read_current(spark, root, name) for name in SOURCES}
    return load.reconcile_counts(sources, targets)


def star_reports(fact: DataFrame, adviser: DataFrame, product: DataFrame, client: DataFrame,
                 calendar: DataFrame) -> dict[str, DataFrame]:
    """The ten reports over a published star."""
    return {
        "book_snapshot": reports.book_snapshot(fact),
        "revenue_by_category": reports.revenue_by_category(fact, product),
        "top_advisers": reports.top_advisers(fact, adviser, n=10),
        "monthly_ytd": reports.monthly_ytd(fact, calendar),
        "age_buckets": reports.age_buckets(client, fact, as_of=REPORTS_AS_OF),
        "quarter_over_quarter": reports.quarter_over_quarter(fact, calendar),
        "status_mix": reports.status_mix(fact, product),
        "weekend_share": reports.weekend_share(fact, product, calendar),
        "clean_record_advisers": reports.clean_record(adviser, fact, F.col("status") == "Cancelled"),
        "top_products_per_region": reports.top_products_per_region(fact, adviser, product, n=3),
    }


def warehouse_report_refresh(spark: SparkSession, base_path: str, root: str | None = None,
                             reports_root: str | None = None) -> DataFrame:
    """Run the ten reports over the freshly published star and publish them as one set."""
    root = root or durable_root(spark, "warehouse", base_path)
    reports_root = reports_root or durable_root(spark, "warehouse_reports", base_path)
    refresh_warehouse(spark, base_path, root)
    r = lambda n: versioned.read_current(spark, root, n)
    outputs = star_reports(r("fact_contracts"), r("dim_adviser"), r("dim_product"), r("dim_client"), r("dim_date"))
    writer = versioned.VersionWriter(spark, reports_root)
    counts = None
    for name, df in outputs.items():
        back = writer.write(name, df)
        part = back.agg(F.count(F.lit(1)).alias("rows_written")).select(F.lit(name).alias("report_name"), "rows_written")
        counts = part if counts is None else counts.unionByName(part)
    writer.commit()
    return counts


EXPORT_TABLES = ["adviser_roster", "product_catalog", "client_profiles", "contracts"]


def star_csv_export(spark: SparkSession, base_path: str, root: str | None = None) -> DataFrame:
    """Export the four warehouse inputs as headed CSV and check a declared-schema read gives them back."""
    root = root or durable_root(spark, "csv_export", base_path)
    t = tables(spark, base_path)
    parts = []
    for name in EXPORT_TABLES:
        data = load.normalize_missing(getattr(t, name))
        path = f"{root.rstrip('/')}/{name}"
        write_csv(data, path)
        back = read_csv(spark, path, RAW_SCHEMAS[name])
        for side, df in (("written", data), ("read", back), ("lost", data.exceptAll(back))):
            parts.append(df.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(name).alias("table_name"), F.lit(side).alias("side"), "n"))
    out = load.stack_counts(parts, {"written": "rows_written", "read": "rows_read_back", "lost": "mismatched_rows"})
    return out.select("table_name", "rows_written", "rows_read_back", "mismatched_rows")


def base_statuses(contracts: DataFrame) -> DataFrame:
    """``contract_sk, base_status``: the contract's own status, NULL where its rows disagree."""
    base = contracts.distinct().select("contract_sk", canon_status("status").alias("_s")).groupBy("contract_sk").agg(
        F.count_distinct(F.coalesce(F.col("_s"), F.lit("\u0000"))).alias("_variants"), F.max("_s").alias("_s"))
    return base.select("contract_sk", F.when(F.col("_variants") == 1, F.col("_s")).alias("base_status"))


def merge_status_updates(contracts: DataFrame, updates: DataFrame):
    """Current status per known contract from its latest change by business time.

    Returns (merged, rejected): one row per contract of the base, and the
    distinct updates whose contract is unknown.  Each side is reduced to one
    row per contract before the join.
    """
    base = base_statuses(contracts)
    # Rows that share an update_id are copies of one change.
    distinct_updates = updates.dropDuplicates(["update_id"])
    latest = distinct_updates.groupBy("contract_sk").agg(
        F.max(F.struct("changed_at", "update_id", canon_status("new_status").alias("status"))).alias("_l"),
        F.count(F.lit(1)).alias("n_updates"))
    merged = base.join(latest, "contract_sk", "left").select(
        "contract_sk",
        F.when(F.col("_l").isNotNull(), F.col("_l.status")).otherwise(F.col("base_status")).alias("final_status"),
        F.col("_l.changed_at").alias("last_changed_at"),
        F.coalesce("n_updates", F.lit(0)).cast("long").alias("n_updates"))
    rejected = distinct_updates.join(base.select("contract_sk"), "contract_sk", "left_anti")
    return merged, rejected


def contract_status_upsert(spark: SparkSession, base_path: str, root: str | None = None) -> DataFrame:
    """Merge the status feed into the contract table and publish it with the rejected updates.

    ``contracts`` is the contract table with every column and its current
    status, ``contract_status`` the returned summary per contract.
    """
    root = root or durable_root(spark, "contract_status", base_path)
    t = tables(spark, base_path)
    merged, rejected = merge_status_updates(t.contracts, t.contract_updates)
    writer = versioned.VersionWriter(spark, root)
    out = writer.write("contract_status", merged)
    current = out.select(F.col("contract_sk").alias("_sk"), "final_status")
    writer.write("contracts", t.contracts.distinct().join(current, F.col("contract_sk").eqNullSafe(F.col("_sk")))
                 .withColumn("status", F.col("final_status")).select(*t.contracts.columns))
    writer.write("rejected_updates", rejected)
    writer.commit()
    return out


# Reference SQL (DuckDB): the merged status per known contract.
CONTRACT_STATUS_SQL = """
WITH canon AS (
  SELECT contract_sk,
         CASE lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) WHEN 'active' THEN 'Active'
              WHEN 'completed' THEN 'Completed' WHEN 'cancelled' THEN 'Cancelled' END AS s
  FROM (SELECT DISTINCT * FROM contracts)
), base AS (
  SELECT contract_sk, CASE WHEN count(DISTINCT coalesce(s, '?')) = 1 THEN any_value(s) END AS base_status
  FROM canon GROUP BY 1
), u AS (
  SELECT DISTINCT update_id, contract_sk, changed_at,
         CASE lower(regexp_replace(new_status, '^\\s+|\\s+$', '', 'g')) WHEN 'active' THEN 'Active'
              WHEN 'completed' THEN 'Completed' WHEN 'cancelled' THEN 'Cancelled' END AS s
  FROM contract_updates
), latest AS (
  SELECT contract_sk, arg_max(s, (changed_at, update_id)) AS s, max(changed_at) AS last_changed_at, count(*) AS n
  FROM u GROUP BY 1
)
SELECT b.contract_sk, CASE WHEN l.contract_sk IS NOT NULL THEN l.s ELSE b.base_status END AS final_status,
       l.last_changed_at, coalesce(l.n, 0) AS n_updates
FROM base b LEFT JOIN latest l USING (contract_sk)
"""

STAR_CSV_EXPORT_SQL = """
SELECT 'adviser_roster' AS table_name, count(*) AS rows_written, count(*) AS rows_read_back, 0 AS mismatched_rows FROM adviser_roster
UNION ALL SELECT 'product_catalog', count(*), count(*), 0 FROM product_catalog
UNION ALL SELECT 'client_profiles', count(*), count(*), 0 FROM client_profiles
UNION ALL SELECT 'contracts', count(*), count(*), 0 FROM contracts
"""


def _clash(table: str, key: str) -> str:
    return f"{key} IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"


# Reference SQL (DuckDB): rows read, published and held back by the full refresh.
WAREHOUSE_FULL_REFRESH_SQL = f"""
WITH adv AS (
  SELECT DISTINCT adviser_sk, adviser_id, first_name, last_name, region, experience_level, hire_date,
         is_active <> 0 AS is_active FROM adviser_roster
), adv_ok AS (
  SELECT * FROM adv WHERE adviser_sk IS NOT NULL AND adviser_id IS NOT NULL AND first_name IS NOT NULL
    AND last_name IS NOT NULL AND region IS NOT NULL AND experience_level IS NOT NULL AND hire_date IS NOT NULL
    AND is_active IS NOT NULL AND length(adviser_id) <= 20 AND length(first_name) <= 50 AND length(last_name) <= 50
    AND length(region) <= 50 AND length(experience_level) <= 20
    AND NOT {_clash('adv', 'adviser_sk')} AND NOT {_clash('adv', 'adviser_id')}
), prd AS (SELECT DISTINCT * FROM product_catalog),
prd_ok AS (
  SELECT * FROM prd WHERE product_sk IS NOT NULL AND product_id IS NOT NULL AND product_name IS NOT NULL
    AND product_category IS NOT NULL AND provider IS NOT NULL AND risk_level IS NOT NULL
    AND length(product_id) <= 20 AND length(product_name) <= 100 AND length(product_category) <= 40
    AND length(provider) <= 80 AND length(risk_level) <= 20
    AND NOT {_clash('prd', 'product_sk')} AND NOT {_clash('prd', 'product_id')}
), cli AS (SELECT DISTINCT * FROM client_profiles),
cli_ok AS (
  SELECT * FROM cli WHERE client_sk IS NOT NULL AND client_id IS NOT NULL AND first_name IS NOT NULL
    AND last_name IS NOT NULL AND date_of_birth IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL
    AND acquisition_channel IS NOT NULL AND length(client_id) <= 20 AND length(first_name) <= 50
    AND length(last_name) <= 50 AND length(city) <= 80 AND length(country) <= 50 AND length(acquisition_channel) <= 30
    AND coalesce(length(gender), 0) <= 10
    AND NOT {_clash('cli', 'client_sk')} AND NOT {_clash('cli', 'client_id')}
), cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_sk
  FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '2020-01-01', DATE '2027-01-01', INTERVAL 1 DAY))
), fct AS (
  SELECT DISTINCT contract_sk, contract_id, adviser_sk, client_sk, product_sk, signing_date_sk,
         TRY_CAST(contract_value AS DECIMAL(18,2)) AS contract_value, TRY_CAST(commission AS DECIMAL(18,2)) AS commission,
         TRY_CAST(premium_monthly AS DECIMAL(18,2)) AS premium_monthly, duration_months,
         upper(substr(regexp_replace(status, '^\\s+|\\s+$', '', 'g'), 1, 1))
           || lower(substr(regexp_replace(status, '^\\s+|\\s+$', '', 'g'), 2)) AS status
  FROM contracts
), fct_ok AS (
  SELECT * FROM fct WHERE contract_sk IS NOT NULL AND contract_id IS NOT NULL AND adviser_sk IS NOT NULL
    AND client_sk IS NOT NULL AND product_sk IS NOT NULL AND signing_date_sk IS NOT NULL AND contract_value IS NOT NULL
    AND commission IS NOT NULL AND duration_months IS NOT NULL AND status IS NOT NULL
    AND length(contract_id) <= 30 AND length(status) <= 20
    AND NOT {_clash('fct', 'contract_sk')} AND NOT {_clash('fct', 'contract_id')}
    AND adviser_sk IN (SELECT adviser_sk FROM adv_ok) AND client_sk IN (SELECT client_sk FROM cli_ok)
    AND product_sk IN (SELECT product_sk FROM prd_ok) AND signing_date_sk IN (SELECT date_sk FROM cal)
), counts AS (
  SELECT 'dim_adviser' AS table_name, (SELECT count(*) FROM adviser_roster) AS source_rows,
         (SELECT count(*) FROM adv) AS different_rows, (SELECT count(*) FROM adv_ok) AS loaded_rows
  UNION ALL SELECT 'dim_product', (SELECT count(*) FROM product_catalog), (SELECT count(*) FROM prd), (SELECT count(*) FROM prd_ok)
  UNION ALL SELECT 'dim_client', (SELECT count(*) FROM client_profiles), (SELECT count(*) FROM cli), (SELECT count(*) FROM cli_ok)
  UNION ALL SELECT 'dim_date', (SELECT count(*) FROM cal), (SELECT count(*) FROM cal), (SELECT count(*) FROM cal)
  UNION ALL SELECT 'fact_contracts', (SELECT count(*) FROM contracts), (SELECT count(*) FROM fct), (SELECT count(*) FROM fct_ok)
)
SELECT table_name, source_rows, loaded_rows, different_rows - loaded_rows AS quarantined_rows FROM counts
"""
