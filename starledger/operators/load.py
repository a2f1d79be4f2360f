"""Loading operators: missing values, conforming, constraint checks, keys and sampling."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.functions.hashing import hashed_uniform
from starledger.operators.ordered import rank_rows


def normalize_missing(df: DataFrame) -> DataFrame:
    """NaN becomes NULL in every float and double column; nothing else changes."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


@dataclass
class ColumnSpec:
    name: str
    data_type: str
    nullable: bool = False
    max_length: int | None = None
    default: object = None


@dataclass
class TableSpec:
    """Declared shape and rules of one warehouse table."""

    name: str
    columns: list[ColumnSpec]
    primary_key: str | None = None
    unique: list[str] = field(default_factory=list)

    def column(self, name: str) -> ColumnSpec:
        return next(c for c in self.columns if c.name == name)


def conform_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast to the declared types in declared order; NaN to NULL before casting.

    Decimal casts round half-up.  A declared column missing from the input
    is added with its default; an explicit NULL stays NULL.
    """
    present = set(df.columns)
    out = []
    for c in spec.columns:
        if c.name in present:
            src = F.col(c.name)
            if isinstance(df.schema[c.name].dataType, (T.DoubleType, T.FloatType)):
                src = F.when(~F.isnan(src), src)
            out.append(src.cast(c.data_type).alias(c.name))
        else:
            out.append(F.lit(c.default).cast(c.data_type).alias(c.name))
    return df.select(*out)


def _missing(df: DataFrame, name: str) -> Column:
    col = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def check_constraints(df: DataFrame, spec: TableSpec, table_name: str | None = None) -> DataFrame:
    """Violations per declared rule: rows for not_null and max_length, duplicated key values for keys.

    Row rules are one aggregate pass; each key rule is a grouped count.
    Every declared rule gets a row, 0 included.
    """
    name = table_name or spec.name
    row_rules = []
    for c in spec.columns:
        if c.name not in df.columns:
            continue
        if not c.nullable:
            row_rules.append(("not_null", c.name, F.count_if(_missing(df, c.name))))
        if c.max_length is not None:
            row_rules.append(("max_length", c.name, F.count_if(F.char_length(F.col(c.name)) > c.max_length)))
    parts = []
    if row_rules:
        agg = df.agg(*[expr.alias(f"_r{i}") for i, (_, _, expr) in enumerate(row_rules)])
        stack = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"),
                                   F.col(f"_r{i}").cast("long").alias("violations"))
                          for i, (rule, col, _) in enumerate(row_rules)])
        parts.append(agg.select(F.explode(stack).alias("s")).select("s.*"))
    keys = ([("primary_key", spec.primary_key)] if spec.primary_key else []) + [("unique", u) for u in spec.unique]
    for rule, key in keys:
        dup = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
               .agg(F.count_if(F.col("_n") > 1).cast("long").alias("violations")))
        parts.append(dup.select(F.lit(rule).alias("rule"), F.lit(key).alias("column_name"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(name).alias("table_name"), "rule", "column_name", "violations")


def find_orphans(fact: DataFrame, foreign_keys: list[tuple[str, DataFrame | Column]]) -> DataFrame:
    """Fact key values with no master row, per foreign key, with the fact rows holding them.

    Each key is counted per value first (a partial aggregate), so the anti
    join meets one row per distinct value.  A key may also be checked by a
    validity expression instead of a master table (a calendar key).
    """
    parts = []
    for name, ref in foreign_keys:
        counts = fact.where(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias("fact_rows"))
        if isinstance(ref, Column):
            missing = counts.where(~ref)
        else:
            missing = counts.join(ref.select(F.col(ref.columns[0]).alias(name)).distinct(), name, "left_anti")
        parts.append(missing.select(F.lit(name).alias("foreign_key"), F.col(name).cast("long").alias("key_value"),
                                    "fact_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assign_keys(df: DataFrame, order: str, prefix: str, width: int, key_col: str = "new_sk",
                id_col: str = "new_id") -> DataFrame:
    """Gap-free keys 1..n over distinct ``order`` values (binary order) and zero-padded business keys."""
    values = df.select(order).where(F.col(order).isNotNull()).distinct()
    ranked = rank_rows(values, [], [order], label="keys")
    return ranked.rows.select(order, F.col("rank").alias(key_col),
                              F.format_string(f"{prefix}%0{width}d", F.col("rank")).alias(id_col))


def stack_counts(parts: list[DataFrame], sides: dict[str, str]) -> DataFrame:
    """One row per table from (table_name, side, n) count rows, one column per side."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("table_name").agg(
        *[F.sum(F.when(F.col("side") == side, F.col("n"))).cast("long").alias(col) for side, col in sides.items()])


def reconcile_counts(sources: dict[str, DataFrame], targets: dict[str, DataFrame]) -> DataFrame:
    """Row count per table before and after a load, side by side."""
    parts = []
    for name, src in sources.items():
        parts.append(src.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), F.lit("source").alias("side"), "n"))
        parts.append(targets[name].agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), F.lit("target").alias("side"), "n"))
    out = stack_counts(parts, {"source": "source_rows", "target": "target_rows"})
    diff = F.col("source_rows") - F.col("target_rows")
    return out.select("table_name", "source_rows", "target_rows", diff.alias("difference"), (diff == 0).alias("matches"))


def derive_measures(facts: DataFrame, rules: list[tuple[str, float, bool]], category: str, value: str, duration: str,
                    factor: str | None = None) -> DataFrame:
    """``facts`` with ``standard_commission`` and ``premium_monthly``, half-up to cents.

    A rule is (category, commission rate, whether a monthly premium is due).
    The commission is value x rate, times the ``factor`` column where one is
    named; the premium is value / duration, and NULL for categories paid at
    once or a duration of 0.  Facts whose category has no rule are left out.
    """
    listed = facts.sparkSession.createDataFrame(rules, "_category string, _rate double, _monthly boolean")
    joined = facts.join(F.broadcast(listed), F.col(category) == F.col("_category"))
    worth = F.col(value).cast("decimal(18,2)")
    commission = worth * F.col("_rate").cast("decimal(5,4)")
    if factor is not None:
        commission = commission * F.col(factor).cast("decimal(9,6)")
    months = F.col(duration).cast("decimal(10,0)")
    premium = F.when(F.col("_monthly") & (months != 0), F.round(F.try_divide(worth, months), 2))
    return joined.select(*facts.columns, F.round(commission, 2).cast("decimal(18,2)").alias("standard_commission"),
                         premium.cast("decimal(18,2)").alias("premium_monthly"))


def weighted_assign(df: DataFrame, key: str, choices: dict[str, float], seed) -> DataFrame:
    """Each distinct key gets a label in proportion to its weight, from a hashed uniform number."""
    total = float(sum(choices.values()))
    u = hashed_uniform(F.col(key), seed)
    keyed = df.select(key).distinct().select(key, u.alias("u"))
    label = None
    cum = 0.0
    items = list(choices.items())
    for name, weight in items[:-1]:
        cum += weight / total
        label = F.when(F.col("u") < cum, name) if label is None else label.when(F.col("u") < cum, name)
    last = items[-1][0]
    label = F.lit(last) if label is None else label.otherwise(last)
    return keyed.withColumn("arm", label)


def sample_by_rate(df: DataFrame, key: str, stratum: Column, rates: dict[str, float], seed) -> DataFrame:
    """Keep each distinct key with its stratum's rate (u < rate); strata without a rate keep nothing."""
    keyed = df.select(key, stratum.alias("stratum"))
    rate = None
    for name, r in rates.items():
        cond = F.col("stratum") == name
        rate = F.when(cond, F.lit(r)) if rate is None else rate.when(cond, F.lit(r))
    u = hashed_uniform(F.col(key), seed)
    return keyed.select(key, "stratum", u.alias("u")).where(F.col("u") < rate.otherwise(F.lit(0.0))).dropDuplicates([key])
