"""The ten star-schema reports as DataFrame functions.

Inputs are conformed tables: a fact with ``contract_value`` and ``commission``
as decimal(18,2), a canonical ``status`` and the surrogate keys, plus the
dimensions.  The calendar has one row per day of its span, a bound fixed by
its parameters, so it is always broadcast.  Master tables carry no hint: Spark
broadcasts them while their size stays under ``autoBroadcastJoinThreshold``
(checked again at run time by adaptive execution) and joins by sort-merge
beyond it.  The fact is aggregated before any join that would otherwise
shuffle it on a skewed key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.cleaning import full_name


def book_snapshot(fact: DataFrame, value: str = "contract_value", commission: str = "commission") -> DataFrame:
    """One row: contracts, total value, total commission and average value."""
    return fact.agg(
        F.count(F.lit(1)).alias("total_contracts"),
        F.sum(value).alias("total_contract_value_eur"),
        F.sum(commission).alias("total_commission_eur"),
        F.avg(value).cast("decimal(22,6)").alias("avg_contract_value_eur"),
    )


def revenue_by_category(fact: DataFrame, product: DataFrame, category: str = "product_category",
                        value: str = "contract_value", commission: str = "commission") -> DataFrame:
    """Per category: contracts, total and average value, commission; by value, descending."""
    joined = fact.join(product.select("product_sk", category), "product_sk")
    return (
        joined.groupBy(category)
        .agg(
            F.count(F.lit(1)).alias("contracts_signed"),
            F.sum(value).alias("total_value_eur"),
            F.sum(commission).alias("total_commission_eur"),
            F.avg(value).cast("decimal(22,6)").alias("avg_value_eur"),
        )
        .orderBy(F.desc_nulls_last("total_value_eur"))
    )


def top_advisers(fact: DataFrame, adviser: DataFrame, n: int = 10, commission: str = "commission") -> DataFrame:
    """The n advisers with the highest commission, ranked with gaps after ties.

    The fact is summed per adviser key first, so the join never moves raw
    fact rows; namesakes with different ids stay apart.
    """
    per_key = fact.groupBy("adviser_sk").agg(F.sum(commission).alias("_c"))
    attrs = ["adviser_id", "first_name", "last_name", "region", "experience_level"]
    grouped = (
        per_key.join(adviser.select("adviser_sk", *attrs), "adviser_sk")
        .groupBy(*attrs)
        .agg(F.sum("_c").cast("decimal(28,2)").alias("total_commission"))
    )
    kept = grouped.orderBy(F.desc_nulls_last("total_commission"), "adviser_id", "first_name", "last_name").limit(n)
    ranked = kept.withColumn(
        "commission_rank", F.rank().over(Window.orderBy(F.desc_nulls_last("total_commission"))).cast("int")
    )
    return ranked.select(
        "commission_rank",
        full_name("first_name", "last_name").alias("adviser_name"),
        "region",
        "experience_level",
        "total_commission",
    ).orderBy(F.desc_nulls_last("total_commission"), "commission_rank")


def monthly_ytd(fact: DataFrame, calendar: DataFrame, value: str = "contract_value") -> DataFrame:
    """Value per month with a running total that restarts each year."""
    cal = calendar.select(F.col("date_sk").alias("signing_date_sk"), "year_num", "month_num", "month_name")
    monthly = (
        fact.join(F.broadcast(cal), "signing_date_sk")
        .groupBy("year_num", "month_num", "month_name")
        .agg(F.sum(value).alias("monthly_total"))
    )
    ytd = Window.partitionBy("year_num").orderBy("month_num").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("ytd_running_total", F.sum("monthly_total").over(ytd).cast("decimal(38,2)")).orderBy(
        "year_num", "month_num"
    )


AGE_GROUPS = ["< 30", "30-44", "45-59", "60+"]


def age_group(age) -> F.Column:
    """'< 30', '30-44', '45-59' or '60+'; an unknown age falls in '60+'."""
    return (
        F.when(age < 30, "< 30").when(age < 45, "30-44").when(age < 60, "45-59").otherwise("60+")
    )


def age_buckets(client: DataFrame, fact: DataFrame, as_of: str, value: str = "contract_value") -> DataFrame:
    """Clients by age group as of a date, with their contracts and value.

    Age counts year boundaries only.  The fact is summed per client before
    the join, so each client meets one row whatever its contract count.
    """
    as_of_year = dt.date.fromisoformat(as_of).year
    clients = client.select("client_sk", "date_of_birth").dropDuplicates(["client_sk"])
    per_client = fact.groupBy("client_sk").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_v"))
    out = (
        clients.join(per_client, "client_sk", "left")
        .withColumn("age_group", age_group(F.lit(as_of_year) - F.year("date_of_birth")))
        .groupBy("age_group")
        .agg(
            F.count(F.lit(1)).alias("clients"),
            F.sum(F.coalesce(F.col("_n"), F.lit(0))).cast("long").alias("contracts_signed"),
            F.sum("_v").cast("decimal(28,2)").alias("total_value_eur"),
        )
    )
    position = F.array_position(F.array(*[F.lit(g) for g in AGE_GROUPS]), F.col("age_group"))
    return out.orderBy(position)


def quarter_over_quarter(fact: DataFrame, calendar: DataFrame, value: str = "contract_value") -> DataFrame:
    """Value per quarter beside the previous present quarter, change and relative change.

    The window runs over the quarterly aggregate (a few rows per year), never
    over fact rows.
    """
    cal = calendar.select(F.col("date_sk").alias("signing_date_sk"), "year_num", "quarter_num")
    quarterly = (
        fact.join(F.broadcast(cal), "signing_date_sk")
        .groupBy("year_num", "quarter_num")
        .agg(F.sum(value).alias("quarter_total"))
    )
    prev = F.lag("quarter_total").over(Window.orderBy("year_num", "quarter_num"))
    with_prev = quarterly.withColumn("prev_quarter_total", prev)
    delta = F.col("quarter_total") - F.col("prev_quarter_total")
    pct = F.when(F.col("prev_quarter_total") != 0, F.try_divide(delta, F.col("prev_quarter_total")))
    return with_prev.select(
        "year_num", "quarter_num", "quarter_total", "prev_quarter_total",
        delta.alias("qoq_delta"),
        F.round(pct, 2).cast("decimal(18,2)").alias("qoq_pct_change"),
    ).orderBy("year_num", "quarter_num")


def status_mix(fact: DataFrame, product: DataFrame, category: str = "product_category",
               status: str = "status") -> DataFrame:
    """Per category: counts by status and the cancellation rate in percent."""
    joined = fact.join(product.select("product_sk", category), "product_sk")
    agg = joined.groupBy(category).agg(
        F.count(F.lit(1)).alias("total_contracts"),
        F.count_if(F.col(status) == "Active").alias("active_cnt"),
        F.count_if(F.col(status) == "Cancelled").alias("cancelled_cnt"),
        F.count_if(F.col(status) == "Completed").alias("completed_cnt"),
    )
    rate = F.try_divide(F.col("cancelled_cnt").cast("decimal(20,0)") * 100, F.col("total_contracts").cast("decimal(20,0)"))
    return agg.withColumn("cancellation_rate_pct", F.round(rate, 2).cast("decimal(5,2)")).orderBy(
        F.desc_nulls_last("cancellation_rate_pct")
    )


def weekend_share(fact: DataFrame, product: DataFrame, calendar: DataFrame, category: str = "product_category",
                  value: str = "contract_value") -> DataFrame:
    """Per category: weekday and weekend value and the weekend share of the total."""
    cal = calendar.select(F.col("date_sk").alias("signing_date_sk"), "is_weekend")
    joined = fact.join(product.select("product_sk", category), "product_sk").join(
        F.broadcast(cal), "signing_date_sk"
    )
    zero = F.lit(0).cast("decimal(28,2)")
    agg = joined.groupBy(category).agg(
        F.coalesce(F.sum(F.when(~F.col("is_weekend"), F.col(value))), zero).alias("weekday_revenue_eur"),
        F.coalesce(F.sum(F.when(F.col("is_weekend"), F.col(value))), zero).alias("weekend_revenue_eur"),
    )
    total = F.col("weekday_revenue_eur") + F.col("weekend_revenue_eur")
    share = F.when(total != 0, F.try_divide(F.col("weekend_revenue_eur"), total))
    return agg.withColumn("weekend_share_pct", F.round(share, 2).cast("decimal(5,2)")).orderBy(
        F.desc_nulls_last("weekend_share_pct")
    )


def clean_record(adviser: DataFrame, fact: DataFrame, cancelled: F.Column) -> DataFrame:
    """Advisers with at least one contract and none cancelled, by last then first name.

    The fact is reduced to one row per adviser key (with its cancellation
    count) by a partial aggregate, so the one adviser holding a tenth of the
    contracts never lands in one task as raw rows.
    """
    per_key = fact.groupBy("adviser_sk").agg(F.count_if(cancelled).alias("_cancelled"))
    ok = per_key.where(F.col("_cancelled") == 0).select("adviser_sk")
    return (
        adviser.join(ok, "adviser_sk", "left_semi")
        .select(
            "adviser_id",
            full_name("first_name", "last_name").alias("adviser_name"),
            "region",
            "experience_level",
            "last_name",
            "first_name",
        )
        .orderBy("last_name", "first_name")
        .drop("last_name", "first_name")
    )


def top_products_per_region(fact: DataFrame, adviser: DataFrame, product: DataFrame, n: int = 3,
                            value: str = "contract_value") -> DataFrame:
    """Per adviser region, the n products with the highest value, numbered without ties."""
    per_key = fact.groupBy("adviser_sk", "product_sk").agg(F.sum(value).alias("_v"))
    grouped = (
        per_key.join(adviser.select("adviser_sk", "region"), "adviser_sk")
        .join(product.select("product_sk", "product_name", "product_category"), "product_sk")
        .groupBy("region", "product_name", "product_category")
        .agg(F.sum("_v").cast("decimal(28,2)").alias("revenue_eur"))
    )
    w = Window.partitionBy("region").orderBy(F.desc_nulls_last("revenue_eur"), "product_name", "product_category")
    return (
        grouped.withColumn("rank_in_region", F.row_number().over(w).cast("int"))
        .where(F.col("rank_in_region") <= n)
        .select("region", "rank_in_region", "product_name", "product_category", "revenue_eur")
        .orderBy("region", "rank_in_region")
    )
