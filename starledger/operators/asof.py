"""Latest earlier rows and as-of joins that scale to huge groups.

``lag`` and ``last_value`` over ``Window.partitionBy(g).orderBy(t)`` need a
whole group in one task.  Here all rows are range-partitioned on (group, order)
and sorted, so a group may span many partitions.  One pass over each partition
fills values forward.  What the last marked row before a partition held is then
taken from a table with one row per partition, which is small enough to
broadcast however many rows a group has.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.session import ship_package, stored


def _fill_forward(batches):
    """Append the value of the latest earlier row that has one, to rows whose last column is that value or NULL."""
    carried, row = None, 0
    for batch in batches:
        value = batch.column(batch.num_columns - 1)
        carried = pa.nulls(1, value.type) if carried is None else carried
        places = np.where(value.is_valid().to_numpy(zero_copy_only=False), np.arange(1, len(value) + 1), 0)
        through = np.maximum.accumulate(np.append(0, places))
        known = pa.concat_arrays([carried, value])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, known.take(pa.array(through[:-1])), pa.array(row + np.arange(len(value)))],
            names=[*batch.schema.names, "_before", "_row"])
        carried, row = known.take(pa.array(through[-1:])), row + len(value)


def latest_earlier(df: DataFrame, by, order, values, where: Column | None = None, name: str = "latest",
                   label: str = "latest") -> DataFrame:
    """``df`` with the struct ``name``: the ``values`` of the latest earlier row of the group for which ``where`` holds.

    ``order`` lists column names (ascending, NULL first) or sort Columns; make
    it a total order where ties matter.  Without ``where`` every row counts, so
    this is ``lag``, and with a descending order it is ``lead``.  The struct is
    NULL where there is no such row.  NULL group keys form a group.
    """
    spark, by = df.sparkSession, list(by)
    ship_package(spark)
    keys = [F.col(c).asc_nulls_first() for c in by] + [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]
    value = F.struct(*[F.col(c).alias(f"by{k}") for k, c in enumerate(by)], F.struct(*values).alias("values"))
    marked = df.withColumn("_part", F.lit(0)).withColumn("_value", F.when(F.lit(True) if where is None else where, value))
    ordered = marked.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_part", F.spark_partition_id())
    fields = [*ordered.schema.fields, T.StructField("_before", ordered.schema["_value"].dataType), T.StructField("_row", T.LongType())]
    table = stored(ordered.mapInArrow(_fill_forward, T.StructType(fields)), label)

    # One row per partition: the last value in it, then the last value in all partitions before it.
    ends = table.groupBy("_part").agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col("_row"))).alias("_end"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(F.col("_part").alias("_of"), F.last("_end", ignorenulls=True).over(before).alias("_end"))
    found = F.coalesce("_before", "_end")
    same = reduce(and_, [F.col(c).eqNullSafe(found[f"by{k}"]) for k, c in enumerate(by)], found.isNotNull())
    return table.join(F.broadcast(ends), F.col("_part") == F.col("_of")).select(
        *df.columns, F.when(same, found["values"]).alias(name))


def asof_join(left: DataFrame, right: DataFrame, by, left_time: str, right_time: str, values, order=(),
              inclusive: bool = True, name: str = "match", label: str = "asof") -> DataFrame:
    """``left`` with the struct ``name``: the ``values`` of the latest row of ``right`` of its group up to ``left_time``.

    With ``inclusive`` a right row of exactly that time counts.  Of equal times
    the row that comes last by the columns ``order`` wins.  NULL keys and NULL
    times match nothing.  Both sides are merged in order, so neither a group
    with very many rows nor many left rows for one match fill a task.
    """
    by, values, order = list(by), list(values), list(order)
    usable = right.where(reduce(and_, [F.col(c).isNotNull() for c in [*by, right_time]]))
    first = usable.select(*by, F.col(right_time).alias("_time"), F.struct(*values).alias("_values"),
                          F.struct(*order, F.lit(0).alias("last")).alias("_order"), F.lit(0 if inclusive else 2).alias("_side"))
    rows = left.select(*by, F.col(left_time).alias("_time"), F.lit(1).alias("_side"), F.struct(*left.columns).alias("_left"))
    merged = first.unionByName(rows, allowMissingColumns=True)
    filled = latest_earlier(merged, by, ["_time", "_side", "_order"], ["_values"], F.col("_side") != 1, label=label)
    return filled.where("_side = 1").select(
        "_left.*", F.when(F.col("_time").isNotNull(), F.col("latest._values")).alias(name))
