"""The best rows of many groups, first within tasks and then across them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Stands for a missing id, which comes after all others.
NO_ID = (1 << 63) - 1


def first_places(group: np.ndarray, score: np.ndarray, row_id: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best rows of each group: high scores first, then small ids."""
    order = np.lexsort((row_id, -score, group))
    begin = np.searchsorted(group[order], group[order], "left")
    return order[np.arange(len(order)) - begin < k]


def best_rows(rows: DataFrame, group: str, row_id: str, k: int) -> DataFrame:
    """``rows(group, score, row_id)`` with ``rank``, for the ``k`` best of each group.

    Shares of a group are ranked before what is left of it meets in one task,
    which so reads at most 64 times ``k`` rows of a group.
    """
    order = [F.desc("score"), F.asc(row_id)]
    share = Window.partitionBy(group, F.pmod(F.xxhash64(row_id), F.lit(64))).orderBy(*order)
    rows = rows.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= k)
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col("rank") <= k)
