"""Reproducible uniform numbers from a seed and a key.

``u = int(first 13 hex digits of md5('<seed>:<key>'), 16) / 2**52`` lies in
[0, 1).  It depends only on the key, never on partitioning or row order, so a
recomputed task after executor loss makes the same choice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hashed_uniform(key, seed) -> Column:
    col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col.cast("string")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long") / F.lit(float(2 ** 52))
