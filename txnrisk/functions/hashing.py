"""Seeded uniform draws that do not depend on partitioning or row order.

Every random decision (sampling, splits, folds) ranks or thresholds rows on
``uniform(seed, key)``: the first 60 bits of md5('<seed>:<key>') scaled to
[0, 1). The same seed and key give the same number on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(2**60)


def hash60(seed: int | str, key: str | Column) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def uniform(seed: int | str, key: str | Column) -> Column:
    return hash60(seed, key) / F.lit(_SCALE)
