"""Key-based merges of DataFrames, for tables kept as files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_by_key(
    old: DataFrame, new: DataFrame, keys: Sequence[str], compare: Sequence[str]
) -> DataFrame:
    """Keys present on both sides where any ``compare`` column differs
    (null-safe: a null differs from a value, two nulls are equal).  Columns are
    returned as ``old_<c>`` and ``new_<c>``."""
    o = old.select(*keys, *[F.col(c).alias(f"old_{c}") for c in compare])
    n = new.select(*keys, *[F.col(c).alias(f"new_{c}") for c in compare])
    joined = o.join(n, on=list(keys), how="inner")
    differs = None
    for c in compare:
        d = ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        differs = d if differs is None else (differs | d)
    return joined.where(differs)
