"""Pick one value per key: the first non-null in some order, or the whole latest row.

Both are expressed as aggregates (``min_by`` / ``max_by``) rather than windows. Aggregates
combine map-side before the shuffle, so a key holding a large share of the rows (a fleet
policy) is reduced to one partial row per task instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_non_null(value: str, order: Column) -> Column:
    """Aggregate: the first non-null ``value`` by ``order``; null only when all are null."""
    col = F.col(value)
    return F.min_by(col, F.when(col.isNotNull(), order)).alias(value)


def latest(columns: Sequence[str], order: Column, alias: str = "_latest") -> Column:
    """Aggregate: struct of ``columns`` from the row with the greatest ``order``."""
    return F.max_by(F.struct(*[F.col(c) for c in columns]), order).alias(alias)
