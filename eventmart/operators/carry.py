"""What a row knows of earlier rows of its key: the latest value that is not null, or a running total.

A window over each key would send one large key whole to one task. Rows that are numbered in order of key
and time are cut into blocks of a fixed size instead. Each block looks back within itself, and a key that
reaches into further blocks brings along what it knew at each block's end: one row a block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows of one key that a task looks through.
BLOCK_ROWS = 1_000_000


def with_latest_before(
    rows: DataFrame, key: str, seq: str, columns: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add ``latest_<c>`` for each of ``columns``: its last non-null value on earlier rows of the same key.

    ``seq`` numbers all rows 1..N so that each key's rows follow one another in order. A key's first row,
    and rows after nothing but nulls, get null.
    """
    cut = rows.withColumn("_block", F.floor((F.col(seq) - 1) / block_rows))
    within = Window.partitionBy("_block", key).orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    inside = cut.select("*", *[F.last(c, ignorenulls=True).over(within).alias(f"latest_{c}") for c in columns])

    ends = cut.groupBy("_block", key).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(seq))).alias(c) for c in columns]
    )
    before = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    brought = ends.select(
        F.col("_block").alias("_into"), F.col(key).alias("_of"), F.count("_block").over(before).alias("_earlier"),
        *[F.last(c, ignorenulls=True).over(before).alias(f"_brought_{c}") for c in columns],
    ).filter(F.col("_earlier") > 0)
    return inside.join(brought, (F.col("_block") == F.col("_into")) & (F.col(key) == F.col("_of")), "left").select(
        *rows.columns, *[F.coalesce(f"latest_{c}", f"_brought_{c}").alias(f"latest_{c}") for c in columns]
    )


def with_running_total(
    rows: DataFrame, key: str, seq: str, columns: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add ``total_<c>`` for each of ``columns``: its sum over the rows of the same key up to this one.

    ``seq`` orders the rows as for :func:`with_latest_before`. A null key is a key like any other.
    """
    cut = rows.withColumn("_block", F.floor((F.col(seq) - 1) / block_rows))
    within = Window.partitionBy("_block", key).orderBy(seq).rowsBetween(Window.unboundedPreceding, 0)
    inside = cut.select("*", *[F.sum(c).over(within).alias(f"_inside_{c}") for c in columns])

    before = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    brought = cut.groupBy("_block", key).agg(*[F.sum(c).alias(c) for c in columns]).select(
        F.col("_block").alias("_into"), F.col(key).alias("_of"), *[F.sum(c).over(before).alias(f"_brought_{c}") for c in columns],
    )
    return inside.join(brought, (F.col("_block") == F.col("_into")) & F.col(key).eqNullSafe(F.col("_of")), "left").select(
        *rows.columns,
        *[(F.col(f"_inside_{c}") + F.coalesce(f"_brought_{c}", F.lit(0))).alias(f"total_{c}") for c in columns],
    )
