"""Dense 1..N keys in a sort order, without moving all rows into one partition.

A global ``row_number()`` window sends every row to a single task. Instead the rows are range
partitioned on the sort keys and sorted within each partition; each row's key is then the
number of rows in earlier partitions plus its position in its own partition.

Each row's partition and position are computed once and written, as Parquet, to the session's
checkpoint folder before they are counted: range bounds are sampled, and a recomputation could
draw different bounds. The written copy also cuts the lineage, so a lost executor does not force
a rerun of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.session import materialize

_PID, _MID, _COUNT, _OFFSET = "_dk_pid", "_dk_mid", "_dk_n", "_dk_offset"


def with_dense_key(
    df: DataFrame,
    order: Sequence[Column | str],
    key_name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``key_name`` numbering the rows 1..N in ``order`` (ties broken arbitrarily).

    ``order`` holds sort expressions (``F.col(c).asc_nulls_last()`` and the like). For a dense
    key over distinct values, pass a frame that is already distinct on the ordered columns.
    Without ``num_partitions``, adaptive execution merges neighbouring ranges of few rows.
    """
    ranges = [num_partitions, *order] if num_partitions else order
    tagged = materialize(
        df.repartitionByRange(*ranges)
        .sortWithinPartitions(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id()),
        f"dense-{key_name}",
    )
    # One row per partition: how many rows precede it. Its size is bounded by the partition
    # count, not by the data, so broadcasting it is safe.
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy(_PID)
        .agg(F.count(F.lit(1)).alias(_COUNT))
        .select(_PID, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_OFFSET))
    )
    position = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), _PID)
        .withColumn(key_name, (F.col(_OFFSET) + position + 1).cast("long"))
        .drop(_PID, _MID, _OFFSET)
    )


def dense_key_over_distinct(
    df: DataFrame,
    columns: Sequence[str],
    key_name: str,
    nulls_last: bool = True,
) -> DataFrame:
    """Distinct values of ``columns`` with a dense key in ascending binary order of them."""
    order = [F.col(c).asc_nulls_last() if nulls_last else F.col(c).asc() for c in columns]
    return with_dense_key(df.select(*columns).distinct(), order, key_name)
