"""Dense 0..n-1 row numbers in a stated order, computed in parallel.

A window ``row_number()`` without a partition key would pull every row into
one task. Instead the rows are range-partitioned and sorted by the order key,
each row gets its position inside its partition, the per-partition row counts
(one small row per partition) give each partition's starting offset, and a
broadcast join adds that offset back.

The sorted, numbered rows are written to the checkpoint folder before the
offsets are computed, so both passes see the same partitions even if an
executor is lost and tasks are recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART = "__part"
_LOCAL = "__local"


def dense_row_index(df: DataFrame, order: Sequence[Column] = (), index_col: str = "row_index",
                    checkpoint: bool = True) -> DataFrame:
    """``df`` with ``index_col`` (bigint) numbering its rows 0..n-1 in ``order``.

    Rows equal in every ordering expression may be numbered in any order among
    themselves; give a total order for a reproducible numbering. With no order
    the rows keep their current partitioning and are numbered without a sort.
    """
    # monotonically_increasing_id puts the partition id in the upper 31 bits and
    # the record number within the partition in the lower 33 bits.
    ordered = df.orderBy(*order) if order else df
    numbered = (ordered
                .withColumn(_PART, F.spark_partition_id())
                .withColumn(_LOCAL, F.monotonically_increasing_id()
                            - F.shiftleft(F.col(_PART).cast("bigint"), 33)))
    if checkpoint:
        numbered = numbered.checkpoint(eager=True)
    sizes = numbered.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        _PART,
        (F.sum("__n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"))
    offsets = offsets.select(_PART, F.coalesce("__offset", F.lit(0)).alias("__offset"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    return (numbered.join(F.broadcast(offsets), _PART)
            .withColumn(index_col, (F.col("__offset") + F.col(_LOCAL)).cast("bigint"))
            .drop(_PART, _LOCAL, "__offset"))
