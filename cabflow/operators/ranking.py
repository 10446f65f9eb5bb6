"""Top-n per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    n: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group of ``keys`` by ``order`` (a total order
    gives a dense ``rank`` without ties).

    Meant for aggregated input: the window sorts each group in one task, so the
    groups should already be reduced (for example counts per zone pair).
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= F.lit(n)))
