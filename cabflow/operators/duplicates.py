"""Exact duplicate detection over whole rows.

Trips have no key, so identical rows can only be found by grouping on every
column (nulls compare equal in grouping).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows that a task groups, on average. It holds each distinct one in memory.
ROWS_A_TASK = 500_000


def row_copies(df: DataFrame, columns: Sequence[str] | None = None,
               copies_col: str = "copies") -> DataFrame:
    """One row per distinct row of ``columns`` (default all) with its number of copies.

    The group-by shuffles each distinct row once, with map-side combining of copies inside a
    task.
    """
    cols = list(columns or df.columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(copies_col))


def repeated_rows(df: DataFrame, columns: Sequence[str] | None = None,
                  copies_col: str = "copies") -> DataFrame:
    """Rows that occur at least twice, with their number of copies.

    Most rows have no copy to combine before the shuffle, and a task that tried would hold all
    rows of its part of the input. So the rows are dealt out first, to as many tasks as their
    number asks for, and only then grouped.
    """
    rows = df.select(*(columns or df.columns))
    return row_copies(_dealt_out(rows), copies_col=copies_col).where(F.col(copies_col) >= 2)


def _dealt_out(rows: DataFrame) -> DataFrame:
    """``rows`` with equal ones in the same task.

    Fractions don't decide the task: equal ones may differ in their bits (0.0 and -0.0).
    """
    exact = [f.name for f in rows.schema.fields if not isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return rows.repartition(rows.count() // ROWS_A_TASK + 1, *exact) if exact else rows
