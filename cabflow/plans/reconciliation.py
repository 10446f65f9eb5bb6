"""Comparing the trips stored in the lake with those delivered, as multisets of rows.

Rows are compared by a 128-bit digest, so one shuffle of digests finds what is missing or
surplus, whatever the number of columns. Only the rows that differ are looked up again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.schemas import TRIP_COLUMNS
from cabflow.sources.lake import PERIOD

DIGEST = ["digest1", "digest2"]


def row_digest(columns: list[str]) -> list[Column]:
    """Two independent 64-bit hashes of a row, in which nulls count like values."""
    nulls = F.concat(*[F.when(F.col(name).isNull(), "1").otherwise("0") for name in columns])
    return [F.xxhash64(F.lit(salt), nulls, *columns).alias(name) for salt, name in enumerate(DIGEST)]


def _signed(delivered: DataFrame, stored: DataFrame, *columns: str) -> DataFrame:
    """Rows of both sides, ``delivered`` being 1 or 0 and ``stored`` the other."""
    return delivered.select(PERIOD, *row_digest(TRIP_COLUMNS), *columns, F.lit(1).alias("delivered"),
                            F.lit(0).alias("stored")).unionByName(
        stored.select(PERIOD, *row_digest(TRIP_COLUMNS), *columns, F.lit(0).alias("delivered"),
                      F.lit(1).alias("stored")))


def _counted(rows: DataFrame) -> DataFrame:
    return rows.groupBy(PERIOD, *DIGEST).agg(
        F.sum("delivered").alias("delivered"), F.sum("stored").alias("stored"),
        F.max("total_amount").alias("total_amount"))


def _excess(more: str, less: str) -> Column:
    return F.greatest(F.col(more) - F.col(less), F.lit(0))


def compare(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """What :func:`reconcile` and :func:`differing_rows` both start from. A job that needs both
    writes it once and gives it to them, so that the trips are compared only once.

    Each distinct row of which one side has more has its own line, with its digest. All other
    rows of a period share one, so a lake that is nearly right gives a small table.
    """
    def revenue(side: str) -> Column:
        return F.sum(F.when(F.col(side) > 0, F.col(side) * F.col("total_amount"))).alias(f"{side}_revenue")

    differs = F.col("delivered") != F.col("stored")
    return _counted(_signed(delivered, stored, "total_amount")).groupBy(
        PERIOD, *[F.when(differs, F.col(name)).alias(name) for name in DIGEST]).agg(
        F.sum("delivered").alias("delivered"), F.sum("stored").alias("stored"),
        revenue("delivered"), revenue("stored"))


def reconcile(delivered: DataFrame, stored: DataFrame, compared: DataFrame | None = None) -> DataFrame:
    """One row per ``period`` of either side: rows and revenue of both, and how many rows are
    missing in ``stored`` or surplus there.

    Both hold the trip columns and ``period``. Rows are compared in all trip columns, nulls
    equal, and with their number. ``compared`` is their :func:`compare`, if it was written before.
    """
    def revenue(side: str) -> Column:
        return F.coalesce(F.sum(f"{side}_revenue"), F.lit(0.0)).alias(f"{side}_revenue")

    return (compared or compare(delivered, stored)).groupBy(PERIOD).agg(
        F.sum("delivered").alias("delivered_rows"), F.sum("stored").alias("stored_rows"),
        F.sum(_excess("delivered", "stored")).alias("missing_rows"),
        F.sum(_excess("stored", "delivered")).alias("surplus_rows"),
        revenue("delivered"), revenue("stored"))


def differing_rows(delivered: DataFrame, stored: DataFrame, compared: DataFrame | None = None) -> DataFrame:
    """The rows behind :func:`reconcile`: each distinct row that is missing or surplus, with
    its ``period`` and how often (``missing``, ``surplus``)."""
    differing = (compared or compare(delivered, stored)).where("delivered <> stored").select(
        PERIOD, *DIGEST, _excess("delivered", "stored").alias("missing"),
        _excess("stored", "delivered").alias("surplus"))
    if compared is not None:
        # Named in a filter, the periods that differ are the only ones whose files are read again.
        periods = [r[PERIOD] for r in differing.select(PERIOD).distinct().collect()]
        delivered, stored = (side.where(F.col(PERIOD).isin(periods)) for side in (delivered, stored))
    # Whole rows are shuffled only for the periods that differ.
    rows = _signed(delivered, stored, *TRIP_COLUMNS).drop("delivered", "stored").join(
        F.broadcast(differing.select(PERIOD).distinct()), PERIOD, "left_semi")
    return rows.join(differing, [PERIOD, *DIGEST]).dropDuplicates([PERIOD, *DIGEST]).drop(*DIGEST)
