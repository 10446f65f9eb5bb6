"""Joining trips to the zone dimension.

The zone lookup is a dimension of a few hundred rows. It is broadcast to every
task so the trip side is never shuffled for the join, which also sidesteps the
skew of the busiest pickup zones. The broadcast is guarded: the dimension's rows
and bytes are checked against bounds first, and a larger one falls back to an
ordinary join that adaptive execution can plan and split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions.text import DEFAULT_NULL_TOKENS, null_tokens
from cabflow.schemas import ZONE_TEXT_COLUMNS

# Largest dimension that is broadcast: at most this many rows and about this
# many bytes of values. 265 zones are far below both; the byte bound keeps a
# table of long names from being copied to every executor.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def _value_bytes(dim: DataFrame) -> Column:
    """Approximate stored size of one row: text and bytes by length, others 8."""
    parts = []
    for f in dim.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(f"`{f.name}`")), F.lit(0)))
        else:
            parts.append(F.lit(8))
    return reduce(lambda a, b: a + b, parts, F.lit(0)).cast("bigint")


def fits_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                   max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when ``dim`` holds at most ``max_rows`` rows and ``max_bytes`` bytes of
    values. One small job measures both; it reads at most ``max_rows + 1`` rows,
    so the check stays cheap even when a large table is passed by mistake."""
    size = (dim.limit(max_rows + 1)
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(_value_bytes(dim)).alias("bytes"))
            .first())
    return size.rows <= max_rows and (size.bytes or 0) <= max_bytes


def bounded_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                      max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(dim)`` if it passes :func:`fits_broadcast`, else ``dim`` unchanged
    (an ordinary join that adaptive execution plans and splits)."""
    return F.broadcast(dim) if fits_broadcast(dim, max_rows, max_bytes) else dim


def clean_zones(zones: DataFrame, tokens=DEFAULT_NULL_TOKENS) -> DataFrame:
    """Zones with the null tokens of Borough, Zone and service_zone set to null."""
    return zones.select(
        F.col("LocationID"),
        *[null_tokens(c, tokens).alias(c) for c in ZONE_TEXT_COLUMNS],
    )


def side_zones(zones: DataFrame, prefix: str, columns=("Borough", "Zone")) -> DataFrame:
    """Zones renamed for one side of a trip: ``<prefix>_location_id`` and
    ``<prefix>_<column>`` in lower case."""
    return zones.select(
        F.col("LocationID").alias(f"{prefix}_location_id"),
        *[F.col(c).alias(f"{prefix}_{c.lower()}") for c in columns],
    )


def join_zone_side(trips: DataFrame, zones: DataFrame, id_col: str, prefix: str,
                   columns=("Borough", "Zone"), how: str = "inner",
                   max_rows: int = MAX_BROADCAST_ROWS, broadcast: bool | None = None) -> DataFrame:
    """Attach one side's zone columns to trips with a guarded broadcast join.

    ``broadcast`` gives an already measured decision; when None the dimension is
    measured here. The join key column of the dimension is dropped, so the result
    holds the trip columns plus ``<prefix>_<column>`` for each requested zone column.
    """
    dim = side_zones(zones, prefix, columns)
    if broadcast is None:
        broadcast = fits_broadcast(dim, max_rows)
    if broadcast:
        dim = F.broadcast(dim)
    key = f"{prefix}_location_id"
    cond: Column = F.col(id_col) == dim[key]
    return trips.join(dim, cond, how).drop(key)


def join_both_sides(trips: DataFrame, zones: DataFrame, columns=("Borough", "Zone"),
                    max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Inner-join trips to zones on pickup and drop-off ids.

    Trips with a null or unknown id on either side are dropped. Adds
    ``pickup_<column>`` and ``dropoff_<column>`` for each zone column. Both sides
    use the same dimension, so it is measured once.
    """
    small = fits_broadcast(side_zones(zones, "z", columns), max_rows)
    out = join_zone_side(trips, zones, "PULocationID", "pickup", columns, "inner", max_rows, small)
    return join_zone_side(out, zones, "DOLocationID", "dropoff", columns, "inner", max_rows,
                          small)
