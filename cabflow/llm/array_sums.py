"""Adding up one array per task over a whole table, a few arrays at a time."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.tables import stored

#: Arrays that one task, and in the end the Spark driver, adds up.
FAN_IN = 8

PART_SCHEMA = "part bigint, total binary"


def _packed(array: np.ndarray) -> bytes:
    """Counts are mostly small or zero. Compressed, they leave Spark's memory to other rows."""
    return zlib.compress(array.tobytes(), 1)


def _add(arrays: pd.Series) -> np.ndarray:
    total = np.frombuffer(zlib.decompress(arrays.iloc[0])).copy()
    for array in arrays.iloc[1:]:
        total += np.frombuffer(zlib.decompress(array))
    return total


def _add_parts(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"part": [rows["part"].iloc[0] // FAN_IN], "total": [_packed(_add(rows["total"]))]})


def summed(rows: DataFrame, of_task: Callable[[Iterator[pd.DataFrame]], np.ndarray], size: int) -> np.ndarray:
    """The sum of the arrays of ``size`` numbers that ``of_task`` makes of each task's rows.

    The arrays are added in groups, and the sums again, until few are left: no task holds more
    than ``FAN_IN`` of them, however many tasks there are.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        yield pd.DataFrame({"part": [part], "total": [_packed(np.asarray(of_task(batches), dtype=np.float64))]})

    parts = stored(rows.mapInPandas(run, PART_SCHEMA), "array-parts")
    while parts.count() > FAN_IN:
        parts = stored(parts.groupBy(F.floor(F.col("part") / FAN_IN)).applyInPandas(_add_parts, PART_SCHEMA),
                       "array-parts")
    left = parts.toPandas()["total"]
    return _add(left) if len(left) else np.zeros(size)
