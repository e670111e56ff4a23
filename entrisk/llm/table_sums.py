"""Adds up fixed-size count tables that tasks make over their part of a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Values in each block of a table; blocks of all tasks are added up side by side.
BLOCK = 65_536


def summed_table(rows: DataFrame, tabulate: Callable[[Iterable[pa.RecordBatch]], np.ndarray], size: int) -> np.ndarray:
    """Sum over all tasks of ``tabulate(batches)``, a float table of ``size`` values.

    A task sends its table in blocks, and whoever adds a block up holds one sum
    at a time, so memory depends on ``size`` alone. Only the total, whose size
    the caller fixes, comes back. An empty input gives zeros.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.asarray(tabulate(batches), np.float32)
        for at in range(0, size, BLOCK):
            part = table[at : at + BLOCK]
            if part.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([at // BLOCK], pa.int32()), pa.array([part.tobytes()], pa.binary())], names=["block", "part"]
                )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = np.frombuffer(part.as_buffer(), np.float32)
                sums[block] = sums[block] + values if block in sums else values.astype(np.float64)
        for block, values in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int32()), pa.array([values.tobytes()], pa.binary())], names=["block", "part"]
            )

    schema = "block int, part binary"
    found = rows.mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).collect()
    total = np.zeros(size)
    for row in found:
        values = np.frombuffer(row["part"], np.float64)
        total[row["block"] * BLOCK :][: len(values)] = values
    return total
