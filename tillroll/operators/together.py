"""Solvers whose tasks keep their rows and add up small sums while they work.

Fits that pass over their rows hundreds of times would take as many Spark jobs.
Here one job does it: each task of a barrier stage reads its share of the rows
once, and all tasks exchange sums whose size doesn't depend on the number of rows.
If a task is lost, Spark runs the stage again.
"""

from __future__ import annotations

import base64
import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import BarrierTaskContext
from pyspark.sql import DataFrame

#: Rows that one task holds, until MAX_TASKS tasks are busy.
TASK_ROWS, MAX_TASKS = 1_000_000, 32

Total = Callable[[np.ndarray], np.ndarray]


def solve(rows: DataFrame, n_rows: int, read: Callable[[pa.RecordBatch], tuple], work: Callable[..., Any], lighter: int = 1, row_bytes: int = 0) -> Any:
    """What ``work`` returns in the first of the tasks that hold ``rows``.

    ``read`` turns a batch into arrays, which are joined over all batches of a
    task.  ``work`` gets them and ``total``, which adds up an array over all tasks.
    An exchange of sums takes a second, so few tasks are better than many; where
    rows are small, each may hold ``lighter`` times as many.  ``row_bytes`` is the
    length of binary values.
    """
    # All tasks must run at the same time, so there can't be more than cores.
    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks = int(min(MAX_TASKS, cores, max(1, -(-n_rows // (lighter * TASK_ROWS)))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [read(b) for b in batches if b.num_rows]
        context = BarrierTaskContext.get() if tasks > 1 else None

        def total(part: np.ndarray) -> np.ndarray:
            if context is None:
                return part
            said = context.allGather(base64.b64encode(np.ascontiguousarray(part, float).tobytes()).decode())
            return sum(np.frombuffer(base64.b64decode(s)).reshape(part.shape) for s in said)

        held = [np.concatenate(c) for c in zip(*parts)] if parts else [a[:0] for a in read(empty)]
        found = work(*held, total)
        if context is None or context.partitionId() == 0:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(found)], pa.binary())], ["found"])

    empty = pa.RecordBatch.from_pylist([{f.name: bytes(row_bytes) if f.dataType.typeName() == "binary" else 0 for f in rows.schema}])
    return pickle.loads(rows.repartition(tasks).mapInArrow(run, "found binary", barrier=tasks > 1).collect()[0]["found"])
