"""Tree aggregation of model-sized partial results from many tasks."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PARTIAL_SCHEMA = (
    StructType().add("name", "string").add("part", "integer").add("numbers", "binary")
)

# Maximum number of partial results per name collected to the driver.
FAN_IN = 64

MergeFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


def to_partial_batch(
    results: Mapping[str, np.ndarray], part: int | None = None
) -> pa.RecordBatch:
    """Serialise a task's results to a record batch with ``PARTIAL_SCHEMA``."""
    part = TaskContext.get().partitionId() if part is None else part
    return pa.record_batch(
        {
            "name": pa.array(list(results), pa.string()),
            "part": pa.array([part] * len(results), pa.int32()),
            "numbers": pa.array(
                [values.astype(float).tobytes() for values in results.values()],
                pa.binary(),
            ),
        }
    )


def merge_partials(
    partials: DataFrame, merge: MergeFunction, num_tasks: int | None = None
) -> dict[str, np.ndarray]:
    """Merge partial results by name in a deterministic order, regardless of which task finished first.

    Unless ``num_tasks`` is known to be small, the results are pre-aggregated in groups on the executors.
    """

    def merge_rows(rows: Iterable) -> dict[str, np.ndarray]:
        partials_by_name = {}
        for row in sorted(rows, key=itemgetter("part")):
            partials_by_name.setdefault(row["name"], []).append(
                np.frombuffer(row["numbers"])
            )
        return {
            name: reduce(merge, results) for name, results in partials_by_name.items()
        }

    def merge_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        return pa.table(
            to_partial_batch(merge_rows(group.to_pylist()), part=key[1].as_py())
        )

    if num_tasks is None or num_tasks > FAN_IN:
        grouped = partials.withColumn("merger", F.col("part") % FAN_IN).groupBy(
            "name", "merger"
        )
        partials = grouped.applyInArrow(merge_group, PARTIAL_SCHEMA)
    return merge_rows(partials.collect())
