"""Per-key state in Spark's state store. Each micro-batch loads state only for the keys it contains.

All rows for a key are shuffled to one task. To limit skew, each job first calls `pre_aggregate` to reduce
every partition to what the state update needs, so a hot key contributes only a few rows per partition.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from outskirts.kernels.batches import chunks

FOLD_ROWS = 500_000

# Use RocksDB because Spark's default state store keeps all state on the heap and copies it for every batch.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Maps (key, current state records, new rows) to (updated state records, output columns).
StateUpdateFn = Callable[
    [tuple, np.ndarray, Iterator[pd.DataFrame]], tuple[np.ndarray, dict]
]


def pre_aggregate(
    stream: DataFrame, aggregate_fn: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `aggregate_fn` to bounded chunks of each partition, before any shuffle."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, FOLD_ROWS):
            yield from aggregate_fn(chunk).to_batches()

    return stream.mapInArrow(aggregate_partition, schema)


def apply_with_state(
    stream: DataFrame,
    keys: Sequence[str],
    state_dtype: np.dtype,
    update_fn: StateUpdateFn,
    schema: str,
) -> DataFrame:
    """Apply `update_fn` to each key's state and new rows, and return its output as a stream.

    The state for each key is an array of `state_dtype` records and never expires.
    """

    def update_group(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        new_state, output = update_fn(
            key,
            np.frombuffer(state.get[0] if state.exists else b"", state_dtype),
            batches,
        )
        state.update((new_state.tobytes(),))
        # Spark pads these DataFrames with object-dtype rows, which would coerce columns of any other dtype.
        yield pd.DataFrame(output, dtype=object)

    grouped = stream.groupBy(*keys)
    return grouped.applyInPandasWithState(
        update_group, schema, "records binary", "append", GroupStateTimeout.NoTimeout
    )
