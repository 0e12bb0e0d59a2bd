"""Per-device state in Spark's state store, bucketed so that many devices share one key.

For each key of a stateful operator, Python makes several JVM calls and returns an Arrow batch,
which costs far more than updating a device's state. Devices are therefore hashed into buckets. The
bucket is the state key, and the value stores its entries as one array per field. Each micro-batch
reads and writes only the buckets of its own devices.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from math import ceil

from pyspark.sql import DataFrame, GroupedData, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import ArrayType, StructField, StructType

# Changing this breaks existing checkpoints: devices would hash to different buckets and lose state.
_NUM_BUCKETS = 4096
_STATE_VARIABLE_NAME = "entries"
_DEVICES_PER_PARTITION = 50_000

StateUpdateFn = Callable[[tuple | None, list[Row]], tuple[tuple | None, list[Row]]]
"""Maps a device's state (or None) and its events in a batch to its new state and output rows."""


class _BucketProcessor(StatefulProcessor):
    def __init__(self, entry: StructType, update_fn: StateUpdateFn):
        self._schema = StructType(
            [StructField(f.name, ArrayType(f.dataType)) for f in entry]
        )
        self._advance = update_fn

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._state = handle.getValueState(_STATE_VARIABLE_NAME, self._schema)

    def handleInitialState(
        self, key: tuple, initialState: Row, timerValues: object
    ) -> None:
        self._state.update(tuple(initialState[name] for name in self._schema.names))

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: object
    ) -> Iterator[Row]:
        events_by_device = defaultdict(list)
        for row in rows:
            events_by_device[row.device].append(row)
        devices, *field_arrays = self._state.get() or [[]]
        entries = dict(zip(devices, zip(*field_arrays)))
        for device, events in events_by_device.items():
            entry, output_rows = self._advance(entries.pop(device, None), events)
            if entry is not None:
                entries[device] = entry
            yield from output_rows
        if entries:
            self._state.update((list(entries), *map(list, zip(*entries.values()))))
        else:
            self._state.clear()


def _group_by_bucket(df: DataFrame) -> GroupedData:
    return df.withColumn("bucket", F.pmod(F.xxhash64("device"), _NUM_BUCKETS)).groupBy(
        "bucket"
    )


def update_device_states(
    events_df: DataFrame, seed_df: DataFrame, update_fn: StateUpdateFn, schema: str
) -> DataFrame:
    """Apply ``update_fn`` per ``device`` to a stream of events and return its output in ``schema``.

    ``seed_df`` has one row per device with initial state: ``device``, followed by the state fields.
    """
    buckets_df = _group_by_bucket(seed_df).agg(
        F.collect_list(F.struct(*seed_df.columns)).alias("held")
    )
    initial_state_df = buckets_df.select(
        "bucket", *(F.col("held")[name].alias(name) for name in seed_df.columns)
    )
    return _group_by_bucket(events_df).transformWithState(
        _BucketProcessor(seed_df.schema, update_fn),
        schema,
        "Append",
        "None",
        initial_state_df.groupBy("bucket"),
    )


def estimate_state_partitions(devices_df: DataFrame) -> int:
    """Estimate the number of state partitions: one per core, or more if the state is large.

    Each partition has its own state store, which every batch opens and commits regardless of size.
    """
    num_cores = devices_df.sparkSession.sparkContext.defaultParallelism
    return min(
        max(num_cores, ceil(devices_df.count() / _DEVICES_PER_PARTITION)), _NUM_BUCKETS
    )


def read_checkpoint_entries(
    spark: SparkSession, checkpoint: str, batch_id: int
) -> DataFrame:
    """Read every ``device`` and its state as of ``batch_id`` from the checkpoint's state store."""
    reader = spark.read.format("statestore").options(
        stateVarName=_STATE_VARIABLE_NAME, batchId=batch_id
    )
    buckets_df = reader.load(checkpoint).select("value.*")
    return buckets_df.select(F.inline(F.arrays_zip(*buckets_df.columns)))
