"""Pass micro-batches between two streams through staging directories with automatic cleanup.

A file source lists all its directories on every trigger, so without cleanup batches would get slower
over time. Each run therefore deletes the directories it created once neither stream can replay them.
If a run is stopped or fails, its last few directories are retained, as a restart may need them.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clerkwork.operators.filesystem import FileSystem
from clerkwork.streaming.feeds import Feed

# A directory that exists when a batch starts is consumed by that batch or the next.
_BATCHES_TO_CONSUME = 2

_CleanupFn = Callable[[], object]


class StagingQueue:
    def __init__(self, spark: SparkSession, root: str, every_seconds: int | None):
        self.feed = Feed(f"{root}/batch-*", every_seconds)
        self._files = FileSystem(spark, root)
        self._root = root
        self._new: deque[_CleanupFn] = deque()
        self._offered: deque[list[_CleanupFn]] = deque()

    def has(self, batch_id: int) -> bool:
        return self._files.exists(self._folder(batch_id))

    def put(self, df: DataFrame, batch_id: int) -> None:
        self._new.append(
            self._files.create_folder(self._folder(batch_id), df.write.parquet)
        )

    def taking(self) -> None:
        """Delete consumed directories.

        Call when the downstream query starts a batch, which implies it committed the previous one.
        """
        self._offer(keep=_BATCHES_TO_CONSUME)

    def all_taken(self) -> None:
        """Delete this run's remaining directories.

        Call once both queries have finished, upstream first and then downstream.
        """
        self._offer(keep=0)

    def _offer(self, keep: int) -> None:
        self._offered.append([self._new.popleft() for _ in range(len(self._new))])
        while len(self._offered) > keep:
            for cleanup in self._offered.popleft():
                cleanup()

    def _folder(self, batch_id: int) -> str:
        return f"{self._root}/batch-{batch_id:010d}"
