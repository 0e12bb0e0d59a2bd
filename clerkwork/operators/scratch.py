"""Materialization of intermediate results in the cluster's shared checkpoint directory.

Results are written as Parquet, so they survive executor loss, downstream steps benefit from
column pruning, and the planner knows their actual size when choosing a join strategy.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clerkwork.operators.concurrency import run_concurrently
from clerkwork.operators.filesystem import FileSystem

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_application_dir(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="clerkwork-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/clerkwork-{sc.applicationId}"


def new_scratch_path(spark: SparkSession) -> str:
    """A new, unused path below ``spark.checkpoint.dir``."""
    return f"{_scratch_scope.get() or get_application_dir(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit. Write anything needed later to a store."""
    app_dir = get_application_dir(spark)
    with FileSystem(spark, app_dir).temporary_folder(app_dir) as scope_dir:
        token = _scratch_scope.set(scope_dir)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def materialize(frame: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, truncating its lineage."""
    spark = frame.sparkSession
    path = new_scratch_path(spark)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, *(partial(materialize, frame) for frame in frames)
    )


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    materialized_df = materialize(frame)
    return materialized_df, materialized_df.count()
