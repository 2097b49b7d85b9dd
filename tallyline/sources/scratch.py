"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from tallyline.sources.folders import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)


def scratch_folder(spark: SparkSession) -> str:
    """A new, unused path inside the shared folder that ``spark.checkpoint.dir`` names."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/tallyline-{uuid.uuid4().hex}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyline-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back to truncate their lineage.

    Unlike a checkpoint, a Parquet table gives the planner accurate size statistics and supports
    column pruning.
    """
    workspace = _workspace.get()
    folder = (
        f"{workspace}/{uuid.uuid4().hex}"
        if workspace
        else scratch_folder(rows.sparkSession)
    )
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Store tables materialized in this context in a new scratch folder that is deleted on exit.

    Yield a function that materializes a result in the outer context, so it survives the cleanup.
    """
    outer_context = copy_context()
    workspace = scratch_folder(spark)
    token = _workspace.set(workspace)
    try:
        yield lambda rows: outer_context.run(materialize, rows)
    finally:
        _workspace.reset(token)
        file_system, hadoop_path = resolve_hadoop_path(spark, workspace)
        file_system.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions and unpersist on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
