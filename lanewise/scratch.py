"""Scratch storage for intermediate results that must survive executor loss.

Results are written as Parquet under the shared directory set by `spark.checkpoint.dir`. Unlike an
RDD checkpoint, a Parquet table supports column pruning and gives the optimizer its actual size.
Only the uniquely named directories created by this module are ever deleted.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from lanewise import files

_scoped_folders: ContextVar[list | None] = ContextVar("scratch folders", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It may be unset only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def scratch_folder(spark: SparkSession) -> str:
    """Create a directory, deleted when the enclosing `scratch_scope` or the application exits."""
    path = f"{shared_folder(spark)}/lanewise-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    created_dirs = _scoped_folders.get()
    if created_dirs is None:
        fs.deleteOnExit(hadoop_path)
    else:
        created_dirs.append((fs, hadoop_path))
    return path


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the block's scratch directories on exit, so long-running jobs don't leak them.

    Yields a `materialize` function for results that must outlive the block.
    """
    created_dirs: list = []
    outer_context = copy_context()
    token = _scoped_folders.set(created_dirs)
    try:
        yield lambda rows: outer_context.run(materialize, rows)
    finally:
        _scoped_folders.reset(token)
        for fs, hadoop_path in created_dirs:
            fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and return a DataFrame that reads the result."""
    spark = rows.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_observing(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and collect the named aggregate `metrics` during the write."""
    observation = Observation()
    return materialize(rows.observe(observation, *metrics)), observation.get


def materialize_counting(
    rows: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize all `rows` and count them, or count only those matching `where` if given."""
    count = F.count("*") if where is None else count_if(where)
    materialized_df, metrics = materialize_observing(rows, count.alias("n"))
    return materialized_df, metrics["n"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block so that multiple writes can reuse them."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
