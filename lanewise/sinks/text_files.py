"""Write text files split by key to a single flat directory, for any number of keys."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame

from lanewise import files

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def overwrite_text_files(
    lines: DataFrame,
    folder: str,
    key_column: str,
    order_by: Sequence[Column | str],
    stem: Column,
    extension: str,
) -> None:
    """Overwrite `folder` with one `<stem>_<partition><extension>` file per key and partition.

    Each file contains the `value` column sorted by `order_by`. `stem` must be unique per key.

    Spark's writer needs a subdirectory and several sequential renames per file, and also spawns
    several processes on a mounted file system. For mounted paths, tasks write the files directly.
    """
    spark = lines.sparkSession
    stem = stem.alias("stem")
    if local_path := files.resolve_local_path(spark, folder):
        sorted_lines = lines.sortWithinPartitions(key_column, *order_by).select(
            stem, "value"
        )
        # The tasks emit no rows: the writer only clears the directory and adds the success marker.
        _overwrite(
            sorted_lines.mapInArrow(
                partial(_write_files_atomically, local_path, extension),
                sorted_lines.schema,
            ),
            folder,
        )
    else:
        sorted_lines = lines.select("*", stem).sortWithinPartitions("stem", *order_by)
        _overwrite(sorted_lines.select("stem", "value"), folder)
        files.flatten(spark, folder, extension)


def _overwrite(lines: DataFrame, folder: str) -> None:
    writer = lines.write.partitionBy("stem").mode("overwrite")
    writer.option("partitionOverwriteMode", "static").text(folder)


def _write_files_atomically(
    folder: str, extension: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each file to a temporary path and then rename it, making task retries idempotent."""
    task_context = TaskContext.get()
    temp_path = Path(folder, f"_draft-{task_context.taskAttemptId()}")
    for stem, chunks in groupby(_concat_lines_by_stem(batches), itemgetter(0)):
        with temp_path.open("wb") as file:
            for _, text in chunks:
                file.writelines((text.as_buffer(), b"\n"))
        temp_path.replace(
            Path(folder, f"{stem}_{task_context.partitionId():07d}{extension}")
        )
    return iter(())


def _concat_lines_by_stem(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Scalar]]:
    """Yield (stem, newline-joined lines) for each run of rows with the same stem in a batch."""
    for batch in batches:
        stems = pc.run_end_encode(batch["stem"])
        runs = pa.ListArray.from_arrays(
            [0, *stems.run_ends.to_pylist()], batch["value"]
        )
        texts = pc.binary_join(runs, pa.scalar("\n", batch["value"].type))
        yield from zip(stems.values.to_pylist(), texts)
