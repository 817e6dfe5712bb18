"""Path operations for any Hadoop-compatible file system (HDFS, object store, local)."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def resolve_local_path(spark: SparkSession, path: str) -> str | None:
    """Return `path` as an OS path, or None if it is not on the local file system."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def is_empty(
    spark: SparkSession, path: str, ignoring: tuple[str, ...] = ("_", ".")
) -> bool:
    """Return whether `path` is missing or contains only entries with an ignored prefix.

    The default prefixes are the ones that Spark skips when reading.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return True
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if not entries.next().getPath().getName().startswith(ignoring):
            return False
    return True


def list_entry_numbers(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Return the sorted numeric suffixes of folder entries named `<prefix><number>`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing as one `{path,path}` string to avoid several Py4J round trips per entry.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = _get_jvm_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return sorted(map(int, re.findall(rf"/{re.escape(prefix)}(-?\d+)[,}}]", listing)))


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write `text` to a small marker file, overwriting any existing file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_marker_file(spark: SparkSession, path: str) -> str | None:
    """Return a marker file's text, or None if it is missing or empty (an interrupted write)."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path) or fs.getFileStatus(hadoop_path).getLen() == 0:
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


@contextmanager
def attempt_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a unique staging path and delete it recursively on exit."""
    path = f"{prefix}-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


def publish(spark: SparkSession, attempt: str, folder: str) -> None:
    """Move the data files staged in `attempt` to `folder` in task order, with one rename each.

    A Spark append would also commit leftover task output from a killed job.
    """
    _move_part_files(spark, attempt, lambda rel_path, _: f"{folder}/{rel_path}")


def flatten(spark: SparkSession, folder: str, extension: str) -> None:
    """Rename each newly written `<column>=<value>/part-<task>` to `<value>_<task><extension>`."""

    def build_flat_path(rel_path: str, task_id: int) -> str:
        return f"{folder}/{rel_path.partition('=')[2].partition('/')[0]}_{task_id:07d}{extension}"

    for partition_dir in {
        rel_path.partition("/")[0]
        for rel_path in _move_part_files(spark, folder, build_flat_path)
    }:
        fs, partition_path = resolve_hadoop_path(spark, f"{folder}/{partition_dir}")
        fs.delete(partition_path, False)


def _move_part_files(
    spark: SparkSession, folder: str, target: Callable[[str, int], str]
) -> list[str]:
    """Move part files to `target(rel_path, task_id)` in task order; return their old relative paths."""
    fs, source = resolve_hadoop_path(spark, folder)
    root = fs.makeQualified(source).toString()
    pending_dirs = [source]
    task_ids = {}
    while pending_dirs:
        for entry in fs.listStatus(pending_dirs.pop()):
            rel_path = entry.getPath().toString().removeprefix(f"{root}/")
            if entry.isDirectory():
                pending_dirs.append(entry.getPath())
            elif match := re.search(r"(?:^|/)part-(\d+)-", rel_path):
                task_ids[rel_path] = int(match[1])
    for rel_path in sorted(
        task_ids, key=lambda rel_path: (task_ids[rel_path], rel_path)
    ):
        _, destination = resolve_hadoop_path(
            spark, target(rel_path, task_ids[rel_path])
        )
        if not fs.exists(destination.getParent()):
            fs.mkdirs(destination.getParent())
        if not fs.rename(source.suffix(f"/{rel_path}"), destination):
            raise OSError(f"could not move {folder}/{rel_path} to {destination}")
    return list(task_ids)


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)
