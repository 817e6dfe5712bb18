"""Fault injection helpers that simulate mid-write crashes and executor loss."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from pathlib import Path
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter, SparkSession

from lanewise import files

_CRASH_MESSAGE = "stopped on purpose"


class InjectedCrash(RuntimeError):
    pass


class FaultInjector:
    """Intercepts all Parquet and metadata file writes. Jobs are identified by output directory."""

    def __init__(self, monkeypatch: pytest.MonkeyPatch) -> None:
        self._plots: dict[str, tuple[Iterator[int], bool]] = {}
        monkeypatch.setattr(
            DataFrameWriter, "parquet", self._fragile(DataFrameWriter.parquet)
        )
        monkeypatch.setattr(files, "write_note", self._fragile(files.write_note))

    def stops(
        self, job: Callable, output_dir: str, at_write: int, torn: bool = False
    ) -> bool:
        """Run `job`, crash it at write number `at_write` to `output_dir`, and return whether it did.

        That write completes before the crash, unless `torn` is set to simulate a partial write.
        """
        self._plots[output_dir] = (itertools.count(at_write - 1, -1), torn)
        try:
            job()
        except (InjectedCrash, StreamingQueryException) as error:
            assert _CRASH_MESSAGE in str(error)
            return True
        finally:
            del self._plots[output_dir]
        return False

    def _fragile(self, write: Callable) -> Callable:
        def write_or_crash(owner, path: str, *args) -> None:
            faults = (self._plots.get(str(parent)) for parent in Path(path).parents)
            countdown, torn = next(filter(None, faults), (itertools.repeat(1), False))
            writes_left = next(countdown)
            if writes_left > 0:
                return write(owner, path, *args)
            if writes_left == 0:
                existing_files = set(Path(path).rglob("*.parquet"))
                write(owner, path, *("" if torn else text for text in args))
                new_files = sorted(set(Path(path).rglob("*.parquet")) - existing_files)
                for part_file in new_files[::2] if torn else ():
                    part_file.unlink()
            raise InjectedCrash(_CRASH_MESSAGE)

        return write_or_crash


@contextmanager
def killed_before_commit(under: str) -> Iterator[None]:
    """Simulate a process kill at the block's first data write to a path containing `under`.

    The kill falls between task commit and job commit, so the task files stay in `_temporary`.
    """
    write = DataFrameWriter.parquet

    def write_and_crash(writer: DataFrameWriter, path: str) -> None:
        if under not in path or "/_feeder/" in path:
            return write(writer, path)
        write(writer, f"{path}/_temporary/0/task_202505190000000000_0001_m_000000")
        raise InjectedCrash(_CRASH_MESSAGE)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataFrameWriter, "parquet", write_and_crash)
        # Skip cleanup, which a killed process would never run.
        monkeypatch.setattr(
            files, "attempt_folder", lambda _, prefix: nullcontext(f"{prefix}-killed")
        )
        with pytest.raises(
            (InjectedCrash, StreamingQueryException), match=_CRASH_MESSAGE
        ):
            yield


@contextmanager
def losing_shuffles(spark: SparkSession, times: int = 40) -> Iterator[None]:
    """Simulate executor loss by repeatedly unregistering all shuffle output."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    done = Event()

    def remove_shuffle_outputs() -> None:
        for _ in range(times):
            if not done.wait(0.25):
                tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(remove_shuffle_outputs)
        try:
            yield
        finally:
            done.set()
    future.result()
