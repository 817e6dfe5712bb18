"""Plain Parquet tables with write operations that an interrupted job can safely retry."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, lit

from lanewise import files
from lanewise.schemas import Schema, to_ddl
from lanewise.scratch import materialize, materialize_observing
from lanewise.sinks.partitioning import Partitioning

log = logging.getLogger(__name__)


class OutputFolderError(ValueError):
    """The output directory contains unrelated files or a table with different partitioning."""


@dataclass(frozen=True, eq=False)
class Table:
    """A directory of Parquet files with a declared schema. Supports one writer at a time.

    Any Parquet reader can read it; metadata is stored in the sibling `_tables` directory.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partitioning: Partitioning | None = None

    def create(self) -> None:
        """Create an empty table if it does not exist. Called before every write.

        Rejects a directory containing other data, so only the table's own rows are overwritten.
        """
        layout = self.partitioning.name if self.partitioning else "nothing"
        existing_layout = self._note("layout")
        if existing_layout is None:
            if not files.is_empty(self.spark, self.path, ignoring=()):
                raise OutputFolderError(
                    f"{self.path} holds files that no lanewise job wrote"
                )
            self._write_note("layout", layout)
        elif existing_layout != layout:
            raise OutputFolderError(
                f"{self.path} is partitioned by {existing_layout}, not by {layout}"
            )
        files.make_folder(self.spark, self.path)

    def is_filled(self, partition: int | None = None) -> bool:
        """Return whether `overwrite`, or `replace_partition` for `partition`, has completed."""
        path = self.path if partition is None else self._folder(partition)
        return files.exists(self.spark, f"{path}/_filled")

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only `partitions` without listing the other directories."""
        paths = [self.path] if partitions is None else map(self._folder, partitions)
        existing_paths = [path for path in paths if files.exists(self.spark, path)]
        if not existing_paths:
            null_exprs = (f"NULL AS `{name}`" for name in self.schema)
            return self._conform(self.spark.range(0).selectExpr(*null_exprs)).limit(0)
        return self._scan(self.schema, *existing_paths)

    def partitions(self) -> list[int]:
        """List the table's existing partitions. Applies only to numeric partition values."""
        return files.list_entry_numbers(
            self.spark, self.path, f"{self.partitioning.name}="
        )

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values of `df`, sorted."""
        return sorted(
            row[0] for row in df.select(self.partitioning.value).distinct().collect()
        )

    def partitions_from(self, df: DataFrame) -> list[int]:
        """Return the existing partitions at or after the minimum partition value of `df`."""
        self.recover()
        existing = self.partitions()
        start = df.agg(F.min(self.partitioning.value)).first()[0] if existing else None
        return (
            []
            if start is None
            else [partition for partition in existing if partition >= start]
        )

    def cluster(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` by the partition column to produce few, evenly sized files."""
        name = self.partitioning.name
        return df.withColumn(name, self.partitioning.value).hint("rebalance", name)

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table with `df` and return the stored rows.

        A fully written table is not modified until the new rows have been materialized.
        """
        self._fill(materialize(df) if self.is_filled() else df)
        return self.read()

    def replace_partition(self, partition: int, df: DataFrame) -> None:
        """Overwrite one partition with `df`, even if `df` is empty."""
        self.create()
        name = self.partitioning.name
        partition_df = self._conform(df.withColumn(name, lit(partition))).drop(name)
        partition_df.write.mode("overwrite").parquet(self._folder(partition))
        files.write_note(self.spark, f"{self._folder(partition)}/_filled", "")

    def replace_partitions(self, df: DataFrame, partitions: Collection = ()) -> None:
        """Overwrite the partitions present in `df` and truncate the rest of `partitions`."""
        observation = Observation()
        writer = self._writer(
            df.observe(observation, self._touched()) if partitions else df
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )
        if partitions:
            for partition in set(partitions) - set(observation.get["touched"]):
                self.replace_partition(partition, self.read([]))

    def append_new(self, df: DataFrame) -> None:
        """Deduplicate `df` and append the rows not already in the table. Idempotent."""
        df, affected_partitions = self._reach(df.select(*self.schema).distinct())
        join_condition = expr(
            " AND ".join(f"new.`{name}` <=> stored.`{name}`" for name in self.schema)
        )
        new_df = df.alias("new").join(
            self.read(affected_partitions).alias("stored"), join_condition, "left_anti"
        )
        writer = self._writer(self.cluster(new_df))
        with files.attempt_folder(self.spark, self._beside("attempt")) as attempt_path:
            writer.parquet(attempt_path)
            files.publish(self.spark, attempt_path, self.path)

    def upsert(
        self, df: DataFrame, key_cols: Sequence[str], step: int | None = None
    ) -> DataFrame:
        """Upsert `df` into the table on `key_cols`. Null keys never match existing rows."""

        def apply_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return existing_df.join(
                updates_df, list(key_cols), "left_anti"
            ).unionByName(updates_df)

        return self.merge(df.select(*self.schema), apply_updates, step)

    def accumulate(
        self,
        totals_df: DataFrame,
        key_cols: Sequence[str],
        aggregates: Sequence[Column],
        step: int | None = None,
    ) -> DataFrame:
        """Merge partial totals into the existing rows with the same key using `aggregates`."""

        def merge_totals(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return (
                existing_df.unionByName(updates_df).groupBy(*key_cols).agg(*aggregates)
            )

        return self.merge(
            totals_df.groupBy(*key_cols).agg(*aggregates), merge_totals, step
        )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        step: int | None = None,
    ) -> DataFrame:
        """Rewrite the affected partitions as `merge_fn(existing_df, updates_df)`."""
        updates_df, affected_partitions = self._reach(updates_df)
        return self.rewrite(
            affected_partitions,
            lambda existing_df: merge_fn(existing_df, updates_df),
            step,
        )

    def rewrite(
        self,
        partitions: Collection[int],
        transform: Callable[[DataFrame], DataFrame],
        step: int | None = None,
    ) -> DataFrame:
        """Rewrite `partitions` by applying `transform` to their rows, and return the new rows.

        New rows may create partitions, but must not fall in existing ones outside `partitions`.

        Rows are fully staged before the table is modified, so an interrupted rewrite is completed
        by the next one. Retrying the most recent `step` reuses the staged rows instead of applying
        `transform` twice, which gives updates to running totals exactly-once semantics.
        The first step, often a whole backlog, skips staging as there is no data to protect.
        """
        self.create()
        self.recover()
        write_id = uuid.uuid4().hex if step is None else str(step)
        if step is not None and files.is_empty(self.spark, self.path):
            self._write_note("first", write_id)
        if self._note("first") == write_id:
            self._fill(self.cluster(transform(self.read([]))))
            return self._scan(self._written_schema, self.path)
        if json.loads(self._note("staged") or "{}").get("label") != write_id:
            transformed_df = self.cluster(transform(self.read(partitions)))
            staged_df = self._conform(transformed_df, *self._written_schema)
            staged_df.write.mode("overwrite").parquet(self._beside("rows"))
            self._write_note(
                "staged", json.dumps({"label": write_id, "replaces": list(partitions)})
            )
            self.recover()
        return self._staged_rows()

    def recover(self) -> None:
        """Publish the staged rows of the last rewrite if they have not been published yet."""
        manifest = self._note("staged")
        if manifest is not None and manifest != self._note("published"):
            partitions = json.loads(manifest)["replaces"]
            self.replace_partitions(self._staged_rows(), partitions)
            self._write_note("published", manifest)
            log.info("rewrote %d partitions of %s", len(partitions), self.path)

    @property
    def _written_schema(self) -> Schema:
        """The schema a rewrite stages and returns, including columns needed for partitioning."""
        return self.schema

    def _scan(self, schema: Schema, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", self.path)
        return reader.parquet(*paths).selectExpr(*(f"`{name}`" for name in schema))

    def _fill(self, df: DataFrame) -> None:
        writer = self._writer(df).mode("overwrite")
        writer.option("partitionOverwriteMode", "static").parquet(self.path)
        files.write_note(self.spark, f"{self.path}/_filled", "")
        log.info("wrote %s", self.path)

    def _staged_rows(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(self._written_schema)).parquet(
            self._beside("rows")
        )

    def _reach(self, df: DataFrame) -> tuple[DataFrame, list[int]]:
        """Return `df`, safe to re-read, and the partitions where it may overlap existing rows."""
        self.recover()
        if files.is_empty(self.spark, self.path):
            return df, []
        df, metrics = materialize_observing(df, self._touched())
        return df, sorted(metrics["touched"])

    def _touched(self) -> Column:
        return collect_set(self.partitioning.value).alias("touched")

    def _conform(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        casts = (
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in self.schema.items()
        )
        return df.selectExpr(
            *casts, *(name for name in extra_cols if name not in self.schema)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        self.create()
        if self.partitioning is None:
            return self._conform(df).write
        name = self.partitioning.name
        output_df = df.withColumn(name, self.partitioning.value)
        return self._conform(output_df, name).write.partitionBy(name)

    def _folder(self, partition: int) -> str:
        return f"{self.path}/{self.partitioning.name}={partition}"

    def _beside(self, suffix: str) -> str:
        parent, _, name = self.path.rpartition("/")
        return f"{parent}/_tables/{name}.{suffix}"

    def _note(self, marker_name: str) -> str | None:
        return files.read_marker_file(self.spark, self._beside(marker_name))

    def _write_note(self, marker_name: str, text: str) -> None:
        files.write_note(self.spark, self._beside(marker_name), text)
