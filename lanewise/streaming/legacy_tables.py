"""The four result tables in the schemas that legacy consumers expect.

Column names are generic: a UUID `id` and 32-bit values `val1`, `val2` and so on.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, md5, regexp_replace

from lanewise import files
from lanewise.functions.clock import epoch_seconds, interval_start
from lanewise.sinks.keyed_store import KeyedStore
from lanewise.sinks.live_tables import PARTITION_COLUMN
from lanewise.sinks.table import Table
from lanewise.sources.formats import COUNTED_READING_FORMAT, parse_legacy_messages
from lanewise.streaming.batch_statistics import EXTREMES, MEANS, BatchStatistics

# For each table, the source column and target type of val1, val2 and so on.
LEGACY_VALUES = {
    "count": {"n": "int"},
    "aggregated": dict.fromkeys(MEANS, "float"),
    "folded": dict.fromkeys(EXTREMES, "float"),
    "combined": {"name": "string", "value": "float"},
}
LEGACY_SCHEMAS = {
    table: {
        "id": "string",
        **{f"val{i}": dtype for i, dtype in enumerate(columns.values(), 1)},
    }
    for table, columns in LEGACY_VALUES.items()
}


def legacy_ddl(keyspace: str) -> str:
    """Return CQL to create the four tables with `uuid` primary keys, a type Spark's DDL lacks."""
    statements = []
    for table, schema in LEGACY_SCHEMAS.items():
        cql_types = {
            name: dtype.replace("string", "text") for name, dtype in schema.items()
        }
        columns = ", ".join(
            map(" ".join, (cql_types | {"id": "uuid PRIMARY KEY"}).items())
        )
        statements.append(
            f'CREATE TABLE IF NOT EXISTS {keyspace}."{table}" ({columns});'
        )
    return "\n".join(statements)


def name_based_uuid(*parts: Column) -> Column:
    """Return a deterministic version 3 UUID of `parts`, so a rewritten row keeps its id."""
    digest = md5(concat_ws("/", *parts))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


@dataclass
class LegacyStatisticsWriter(BatchStatistics):
    """Writes the legacy tables as Parquet and upserts them by id into `store`, if given.

    Their DDL, with the UUID as primary key, is saved alongside them as `tables.cql`.
    """

    store: KeyedStore | None = None

    def result_tables(self) -> dict[str, Table]:
        return {
            name: self.table_following(name, schema)
            for name, schema in LEGACY_SCHEMAS.items()
        }

    def result_rows(self, summaries: DataFrame) -> dict[str, DataFrame]:
        results_by_table = super().result_rows(summaries)
        return {
            table: _to_legacy_rows(table, df) for table, df in results_by_table.items()
        }

    def prepare(self, messages: DataFrame) -> DataFrame:
        keyspace = self.store.namespace.rpartition(".")[2] if self.store else "traffic"
        files.write_note(self.spark, f"{self.output}/tables.cql", legacy_ddl(keyspace))
        if self.store:
            for name, schema in LEGACY_SCHEMAS.items():
                self.store.create(name, schema, key="id")
        return super().prepare(messages)

    def publish(self, summaries: DataFrame, epoch: int) -> None:
        super().publish(summaries, epoch)
        if self.store:
            changed = summaries.filter(col("epoch") == epoch)
            for name, df in self.result_rows(changed).items():
                self.store.write(name, df.select(*LEGACY_SCHEMAS[name]))

    def result(self) -> DataFrame:
        """Union all four tables, tagged by `sink`; the text column of `combined` becomes `name`."""
        table_dfs = []
        for sink, table in self.result_tables().items():
            df = table.read().withColumn("sink", lit(sink))
            table_dfs.append(
                df.withColumnRenamed("val1", "name") if sink == "combined" else df
            )
        df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            table_dfs,
        )
        value_cols = (col(f"val{i}").cast("float") for i in range(1, len(EXTREMES) + 1))
        return df.select("sink", "id", "name", *value_cols)


@dataclass
class LegacyResultTables(LegacyStatisticsWriter):
    """Leaves payloads undecoded and truncates keys to six characters for legacy consumers."""

    def parse(self, messages: DataFrame) -> DataFrame:
        batch_start = interval_start("arrived_at", self.batch_seconds)
        return parse_legacy_messages(messages, COUNTED_READING_FORMAT).withColumn(
            "batch_start", batch_start
        )


def _to_legacy_rows(table: str, df: DataFrame) -> DataFrame:
    # The free-text column goes last so that distinct rows can't concatenate to the same UUID input.
    key_cols = ("scope", "measure", "stat", "name") if table == "combined" else ()
    row_id = name_based_uuid(
        lit(table), epoch_seconds("batch_start"), *map(col, key_cols)
    )
    value_cols = (
        col(source_col).cast(dtype).alias(f"val{i}")
        for i, (source_col, dtype) in enumerate(LEGACY_VALUES[table].items(), 1)
    )
    return df.select(row_id.alias("id"), *value_cols, PARTITION_COLUMN)
