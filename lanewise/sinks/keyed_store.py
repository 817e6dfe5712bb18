"""Tables in a store where every write is an upsert by key, such as Cassandra."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lanewise.schemas import Schema, to_ddl


@dataclass(frozen=True)
class KeyedStore:
    """A namespace (`catalog.keyspace`) exposed by a Spark catalog plugin.

    The connector named by `provider` must be on the classpath and configured as that catalog.
    """

    spark: SparkSession
    namespace: str
    provider: str = "cassandra"

    def create(self, name: str, schema: Schema, key: str) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table(name)} ({to_ddl(schema)}) "
            f"USING {self.provider} PARTITIONED BY (`{key}`)"
        )

    def write(self, name: str, df: DataFrame) -> None:
        """Upsert `df` into the table, writing from all executors in parallel."""
        table = self._table(name)
        df.select(*self.spark.table(table).columns).write.insertInto(table)

    def _table(self, name: str) -> str:
        return f"{self.namespace}.`{name}`"
