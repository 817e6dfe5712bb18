"""Message topics backed by a directory of Parquet files or by Kafka.

Both read and write rows of `schemas.MESSAGES_SCHEMA`. Messages produced by the replay job also
include their source file and line number; these two columns are null for all other messages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, get, lit, struct

from lanewise import files, schemas
from lanewise.functions.clock import utc_time

ORIGIN_SCHEMA = {"file_name": "string", "line_no": "bigint"}
TOPIC_SCHEMA = {**schemas.MESSAGES_SCHEMA, **ORIGIN_SCHEMA}

# Default micro-batch limits per cluster core. A large backlog is processed incrementally, so that
# a failure doesn't discard earlier progress.
BYTES_PER_CORE = 256 * 1024 * 1024
MESSAGES_PER_CORE = 10_000_000

_KAFKA_SCHEME = "kafka://"


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by an append-only directory of Parquet files. Can also read a single file."""

    spark: SparkSession
    path: str

    @property
    def feeder_folder(self) -> str:
        """The directory where feeders record their progress. Topic readers ignore it."""
        return f"{self.path}/_feeder"

    def is_empty(self) -> bool:
        return files.is_empty(self.spark, self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(TOPIC_SCHEMA)).parquet(self.path)

    def stream(self, limit: int | None = None) -> DataFrame:
        """Read the topic as a stream, with at most `limit` files per micro-batch."""
        reader = self.spark.readStream.schema(schemas.to_ddl(TOPIC_SCHEMA))
        if limit:
            reader = reader.option("maxFilesPerTrigger", limit)
        else:
            reader = reader.option(
                "maxBytesPerTrigger", BYTES_PER_CORE * _default_parallelism(self.spark)
            )
        if files.is_file(self.spark, self.path):
            # A file stream requires a directory or a glob, so use a glob matching only this file.
            return reader.parquet(f"{self.path[:-1]}[{self.path[-1]}]")
        return reader.parquet(self.path)

    def send(self, messages: DataFrame) -> None:
        """Append messages. If interrupted, only a prefix of them is visible to readers."""
        observation = Observation()
        observed_messages = messages.select(*TOPIC_SCHEMA).observe(
            observation, F.count("*").alias("n")
        )
        with files.attempt_folder(self.spark, f"{self.path}/_attempt") as staging_path:
            observed_messages.write.parquet(staging_path)
            if observation.get["n"]:
                files.publish(self.spark, staging_path, self.path)

    def reserve_offsets(self, count: int) -> int:
        """Reserve `count` offsets after all used or reserved ones, and return the first."""
        marker_path = f"{self.feeder_folder}/next_offset"
        start_offset = files.read_marker_file(self.spark, marker_path)
        if start_offset is None and not self.is_empty():
            start_offset = self.read().agg(F.max("msg_offset") + 1).first()[0]
        files.write_note(self.spark, marker_path, str(int(start_offset or 0) + count))
        return int(start_offset or 0)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The `spark-sql-kafka` connector must be on the classpath."""

    spark: SparkSession
    servers: str
    name: str
    feeder_folder: str | None = None

    def is_empty(self) -> bool:
        """Assume the topic is non-empty, since checking would require reading it."""
        return False

    def reserve_offsets(self, count: int) -> int:
        """Return 0: brokers assign the offsets, and producer offsets only determine send order."""
        return 0

    def read(self) -> DataFrame:
        return from_kafka_records(self._subscribe(self.spark.read).load())

    def stream(self, limit: int | None = None) -> DataFrame:
        """Read the topic as a stream, with at most `limit` messages per micro-batch."""
        limit = limit or MESSAGES_PER_CORE * _default_parallelism(self.spark)
        reader = self._subscribe(self.spark.readStream).option(
            "maxOffsetsPerTrigger", limit
        )
        return from_kafka_records(reader.load())

    def send(self, messages: DataFrame) -> None:
        writer = (
            to_kafka_records(messages).write.format("kafka").option("topic", self.name)
        )
        writer.option("kafka.bootstrap.servers", self.servers).save()

    def _subscribe(self, reader):
        reader = reader.format("kafka").option("kafka.bootstrap.servers", self.servers)
        # By default, Spark reads each topic partition in a single task, regardless of its volume.
        reader = reader.option("minPartitions", _default_parallelism(self.spark))
        return reader.options(
            subscribe=self.name, startingOffsets="earliest", includeHeaders=True
        )


Topic = FolderTopic | KafkaTopic


def open_topic(
    spark: SparkSession, address: str, feeder_folder: str | None = None
) -> Topic:
    """Open `kafka://host:port[,host:port]/name` as a Kafka topic, other paths as folder topics.

    Feeder progress can't be stored in Kafka. Without `feeder_folder`, the feeder rereads the topic.
    """
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(spark, address)
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://servers/topic, got {address!r}")
    return KafkaTopic(spark, servers, name, feeder_folder)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, preferring the feeder's `arrived_at` header if set."""
    header_timestamp = _header_value("arrived_at").try_cast(schemas.TIME)
    arrived_at = coalesce(header_timestamp, utc_time(col("timestamp")))
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("bigint").alias("topic_partition"),
        arrived_at.alias("arrived_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
        *(
            _header_value(name).try_cast(dtype).alias(name)
            for name, dtype in ORIGIN_SCHEMA.items()
        ),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to keyless records for the Kafka sink.

    Kafka only preserves order per producer, so each file is sent by a single task.
    """
    headers = [
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in (*ORIGIN_SCHEMA, "arrived_at")
    ]
    return (
        messages.repartition("file_name")
        .sortWithinPartitions("msg_offset")
        .select(
            col("topic_partition").cast("int").alias("partition"),
            col("payload").alias("value"),
            array(*headers).alias("headers"),
        )
    )


def _default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def _header_value(name: str) -> Column:
    return get(F.filter("headers", lambda header: header.key == name), 0).value.cast(
        "string"
    )
