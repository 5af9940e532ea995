"""Message topics backed by Kafka or a directory of Parquet files. Both return rows of `tables.MESSAGE_SCHEMA`."""

from dataclasses import dataclass
from itertools import count
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import files
from tillflow.functions.measures import floor_divide
from tillflow.sinks.batches import BatchTable
from tillflow.sources.tables import MESSAGE_SCHEMA, read_parquet, stream_parquet

KAFKA_FORMAT = "kafka"


@dataclass(frozen=True)
class FolderTopic:
    """A file-backed topic. Every file added under `path` contains new messages.

    Each producer writes to its own `partition_count` partitions, so (partition, offset) pairs are unique.
    """

    spark: SparkSession
    path: str
    partition_count: int = 16

    def read(self) -> DataFrame:
        return read_parquet(self.spark, self.path, MESSAGE_SCHEMA)

    def stream(
        self, progress_dir: str, from_latest: bool = False, max_files: int | None = None
    ) -> DataFrame:
        """Stream the topic. With `from_latest`, read only messages published after the consumer's first run.

        The first run saves each partition's latest offset in `progress_dir`, and restarts reuse those offsets.
        """
        messages = stream_parquet(self.spark, self.path, MESSAGE_SCHEMA, max_files)
        if not from_latest:
            return messages
        starting_offsets = BatchTable(self.spark, f"{progress_dir}/starting_offsets")
        starting_offsets.append(
            self.read()
            .groupBy("msg_partition")
            .agg(F.max("msg_offset").alias("skip_through")),
            0,
        )
        is_new = F.isnull("skip_through") | (
            F.col("msg_offset") > F.col("skip_through")
        )
        # Safe to broadcast: there is only one row per partition.
        return (
            messages.join(F.broadcast(starting_offsets.read()), "msg_partition", "left")
            .filter(is_new)
            .select(*messages.columns)
        )

    def create(self) -> None:
        """Create the topic directory so that consumers can subscribe before the first message is published."""
        files.make_folder(self.spark, self.path)

    def publish(self, messages: DataFrame, batch_id: int, progress_dir: str) -> None:
        """Publish (`sequence`, `key`, `payload`) rows idempotently. The unique `sequence` sets partition and offset."""
        sequence = F.col("sequence")
        partition_count = F.lit(self.partition_count)
        first_partition = self._producer_number(progress_dir) * self.partition_count
        records = messages.select(
            floor_divide(sequence, partition_count).alias("msg_offset"),
            (first_partition + F.pmod(sequence, partition_count)).alias(
                "msg_partition"
            ),
            F.lit(self.path.rstrip("/").rpartition("/")[2]).alias("topic"),
            F.current_timestamp().alias("msg_time"),
            F.col("key").cast("binary").alias("msg_key"),
            F.col("payload").cast("binary").alias("msg_value"),
        )
        self._sent_by(progress_dir).append(records, batch_id)

    def next_batch_id(self, progress_dir: str) -> int:
        """Return the first unpublished batch id for the producer that owns `progress_dir`."""
        return self._sent_by(progress_dir).next_batch_id()

    def _sent_by(self, progress_dir: str) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.path}/producer={self._producer_number(progress_dir)}"
        )

    def _producer_number(self, progress_dir: str) -> int:
        """Return the producer id. The first run claims the lowest free id with partitions above all those in use."""
        if not files.list_child_numbers(self.spark, progress_dir, "_producer="):
            self.create()
            max_partition = (
                self.read()
                .agg(F.coalesce(F.max("msg_partition"), F.lit(-1)))
                .first()[0]
            )
            candidate_ids = count(max_partition // self.partition_count + 1)
            producer_id = next(
                n
                for n in candidate_ids
                if files.touch(self.spark, f"{self.path}/_producers/{n}")
            )
            files.touch(self.spark, f"{progress_dir}/_producer={producer_id}")
        return files.list_child_numbers(self.spark, progress_dir, "_producer=")[0]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka-0-10` package on the classpath.

    `options`, such as `maxOffsetsPerTrigger` or `failOnDataLoss`, are passed through to the connector.
    """

    spark: SparkSession
    servers: str
    name: str
    options: tuple[tuple[str, str], ...] = ()

    def read(self) -> DataFrame:
        return _from_kafka(
            self.spark.read.format(KAFKA_FORMAT).options(**self._read_options()).load()
        )

    def stream(
        self, progress_dir: str, from_latest: bool = False, max_files: int | None = None
    ) -> DataFrame:
        """Stream the topic. Spark applies `startingOffsets` on the first run only."""
        reader = self.spark.readStream.format(KAFKA_FORMAT).options(
            **self._read_options()
        )
        return _from_kafka(
            reader.option(
                "startingOffsets", "latest" if from_latest else "earliest"
            ).load()
        )

    def create(self) -> None:
        """No-op: Kafka topics are created by the brokers or their administrators."""

    def publish(self, messages: DataFrame, batch_id: int, progress_dir: str) -> None:
        """Publish a batch of (`sequence`, `key`, `payload`) rows, unless `progress_dir` records it as sent.

        Delivery is at-least-once because Spark's Kafka writer is not transactional: an interrupted batch is resent
        in full with identical keys and payloads, so consumers can deduplicate it.
        """
        if batch_id >= self.next_batch_id(progress_dir):
            records = messages.select(
                F.col("key").cast("binary"),
                F.col("payload").cast("binary").alias("value"),
            )
            records.write.format(KAFKA_FORMAT).options(
                **self._options(), topic=self.name
            ).mode("append").save()
            files.touch(self.spark, f"{progress_dir}/_sent/batch_id={batch_id}")

    def next_batch_id(self, progress_dir: str) -> int:
        """Return the first unpublished batch id for the producer that owns `progress_dir`."""
        return (
            max(
                files.list_child_numbers(
                    self.spark, f"{progress_dir}/_sent", "batch_id="
                ),
                default=-1,
            )
            + 1
        )

    def _read_options(self) -> dict[str, str]:
        """Return the reader options. `minPartitions` splits a hot partition's offset range across several tasks."""
        min_partitions = str(self.spark.sparkContext.defaultParallelism)
        return {
            "subscribe": self.name,
            "minPartitions": min_partitions,
            **self._options(),
        }

    def _options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **dict(self.options)}


Topic = FolderTopic | KafkaTopic


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open a Kafka topic for `kafka://host:port/topic?option=value`; treat anything else as a file or directory."""
    uri = urlsplit(location)
    if uri.scheme != "kafka":
        return FolderTopic(spark, location)
    return KafkaTopic(
        spark, uri.netloc, uri.path.lstrip("/"), tuple(parse_qsl(uri.query))
    )


def _from_kafka(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("bigint").alias("msg_partition"),
        "topic",
        F.col("timestamp").alias("msg_time"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )
