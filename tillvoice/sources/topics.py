"""Kafka and file-based implementations of the feedback topic. Both return rows matching ``schemas.MESSAGES``."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvoice.schemas import MESSAGES
from tillvoice.sources.datasets import stream_files
from tillvoice.sources.tables import TASK_BITS, Table

FEEDBACK_TOPIC = "feedback.created"
KAFKA_SCHEME = "kafka://"
BATCH_MESSAGES_PER_CORE = 500_000


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the Spark Kafka connector on the classpath; ``options`` are passed to the connector."""

    spark: SparkSession
    servers: str
    name: str = FEEDBACK_TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(self, starting_offsets: str = "earliest") -> DataFrame:
        """Read the topic as a stream, skipping offsets deleted by retention."""
        max_offsets = (
            BATCH_MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        reader = self.spark.readStream.format("kafka").option(
            "maxOffsetsPerTrigger", max_offsets
        )
        return self.as_messages(reader.load(**self.read_options(starting_offsets)))

    def read(self) -> DataFrame:
        """Read all messages still retained by the broker."""
        return self.as_messages(
            self.spark.read.format("kafka").load(**self.read_options("earliest"))
        )

    def publish(self, messages: DataFrame, batch: str) -> None:
        """Publish each ``value`` without a key. The batch name is ignored, so a retry can produce duplicates."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        messages.select("value").write.format("kafka").options(**options).save()

    def read_options(self, starting_offsets: str) -> dict[str, str]:
        """Build the connector options for reading from ``earliest``, ``latest`` or a JSON map of offsets."""
        subscription = {
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": "false",
        }
        # Without minPartitions, each Kafka partition is read by a single task, however skewed the topic is.
        parallelism = {"minPartitions": str(self.spark.sparkContext.defaultParallelism)}
        return {
            "kafka.bootstrap.servers": self.servers,
            **subscription,
            **parallelism,
            **self.options,
        }

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Convert Kafka records to the message schema, packing partition and offset into ``message_id``."""
        return records.select(
            (F.shiftleft("offset", TASK_BITS) + F.col("partition")).alias("message_id"),
            F.col("partition").alias("topic_partition"),
            F.col("offset").alias("topic_offset"),
            F.col("timestamp").alias("published_at"),
            "value",
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files: a Kafka topic dump, or a queue between jobs when there is no broker."""

    spark: SparkSession
    location: str
    name: str = FEEDBACK_TOPIC
    files_per_batch: int | None = None

    def stream(self, starting_offsets: str = "earliest") -> DataFrame:
        """Read the topic as a stream."""
        if starting_offsets != "earliest":
            raise ValueError("a folder topic is always read from its earliest message")
        return self._positioned(
            stream_files(
                self.spark, self.location, MESSAGES, "parquet", self.files_per_batch
            )
        )

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        if self._table().exists():
            return self._positioned(self._table().read())
        return self._positioned(
            self.spark.read.schema(MESSAGES).parquet(
                self.location, recursiveFileLookup=True
            )
        )

    def publish(self, messages: DataFrame, batch: str) -> None:
        """Append each ``value``, unless the batch is already published.

        Streams read the data files directly, so, as with Kafka, they may see duplicates after a crash mid-write.
        """
        timestamped_df = messages.select(
            "value", F.current_timestamp().alias("published_at")
        )
        self._table().append(timestamped_df, batch)

    def _table(self) -> Table:
        return Table(self.spark, self.location, MESSAGES, identity="message_id")

    @staticmethod
    def _positioned(messages: DataFrame) -> DataFrame:
        """Derive a partition (the writing task) and an increasing offset for messages that did not come from Kafka."""
        msg_id = F.col("message_id")
        return messages.withColumns(
            {
                "topic_partition": F.coalesce(
                    "topic_partition",
                    msg_id.bitwiseAND((1 << TASK_BITS) - 1).cast("int"),
                ),
                "topic_offset": F.coalesce(
                    "topic_offset", F.shiftright(msg_id, TASK_BITS)
                ),
            }
        )


Topic = KafkaTopic | FolderTopic


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port[,host:port][/name]``, or a ``FolderTopic`` otherwise."""
    if location.startswith(KAFKA_SCHEME):
        servers, _, name = location.removeprefix(KAFKA_SCHEME).partition("/")
        return KafkaTopic(spark, servers, name or FEEDBACK_TOPIC)
    return FolderTopic(spark, location)
