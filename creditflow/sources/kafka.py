"""The application topic on Kafka (needs the spark-sql-kafka connector on
the classpath). Offline, a folder of envelope rows with the same columns
serves as the topic: see ``sources.tables.stream_table``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_ID = "message-id"
ENVELOPE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def read_topic_stream(spark: SparkSession, servers: str, topic: str,
                      starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
                      options: dict | None = None) -> DataFrame:
    """Subscribe to a topic; the result has the envelope columns and ``headers``."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true").option("includeHeaders", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.options(**(options or {})).load()


def without_repeats(envelopes: DataFrame) -> DataFrame:
    """Each published message once, however often its batch was sent: repeats have the
    same id in their headers. Messages without an id are told apart by their place."""
    sent = F.filter("headers", lambda h: h["key"] == MESSAGE_ID)
    place = F.concat_ws("/", "topic", "partition", "offset")
    marked = envelopes.withColumn("message_id", F.coalesce(
        F.concat(F.lit("id "), F.get(sent, 0)["value"].cast("string")), place))
    return marked.dropDuplicates(["message_id"]).select(*ENVELOPE_COLUMNS)


def publish(messages: DataFrame, servers: str, topic: str, key: str = "msg_key",
            value: str = "value", options: dict | None = None, message_id: str | None = None) -> None:
    """Publish one message per row (batch), keyed so that one key keeps its
    order within a partition. The column ``message_id`` goes into a header, by which
    ``without_repeats`` knows a message that was sent again."""
    columns = [F.col(key).cast("string").alias("key"), F.col(value).cast("string").alias("value")]
    if message_id:
        columns.append(F.array(F.struct(F.lit(MESSAGE_ID).alias("key"), F.col(message_id).cast("binary").alias("value"))).alias("headers"))
    (messages.select(*columns)
     .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
     .options(**(options or {})).save())


def publish_stream(messages: DataFrame, servers: str, topic: str, checkpoint: str,
                   key: str = "msg_key", value: str = "value", options: dict | None = None):
    """Publish a streaming DataFrame; the checkpoint makes restarts resume."""
    return (messages.select(F.col(key).cast("string").alias("key"),
                            F.col(value).cast("string").alias("value"))
            .writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("topic", topic).option("checkpointLocation", checkpoint)
            .options(**(options or {})).start())
