"""Kafka topics as message logs.

The ingress and egress logs of a deployment are Kafka topics.  These helpers
read a topic into the message columns every job uses (partition, offset,
timestamp, key, value) and write messages to a topic.  They need Spark's
Kafka connector on the classpath; the folder-based logs in ``logs`` have the
same columns and serve where no broker is available.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

MESSAGE_COLUMNS = ("partition", "offset", "timestamp", "key", "value")


def topic_options(servers: str, topic: str, starting_offsets: str | None = None,
                  extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options of a Kafka source subscribed to one topic.

    ``starting_offsets`` left unset follows Spark's default for the mode
    (latest for streams, earliest for batch reads); the metric-log replay
    passes "earliest" and no consumer group, so it always starts from the
    first retained message.
    """
    options = {"kafka.bootstrap.servers": servers, "subscribe": topic}
    if starting_offsets is not None:
        options["startingOffsets"] = starting_offsets
    options.update(extra or {})
    return options


def read_topic(spark: SparkSession, servers: str, topic: str, streaming: bool = True,
               starting_offsets: str | None = None, extra: dict[str, str] | None = None) -> DataFrame:
    """A topic as messages: partition, offset, timestamp, key, value."""
    reader = (spark.readStream if streaming else spark.read).format("kafka")
    for k, v in topic_options(servers, topic, starting_offsets, extra).items():
        reader = reader.option(k, v)
    return reader.load().select(*MESSAGE_COLUMNS)


def topic_writer(messages: DataFrame, servers: str, topic: str, checkpoint: str,
                 mode: str = "update") -> DataStreamWriter:
    """A stream writer that publishes ``key`` and ``value`` to a topic.

    The key decides the partition, so all updates of one statistic and key
    keep their order.  Start it with ``.start()`` (and a trigger if needed).
    """
    return (messages.select("key", "value").writeStream.format("kafka")
                    .option("kafka.bootstrap.servers", servers).option("topic", topic)
                    .option("checkpointLocation", checkpoint).outputMode(mode))
