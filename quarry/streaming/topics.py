"""Message-queue topics as sources and sinks, and the record transforms on their rows.

Reading and writing need Spark's Kafka connector on the classpath; the record columns
(``key, value, topic, partition, offset, timestamp``) are the same when the records come
from files, which is how the transforms are exercised without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def topic_stream(spark: SparkSession, servers: str, topic: str, partitions: list[int] | None = None,
                 start: str = "earliest") -> DataFrame:
    """A topic (or chosen partitions of it) as a streaming DataFrame, from the start or end."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
    if partitions:
        assign = '{"%s": [%s]}' % (topic, ", ".join(str(p) for p in partitions))
        reader = reader.option("assign", assign)
    else:
        reader = reader.option("subscribe", topic)
    return reader.option("startingOffsets", start).load()


def write_topic(df: DataFrame, servers: str, topic: str, checkpoint: str, key: str | None = None):
    """Streams the rows of ``df`` to a topic as JSON values (optionally keyed)."""
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    out = df.select((F.col(key).cast("string") if key else F.lit(None).cast("string")).alias("key"),
                    value.alias("value"))
    return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("topic", topic).option("checkpointLocation", checkpoint).start())


def values_as_text(records: DataFrame) -> DataFrame:
    """Record rows with ``key`` and ``value`` decoded as UTF-8 text."""
    return records.withColumn("key", F.col("key").cast("string")).withColumn("value", F.col("value").cast("string"))
