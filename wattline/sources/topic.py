"""The message topic: batch and streaming readers and writers.

A topic is either a Kafka topic (``format="kafka"``, needs the Kafka
connector on the classpath) or a folder of Parquet files in the topic's
record layout: ``msg_offset, msg_partition, publish_time, value``. The folder
form is what the repository's own tests and local runs use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        F.col("timestamp").alias("publish_time"),
        "value",
    )


def read_stream(spark: SparkSession, source: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Subscribe to the topic from its earliest record.

    For ``fmt="kafka"``, ``source`` is the topic name and ``options`` carry at
    least ``kafka.bootstrap.servers``. For ``parquet``, ``source`` is a folder
    (or file) of records; new files become new micro-batches.
    """
    options = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("subscribe", source).option("startingOffsets", "earliest")
        return _from_kafka(reader.options(**options).load())
    return spark.readStream.schema(RECORD_SCHEMA).options(**options).format(fmt).load(source)


def read_batch(spark: SparkSession, source: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """The topic's current contents as a batch DataFrame."""
    options = dict(options or {})
    if fmt == "kafka":
        reader = spark.read.format("kafka").option("subscribe", source).option("startingOffsets", "earliest")
        return _from_kafka(reader.options(**options).load())
    return spark.read.schema(RECORD_SCHEMA).format(fmt).load(source)


def publish(records: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Append records (with a ``value`` column) to a topic or folder."""
    options = dict(options or {})
    if fmt == "kafka":
        records.select("value").write.format("kafka").option("topic", target).options(**options).save()
        return
    records.write.mode("append").format(fmt).options(**options).save(target)
