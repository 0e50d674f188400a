"""Topics: reading records from them and publishing messages to them.

A topic is either a Kafka topic (``kafka`` holds the ``kafka.*`` options,
such as ``kafka.bootstrap.servers``) or an offline topic: Parquet files in
Spark's Kafka record shape (key, value, topic, partition, offset, timestamp,
timestampType). The offline form is what a topic export looks like, and lets
every job run without a broker. Both are read with the same code after the
source step.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane import storage
from eventlane.schemas import COORDINATES, RECORD, RECORD_WITH_HEADERS


@dataclass(frozen=True)
class Topic:
    """A named topic and where it lives."""

    name: str
    path: str | None = None
    kafka: dict = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return bool(self.kafka)


def _offline_reader(spark: SparkSession, path: str, schema, stream: bool, options: dict | None = None):
    """Parquet in record shape; a single file is streamed by watching its
    folder for that name. ``options`` go to the file source (for a stream,
    e.g. ``maxFilesPerTrigger``)."""
    options = dict(options or {})
    if not stream:
        return spark.read.schema(schema).options(**options).parquet(path)
    reader = spark.readStream.schema(schema).options(**options)
    if storage.exists(spark, path) and not storage.is_dir(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def kafka_source_options(topic: Topic, starting: str | dict = "earliest", headers: bool = False, extra: dict | None = None) -> dict:
    """Options for Spark's Kafka source: the caller's ``kafka.*`` settings,
    the subscription, the start position (``earliest``, ``latest`` or
    per-partition offsets as Kafka's JSON form) and header reading. A map of
    offsets names the only partitions to read, so these are assigned: a
    subscription would ask for an offset of every partition."""
    opts = dict(topic.kafka)
    if isinstance(starting, dict):
        opts["assign"] = json.dumps({topic.name: sorted(map(int, starting))})
        starting = json.dumps({topic.name: {str(k): int(v) for k, v in starting.items()}})
    else:
        opts["subscribe"] = topic.name
    opts["startingOffsets"] = starting
    if headers:
        opts["includeHeaders"] = "true"
    opts.update(extra or {})
    return opts


def read_topic(
    spark: SparkSession,
    topic: Topic,
    *,
    stream: bool = False,
    starting: str | dict = "earliest",
    headers: bool = False,
    options: dict | None = None,
) -> DataFrame:
    """Records of ``topic`` with the Kafka record schema, batch or stream.

    ``starting`` is ``earliest``, ``latest`` (Kafka only; offline topics use
    start marks, see :mod:`eventlane.streaming.marks`) or a map
    ``{partition: offset}`` of first offsets to read.
    """
    options = dict(options or {})
    if topic.is_kafka:
        reader = spark.readStream if stream else spark.read
        return reader.format("kafka").options(**kafka_source_options(topic, starting, headers, options)).load()

    if starting == "latest":
        raise ValueError("an offline topic starts at latest through start marks; see eventlane.streaming.marks")
    df = _offline_reader(spark, topic.path, RECORD_WITH_HEADERS if headers else RECORD, stream, options)
    df = df.filter(F.col("topic") == F.lit(topic.name))
    if isinstance(starting, dict) and starting:
        marks = spark.createDataFrame([(int(k), int(v)) for k, v in starting.items()], "partition int, _from bigint")
        df = df.join(F.broadcast(marks), "partition").filter(F.col("offset") >= F.col("_from")).drop("_from")
    return df


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record: exact copies of a record (same topic, partition and
    offset, as overlapping exports produce) count once. Retries at new
    offsets are different records and stay."""
    return records.dropDuplicates(COORDINATES)


def collapse_copies(rows: DataFrame) -> DataFrame:
    """One row per record for rows projected from records: copies of a record
    are exact, so their projections are equal and ``distinct`` keeps one.
    Grouping on the whole (small) projection is a hash aggregate with no
    buffer; ``dropDuplicates`` on the coordinates would carry ``first()``
    buffers and fall back to sorting."""
    return rows.distinct()


def assign_partition(key_col, value_col, partitions: int):
    """The partition of a message: equal keys share one; keyless messages are
    spread by their value."""
    return F.pmod(F.xxhash64(F.coalesce(key_col, value_col)), F.lit(partitions)).cast("int")


def kafka_sink_options(topic: Topic, extra: dict | None = None) -> dict:
    """Options for Spark's Kafka sink: the caller's ``kafka.*`` settings and
    the target topic. Kafka's partitioner keeps equal keys together."""
    opts = dict(topic.kafka)
    opts["topic"] = topic.name
    opts.update(extra or {})
    return opts


def publish(
    messages: DataFrame,
    topic: Topic,
    *,
    partitions: int = 1,
    order_by: list[str] | None = None,
    options: dict | None = None,
) -> None:
    """Append ``messages`` (columns ``key``, ``value`` and optionally
    ``headers``) to ``topic``.

    To Kafka, Spark's Kafka sink sends them and Kafka's partitioner keeps equal
    keys together. To an offline topic, each message gets a partition (equal
    keys share one), an offset that is unique and rising within the partition
    (with gaps, as real topics have) and continues after the offsets already
    there, a create timestamp and ``timestampType`` 0. Offsets come from
    ``monotonically_increasing_id`` in one pass, with no shuffle; with
    ``order_by`` they follow that order within each written task. A retried
    task reads the same input split and so assigns the same offsets. One
    writer appends to an offline topic at a time (offsets continue from what
    is there when the write starts).
    """
    cols = ["key", "value"] + (["headers"] if "headers" in messages.columns else [])
    if topic.is_kafka:
        messages.select(*cols).write.format("kafka").options(**kafka_sink_options(topic, options)).save()
        return

    spark = messages.sparkSession
    if order_by:
        messages = messages.sortWithinPartitions(*order_by)
    indexed = messages.withColumn("_index", F.monotonically_increasing_id())
    part = assign_partition(F.col("key"), F.col("value"), partitions)
    base = F.lit(0).cast("bigint")
    if storage.has_entries(spark, topic.path):
        existing = (
            spark.read.schema(RECORD).parquet(topic.path).filter(F.col("topic") == topic.name)
            .groupBy("partition").agg((F.max("offset") + 1).alias("_base"))
        )
        # One row per topic partition: bounded by the topic's partition count.
        indexed = indexed.withColumn("partition", part).join(F.broadcast(existing), "partition", "left")
        base = F.coalesce(F.col("_base"), F.lit(0))
    else:
        indexed = indexed.withColumn("partition", part)
    out = indexed.select(
        "key",
        "value",
        F.lit(topic.name).alias("topic"),
        "partition",
        (base + F.col("_index")).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
        *(["headers"] if "headers" in messages.columns else []),
    )
    out.write.mode("append").parquet(topic.path)
