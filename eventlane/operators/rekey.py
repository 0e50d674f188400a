"""Moving a topic to device keys.

A topic whose messages all carry one key sits in one partition. Keyed by
device, its load spreads over the partitions and each device's events stay in
order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlane import functions as fx
from eventlane.operators.decode import decode_records
from eventlane.sources.topic import Topic, publish

#: The record and the place in its device list that a message comes from, as headers.
SOURCE = {"source_partition": "int", "source_offset": "bigint", "position": "int"}
_CHUNK_BITS = 20


def device_messages(decoded: DataFrame) -> DataFrame:
    """One message (key, value, headers) per element of ``data.devices``, with
    the record's other fields and that element as its only device; a record
    without elements gives one message without devices and without a key.
    ``decoded`` holds events with their coordinates and record ``timestamp``,
    which the messages keep for their order."""
    one = decoded.select(
        "timestamp",
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        "eventId", "eventOffset", "eventPublisher", "eventTime",
        F.posexplode_outer("data.devices").alias("_at", "_device"),
    )
    position = F.coalesce(F.col("_at") + 1, F.lit(0))
    devices = F.when(F.col("_at").isNotNull(), F.array("_device"))
    event = fx.envelope(F.col("eventId"), F.col("eventOffset"), devices, F.col("eventTime"), F.col("eventPublisher"))
    one = one.withColumn("position", position)
    headers = [F.struct(F.lit(c).alias("key"), F.col(c).cast("string").cast("binary").alias("value")) for c in SOURCE]
    return one.select(
        F.col("_device.deviceId").cast("binary").alias("key"),
        fx.encode_json(event).alias("value"),
        F.array(*headers).alias("headers"),
        "timestamp",
        *SOURCE,
    )


def publish_in_order(messages: DataFrame, topic: Topic, partitions: int) -> None:
    """Publish :func:`device_messages` so that offsets follow record time
    within each key. An offline topic is written in order of time by many
    tasks, however many messages one key has. A broker numbers messages as
    they arrive, so there one task sends all messages of a key."""
    order = ["timestamp", *SOURCE]
    dealt = messages.repartition("key") if topic.is_kafka else messages.repartitionByRange(*order)
    publish(dealt.sortWithinPartitions(*order), topic, partitions=partitions)


def read_device_messages(records: DataFrame) -> DataFrame:
    """The messages read back, one row each, with ``place``: the message's
    number among those of its key in order of offset, null without a key."""
    header = F.map_from_entries("headers")
    source = [F.element_at(header, c).cast("string").cast(kind).alias(c) for c, kind in SOURCE.items()]
    read = records.select("partition", "offset", fx.utf8_text("key").alias("key"), "value", *source)
    rows = decode_records(read, keep=["partition", "offset", "key", *SOURCE])
    device = F.try_element_at("data.devices", F.lit(1))
    return _with_place(rows).select(
        *SOURCE, "key", "place", "eventId", "eventOffset", "eventPublisher", "eventTime",
        *[device[c].alias(c) for c in ("deviceId", "name", "age")],
    )


def _with_place(rows: DataFrame) -> DataFrame:
    """Numbers within chunks of about a million offsets, plus what the key has
    in earlier chunks: no task numbers all messages of a frequent key."""
    chunk: Column = F.shiftright("offset", _CHUNK_BITS)
    keyed = rows.where(F.col("key").isNotNull()).withColumn("_chunk", chunk)
    earlier = Window.partitionBy("key").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = keyed.groupBy("key", "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = before.select("key", "_chunk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy("key", "_chunk").orderBy("offset"))
    placed = keyed.withColumn("_number", number).join(before, ["key", "_chunk"])
    placed = placed.withColumn("place", F.col("_before") + F.col("_number"))
    keyless = rows.where(F.col("key").isNull()).withColumn("place", F.lit(None).cast("bigint"))
    return placed.select(keyless.columns).union(keyless)
