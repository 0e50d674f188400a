"""Schemas of the device-event flow.

There are two event schemas. The *wire* schema is what producers put on the
topic (``eventOffset`` and ``deviceId`` are JSON integers). The *declared*
schema is what the ingest job decodes with and lands; it reads both of those
fields as text, so ``100`` on the wire lands as ``"100"``.
"""

from __future__ import annotations

from pyspark.sql import types as T

DEVICE = T.StructType(
    [
        T.StructField("deviceId", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
    ]
)

# The declared event schema: what the ingest job decodes with and lands.
EVENT = T.StructType(
    [
        T.StructField("eventId", T.StringType()),
        T.StructField("eventOffset", T.StringType()),
        T.StructField("eventPublisher", T.StringType()),
        T.StructField("data", T.StructType([T.StructField("devices", T.ArrayType(DEVICE))])),
        T.StructField("eventTime", T.StringType()),
    ]
)

WIRE_DEVICE = T.StructType(
    [
        T.StructField("deviceId", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
    ]
)

# The wire schema: numeric counters stay numbers.
WIRE_EVENT = T.StructType(
    [
        T.StructField("eventId", T.StringType()),
        T.StructField("eventOffset", T.LongType()),
        T.StructField("eventPublisher", T.StringType()),
        T.StructField("data", T.StructType([T.StructField("devices", T.ArrayType(WIRE_DEVICE))])),
        T.StructField("eventTime", T.StringType()),
    ]
)

EVENT_FIELDS = [f.name for f in EVENT.fields]

HEADER = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])

# A topic record as Spark's Kafka source returns it.
RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The same record with Kafka headers (``includeHeaders``).
RECORD_WITH_HEADERS = T.StructType(RECORD.fields + [T.StructField("headers", T.ArrayType(HEADER))])

COORDINATES = ["topic", "partition", "offset"]

# A file listing as Spark's binaryFile source returns it.
FILE_LISTING = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# A checkpoint folder as a listing of text files.
CHECKPOINT_LISTING = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)

OBJECT_LISTING = T.StructType(
    [
        T.StructField("container", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("hash", T.StringType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("content_type", T.StringType()),
    ]
)

DEVICE_READINGS = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("device_name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("read_at", T.TimestampNTZType()),
        T.StructField("publisher", T.StringType()),
    ]
)


def event_schema(offset_type: T.DataType = T.StringType(), device_id_type: T.DataType = T.StringType()) -> T.StructType:
    """The declared event schema with caller-chosen types for the two counters."""
    device = T.StructType(
        [
            T.StructField("deviceId", device_id_type),
            T.StructField("name", T.StringType()),
            T.StructField("age", T.IntegerType()),
        ]
    )
    return T.StructType(
        [
            T.StructField("eventId", T.StringType()),
            T.StructField("eventOffset", offset_type),
            T.StructField("eventPublisher", T.StringType()),
            T.StructField("data", T.StructType([T.StructField("devices", T.ArrayType(device))])),
            T.StructField("eventTime", T.StringType()),
        ]
    )
