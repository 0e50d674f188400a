"""Column functions that encode and decode device events.

All of them are built-in Spark expressions, so they run inside the JVM on
batch and streaming DataFrames alike.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlane.schemas import EVENT

CORRUPT = "_corrupt_record"


def utf8_text(col: str | Column) -> Column:
    """Bytes read as UTF-8 text; invalid byte sequences become U+FFFD.

    Null stays null and empty bytes give the empty string.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def payload_text(col: str | Column = "value") -> Column:
    """The message payload as UTF-8 text (a Kafka ``value`` is bytes)."""
    return utf8_text(col)


def decode(text: Column, schema: T.StructType = EVENT) -> Column:
    """Permissive JSON decode of ``text`` into ``schema``.

    A field whose value does not fit its type is null alone; unknown keys drop;
    key matching is case-sensitive; the last repeated key wins. Malformed,
    empty, ``null`` and non-object payloads, and a null payload, all give a
    struct whose fields are null. The struct itself is never null: Spark may
    fold a struct rebuilt from all of its fields back into it while treating
    it as never null, which must then hold.
    """
    nothing = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    return F.coalesce(F.from_json(text, schema), nothing)


def decode_flagged(text: Column, schema: T.StructType = EVENT) -> Column:
    """Like :func:`decode`, with an extra ``_corrupt_record`` field that holds
    the input text whenever anything in it failed to parse or to fit."""
    flagged = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    return F.from_json(text, flagged, {"columnNameOfCorruptRecord": CORRUPT})


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one JSON object, in the parser's permissive sense
    (single quotes and text after a complete object are accepted). The parse
    is referenced once: a missing result becomes a struct marked corrupt."""
    probe = T.StructType([T.StructField("_", T.StringType()), T.StructField(CORRUPT, T.StringType())])
    parsed = F.from_json(text, probe, {"columnNameOfCorruptRecord": CORRUPT})
    absent = F.struct(F.lit(None).cast("string").alias("_"), F.lit("").alias(CORRUPT))
    return F.coalesce(parsed, absent)[CORRUPT].isNull()


def encode_json(struct_col: Column, keep_nulls: bool = True) -> Column:
    """Serialise a struct to compact UTF-8 JSON bytes.

    With ``keep_nulls`` null fields are written as JSON ``null`` (the way a
    producer writes them); otherwise they are left out, as the file sink does.
    """
    return F.to_json(struct_col, {"ignoreNullFields": "false" if keep_nulls else "true"}).cast("binary")


def event_line(struct_col: Column, fields: list[str] | None = None) -> Column:
    """The exact JSON line the landing folder holds for a decoded event:
    compact, fields in schema order, null fields left out, non-ASCII kept.
    A null or all-null event is written as ``{}``.

    The test is on the fields, not the struct: Spark may replace a struct
    rebuilt from all fields of another struct by that struct (null for an
    empty payload) while still treating it as never null, so ``to_json`` must
    only see events that have a field."""
    names = fields or EVENT.fieldNames()
    empty = reduce(lambda a, b: a & b, [struct_col[f].isNull() for f in names])
    return F.when(empty, F.lit("{}")).otherwise(F.to_json(struct_col))


def envelope(
    event_id: Column,
    event_offset: Column,
    devices: Column,
    event_time: Column,
    publisher: Column | str = "device",
) -> Column:
    """Wrap flat columns in the nested event envelope of the wire format."""
    pub = F.lit(publisher) if isinstance(publisher, str) else publisher
    return F.struct(
        event_id.alias("eventId"),
        event_offset.alias("eventOffset"),
        pub.alias("eventPublisher"),
        F.struct(devices.alias("devices")).alias("data"),
        event_time.alias("eventTime"),
    )


def device(device_id: Column, name: Column, age: Column) -> Column:
    """One element of ``data.devices``."""
    return F.struct(device_id.alias("deviceId"), name.alias("name"), age.alias("age"))
