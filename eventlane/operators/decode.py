"""Record-level decoding operators.

Each works on a DataFrame of topic records (batch or stream) and keeps the
record's coordinates. Decoding never shuffles: a record is decoded where it
is read, with one ``from_json`` per record. The per-record reports collapse
copies of a record only after projecting to their small results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlane import functions as fx
from eventlane.functions import checks
from eventlane.schemas import COORDINATES, EVENT
from eventlane.sources.topic import collapse_copies


def decode_records(records: DataFrame, schema: T.StructType = EVENT, keep: list[str] | None = None) -> DataFrame:
    """Coordinates (plus ``keep`` columns) and the decoded event fields.

    The decoded struct is expanded with ``inline``: a generator is a barrier
    to the optimizer, which would otherwise copy the ``from_json`` into every
    filter or expression that later uses a decoded field (each copy parsing
    the payload again). This way every payload is parsed exactly once.
    """
    keep = list(COORDINATES if keep is None else keep)
    return records.select(*keep, F.inline(F.array(fx.decode(fx.payload_text("value"), schema))))


def decode_events(records: DataFrame, schema: T.StructType = EVENT) -> DataFrame:
    """Only the decoded event fields, as the landing folder holds them."""
    return decode_records(records, schema, keep=[])


def with_event_time(decoded: DataFrame, name: str = "event_time") -> DataFrame:
    """Adds ``event_time``: the event's free-form ``eventTime`` text as a UTC
    timestamp (null when it does not read as one)."""
    return decoded.withColumn(name, fx.parse_event_time(F.col("eventTime")))


def normalize_event_time(decoded: DataFrame) -> DataFrame:
    """Per record (copies counted once): event_time and whether it read."""
    t = fx.parse_event_time(F.col("eventTime"))
    return collapse_copies(decoded.select(*COORDINATES, t.alias("event_time"), t.isNotNull().alias("time_ok")))


def flatten_devices(decoded: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``data.devices`` with its 1-based position.

    A null element gives a row of null device fields; a null, missing or empty
    list gives no rows. Names are kept exactly as sent.
    """
    keep = list(COORDINATES + ["eventId", "eventTime"] if keep is None else keep)
    exploded = decoded.select(*keep, F.posexplode(F.col("data.devices")).alias("_pos", "_device"))
    return exploded.select(
        *keep[:3],
        (F.col("_pos") + 1).cast("int").alias("position"),
        *keep[3:],
        F.col("_device.deviceId").alias("deviceId"),
        F.col("_device.name").alias("name"),
        F.col("_device.age").alias("age"),
    )


def with_fault_reason(records: DataFrame, keep_event: bool = False) -> DataFrame:
    """Adds ``reason``: why the record cannot land as a clean event, or null.
    With ``keep_event`` the decoded event (the same single parse) is kept as
    ``_event`` for callers that land the clean records.

    Generators hold the parsed struct and the reason as columns, so filters
    on the reason do not make the optimizer parse the payload again."""
    cols = records.columns
    parsed = records.select(*cols, F.inline(F.array(F.struct(fx.decode_flagged(fx.payload_text("value")).alias("_event")))))
    judged = parsed.select(
        *cols, F.inline(F.array(F.struct("_event", fx.fault_reason(F.col("value"), F.col("_event")).alias("reason"))))
    )
    return judged if keep_event else judged.drop("_event")


def quarantined(records: DataFrame) -> DataFrame:
    """Records at fault, with their original bytes and the first reason."""
    return with_fault_reason(records).filter(F.col("reason").isNotNull()).select(*COORDINATES, "reason", "value")


def validate(records: DataFrame) -> DataFrame:
    """Per record, one flag per wire-format rule and ``valid`` for all five.
    One parse per record (a second only for payloads it flags). Copies of a
    record collapse after the flags are computed, so only the flags are
    shuffled."""
    dec = records.select(*COORDINATES, "value", fx.decode_flagged(fx.payload_text("value")).alias("_e"))
    flags = dec.select(
        *COORDINATES,
        checks.is_object(F.col("value"), F.col("_e")).alias("parsed"),
        fx.id_ok(F.col("_e.eventId")).alias("id_ok"),
        fx.offset_ok(F.col("_e.eventOffset")).alias("offset_ok"),
        fx.devices_ok(F.col("_e.data.devices")).alias("devices_ok"),
        fx.time_ok(F.col("_e.eventTime")).alias("time_ok"),
    )
    flags = flags.withColumn(
        "valid", F.col("parsed") & F.col("id_ok") & F.col("offset_ok") & F.col("devices_ok") & F.col("time_ok")
    )
    return collapse_copies(flags)
