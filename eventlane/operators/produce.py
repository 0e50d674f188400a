"""Building event messages for the topic.

Every value is derived from its input row (the event id from an MD5 of the
row's key, never a random UUID), so a retried send repeats identical bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane import functions as fx
from eventlane.operators.indexing import with_index
from eventlane.operators.zones import offset_text, with_zone
from eventlane.schemas import WIRE_EVENT

PRODUCER_KEY = "device"
# The legacy device producer's counter starts at 100 for its first event.
FIRST_EVENT_OFFSET = 100

# The legacy device producer's value lists, in its order: device ids, ages, names.
DEVICE_IDS = [1, 2, 3, 4, 5]
AGES = [23, 3, 7, 35, 37]
NAMES = ["jeong", "ba", "mi", "ji", "won"]


def reading_messages(readings: DataFrame, key: str = "constant", time: Column | None = None) -> DataFrame:
    """One message per device reading: key and UTF-8 JSON value.

    ``eventOffset`` numbers the readings in ``reading_id`` order from 100;
    the reading's device is the single element of ``data.devices``; nulls are
    written as JSON null. ``key`` is ``"constant"`` (every message keyed
    ``device``, as the legacy device producer does) or ``"device"`` (keyed by
    device id, so one device's events share a partition). ``time`` is the text
    of the event time, by default ``read_at`` without a zone.
    """
    indexed = with_index(readings, ["reading_id"], name="_rank", start=FIRST_EVENT_OFFSET)
    event = fx.envelope(
        fx.event_id(F.col("reading_id")),
        F.col("_rank"),
        F.array(fx.device(F.col("device_id"), F.col("device_name"), F.col("age"))),
        fx.event_time_text(F.col("read_at")) if time is None else time,
        publisher=PRODUCER_KEY,
    )
    k = F.lit(PRODUCER_KEY) if key == "constant" else F.col("device_id").cast("string")
    return indexed.select(k.cast("binary").alias("key"), fx.encode_json(event).alias("value"))


def zoned_reading_messages(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """:func:`reading_messages` whose event time is ISO text with the UTC offset
    of the zone that the device's clock was set to, so consumers need not guess
    it; without a known zone the text ends without an offset."""
    text = F.translate(fx.event_time_text(F.col("read_at")), " ", "T")
    offset = F.coalesce(offset_text(F.col("read_at"), F.col("zone")), F.lit(""))
    return reading_messages(with_zone(readings, zones), time=F.concat(text, offset))


def events_table_messages(events: DataFrame) -> DataFrame:
    """Wire messages for rows of a generic events table (event_id, ts,
    user_id): the event id from ``event_id``, ``eventOffset`` =
    ``event_id + 100``, device ``user_id % 5 + 1``, and name and age drawn
    from the legacy device producer's lists by ``event_id``. The message's
    ``_order`` column fixes topic offsets in ``event_id`` order."""
    name = F.element_at(F.array(*map(F.lit, NAMES)), (F.pmod("event_id", F.lit(5)) + 1).cast("int"))
    age = F.element_at(
        F.array(*map(F.lit, AGES)), (F.pmod(F.floor(F.col("event_id") / 5), F.lit(5)) + 1).cast("int")
    )
    event = fx.envelope(
        fx.event_id(F.col("event_id")),
        fx.sequence_offset(F.col("event_id"), FIRST_EVENT_OFFSET),
        F.array(fx.device(F.pmod("user_id", F.lit(5)) + 1, name, age)),
        fx.event_time_text(F.col("ts")),
        publisher=PRODUCER_KEY,
    )
    return events.select(
        F.lit(PRODUCER_KEY).cast("binary").alias("key"),
        fx.encode_json(event).alias("value"),
        F.col("event_id").alias("_order"),
    )


def read_messages(records: DataFrame) -> DataFrame:
    """Messages read back and parsed with the wire schema: key as text and the
    flat event fields (eventOffset and deviceId as numbers)."""
    e = F.from_json(fx.payload_text("value"), WIRE_EVENT)
    parsed = records.select(fx.utf8_text("key").alias("key"), e.alias("_e"))
    d = F.try_element_at(F.col("_e.data.devices"), F.lit(1))
    return parsed.select(
        "key",
        F.col("_e.eventId").alias("eventId"),
        F.col("_e.eventOffset").alias("eventOffset"),
        F.col("_e.eventPublisher").alias("eventPublisher"),
        d["deviceId"].alias("deviceId"),
        d["name"].alias("name"),
        d["age"].alias("age"),
        F.col("_e.eventTime").alias("eventTime"),
    )


def generate_events(
    spark: SparkSession,
    n: int | None = None,
    seed: int = 42,
    rows_per_batch: int = 1000,
    start=None,
    seconds_between: float = 12.5,
) -> DataFrame:
    """Simulated device events as topic messages (key, value), in parallel.

    A bounded table of ``n`` events (``spark.range``), or, with ``n=None``, an
    endless stream (the ``rate-micro-batch`` source, ``rows_per_batch`` per
    micro-batch). Event ``i`` has offset ``100 + i``; its device, name and age
    are drawn uniformly and independently from the legacy device producer's lists
    by a seeded hash of ``i``, so the output is the same for any partitioning,
    batch or stream. Its event time is ``start`` (default: now) plus
    ``i * seconds_between``. It serves load and soak tests of the ingest
    path.
    """
    if n is None:
        ids = (
            spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch).load()
            .select(F.col("value").alias("i"))
        )
    else:
        ids = spark.range(n).select(F.col("id").alias("i"))
    base = F.lit(start).cast("timestamp_ntz") if start is not None else F.localtimestamp()
    t = base + F.make_dt_interval(secs=F.col("i") * F.lit(float(seconds_between)))
    key = F.concat_ws(":", F.lit(str(seed)), F.col("i").cast("string"))
    event = fx.envelope(
        fx.event_id(key),
        fx.sequence_offset(F.col("i"), FIRST_EVENT_OFFSET),
        F.array(
            fx.device(
                fx.pick(DEVICE_IDS, F.col("i"), seed, "deviceId"),
                fx.pick(NAMES, F.col("i"), seed, "name"),
                fx.pick(AGES, F.col("i"), seed, "age"),
            )
        ),
        fx.event_time_text(t),
        publisher=PRODUCER_KEY,
    )
    return ids.select(F.lit(PRODUCER_KEY).cast("binary").alias("key"), fx.encode_json(event).alias("value"))
