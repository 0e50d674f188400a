"""Topic audit reports.

Inputs are topic records (or records decoded with
:func:`eventlane.operators.decode.decode_records`) as read, exact copies
included. Each report first projects to the few columns it needs and only
then collapses copies of a record (same topic, partition and offset), so the
de-duplication shuffle carries those columns rather than whole payloads.
Aggregations are declarative so that Spark combines map-side before
shuffling; this matters because one key (the producer's constant key), and
therefore one partition, may hold a large share of all records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlane import functions as fx
from eventlane.functions import checks
from eventlane.operators import decode as dec
from eventlane.schemas import COORDINATES, EVENT_FIELDS
from eventlane.sources.topic import collapse_copies

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000


def utc_day(ts) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_minute(ts) -> F.Column:
    """The start of the whole UTC minute holding a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_MINUTE)) * F.lit(MICROS_PER_MINUTE))


def partition_offset_summary(records: DataFrame) -> DataFrame:
    """Per topic partition: records, offset range, gaps, time range, keyless
    records and tombstones."""
    slim = collapse_copies(
        records.select(
            *COORDINATES, "timestamp", F.col("key").isNull().alias("_keyless"), F.col("value").isNull().alias("_tomb")
        )
    )
    agg = slim.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_if("_keyless").alias("null_keys"),
        F.count_if("_tomb").alias("tombstones"),
    )
    return agg.select(
        "topic",
        "partition",
        "records",
        "first_offset",
        "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("gaps"),
        "first_ts",
        "last_ts",
        "null_keys",
        "tombstones",
    )


GAP_BUCKET = 1 << 20


def offset_gaps(records: DataFrame, bucket: int = GAP_BUCKET) -> DataFrame:
    """Every maximal run of absent offsets inside each partition's range.

    Offsets are compared with the next present one within buckets of ``bucket``
    offsets, so that the work spreads evenly even when one partition holds most
    records. Gaps between buckets come from each bucket's least and greatest
    offset. Copies of a record need not be dropped: an offset that follows
    itself leaves no gap.
    """
    part = ["topic", "partition"]
    offs = records.select(*COORDINATES, F.floor(F.col("offset") / F.lit(bucket)).alias("_b"))
    in_bucket = Window.partitionBy(*part, "_b").orderBy("offset")
    inner = offs.select(*part, F.col("offset").alias("_o"), F.lead("offset").over(in_bucket).alias("gap_end"))
    ends = offs.groupBy(*part, "_b").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_o"))
    between = ends.select(*part, "_o", F.lead("_lo").over(Window.partitionBy(*part).orderBy("_b")).alias("gap_end"))
    gaps = inner.unionByName(between).filter(F.col("gap_end") > F.col("_o") + 1)
    start = F.col("_o") + 1
    return gaps.select(*part, start.alias("gap_start"), "gap_end", (F.col("gap_end") - start).alias("size"))


def hot_keys(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` message keys carrying most records, with their share of all
    records and the number of partitions they span. A null key is a group.

    The per-key counts are combined map-side, so a hot key costs no more than
    any other; the table of counts is checkpointed once and feeds both the
    total and the top ``k`` (Spark's per-partition top-k, then a merge).
    """
    per_key = (
        collapse_copies(records.select(*COORDINATES, "key"))
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("partition").alias("partitions"))
        .withColumn("key_text", fx.utf8_text("key"))
        .checkpoint(eager=True)
    )
    total = per_key.agg(F.sum("records")).first()[0] or 0
    order = [F.col("records").desc(), F.col("key_text").asc_nulls_last(), F.col("key").asc_nulls_last()]
    top = per_key.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "key_text",
        "records",
        (F.col("records") / F.lit(float(total) if total else None)).alias("share"),
        "partitions",
    )


def keys_spanning_partitions(records: DataFrame) -> DataFrame:
    """Message keys whose records sit in more than one partition. A keyed
    producer keeps a key in one partition, which is what keeps one device's
    events in order; a key spread over partitions shows a partitioner change
    or a producer that does not key consistently. Keyless records are left
    out (they are spread on purpose)."""
    slim = collapse_copies(records.filter(F.col("key").isNotNull()).select(*COORDINATES, "key", "timestamp"))
    per_key = slim.groupBy("key").agg(
        F.count_distinct("partition").alias("partitions"),
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return per_key.filter(F.col("partitions") > 1).select(
        fx.utf8_text("key").alias("key_text"), "partitions", "records", "first_ts", "last_ts"
    )


def duplicate_event_ids(decoded_with_value: DataFrame) -> DataFrame:
    """Event ids held by two or more records: copies, distinct payloads,
    partitions and first and last record time. Payloads are compared by
    their MD5 digest, so the shuffle carries 16 bytes per record, not the
    payload."""
    slim = collapse_copies(
        decoded_with_value.filter(F.col("eventId").isNotNull()).select(
            *COORDINATES, "eventId", "timestamp", F.unhex(F.md5("value")).alias("_digest")
        )
    )
    agg = slim.groupBy("eventId").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("_digest").alias("payloads"),
        F.count_distinct("partition").alias("partitions"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return agg.filter(F.col("copies") >= 2)


def dedupe_retries(decoded: DataFrame) -> DataFrame:
    """Among records sharing a non-null eventId keep the earliest (record time,
    then partition, then offset); keep every record without an eventId.

    Copies of a record may be present: they share its eventId, or without one
    its coordinates, so one aggregate drops both. ``min_by`` is combined
    map-side, so a hot eventId is not gathered into one task.
    """
    cols = COORDINATES + EVENT_FIELDS
    own = F.when(F.col("eventId").isNull(), F.struct(*COORDINATES)).alias("_own")
    first = F.min_by(F.struct(*cols), F.struct("timestamp", "partition", "offset")).alias("_r")
    return decoded.groupBy("eventId", own).agg(first).select("_r.*")


def events_per_minute(records: DataFrame) -> DataFrame:
    """Records and payload bytes per whole UTC minute of record time."""
    slim = collapse_copies(
        records.select(*COORDINATES, "timestamp", F.coalesce(F.length("value"), F.lit(0)).alias("_bytes"))
    )
    return slim.groupBy(utc_minute(F.col("timestamp")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("_bytes"), F.lit(0)).cast("bigint").alias("bytes"),
    )

def delay_seconds(arrival, event_time) -> F.Column:
    return (F.unix_micros(arrival) - F.unix_micros(event_time)) / F.lit(1_000_000.0)


def late_events(decoded_with_ts: DataFrame, late_after_seconds: float = 3600.0) -> DataFrame:
    """Events whose record time is more than ``late_after_seconds`` after
    their event time."""
    t = dec.with_event_time(decoded_with_ts).filter(F.col("event_time").isNotNull())
    d = delay_seconds(F.col("timestamp"), F.col("event_time"))
    late = t.select(*COORDINATES, "eventId", "event_time", "timestamp", d.alias("delay_seconds")).filter(
        F.col("delay_seconds") > F.lit(float(late_after_seconds))
    )
    return collapse_copies(late)

def decode_quality(records: DataFrame) -> DataFrame:
    """Per partition: records, counts by fault reason, and clean records."""
    r = collapse_copies(dec.with_fault_reason(records).select(*COORDINATES, "reason"))
    return r.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reason") == checks.TOMBSTONE).alias("tombstones"),
        F.count_if(F.col("reason") == checks.EMPTY).alias("empty"),
        F.count_if(F.col("reason") == checks.UNPARSABLE).alias("unparsable"),
        F.count_if(F.col("reason") == checks.TYPE).alias("type_faults"),
        F.count_if(F.col("reason").isNull()).alias("clean"),
    )

def _device_ids(decoded_with_ts: DataFrame) -> F.Column:
    """Each record's distinct non-null deviceIds, de-duplicated inside the
    record's own list (no shuffle)."""
    return F.array_distinct(F.filter(F.transform("data.devices", lambda d: d["deviceId"]), lambda x: x.isNotNull()))

def device_daily_activity(decoded_with_ts: DataFrame) -> DataFrame:
    """Per UTC day and deviceId: records reporting it, first and last sighting."""
    per = collapse_copies(decoded_with_ts.select(*COORDINATES, "timestamp", _device_ids(decoded_with_ts).alias("_ids")))
    ids = per.select("timestamp", F.explode("_ids").alias("deviceId"))
    return ids.groupBy(utc_day(F.col("timestamp")).alias("day"), "deviceId").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def device_sessions(decoded_with_ts: DataFrame, gap_seconds: float = 6 * 3600.0) -> DataFrame:
    """Per deviceId, its periods of activity and the silence after each. A
    period ends where the device's next record comes more than ``gap_seconds``
    later.

    Records are first summed up by device and stretch of time no longer than
    the gap. No period can end within a stretch, so only these few sums are
    put in order for each device, however many records it has.
    """
    gap = max(1, round(gap_seconds * 1_000_000))
    per = collapse_copies(decoded_with_ts.select(*COORDINATES, "timestamp", _device_ids(decoded_with_ts).alias("_ids")))
    seen = per.select(F.unix_micros("timestamp").alias("_t"), F.explode("_ids").alias("deviceId"))
    sums = seen.groupBy("deviceId", F.floor(F.col("_t") / F.lit(gap)).alias("_stretch")).agg(
        F.min("_t").alias("_from"), F.max("_t").alias("_to"), F.count(F.lit(1)).alias("_n")
    )
    in_time = Window.partitionBy("deviceId").orderBy("_from")
    begins = F.coalesce(F.col("_from") - F.lag("_to").over(in_time) > F.lit(round(gap_seconds * 1_000_000)), F.lit(False))
    numbered = sums.withColumn("_begins", begins.cast("int")).withColumn("_session", F.sum("_begins").over(in_time))
    sessions = numbered.groupBy("deviceId", "_session").agg(
        F.min("_from").alias("_from"), F.max("_to").alias("_to"), F.sum("_n").alias("events")
    )
    return sessions.select(
        "deviceId",
        F.timestamp_micros("_from").alias("session_start"),
        F.timestamp_micros("_to").alias("session_end"),
        "events",
        ((F.lead("_from").over(in_time) - F.col("_to")) / F.lit(1_000_000.0)).alias("silence_seconds"),
    )


def device_clock_skew(decoded_with_ts: DataFrame, late_after_seconds: float = 3600.0) -> DataFrame:
    """Per deviceId, how its events' own times compare with their arrival on
    the topic: events with a readable event time (a record counts once per
    device it reports), events stamped after their arrival (``ahead``, a
    device clock running fast), the largest lead in seconds, and events
    arriving more than ``late_after_seconds`` after their event time."""
    t = dec.with_event_time(decoded_with_ts).filter(F.col("event_time").isNotNull())
    per = collapse_copies(t.select(*COORDINATES, "timestamp", "event_time", _device_ids(t).alias("_ids")))
    x = per.select(
        delay_seconds(F.col("timestamp"), F.col("event_time")).alias("_d"), F.explode("_ids").alias("deviceId")
    )
    return x.groupBy("deviceId").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("_d") < 0).alias("ahead"),
        F.max(F.when(F.col("_d") < 0, -F.col("_d"))).alias("max_ahead_seconds"),
        F.count_if(F.col("_d") > F.lit(float(late_after_seconds))).alias("late"),
    )


def distinct_devices_per_day(decoded_with_ts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day, a HyperLogLog++ estimate of distinct deviceIds. Copies of
    a record cannot change a distinct count, so none are removed; the
    sketches merge map-side, and the same aggregate runs on a stream."""
    ids = decoded_with_ts.select("timestamp", F.explode(_device_ids(decoded_with_ts)).alias("deviceId"))
    return ids.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.approx_count_distinct("deviceId", rsd).cast("double").alias("approx_devices")
    )

def arrival_delay_quantiles(decoded_with_ts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per partition, approximate p50/p90/p95 of (record time - event time) in
    seconds. Each value is an observed delay whose rank is within
    ``1/accuracy`` of the exact quantile's rank."""
    t = dec.with_event_time(decoded_with_ts).filter(F.col("event_time").isNotNull())
    d = collapse_copies(t.select(*COORDINATES, delay_seconds(F.col("timestamp"), F.col("event_time")).alias("d")))
    q = d.groupBy("topic", "partition").agg(F.percentile_approx("d", [0.5, 0.9, 0.95], accuracy).alias("_q"))
    return q.select("topic", "partition", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p95"])])

