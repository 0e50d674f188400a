"""Ready-to-run jobs over a folder of input tables.

Each function takes a session and the folder holding the tables
(``topic_records``, ``sink_files``, ``checkpoint_files``, ``object_listing``,
``device_readings``, ``device_zones``, ``events``, ``query_progress``, ``delivery_manifests`` as
``<name>.parquet``) and returns a
DataFrame. Streaming jobs run bounded (available-now) into new working folders
under the session's checkpoint folder and return what they landed, read back
by directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlane import functions as fx
from eventlane import storage
from eventlane.operators import checkpoints as ckpt
from eventlane.operators import decode as dec
from eventlane.operators import activity, attributes, delivery, produce, rekey, reports
from eventlane.operators.device_state import read_device_state
from eventlane.operators.device_table import device_readings
from eventlane.operators.repair import repair
from eventlane.schemas import COORDINATES, EVENT, EVENT_FIELDS, FILE_LISTING, RECORD, event_schema
from eventlane.sources.tables import read_table, stream_table, table_path
from eventlane.sources.topic import Topic, collapse_copies, distinct_records, publish, read_topic
from eventlane.streaming.ingest import (
    AVAILABLE_NOW,
    ingest,
    ingest_records,
    ingest_with_quarantine,
    read_landed,
    run_to_end,
)

DEVICE_EVENTS = "device-events"
CONTAINER = delivery.DEFAULT_CONTAINER


def state_partitions(spark: SparkSession) -> int:
    """State partitions for the bounded streaming jobs here: the cluster's
    default parallelism, so each core holds one state partition."""
    return spark.sparkContext.defaultParallelism


# ---------------------------------------------------------------- inputs


def topic_of(sf_dir: str, name: str = DEVICE_EVENTS) -> Topic:
    """The offline topic held in the ``topic_records`` table."""
    return Topic(name=name, path=table_path(sf_dir, "topic_records"))


def topic_rows(spark: SparkSession, sf_dir: str, name: str = DEVICE_EVENTS) -> DataFrame:
    """Records of one topic as stored, exact copies included. Reports take
    these and collapse copies after projecting to what they need."""
    return read_topic(spark, topic_of(sf_dir, name))


def records(spark: SparkSession, sf_dir: str, name: str = DEVICE_EVENTS) -> DataFrame:
    """Distinct records of one topic (exact copies count once)."""
    return distinct_records(topic_rows(spark, sf_dir, name))


def decoded(spark: SparkSession, sf_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Distinct records, decoded after the copies are collapsed."""
    return dec.decode_records(records(spark, sf_dir), keep=keep)


def decoded_rows(spark: SparkSession, sf_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Records decoded where they are read, copies included, for reports that
    keep only a few decoded fields before collapsing copies."""
    return dec.decode_records(topic_rows(spark, sf_dir), keep=keep)


def listing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The landing folders' file listing (binaryFile shape)."""
    return read_table(spark, sf_dir, "sink_files")


# ---------------------------------------------------------------- topic reads


def topic_scan(spark: SparkSession, sf_dir: str, topic: str = DEVICE_EVENTS) -> DataFrame:
    """Records of one topic with coordinates, key and payload as text."""
    r = records(spark, sf_dir, topic)
    return r.select(
        *COORDINATES, fx.utf8_text("key").alias("key_text"), fx.utf8_text("value").alias("value_text"), "timestamp"
    )


def decode_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every device-events record decoded with the declared schema."""
    return decoded(spark, sf_dir)


def decode_events_typed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decoded with a caller-chosen schema: eventOffset and deviceId as 64-bit
    integers (text, fractions or overflow give null for that field alone)."""
    schema = event_schema(offset_type=T.LongType(), device_id_type=T.LongType())
    return dec.decode_records(records(spark, sf_dir), schema)


def flatten_devices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per reported device element."""
    return collapse_copies(dec.flatten_devices(decoded_rows(spark, sf_dir)))


def normalize_event_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each record's eventTime text read as a UTC timestamp."""
    return dec.normalize_event_time(decoded_rows(spark, sf_dir))


def landed_line_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The exact JSON line the landing folder holds for each record."""
    d = decoded(spark, sf_dir)
    return d.select(*COORDINATES, fx.event_line(F.struct(*EVENT_FIELDS)).alias("line"))


def replay_offset_range(spark: SparkSession, sf_dir: str, topic: str = DEVICE_EVENTS, ranges: dict | None = None) -> DataFrame:
    """Records of chosen half-open offset ranges per partition, decoded, for
    backfill after a faulty run. ``ranges`` maps partition to ``(from,
    until)``; without it every partition is replayed over its whole range."""
    rows = topic_rows(spark, sf_dir, topic)
    if ranges is not None:
        chosen = F.lit(False)
        for p, (first, until) in ranges.items():
            chosen |= (F.col("partition") == int(p)) & (F.col("offset") >= int(first)) & (F.col("offset") < int(until))
        rows = rows.filter(chosen)
    return dec.decode_records(distinct_records(rows))


def replay_time_range(spark: SparkSession, sf_dir: str, topic: str = DEVICE_EVENTS, start=None, end=None) -> DataFrame:
    """Records whose record time lies in ``[start, end)``, decoded, for
    backfill after an outage. A missing bound is open: by default the whole
    topic is replayed."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("timestamp") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("timestamp") < F.lit(end))
    return dec.decode_records(distinct_records(topic_rows(spark, sf_dir, topic).filter(cond)))


# ---------------------------------------------------------------- checks and reports


def quarantine_malformed_records(spark: SparkSession, sf_dir: str, quarantine: str | None = None) -> DataFrame:
    """Ingest that sets aside device-events records that cannot land as clean
    events; returns the quarantine folder: coordinates, reason, original bytes."""
    out, bad = storage.new_folder(spark, "landing"), quarantine or storage.new_folder(spark, "quarantine")
    cp = storage.new_folder(spark, "ingest-checkpoint")
    queries = ingest_with_quarantine(
        spark, topic_of(sf_dir), out, bad, cp, trigger=AVAILABLE_NOW, starting="earliest",
        state_partitions=state_partitions(spark),
    )
    for query in queries:
        run_to_end(query)
    return spark.read.parquet(bad)


def _write_table(df: DataFrame, label: str) -> DataFrame:
    """Write a result as a Parquet table under the working folder and return
    the table read back."""
    path = storage.new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def validate_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per record, a flag for each wire-format rule, written as a report table."""
    return _write_table(dec.validate(topic_rows(spark, sf_dir)), "validation-report")


def decode_quality_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per partition: records that decode cleanly and those that fail, by reason."""
    return reports.decode_quality(topic_rows(spark, sf_dir))


def partition_offset_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per topic partition: records, offset range and gaps, time range,
    keyless records and tombstones."""
    return reports.partition_offset_summary(read_table(spark, sf_dir, "topic_records"))


def offset_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every hole in each partition's offset sequence, to audit for lost records."""
    return reports.offset_gaps(read_table(spark, sf_dir, "topic_records"))


def hot_key_report(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """The message keys carrying most device-events records, to expose partition skew."""
    return reports.hot_keys(topic_rows(spark, sf_dir), k)


def keys_spanning_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Message keys of device-events spread over more than one partition."""
    return reports.keys_spanning_partitions(topic_rows(spark, sf_dir))


def duplicate_event_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Event ids that reached the topic more than once, with copies and payload variants."""
    return reports.duplicate_event_ids(decoded_rows(spark, sf_dir, keep=COORDINATES + ["timestamp", "value"]))


def dedupe_producer_retries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each device event once, the earliest of its retries, written as a table."""
    return _write_table(reports.dedupe_retries(decoded_rows(spark, sf_dir, keep=COORDINATES + ["timestamp"])), "deduplicated")


def events_per_minute(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Topic throughput: device-events records and payload bytes per UTC minute."""
    return reports.events_per_minute(topic_rows(spark, sf_dir))


def late_events_report(spark: SparkSession, sf_dir: str, late_after_seconds: float = 3600.0) -> DataFrame:
    """Events whose arrival on the topic is far after their own event time."""
    return reports.late_events(decoded_rows(spark, sf_dir, keep=COORDINATES + ["timestamp"]), late_after_seconds)


def device_clock_skew(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per device: events ahead of their arrival, largest lead, late events."""
    return reports.device_clock_skew(decoded_rows(spark, sf_dir, keep=COORDINATES + ["timestamp"]))


def device_attribute_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The periods in which each device reported the same name and age."""
    d = dec.with_event_time(decoded_rows(spark, sf_dir, keep=COORDINATES + ["timestamp"]))
    table = storage.new_folder(spark, "device-reports")
    attributes.add_reports(dec.flatten_devices(d, keep=COORDINATES + ["timestamp", "event_time"]), table)
    return attributes.attribute_history(attributes.stored_reports(spark, table))


def device_daily_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per UTC day and device: records reporting it, first and last sighting."""
    return reports.device_daily_activity(decoded_rows(spark, sf_dir, keep=COORDINATES + ["timestamp"]))


def device_sessions(spark: SparkSession, sf_dir: str, gap_seconds: float = 6 * 3600.0) -> DataFrame:
    """Per device, its periods of activity and the silences between them."""
    return reports.device_sessions(decoded_rows(spark, sf_dir, keep=COORDINATES + ["timestamp"]), gap_seconds)


def silent_device_alarm(spark: SparkSession, sf_dir: str, limit_seconds: float = 6 * 3600.0) -> DataFrame:
    """An alarm when a device stops reporting, and its clearance when it is back."""
    clock = topic_rows(spark, sf_dir).agg(F.max(F.unix_micros("timestamp"))).first()[0] or 0
    found = activity.silent_devices(decoded_rows(spark, sf_dir, keep=COORDINATES + ["timestamp"]), clock, limit_seconds)
    return activity.raise_alarms(found, storage.new_folder(spark, "silent-devices"))


def rolling_active_devices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Devices active per day and per week, new ones and those that are back,
    counted exactly from a stored daily ledger."""
    ledger = storage.new_folder(spark, "active-days")
    activity.add_active_days(decoded_rows(spark, sf_dir, keep=["timestamp"]), ledger)
    return activity.rolling_devices(activity.active_days(spark, ledger))


def distinct_devices_per_day_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per UTC day, a sketch estimate of distinct reporting devices."""
    return reports.distinct_devices_per_day(decoded_rows(spark, sf_dir, keep=COORDINATES + ["timestamp"]))


def arrival_delay_quantiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per partition, approximate p50/p90/p95 of arrival minus event time."""
    return reports.arrival_delay_quantiles(decoded_rows(spark, sf_dir, keep=COORDINATES + ["timestamp"]))


# ---------------------------------------------------------------- landing folders


# ---------------------------------------------------------------- checkpoints


def checkpoint_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per stopped query and partition: committed and pending batches and offsets."""
    return ckpt.checkpoint_state(read_table(spark, sf_dir, "checkpoint_files"))


def consumer_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per checkpointed partition: how far the query is behind the topic."""
    state = ckpt.checkpoint_state(read_table(spark, sf_dir, "checkpoint_files")).select(
        "folder", "topic", "partition", "committed_offset"
    )
    recs = distinct_records(read_table(spark, sf_dir, "topic_records")).select(*COORDINATES)
    ends = recs.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    behind = (
        recs.join(state, ["topic", "partition"])
        .filter(F.col("offset") >= F.col("committed_offset"))
        .groupBy("folder", "topic", "partition")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    j = state.join(ends, ["topic", "partition"], "left").join(behind, ["folder", "topic", "partition"], "left")
    return j.select(
        "folder",
        "topic",
        "partition",
        "committed_offset",
        "end_offset",
        F.when(
            F.col("end_offset").isNotNull() & F.col("committed_offset").isNotNull(),
            F.greatest(F.col("end_offset") - F.col("committed_offset"), F.lit(0)),
        ).alias("offset_lag"),
        F.when(F.col("committed_offset").isNotNull(), F.coalesce("_n", F.lit(0))).cast("bigint").alias("record_lag"),
    )


# ---------------------------------------------------------------- delivery


# ---------------------------------------------------------------- ingest


def _run_ingest(spark: SparkSession, sf_dir: str, **kwargs) -> tuple[str, str]:
    out = storage.new_folder(spark, "landing")
    cp = storage.new_folder(spark, "ingest-checkpoint")
    run_to_end(ingest(spark, topic_of(sf_dir), out, cp, trigger=AVAILABLE_NOW, state_partitions=state_partitions(spark), **kwargs))
    return out, cp


def ingest_device_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The flagship job: every device-events record landed as one decoded row."""
    out, _ = _run_ingest(spark, sf_dir, starting="earliest")
    return read_landed(spark, out)


def ingest_available_now(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A bounded run lands everything, and a second run on the same checkpoint
    adds nothing."""
    out, cp = _run_ingest(spark, sf_dir, starting="earliest")
    run_to_end(ingest(spark, topic_of(sf_dir), out, cp, trigger=AVAILABLE_NOW, starting="earliest",
                      state_partitions=state_partitions(spark)))
    return read_landed(spark, out)


def ingest_state_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the ingest remembers in its checkpoint to recognise copies: records
    held per topic partition, and how many came since the oldest kept batch."""
    _, cp = _run_ingest(spark, sf_dir, starting="earliest")
    return ckpt.remembered_records(spark, cp)


def ingest_from_latest(spark: SparkSession, sf_dir: str, first_start=None) -> DataFrame:
    """A new query that skips the backlog present at its first start.

    Without ``first_start``, the middle of the topic's time span stands in for
    the moment the query was first started."""
    if first_start is None:
        lo, hi = read_topic(spark, topic_of(sf_dir)).agg(F.min("timestamp"), F.max("timestamp")).first()
        first_start = lo + (hi - lo) / 2
    out, _ = _run_ingest(spark, sf_dir, starting="latest", first_start=first_start)
    return read_landed(spark, out)


def ingest_resume_from_checkpoint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resume the stopped queries of the checkpoint table: each named
    partition from its last committed end offset, replaying the uncommitted
    batch once."""
    state = ckpt.checkpoint_state(read_table(spark, sf_dir, "checkpoint_files"))
    marks = ckpt.resume_marks(state, DEVICE_EVENTS).groupBy("partition").agg(F.min("start_offset").alias("start_offset"))
    out, _ = _run_ingest(spark, sf_dir, starting=marks.checkpoint(eager=True))
    return read_landed(spark, out)


def ingest_events_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the shared events table as wire messages to an offline topic,
    ingest that topic, and read the landed rows back flat."""
    topic = Topic(name=DEVICE_EVENTS, path=storage.new_folder(spark, "events-topic"))
    messages = produce.events_table_messages(read_table(spark, sf_dir, "events"))
    publish(messages, topic, order_by=["_order"])
    out = storage.new_folder(spark, "landing")
    run_to_end(ingest(spark, topic, out, storage.new_folder(spark, "ingest-checkpoint"), trigger=AVAILABLE_NOW,
                      starting="earliest", state_partitions=state_partitions(spark)))
    landed = read_landed(spark, out)
    d = F.try_element_at(F.col("data.devices"), F.lit(1))
    return landed.select(
        "eventId", "eventOffset", "eventPublisher",
        d["deviceId"].alias("deviceId"), d["name"].alias("name"), d["age"].alias("age"),
        "eventTime",
    )


# ---------------------------------------------------------------- producing


def _produce(spark: SparkSession, sf_dir: str, key: str, partitions: int) -> DataFrame:
    topic = Topic(name=DEVICE_EVENTS, path=storage.new_folder(spark, "readings-topic"))
    publish(produce.reading_messages(read_table(spark, sf_dir, "device_readings"), key=key), topic, partitions=partitions)
    return produce.read_messages(read_topic(spark, topic))


def produce_device_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every device reading published as one event under the constant key."""
    return _produce(spark, sf_dir, "constant", partitions=1)


def produce_keyed_by_device(spark: SparkSession, sf_dir: str, partitions: int = 8) -> DataFrame:
    """Every device reading published keyed by device, so that one device's
    events share a partition."""
    return _produce(spark, sf_dir, "device", partitions=partitions)


def produce_zoned_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every device reading published with the UTC offset of its device's clock."""
    topic = Topic(name=DEVICE_EVENTS, path=storage.new_folder(spark, "zoned-topic"))
    readings, zones = read_table(spark, sf_dir, "device_readings"), read_table(spark, sf_dir, "device_zones")
    publish(produce.zoned_reading_messages(readings, zones), topic)
    return produce.read_messages(read_topic(spark, topic))


def rekey_topic_by_device(spark: SparkSession, sf_dir: str, partitions: int = 8) -> DataFrame:
    """The topic's events published to a new topic, one message per reported
    device under that device's key, in order of record time."""
    topic = Topic(name=DEVICE_EVENTS, path=storage.new_folder(spark, "rekeyed-topic"))
    messages = rekey.device_messages(decoded(spark, sf_dir, keep=COORDINATES + ["timestamp"]))
    rekey.publish_in_order(messages, topic, partitions)
    return rekey.read_device_messages(read_topic(spark, topic, headers=True))
