"""Streaming scenarios of the ingest and delivery jobs, over small offline
topics and landing folders built here."""

import datetime as dt
import hashlib
import json
import os
import tracemalloc
import uuid

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventlane import storage
from eventlane.operators import delivery
from eventlane.schemas import  RECORD
from eventlane.sources.topic import Topic
from eventlane.streaming.ingest import AVAILABLE_NOW, CheckpointMismatch, ingest, read_landed, run_to_end

T0 = dt.datetime(2026, 3, 2)


def event(i: int) -> bytes:
    return ('{"eventId":"id-%d","eventOffset":%d,"data":{"devices":[{"deviceId":%d,"age":3}]},"eventTime":"t"}' % (i, i, i % 5)).encode()


def rows(offsets, partitions=3, topic="device-events"):
    return [(b"device", event(o), topic, o % partitions, o, T0 + dt.timedelta(seconds=o), 0) for o in offsets]


def append(spark, folder, rws):
    spark.createDataFrame(rws, RECORD).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def work(spark):
    return lambda label: storage.new_folder(spark, label)


def landed_ids(spark, out):
    return sorted(r["eventId"] for r in read_landed(spark, out).collect())


def ids(offsets):
    return sorted(f"id-{o}" for o in offsets)


def test_resume_lands_each_record_once(spark, work):
    topic = Topic("device-events", work("topic"))
    out, cp = work("out"), work("cp")
    append(spark, topic.path, rows(range(0, 60)) + rows(range(0, 5), topic="device-audit"))
    run_to_end(ingest(spark, topic, out, cp, trigger=AVAILABLE_NOW, starting="earliest"))
    assert landed_ids(spark, out) == ids(range(60))
    append(spark, topic.path, rows(range(60, 100)))
    run_to_end(ingest(spark, topic, out, cp, trigger=AVAILABLE_NOW, starting="earliest"))
    run_to_end(ingest(spark, topic, out, cp, trigger=AVAILABLE_NOW, starting="earliest"))
    assert landed_ids(spark, out) == ids(range(100))


def test_exact_copies_count_once_across_batches(spark, work):
    topic = Topic("device-events", work("topic"))
    out, cp = work("out"), work("cp")
    append(spark, topic.path, rows(range(0, 20)) + rows(range(5, 10)))
    run_to_end(ingest(spark, topic, out, cp, trigger=AVAILABLE_NOW, starting="earliest"))
    append(spark, topic.path, rows(range(15, 30)))
    run_to_end(ingest(spark, topic, out, cp, trigger=AVAILABLE_NOW, starting="earliest"))
    assert landed_ids(spark, out) == ids(range(30))


def test_start_at_latest_skips_backlog_and_keeps_marks(spark, work):
    topic = Topic("device-events", work("topic"))
    out, cp = work("out"), work("cp")
    append(spark, topic.path, rows(range(0, 10)))
    first_start = T0 + dt.timedelta(seconds=9)
    run_to_end(ingest(spark, topic, out, cp, trigger=AVAILABLE_NOW, starting="latest", first_start=first_start))
    assert landed_ids(spark, out) == []
    append(spark, topic.path, rows(range(10, 15)))
    later = T0 + dt.timedelta(days=1)
    run_to_end(ingest(spark, topic, out, cp, trigger=AVAILABLE_NOW, starting="latest", first_start=later))
    assert landed_ids(spark, out) == ids(range(10, 15))


def test_explicit_start_offsets_name_the_only_partitions(spark, work):
    topic = Topic("device-events", work("topic"))
    out, cp = work("out"), work("cp")
    append(spark, topic.path, rows(range(0, 30)))
    run_to_end(ingest(spark, topic, out, cp, trigger=AVAILABLE_NOW, starting={0: 12, 1: 0}))
    want = [o for o in range(30) if (o % 3 == 0 and o >= 12) or o % 3 == 1]
    assert landed_ids(spark, out) == ids(want)


def test_new_checkpoint_on_used_folder_is_refused(spark, work):
    topic = Topic("device-events", work("topic"))
    out = work("out")
    append(spark, topic.path, rows(range(0, 7)))
    run_to_end(ingest(spark, topic, out, work("cp"), trigger=AVAILABLE_NOW, starting="earliest"))
    with pytest.raises(CheckpointMismatch):
        ingest(spark, topic, out, work("cp"), trigger=AVAILABLE_NOW, starting="earliest")


def test_failed_write_fails_the_batch(spark, work):
    files = spark.createDataFrame([("p/a.json", "a.json", 1, bytearray(b"x"))], "path string, name string, length bigint, content binary")
    # A destination that cannot be written: a plain file stands where the container folder should be.
    blocker = work("blocked").replace("file:", "")
    os.makedirs(blocker)
    open(os.path.join(blocker, delivery.DEFAULT_CONTAINER), "w").close()
    with pytest.raises(Exception):
        delivery.publish_files(files, blocker).collect()


def test_timed_micro_batches_land_what_has_arrived(spark, work):
    topic, out = Topic("device-events", work("topic")), work("out")
    append(spark, topic.path, rows(range(0, 10)))
    query = ingest(spark, topic, out, work("cp"), trigger="1 second", starting="earliest", state_partitions=2)
    try:
        query.processAllAvailable()
        assert query.isActive and landed_ids(spark, out) == ids(range(10))
        append(spark, topic.path, rows(range(10, 25)))
        query.processAllAvailable()
        assert landed_ids(spark, out) == ids(range(25))
    finally:
        query.stop()


def test_bounded_batches_give_the_same_result(spark, work):
    topic = Topic("device-events", work("topic"))
    for lo in range(0, 40, 10):
        append(spark, topic.path, rows(range(lo, lo + 10)))
    out, cp = work("out"), work("cp")
    query = ingest(spark, topic, out, cp, trigger=AVAILABLE_NOW, starting="earliest",
                   source_options={"maxFilesPerTrigger": "1"})
    run_to_end(query)
    assert len(query.recentProgress) >= 4
    assert landed_ids(spark, out) == ids(range(40))


def test_kafka_ingest_wiring_with_a_stand_in_reader(spark, work, monkeypatch):
    """The Kafka branch, run against an offline topic: a stand-in for the
    Kafka source records the options it is given and returns the records."""
    from pyspark.sql.streaming.readwriter import DataStreamReader

    folder = work("topic")
    append(spark, folder, rows(range(0, 12)) + rows(range(0, 3), topic="device-audit"))
    seen = {}
    real_format = DataStreamReader.format

    class StandIn:
        def __init__(self, reader):
            self.reader = reader

        def options(self, **kw):
            seen.update(kw)
            return self

        def load(self):
            (topic, partitions), = json.loads(seen["assign"]).items()
            first = json.loads(seen["startingOffsets"])[topic]
            assert sorted(first) == sorted(map(str, partitions))
            kept = F.lit(False)
            for p in partitions:
                kept |= (F.col("partition") == p) & (F.col("offset") >= first[str(p)])
            return self.reader.schema(RECORD).parquet(folder).filter((F.col("topic") == topic) & kept)

    def fake_format(self, source):
        return StandIn(self) if source == "kafka" else real_format(self, source)

    monkeypatch.setattr(DataStreamReader, "format", fake_format)
    topic = Topic("device-events", kafka={"kafka.bootstrap.servers": "broker:9092"})
    out, cp = work("out"), work("cp")
    query = ingest(spark, topic, out, cp, trigger=AVAILABLE_NOW, starting={0: 6})
    run_to_end(query)
    assert "subscribe" not in seen and seen["kafka.bootstrap.servers"] == "broker:9092"
    assert seen["startingOffsets"] == '{"device-events": {"0": 6}}'
    assert "Exchange" not in query._jsq.explainInternal(False)
    assert landed_ids(spark, out) == ids([6, 9])


def test_half_written_marks_are_ignored_and_kept(spark, work):
    topic = Topic("device-events", work("topic"))
    out, cp = work("out"), work("cp")
    append(spark, topic.path, rows(range(0, 10)))
    # A made-up leftover of a first start that crashed while writing its marks.
    partial = os.path.join(cp.replace("file:", ""), "start_marks", "000000000000000-crashed")
    os.makedirs(partial)
    with open(os.path.join(partial, "part-0.parquet"), "w") as f:
        f.write("not parquet")
    first_start = T0 + dt.timedelta(seconds=4)
    run_to_end(ingest(spark, topic, out, cp, trigger=AVAILABLE_NOW, starting="latest", first_start=first_start))
    assert landed_ids(spark, out) == ids(range(5, 10))
    assert os.path.exists(partial)


def _split_topic(spark, sf001, folder):
    """The topic in one file for each partition, as separate exports leave it,
    so that a bounded read takes up old records after new ones."""
    rows = spark.read.parquet(f"{sf001}/topic_records.parquet").filter("topic = 'device-events'")
    for (p,) in rows.select("partition").distinct().orderBy("partition").collect():
        rows.filter(F.col("partition") == p).coalesce(1).write.mode("append").parquet(folder)
    return Topic(name="device-events", path=folder), rows


def test_ingest_in_many_batches_and_after_a_restart_loses_nothing(spark, sf001, work):
    topic, rows = _split_topic(spark, sf001, work("split"))
    out, cp = work("out"), work("cp")
    one_file = {"maxFilesPerTrigger": "1"}
    run_to_end(ingest(spark, topic, out, cp, trigger="available-now", starting="earliest", source_options=one_file))
    distinct = rows.select("topic", "partition", "offset").distinct().count()
    assert read_landed(spark, out).count() == distinct
    # A partition that arrives days behind the others, after a stop.
    late = rows.limit(20).withColumns({"partition": F.lit(999), "timestamp": F.col("timestamp") - F.expr("interval 9 days")})
    late = late.withColumn("offset", F.monotonically_increasing_id())
    late.coalesce(1).write.mode("append").parquet(topic.path)
    run_to_end(ingest(spark, topic, out, cp, trigger="available-now", starting="earliest", source_options=one_file))
    assert read_landed(spark, out).count() == distinct + 20
