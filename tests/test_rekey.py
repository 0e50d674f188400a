"""Topics moved to device keys, zoned event times, and the ingest's state,
each against plain Python."""

import datetime as dt
import json
import zoneinfo
from collections import defaultdict

import duckdb
from pyspark.sql import functions as F

from eventlane.operators.checkpoints import remembered_records
from eventlane.operators.decode import decode_records
from eventlane.operators.produce import read_messages, zoned_reading_messages
from eventlane.operators.rekey import device_messages, publish_in_order, read_device_messages
from eventlane.plans import queries as q
from eventlane.schemas import COORDINATES
from eventlane.sources.topic import Topic, publish, read_topic
from eventlane.streaming.ingest import AVAILABLE_NOW, ingest, run_to_end
from tests.records import records_df


def test_rekeyed_topic_keeps_every_element_in_order_of_time(spark, odd):
    events = q.decoded(spark, odd, keep=COORDINATES + ["timestamp"]).collect()
    expected, by_key = {}, defaultdict(list)
    for e in events:
        devices = (e["data"] and e["data"]["devices"]) or []
        for at, d in enumerate(devices, 1) if devices else [(0, None)]:
            fields = (d["deviceId"], d["name"], d["age"]) if d else (None, None, None)
            where = (e["partition"], e["offset"], at)
            expected[where] = (fields[0], e["eventId"], e["eventOffset"], e["eventPublisher"], e["eventTime"], *fields)
            by_key[fields[0]].append((e["timestamp"], *where))
    place = {at[1:]: i for key, rows in by_key.items() if key is not None for i, at in enumerate(sorted(rows), 1)}

    got = q.rekey_topic_by_device(spark, odd).collect()
    names = ["key", "eventId", "eventOffset", "eventPublisher", "eventTime", "deviceId", "name", "age"]
    where = [(r["source_partition"], r["source_offset"], r["position"]) for r in got]
    assert len(got) == len(expected)
    assert {w: tuple(r[c] for c in names) for w, r in zip(where, got)} == expected
    assert {w: r["place"] for w, r in zip(where, got) if r["place"] is not None} == place


def test_messages_of_a_key_share_a_partition(spark, tmp_path):
    one, two = ({"eventId": str(i), "data": {"devices": [{"deviceId": d} for d in ids]}} for i, ids in enumerate([[1, 2], [2, 1, 2]]))
    records = records_df(spark, [json.dumps(one), "", json.dumps(two), '{"data":{"devices":[null]}}'])
    topic = Topic("by-device", path=str(tmp_path / "topic"))
    publish_in_order(device_messages(decode_records(records, keep=COORDINATES + ["timestamp"])), topic, partitions=4)
    back = read_topic(spark, topic, headers=True)
    assert back.where("key IS NOT NULL").groupBy("key").agg(F.countDistinct("partition").alias("n")).where("n > 1").count() == 0
    assert back.select("partition", "offset").distinct().count() == back.count() == 7
    rows = {(r["source_offset"], r["position"]): (r["key"], r["place"]) for r in read_device_messages(back).collect()}
    assert rows == {(0, 1): ("1", 1), (0, 2): ("2", 1), (1, 0): (None, None), (2, 1): ("2", 2), (2, 2): ("1", 2), (2, 3): ("2", 3),
                    (3, 1): (None, None)}


def _zoned(read_at: dt.datetime | None, zone: str | None) -> str | None:
    if read_at is None:
        return None
    text = read_at.isoformat()
    if zone not in zoneinfo.available_timezones():
        return text
    # A skipped or repeated time with fold 0 has the offset before the change.
    minutes = int(read_at.replace(tzinfo=zoneinfo.ZoneInfo(zone)).utcoffset().total_seconds() / 60)
    return f"{text}{'-' if minutes < 0 else '+'}{abs(minutes) // 60:02d}:{abs(minutes) % 60:02d}"


def test_event_times_carry_the_offset_of_the_devices_clock(spark, odd):
    entries = defaultdict(list)
    for device, start, entry, zone in duckdb.sql(
        f"SELECT device_id, valid_from, entry_id, zone FROM '{odd}/device_zones.parquet'"
    ).fetchall():
        entries[device].append((start, entry, zone))
    expected = []
    for device, read_at in duckdb.sql(
        f"SELECT device_id, read_at FROM '{odd}/device_readings.parquet' ORDER BY reading_id"
    ).fetchall():
        valid = [e for e in entries[device] if read_at is not None and e[0] <= read_at]
        expected.append((device, _zoned(read_at, max(valid, key=lambda e: e[:2])[2] if valid else None)))
    got = q.produce_zoned_events(spark, odd).orderBy("eventOffset").collect()
    assert [(r["deviceId"], r["eventTime"]) for r in got] == expected
    assert {r["key"] for r in got} == {"device"} and len({r["eventTime"][-6:] for r in got if r["eventTime"]}) > 5


def test_offsets_at_clock_changes_and_between_entries(spark, tmp_path):
    at = dt.datetime
    readings = spark.createDataFrame(
        [
            (1, 7, "a", 1, at(2026, 3, 8, 2, 30)),  # skipped in New York
            (2, 7, "a", 1, at(2026, 11, 1, 1, 30)),  # repeated there
            (3, 7, "a", 1, at(2026, 3, 8, 3, 0, 0, 5)),
            (4, 7, "a", 1, at(2026, 12, 1)),  # a corrected entry starts here
            (5, 7, "a", 1, at(2026, 12, 9)),
            (6, 7, "a", 1, at(2027, 1, 1)),  # entry without a zone
            (7, 7, "a", 1, at(2025, 1, 1)),
            (8, 8, "b", 2, at(2026, 12, 1)),
            (9, 7, "a", 1, None),
        ],
        "reading_id bigint, device_id bigint, device_name string, age int, read_at timestamp_ntz",
    )
    zones = spark.createDataFrame(
        [
            (1, 7, at(2026, 1, 1), "America/New_York"),
            (2, 7, at(2026, 12, 1), "asia/seoul"),
            (3, 7, at(2026, 12, 1), "America/St_Johns"),
            (4, 7, at(2026, 12, 31), None),
        ],
        "entry_id bigint, device_id bigint, valid_from timestamp_ntz, zone string",
    )
    topic = Topic("zoned", path=str(tmp_path / "topic"))
    publish(zoned_reading_messages(readings, zones), topic)
    got = [r["eventTime"] for r in read_messages(read_topic(spark, topic)).orderBy("eventOffset").collect()]
    assert got == [
        "2026-03-08T02:30:00-05:00", "2026-11-01T01:30:00-04:00", "2026-03-08T03:00:00.000005-04:00",
        "2026-12-01T00:00:00-03:30", "2026-12-09T00:00:00-03:30", "2027-01-01T00:00:00", "2025-01-01T00:00:00",
        "2026-12-01T00:00:00", None,
    ]


def test_ingest_state_holds_each_record_once(spark, tmp_path):
    topic, landing, checkpoint = Topic("device-events", path=str(tmp_path / "topic")), str(tmp_path / "out"), str(tmp_path / "cp")
    first, more = records_df(spark, ["{}"] * 3), records_df(spark, ["{}"] * 5)
    for batch in (first, more, records_df(spark, ["{}"], partition=1)):
        batch.coalesce(1).write.mode("append").parquet(topic.path)
        run_to_end(ingest(spark, topic, landing, checkpoint, trigger=AVAILABLE_NOW, starting="earliest", state_partitions=2))
    rows = {r["partition"]: r.asDict() for r in remembered_records(spark, checkpoint).collect()}
    assert {p: (r["records"], r["first_offset"], r["last_offset"], r["added"]) for p, r in rows.items()} == {
        0: (5, 0, 4, 2), 1: (1, 0, 0, 1)}


def test_state_audit_counts_the_topic(spark, odd):
    held = {(r["partition"], r["records"]) for r in q.ingest_state_audit(spark, odd).collect()}
    assert held == {(r["partition"], r["count"]) for r in q.records(spark, odd).groupBy("partition").count().collect()}
