"""Round trips: what a job writes, read back, equals what went in."""

import datetime as dt
import json
from collections import Counter

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlane import functions as fx
from eventlane import storage
from eventlane.operators import checkpoints as ckpt
from eventlane.operators import produce
from eventlane.plans import queries as q
from eventlane.schemas import DEVICE_READINGS, EVENT_FIELDS
from eventlane.sources.topic import Topic, publish, read_topic


def lines_of(df):
    return Counter(r[0] for r in df.select(fx.event_line(F.struct(*EVENT_FIELDS))).collect())


def test_resume_replays_from_committed_offsets(spark, sf001):
    state = ckpt.checkpoint_state(q.read_table(spark, sf001, "checkpoint_files"))
    marks = {r["partition"]: r["start_offset"] for r in ckpt.resume_marks(state, "device-events").collect()}
    want = q.decoded(spark, sf001).filter(
        F.col("partition").isin(list(marks)) & (F.col("offset") >= F.element_at(F.create_map(*[x for p, o in marks.items() for x in (F.lit(p), F.lit(o))]), F.col("partition")))
    )
    assert lines_of(q.ingest_resume_from_checkpoint(spark, sf001)) == lines_of(want)


def test_latest_lands_only_records_after_the_marks(spark, sf001):
    first_start = dt.datetime(2026, 3, 9)
    recs = q.records(spark, sf001)
    marks = recs.filter(F.col("timestamp") <= F.lit(first_start)).groupBy("partition").agg((F.max("offset") + 1).alias("m"))
    want = q.decoded(spark, sf001).join(marks, "partition", "left").filter(F.col("m").isNull() | (F.col("offset") >= F.col("m")))
    assert lines_of(q.ingest_from_latest(spark, sf001, first_start=first_start)) == lines_of(want)


def test_flagship_lands_every_record_once(spark, sf001):
    assert lines_of(q.ingest_device_events(spark, sf001)) == lines_of(q.decoded(spark, sf001))


readings = st.lists(
    st.tuples(
        st.integers(-(2**40), 2**40),
        # Made-up device names, including blanks and non-ASCII text.
        st.one_of(st.none(), st.text(max_size=12)),
        st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
        st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2100, 1, 1))),
    ),
    min_size=1,
    max_size=25,
)


@settings(max_examples=8, deadline=None, phases=[Phase.explicit, Phase.generate], suppress_health_check=list(HealthCheck))
@given(readings)
def test_produced_messages_read_back(spark, rows):
    data = [(i * 3 + 1, d, n, a, t, "device") for i, (d, n, a, t) in enumerate(rows)]
    df = spark.createDataFrame(data, DEVICE_READINGS)
    topic = Topic("device-events", storage.new_folder(spark, "topic"))
    publish(produce.reading_messages(df, key="device"), topic, partitions=3)
    back = read_topic(spark, topic)
    parts = {}
    for r in back.collect():
        parts.setdefault(bytes(r["key"]), set()).add(r["partition"])
    assert all(len(p) == 1 for p in parts.values())
    got = sorted((r["eventOffset"], r["deviceId"], r["name"], r["age"], r["eventTime"]) for r in produce.read_messages(back).collect())
    want = sorted(
        (100 + i, d, n, a, None if t is None else (t.strftime("%Y-%m-%d %H:%M:%S.%f").removesuffix(".000000")))
        for i, (d, n, a, t) in enumerate(rows)
    )
    assert got == want
    offsets = [(r["partition"], r["offset"]) for r in back.collect()]
    assert len(set(offsets)) == len(offsets)


def test_replay_ranges_select_exactly_their_records(spark, sf001):
    recs = q.records(spark, sf001).select("partition", "offset", "timestamp").collect()
    parts = sorted({r["partition"] for r in recs})
    ranges = {p: (min(r["offset"] for r in recs if r["partition"] == p) + 3,
                  min(r["offset"] for r in recs if r["partition"] == p) + 40) for p in parts[:2]}
    got = {(r["partition"], r["offset"]) for r in q.replay_offset_range(spark, sf001, ranges=ranges).collect()}
    assert got == {(r["partition"], r["offset"]) for r in recs
                   if r["partition"] in ranges and ranges[r["partition"]][0] <= r["offset"] < ranges[r["partition"]][1]}

    times = sorted(r["timestamp"] for r in recs)
    start, end = times[len(times) // 4], times[len(times) // 2]
    got = {(r["partition"], r["offset"]) for r in q.replay_time_range(spark, sf001, start=start, end=end).collect()}
    assert got == {(r["partition"], r["offset"]) for r in recs if start <= r["timestamp"] < end}


def test_topic_scan_text_matches_python_decoding(spark, sf001):
    raw = {(r["partition"], r["offset"]): r for r in q.records(spark, sf001).collect()}
    rows = q.topic_scan(spark, sf001).collect()
    assert len(rows) == len(raw)
    for r in rows:
        src = raw[(r["partition"], r["offset"])]
        for text, b in [(r["key_text"], src["key"]), (r["value_text"], src["value"])]:
            assert text == (None if b is None else bytes(b).decode("utf-8", "replace"))


def test_quarantine_job_matches_fault_reasons(spark, sf001):
    from eventlane.operators import decode as dec

    want = {(r["partition"], r["offset"], r["reason"]) for r in dec.quarantined(q.records(spark, sf001)).collect()}
    got = {(r["partition"], r["offset"], r["reason"]) for r in q.quarantine_malformed_records(spark, sf001).collect()}
    assert got == want and len(got) > 0
