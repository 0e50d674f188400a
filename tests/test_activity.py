"""Ledgers, alarms and batch counts against plain Python over the odd tables."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from eventlane import storage
from eventlane.operators import activity, attributes
from eventlane.operators import decode as dec
from eventlane.plans import queries as q
from eventlane.schemas import COORDINATES


@pytest.fixture(scope="module")
def seen(spark, odd):
    """Per device the times of the records that list it."""
    rows = q.decoded(spark, odd, keep=[*COORDINATES, "timestamp"]).select("timestamp", "data.devices.deviceId").collect()
    times = defaultdict(set)
    for r in rows:
        for device in r["deviceId"] or []:
            if device is not None:
                times[device].add(r["timestamp"])
    return {d: sorted(t) for d, t in times.items()}


def test_rolling_counts_are_exact_for_any_parts(spark, odd, seen):
    days = {d: {t.date() for t in times} for d, times in seen.items()}
    want = set()
    for day in set().union(*days.values()):
        back = lambda n: day - dt.timedelta(days=n)
        active = [x for x in days.values() if day in x]
        new = sum(min(x) == day for x in active)
        returned = sum(min(x) < day and not any(back(n) in x for n in range(1, 7)) for x in active)
        want.add((day, len(active), sum(any(back(n) in x for n in range(7)) for x in days.values()), new, returned))
    assert {tuple(r) for r in q.rolling_active_devices(spark, odd).collect()} == want
    ledger = storage.new_folder(spark, "ledger")
    rows = q.decoded_rows(spark, odd, keep=["offset", "timestamp"])
    for part in ("offset % 3 = 1", "offset % 3 > 0", "offset % 3 = 0"):
        activity.add_active_days(rows.where(part), ledger)
    assert {tuple(r) for r in activity.rolling_devices(activity.active_days(spark, ledger)).collect()} == want


def test_devices_that_are_new_or_back_after_a_gap(spark):
    active = {"a": [1, 2, 9], "b": [1, 8], "c": [2]}
    rows = [(d, dt.date(2026, 3, n)) for d, days in active.items() for n in days]
    found = activity.rolling_devices(spark.createDataFrame(rows, activity.LEDGER)).collect()
    assert sorted((r[0].day, *r[1:]) for r in found) == [(1, 2, 2, 2, 0), (2, 2, 3, 1, 0), (8, 1, 3, 0, 1), (9, 1, 2, 0, 1)]


def test_silent_devices_raise_one_alarm(spark, odd, seen):
    limit = dt.timedelta(hours=6)
    clock = q.topic_rows(spark, odd).agg(F.max("timestamp")).first()[0]
    want = set()
    for device, times in seen.items():
        for last, after in zip(times, [*times[1:], None]):
            if after is None and last + limit < clock or after is not None and after - last > limit:
                want.add((device, "silent", last + limit, last))
                if after is not None:
                    want.add((device, "back", after, last))
    assert {k for _, k, *_ in want} == {"silent", "back"}
    found = q.silent_device_alarm(spark, odd)
    assert Counter(map(tuple, found.collect())) == Counter(want)
    alarms = storage.new_folder(spark, "alarms")
    activity.raise_alarms(found.where("kind = 'back'"), alarms)
    assert Counter(map(tuple, activity.raise_alarms(found, alarms).collect())) == Counter(want)


def test_attribute_history_for_any_parts(spark, odd):
    keep = [*COORDINATES, "timestamp", "event_time"]
    elements = dec.flatten_devices(dec.with_event_time(q.decoded_rows(spark, odd, keep=keep[:-1])), keep=keep)
    order = lambda r: (r["event_time"], r["timestamp"], r["partition"], r["offset"], r["position"])
    reports = {(r["partition"], r["offset"], r["position"]): r for r in elements.where("deviceId is not null and event_time is not null").collect()}
    runs = defaultdict(list)
    for r in sorted(reports.values(), key=order):
        own = runs[r["deviceId"]]
        if own and own[-1][:2] == [r["name"], r["age"]]:
            own[-1][3] += 1
        else:
            own.append([r["name"], r["age"], r["event_time"], 1])
    want = Counter()
    for device, own in runs.items():
        for i, (name, age, begin, n) in enumerate(own):
            want[device, i + 1, name, age, begin, own[i + 1][2] if i + 1 < len(own) else None, n] += 1
    assert len(want) > len(runs)
    assert Counter(map(tuple, q.device_attribute_history(spark, odd).collect())) == want
    table = storage.new_folder(spark, "reports")
    for part in ("offset % 3 = 1", "offset % 3 > 0", "offset % 3 = 0"):
        attributes.add_reports(elements.where(part), table)
    assert Counter(map(tuple, attributes.attribute_history(attributes.stored_reports(spark, table)).collect())) == want
