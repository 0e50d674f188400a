"""Small topic-record DataFrames built by tests."""

from __future__ import annotations

import datetime as dt

from eventlane.schemas import RECORD

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def records_df(spark, payloads, topic="device-events", partition=0, keys=None):
    """One record per payload (bytes, str or None) at offsets 0, 1, 2, ..."""
    rows = []
    for i, p in enumerate(payloads):
        value = p.encode("utf-8") if isinstance(p, str) else p
        key = (keys[i] if keys else b"device")
        rows.append((key, value, topic, partition, i, T0 + dt.timedelta(seconds=i), 0))
    return spark.createDataFrame(rows, RECORD)
