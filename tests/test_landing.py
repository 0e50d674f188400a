"""Landing folders, partition summaries and lag over small tables made up for
the tests, with their expected rows written out."""

import datetime as dt
import json

from pyspark.sql import functions as F

from eventlane import storage
from eventlane.operators import reports
from eventlane.plans import queries
from eventlane.schemas import FILE_LISTING

T0 = dt.datetime(2026, 3, 2)


def log_file(*entries) -> bytes:
    of = lambda name, size, ms, action="add": json.dumps(
        {"path": f"file:///lake/a/{name}", "size": size, "isDir": False, "modificationTime": ms, "action": action}
    )
    return "\n".join(["v1", *(of(*e) for e in entries)]).encode()


def landing_folder(spark):
    event = b'{"eventId":"1","data":{"devices":[{"deviceId":"d"},null]}}'
    files = {
        "a/one.json": event + b"\n{}\n\n" + event,
        "a/two.json": b"",
        "a/gone.json": event,
        "a/orphan.json": event,
        "a/.one.json.crc": b"crc",
        "a/_spark_metadata/0": log_file(("old.json", 1, 5)),  # the compact log no longer has it
        "a/_spark_metadata/1.compact": log_file(("one.json", 123, 10), ("gone.json", 58, 11)),
        "a/_spark_metadata/2": log_file(("two.json", 0, 20), ("gone.json", 58, 11, "delete"), ("lost.json", 7, 30)),
        "b/stray.json": b"",
    }
    rows = [(f"file:/lake/{name}", T0, len(content), bytearray(content)) for name, content in files.items()]
    return spark.createDataFrame(rows, FILE_LISTING)


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()))


def topic(spark):
    """Offsets 3, 4 and 7 of one partition, one of them twice; 0 of another."""
    made = [(0, 3, "k", "v"), (0, 4, "k", None), (0, 4, "k", None), (0, 7, None, "v"), (1, 0, "m", "v")]
    of = lambda p, o, k, v: (k and bytearray(k.encode()), v and bytearray(v.encode()), "device-events", p, o, T0 + dt.timedelta(seconds=o), 0)
    return spark.createDataFrame(
        [of(*m) for m in made],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )


def test_partition_summary_counts_copies_once(spark):
    columns = ["partition", "records", "first_offset", "last_offset", "gaps", "null_keys", "tombstones"]
    assert rows(reports.partition_offset_summary(topic(spark)), *columns) == [(0, 3, 3, 7, 2, 1, 1), (1, 1, 0, 0, 0, 0, 0)]


def test_lag_behind_the_committed_offsets(spark):
    folder = storage.new_folder(spark, "lag")
    ends = lambda a, b: "v1\n{}\n" + json.dumps({"device-events": {"0": a, "1": b}})
    files = {"metadata": '{"id":"q"}', "offsets/0": ends(4, 1), "commits/0": "v1\n{}", "offsets/1": ends(8, 1)}
    listing = [(f"/cp/{name}", T0, text) for name, text in files.items()]
    spark.createDataFrame(listing, "path string, modificationTime timestamp, content string").write.parquet(
        f"{folder}/checkpoint_files.parquet"
    )
    topic(spark).write.parquet(f"{folder}/topic_records.parquet")
    found = queries.consumer_lag(spark, folder)
    assert rows(found, "partition", "committed_offset", "end_offset", found.columns[-1]) == [(0, 4, 8, 2), (1, 1, 1, 0)]
