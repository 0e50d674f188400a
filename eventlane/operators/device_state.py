"""Each device's latest reported name and age.

The state of a device comes from its element with the latest event time
(a missing event time loses), then the latest record time, then the greatest
partition, offset and position. ``updates`` counts its elements. The choice is
a total order and counts add up, so any split and order of the input gives the
same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane import storage

DEVICE_STATE = "deviceId string, name string, age int, event_time timestamp, updates bigint"


def latest_per_device(elements: DataFrame) -> DataFrame:
    """Collapse flattened device elements (with ``event_time`` and the record
    ``timestamp``), a batch or a stream, to one row per non-null deviceId.
    ``max_by`` is a partial aggregate, so a device holding a large share of the
    elements is reduced map-side."""
    order = F.struct(F.col("event_time").isNotNull(), "event_time", "timestamp", "partition", "offset", "position")
    return (
        elements.filter(F.col("deviceId").isNotNull())
        .groupBy("deviceId")
        .agg(F.max_by(F.struct("name", "age", "event_time"), order).alias("_v"), F.count(F.lit(1)).alias("updates"))
        .select("deviceId", "_v.name", "_v.age", "_v.event_time", "updates")
    )


def read_device_state(spark: SparkSession, path: str) -> DataFrame:
    """The states that :func:`eventlane.streaming.jobs.keep_device_state` has
    written to ``path``. Every batch adds the new states of its devices; a
    device's count only rises, so its last state is the one with the most
    updates, also if a batch was written twice."""
    if not storage.has_entries(spark, path):
        return spark.createDataFrame([], DEVICE_STATE)
    states = spark.read.schema(DEVICE_STATE).parquet(path)
    last = states.groupBy("deviceId").agg(F.max_by(F.struct("name", "age", "event_time", "updates"), "updates").alias("_v"))
    return last.select("deviceId", "_v.*")
