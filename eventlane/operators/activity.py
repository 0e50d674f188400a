"""Which devices are active: a stored daily ledger, exact counts from it, and
alarms for devices that fall silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlane import storage
from eventlane.operators.reports import device_sessions, utc_day

LEDGER = "deviceId string, day date"


def active_days(spark: SparkSession, ledger: str) -> DataFrame:
    """Each device and UTC day on which it was active, once."""
    if not storage.has_entries(spark, ledger):
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(ledger).distinct()


def add_active_days(decoded: DataFrame, ledger: str) -> None:
    """Add the devices of decoded records (with ``timestamp``) to the ledger, a
    folder by day. Only what it lacks is written, so parts of the topic may come
    in any order, overlap or come again."""
    devices = decoded.select("timestamp", F.explode("data.devices").alias("d")).where(F.col("d.deviceId").isNotNull())
    seen = devices.select("d.deviceId", utc_day(F.col("timestamp")).alias("day")).distinct()
    new = seen.join(active_days(decoded.sparkSession, ledger), ["deviceId", "day"], "left_anti")
    new.write.mode("append").partitionBy("day").parquet(ledger)


def rolling_devices(days: DataFrame, window: int = 7) -> DataFrame:
    """Per day with activity: devices active that day, devices active within
    ``window`` days up to it, and those that are new or back after longer.

    A day of activity counts in the window of each day up to the device's next
    one, so where such a stretch begins and ends is summed up by day; no device
    is repeated for every day of the window."""
    in_time = Window.partitionBy("deviceId").orderBy("day")
    gap = F.date_diff("day", F.lag("day").over(in_time))
    until = F.least(F.date_add("day", window), F.coalesce(F.lead("day").over(in_time), F.date_add("day", window)))
    each = days.select("day", gap.alias("gap"), until.alias("until"))
    begun = each.groupBy("day").agg(
        F.count(F.lit(1)).alias("devices"),
        F.count_if(F.col("gap").isNull()).alias("new_devices"),
        F.count_if(F.col("gap") >= window).alias("returned_devices"),
    )
    over = each.groupBy(F.col("until").alias("day")).agg(F.count(F.lit(1)).alias("over"))
    # One row for each day from here on.
    both = begun.join(over, "day", "full_outer")
    change = F.coalesce("devices", F.lit(0)) - F.coalesce("over", F.lit(0))
    counted = both.withColumn("devices_7d", F.sum(change).over(Window.orderBy("day")))
    return counted.where(F.col("devices").isNotNull()).select("day", "devices", "devices_7d", "new_devices", "returned_devices")


def silent_devices(decoded: DataFrame, clock: int, limit_seconds: float = 6 * 3600.0) -> DataFrame:
    """One row per alarm and clearance: ``silent`` where no report of a device
    follows within the limit and that time is before ``clock`` (microseconds
    since 1970), ``back`` at its next report."""
    limit = round(limit_seconds * 1_000_000)
    end = F.unix_micros("session_end")
    due = end + F.lit(limit)
    after = end + F.round(F.col("silence_seconds") * 1_000_000).cast("bigint")
    events = F.array(
        F.when(after.isNotNull() | (due < F.lit(clock)), F.struct(F.lit("silent").alias("kind"), due.alias("at"))),
        F.when(after.isNotNull(), F.struct(F.lit("back").alias("kind"), after.alias("at"))),
    )
    rows = device_sessions(decoded, limit_seconds).select("deviceId", "session_end", F.explode(F.filter(events, F.isnotnull)).alias("e"))
    return rows.select("deviceId", "e.kind", F.timestamp_micros("e.at").alias("at"), F.col("session_end").alias("last_seen"))


def raise_alarms(found: DataFrame, alarms: str) -> DataFrame:
    """Add to the table ``alarms`` those of the rows found that it lacks, and
    return it: each alarm is raised once, however often a check is run."""
    spark = found.sparkSession
    if storage.has_entries(spark, alarms):
        known = spark.read.schema(found.schema).parquet(alarms)
        found = found.join(known, found.columns, "left_anti")
    found.write.mode("append").parquet(alarms)
    return spark.read.schema(found.schema).parquet(alarms)
