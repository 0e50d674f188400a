"""Device clocks and their zones: which zone a device was set to at a wall-clock
time, and the UTC offset in force there."""

from __future__ import annotations

import zoneinfo

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def zone_names(spark: SparkSession) -> list[str]:
    """The IANA zone names that Spark's Java runtime knows as well."""
    known = set(spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds())
    return sorted(zoneinfo.available_timezones() & known)


def with_zone(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """``readings`` with ``zone``: that of the device's entry with the latest
    ``valid_from`` at or before ``read_at``, the greatest ``entry_id`` among
    equals. Null without such an entry, or if the entry's zone is null or no
    IANA name.

    Readings and entries are put in order by device and day, and a reading
    without an entry on its own day takes the last one of an earlier day. So
    even a device with a large share of the readings is spread over many tasks.
    """
    name = F.when(F.col("zone").isin(zone_names(readings.sparkSession)), F.col("zone"))
    entries = zones.select(
        "device_id", F.col("valid_from").alias("_at"), F.struct("valid_from", "entry_id", name.alias("zone")).alias("_entry")
    )
    columns = readings.drop("zone").columns
    both = readings.select(*columns, F.col("read_at").alias("_at"), F.lit(True).alias("_reading"))
    both = both.unionByName(entries, allowMissingColumns=True).withColumn("_day", F.to_date("_at"))

    so_far = Window.partitionBy("device_id", "_day").orderBy(
        "_at", F.col("_reading").asc_nulls_first(), F.col("_entry.entry_id")
    ).rowsBetween(Window.unboundedPreceding, 0)
    same_day = both.withColumn("_today", F.last("_entry", ignorenulls=True).over(so_far)).where("_reading")

    earlier = Window.partitionBy("device_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.where(F.col("_day").isNotNull()).groupBy("device_id", "_day").agg(F.max("_entry").alias("_last"))
    days = days.select("device_id", "_day", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    found = same_day.join(days, ["device_id", "_day"], "left")
    return found.select(*columns, F.coalesce("_today", "_before")["zone"].alias("zone"))


def offset_text(wall_clock: Column, zone: Column) -> Column:
    """The UTC offset of ``zone`` at a wall-clock time, as ``+hh:mm`` or
    ``-hh:mm``; where the clock skips or repeats that time, the offset before
    the change. Null without a zone."""
    ahead = wall_clock - F.convert_timezone(zone, F.lit("UTC"), wall_clock)
    minutes = F.extract(F.lit("HOUR"), ahead) * 60 + F.extract(F.lit("MINUTE"), ahead)
    sign = F.when(minutes < 0, F.lit("-")).otherwise(F.lit("+"))
    size = F.abs(minutes)
    return F.when(zone.isNotNull(), F.format_string("%s%02d:%02d", sign, F.floor(size / 60), size % 60))
