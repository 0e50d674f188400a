"""A typed table of device events, filled from landed files, each event once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlane import storage
from eventlane.functions import parse_event_time
from eventlane.schemas import EVENT
from eventlane.sources import landing

#: One row for each event, in folders by ``event_date``.
DEVICE_EVENTS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line", T.IntegerType()),
        T.StructField("eventId", T.StringType()),
        T.StructField("eventPublisher", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("devices", EVENT["data"].dataType["devices"].dataType),
        T.StructField("event_date", T.DateType()),
    ]
)


def first_landed(files: DataFrame) -> DataFrame:
    """The events of landed files (path, modificationTime, content). Of lines
    that share an eventId the first landed counts: that of the earliest file,
    then the smallest path, then the lowest line. Lines without one all count."""
    kept = ["path", "modificationTime", "line"]
    lines = landing.read_lines(landing.file_lines(files, keep=kept[:2]), keep=kept)
    own = F.when(F.col("eventId").isNull(), F.struct("path", "line"))
    row = F.struct("path", "line", "eventId", "eventPublisher", "eventTime", F.col("data.devices").alias("devices"))
    first = lines.groupBy("eventId", own.alias("_own")).agg(F.min_by(row, F.struct("modificationTime", "path", "line")).alias("e"))
    # The date is the UTC one, whatever the session's time zone.
    events = first.select("e.*").withColumn("event_time", parse_event_time(F.col("eventTime")))
    day = F.date_from_unix_date(F.floor(F.unix_micros("event_time") / F.lit(86_400_000_000)).cast("int"))
    return events.withColumn("event_date", day).select(DEVICE_EVENTS.fieldNames())


def stored_events(spark: SparkSession, table: str) -> DataFrame:
    if not storage.has_entries(spark, table):
        return spark.createDataFrame([], DEVICE_EVENTS)
    return spark.read.schema(DEVICE_EVENTS).parquet(table)


def add_events(files: DataFrame, table: str) -> None:
    """Append the events of ``files`` that ``table`` doesn't hold. Files may come
    again, after a failure say: what is there already is left out. A run reads
    the ids of the stored events and no other columns."""
    stored = stored_events(files.sparkSession, table)
    new = first_landed(files).alias("n")
    ids, places = stored.select("eventId").alias("s"), stored.where(F.col("eventId").isNull()).select("path", "line")
    new = new.join(ids, F.col("n.eventId") == F.col("s.eventId"), "left_anti").join(places, ["path", "line"], "left_anti")
    new.select(DEVICE_EVENTS.fieldNames()).write.mode("append").partitionBy("event_date").parquet(table)


def device_readings(spark: SparkSession, table: str) -> DataFrame:
    """One row per device element of the stored events. A filter on
    ``event_date`` reads only the folders of those days."""
    keep = [n for n in DEVICE_EVENTS.fieldNames() if n != "devices"]
    rows = stored_events(spark, table).select(*keep, F.posexplode("devices").alias("_pos", "_d"))
    return rows.select("path", "line", (F.col("_pos") + 1).cast("int").alias("position"), *keep[2:], "_d.deviceId", "_d.name", "_d.age")
