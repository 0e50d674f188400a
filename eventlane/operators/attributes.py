"""The history of each device's reported name and age."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlane import storage

#: What is stored of each report: the device's attributes, and all that orders it.
REPORTS = "deviceId string, name string, age int, event_time timestamp, timestamp timestamp, partition int, offset long, position int"
_PLACE = ["partition", "offset", "position"]
_ORDER = ["event_time", "timestamp", *_PLACE]
_HOUR = 3_600_000_000


def stored_reports(spark: SparkSession, table: str) -> DataFrame:
    if not storage.has_entries(spark, table):
        return spark.createDataFrame([], REPORTS)
    return spark.read.schema(REPORTS).parquet(table)


def add_reports(elements: DataFrame, table: str) -> None:
    """Merge flattened device elements of one topic into the stored reports.
    Those without a deviceId or event time have no place in a history, and those
    already there are left out, so parts of the topic may come in any order,
    overlap or come again."""
    placed = elements.where(F.col("deviceId").isNotNull() & F.col("event_time").isNotNull())
    new = placed.select("deviceId", "name", "age", *_ORDER).dropDuplicates(_PLACE)
    known = stored_reports(elements.sparkSession, table).select(*_PLACE)
    new.join(known, _PLACE, "left_anti").select("deviceId", "name", "age", *_ORDER).write.mode("append").parquet(table)


def _numbered(rows: DataFrame, key: list[str], order: list[str], name: str) -> DataFrame:
    """``rows`` with the number, within ``key``, of the run of equal names and
    ages that each is in."""
    over = Window.partitionBy(*key).orderBy(*order)
    same = lambda c: F.lag(c).over(over).eqNullSafe(F.col(c))
    first: Column = F.row_number().over(over) == 1
    marked = rows.withColumn("_begins", (first | ~same("name") | ~same("age")).cast("long"))
    return marked.withColumn(name, F.sum("_begins").over(over)).drop("_begins")


def attribute_history(reports: DataFrame) -> DataFrame:
    """One row per device and period in which neighbouring reports give the same
    name and age, as sent, with the time it began and the next one begins.

    Runs are first found within each hour of a device, then joined up over its
    hours, so a device with very many reports is the work of many tasks."""
    hour = F.floor(F.unix_micros("event_time") / F.lit(_HOUR)).alias("_hour")
    runs = _numbered(reports.select("*", hour), ["deviceId", "_hour"], _ORDER, "_run").groupBy("deviceId", "_hour", "_run").agg(
        F.any_value("name").alias("name"), F.any_value("age").alias("age"), F.min("event_time").alias("_from"), F.count(F.lit(1)).alias("_n")
    )
    periods = _numbered(runs, ["deviceId"], ["_hour", "_run"], "period").groupBy("deviceId", "period").agg(
        F.any_value("name").alias("name"), F.any_value("age").alias("age"), F.min("_from").alias("valid_from"), F.sum("_n").alias("reports")
    )
    until = F.lead("valid_from").over(Window.partitionBy("deviceId").orderBy("period"))
    return periods.select("deviceId", "period", "name", "age", "valid_from", until.alias("valid_to"), "reports")
