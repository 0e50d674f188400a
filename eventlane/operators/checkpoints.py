"""Reading stopped ingest queries' checkpoints.

A checkpoint folder holds ``metadata`` (the query id), ``sources/0/0`` (the
starting offsets), ``offsets/<n>`` (the end offsets planned for batch n) and
``commits/<n>`` (batch n finished). The last line of an offsets file maps
topic to partition (as text) to offset. Input is a listing of the folders'
text files (path, modificationTime, content), such as a table of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlane.schemas import CHECKPOINT_LISTING

OFFSETS_MAP = T.MapType(T.StringType(), T.MapType(T.StringType(), T.LongType()))

_LAYOUT = r"^(.*)/(metadata|sources/\d+/\d+|offsets/\d+|commits/\d+)$"


def list_checkpoints(spark: SparkSession, folders: list[str]) -> DataFrame:
    """The text files of query checkpoint folders as a listing (path,
    modificationTime, content), read on the executors. Checksum files are
    left out; modification times are not kept."""
    globs = [
        f"{f.rstrip('/')}/{part}" for f in folders for part in ["metadata", "offsets/*", "commits/*", "sources/*/*"]
    ]
    texts = spark.sparkContext.wholeTextFiles(",".join(globs))
    return spark.createDataFrame(texts.map(lambda pc: (pc[0], None, pc[1])), CHECKPOINT_LISTING)


def _files(listing: DataFrame) -> DataFrame:
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    rel = F.regexp_extract("path", _LAYOUT, 2)
    return listing.filter((rel != "") & ~name.startswith(".")).select(
        F.regexp_extract("path", _LAYOUT, 1).alias("folder"),
        F.regexp_extract(rel, r"^([a-z]+)", 1).alias("kind"),
        rel.alias("rel"),
        F.regexp_extract(rel, r"(\d+)$", 1).alias("_n"),
        "content",
    )


def _last_line(content) -> F.Column:
    return F.element_at(F.filter(F.split(content, "\n"), lambda s: F.trim(s) != ""), -1)


def _offsets(files: DataFrame) -> DataFrame:
    """(folder, batch, topic, partition, offset) from each offsets file, and
    from ``sources/0/0`` with batch null."""
    parsed = files.select(
        "folder",
        "kind",
        F.when(F.col("kind") == "offsets", F.col("_n").cast("bigint")).alias("batch"),
        F.from_json(_last_line(F.col("content")), OFFSETS_MAP).alias("_m"),
    )
    per_topic = parsed.select("folder", "kind", "batch", F.explode("_m").alias("topic", "_p"))
    return per_topic.select(
        "folder", "kind", "batch", "topic", F.explode("_p").alias("partition", "offset")
    ).withColumn("partition", F.col("partition").try_cast("int"))


def checkpoint_state(listing: DataFrame) -> DataFrame:
    """Per folder, topic and partition: the last committed batch and its end
    offset (the starting offset when nothing is committed), and the pending
    batch (planned, never committed) with its end offset."""
    files = _files(listing)
    ids = files.filter(F.col("kind") == "metadata").select(
        "folder", F.get_json_object("content", "$.id").alias("query_id")
    )
    offsets_files = files.filter(F.col("kind") == "offsets").select("folder", F.col("_n").cast("bigint").alias("batch"))
    commits = files.filter(F.col("kind") == "commits").select("folder", F.col("_n").cast("bigint").alias("batch"))
    committed = offsets_files.join(commits, ["folder", "batch"], "left_semi").groupBy("folder").agg(
        F.max("batch").alias("committed_batch")
    )
    pending = offsets_files.join(commits, ["folder", "batch"], "left_anti").groupBy("folder").agg(
        F.max("batch").alias("pending_batch")
    )
    offs = _offsets(files.filter(F.col("kind").isin("offsets") | (F.col("rel") == "sources/0/0")))
    batches = committed.join(pending, "folder", "full_outer")
    keyed = offs.join(batches, "folder", "left")
    per_part = keyed.groupBy("folder", "topic", "partition").agg(
        F.max(F.when((F.col("kind") == "offsets") & (F.col("batch") == F.col("committed_batch")), F.col("offset"))).alias("_c"),
        F.max(F.when((F.col("kind") == "offsets") & (F.col("batch") == F.col("pending_batch")), F.col("offset"))).alias("pending_offset"),
        F.max(F.when(F.col("kind") == "sources", F.col("offset"))).alias("_s"),
        F.max(F.when(F.col("kind") == "sources", True)
              .when(F.col("batch") == F.col("committed_batch"), True)
              .when(F.col("batch") == F.col("pending_batch"), True)).alias("_named"),
    ).filter(F.col("_named"))
    state = per_part.join(batches, "folder", "left").join(ids, "folder", "left")
    return state.select(
        "folder",
        "query_id",
        "topic",
        "partition",
        "committed_batch",
        F.when(F.col("committed_batch").isNull(), F.col("_s")).otherwise(F.col("_c")).alias("committed_offset"),
        "pending_batch",
        "pending_offset",
    )


def resume_marks(state: DataFrame, topic: str) -> DataFrame:
    """(partition, start_offset) to resume ``topic`` from: each partition's
    committed end offset, so the uncommitted batch is replayed once."""
    return state.filter((F.col("topic") == topic) & F.col("committed_offset").isNotNull()).select(
        "partition", F.col("committed_offset").alias("start_offset")
    )


def remembered_records(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Per topic partition, the records that a copy-removing ingest holds in the
    state of its ``checkpoint``: how many, over which offsets, and how many of
    them came after the oldest batch whose state is still kept."""
    batches = spark.read.format("state-metadata").load(checkpoint)
    oldest, newest = batches.agg(F.min("minBatchId"), F.max("maxBatchId")).first()

    def held(batch: int) -> DataFrame:
        state = spark.read.format("statestore").option("batchId", batch).load(checkpoint)
        return state.select("key.*").groupBy("topic", "partition").agg(
            F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
        )

    before = held(oldest).select("topic", "partition", F.col("records").alias("_before"))
    return held(newest).join(before, ["topic", "partition"], "left").select(
        "topic", "partition", "records", "first_offset", "last_offset",
        (F.col("records") - F.coalesce("_before", F.lit(0))).alias("added"),
        F.lit(oldest).alias("oldest_batch"), F.lit(newest).alias("newest_batch"),
    )
