"""The ingest job: topic records to decoded events in a JSON-lines folder.

The plan is one narrow stage per micro-batch: scan the topic, keep the
payload as UTF-8 text, decode it once with the declared schema, and append
JSON-lines files. Progress lives in the checkpoint together with the file
sink's commit log, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventlane import storage
from eventlane.operators.decode import decode_events, with_fault_reason
from eventlane.schemas import COORDINATES, EVENT
from eventlane.sources.topic import Topic, read_topic
from eventlane.streaming import marks as start_marks

DEFAULT_TRIGGER = "30 seconds"
AVAILABLE_NOW = "available-now"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Landed files are delivered whole (a binaryFile row holds at most 2 GB);
# a million event lines is a few hundred MB.
MAX_RECORDS_PER_FILE = 1_000_000


class CheckpointMismatch(RuntimeError):
    """A new, empty checkpoint was given for a folder that already has a
    commit log. The file sink would silently skip batch ids it has already
    seen, dropping rows, so the job refuses to start."""


def guard_checkpoint(spark: SparkSession, sink_path: str, checkpoint: str) -> None:
    if storage.has_entries(spark, f"{sink_path.rstrip('/')}/_spark_metadata") and not storage.has_entries(
        spark, f"{checkpoint.rstrip('/')}/offsets"
    ):
        raise CheckpointMismatch(
            f"{sink_path} already has a commit log but checkpoint {checkpoint} is new; "
            "resume with the folder's own checkpoint or land into a new folder"
        )


@contextmanager
def state_partitions_for_start(spark: SparkSession, partitions: int | None):
    """Start a streaming query with ``partitions`` state partitions.

    A stateful query fixes its number of state partitions from
    ``spark.sql.shuffle.partitions`` when it first starts (and keeps it in
    its checkpoint). Its state goes to RocksDB, on the executors' disks, since
    the state of an offline topic grows with the topic. Each query runs on its
    own copy of the session conf, so the settings are changed only while the
    query starts."""
    wanted = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB}
    if partitions:
        wanted["spark.sql.shuffle.partitions"] = str(int(partitions))
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def with_trigger(writer, trigger: str | None):
    """``trigger`` is a processing-time interval such as ``"30 seconds"``,
    ``"available-now"`` (process what is there, then stop) or ``"once"``."""
    if trigger in (AVAILABLE_NOW, "availableNow"):
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    if trigger:
        return writer.trigger(processingTime=trigger)
    return writer


def land_json(
    events: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    max_records_per_file: int | None = MAX_RECORDS_PER_FILE,
    query_name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append a stream of rows as JSON-lines files to one unpartitioned folder,
    under ``checkpoint``. Null fields are left out; ``{}`` is an all-null row."""
    guard_checkpoint(events.sparkSession, path, checkpoint)
    writer = (
        events.writeStream.format("json")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
    )
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    if query_name:
        writer = writer.queryName(query_name)
    with state_partitions_for_start(events.sparkSession, state_partitions):
        return with_trigger(writer, trigger).start()


def drop_copies(records: DataFrame) -> DataFrame:
    """Drop exact copies of a record (same coordinates) from a stream.

    Every coordinate seen stays in the state store, so a copy is recognised
    however late it comes. There is no watermark: it would also discard
    records that are merely older than the newest one, as happens whenever
    the partitions of a topic are read at different speeds.
    """
    return records.dropDuplicates(COORDINATES)


def ingest_records(
    spark: SparkSession,
    topic: Topic,
    checkpoint: str,
    *,
    starting: str | DataFrame | dict = "earliest",
    first_start=None,
    drop_repeats: bool = True,
    source_options: dict | None = None,
) -> DataFrame:
    """The stream of records the ingest job lands.

    ``starting``: ``earliest``; ``latest`` (a new query skips the backlog; on
    an offline topic the per-partition start marks are taken at the first
    start and saved with the checkpoint); a map ``{partition: offset}``; or a
    DataFrame (partition, start_offset) naming the only partitions to read.
    """
    if topic.is_kafka:
        if isinstance(starting, DataFrame):
            starting = {r["partition"]: r["start_offset"] for r in starting.collect()}
        return read_topic(spark, topic, stream=True, starting=starting, options=source_options)

    records = read_topic(spark, topic, stream=True, options=source_options)
    if isinstance(starting, dict):
        starting = spark.createDataFrame(
            [(int(k), int(v)) for k, v in starting.items()], "partition int, start_offset bigint"
        )
    if isinstance(starting, DataFrame):
        records = records.join(F.broadcast(starting.select("partition", "start_offset")), "partition").filter(
            F.col("offset") >= F.col("start_offset")
        ).drop("start_offset")
    elif starting == "latest":
        m = start_marks.start_marks(spark, topic, checkpoint, first_start)
        records = records.join(F.broadcast(m), "partition", "left").filter(
            F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))
        ).drop("start_offset")
    elif starting != "earliest":
        raise ValueError(f"unknown starting position {starting!r}")
    if drop_repeats:
        records = drop_copies(records)
    return records


def ingest(
    spark: SparkSession,
    topic: Topic,
    landing: str,
    checkpoint: str,
    *,
    schema: T.StructType = EVENT,
    trigger: str | None = DEFAULT_TRIGGER,
    starting: str | DataFrame | dict = "latest",
    first_start=None,
    drop_repeats: bool = True,
    source_options: dict | None = None,
    max_records_per_file: int | None = MAX_RECORDS_PER_FILE,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Land every record of ``topic`` as one decoded event row in ``landing``.

    The default start is ``latest``, for a long-running job: a new query
    skips the backlog, a restarted one resumes from its checkpoint.
    ``state_partitions`` sizes the copy de-duplication state of an offline
    topic (default: the session's shuffle partitions).
    """
    guard_checkpoint(spark, landing, checkpoint)
    records = ingest_records(
        spark,
        topic,
        checkpoint,
        starting=starting,
        first_start=first_start,
        drop_repeats=drop_repeats,
        source_options=source_options,
    )
    return land_json(
        decode_events(records, schema), landing, checkpoint, trigger, max_records_per_file,
        state_partitions=state_partitions,
    )


def ingest_with_quarantine(
    spark: SparkSession,
    topic: Topic,
    landing: str,
    quarantine: str,
    checkpoint: str,
    *,
    schema: T.StructType = EVENT,
    trigger: str | None = DEFAULT_TRIGGER,
    starting: str | DataFrame | dict = "latest",
    first_start=None,
    drop_repeats: bool = True,
    source_options: dict | None = None,
    state_partitions: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Ingest that sets faulty records aside.

    Records that cannot land as clean events (tombstones, empty or unparsable
    payloads, type faults) go to ``quarantine`` as Parquet with their original
    bytes and the reason; all others land in ``landing`` as :func:`ingest`
    lands them. Two queries share the source definition and each keeps its
    own checkpoint under ``checkpoint``, so either can restart alone.
    """
    guard_checkpoint(spark, landing, f"{checkpoint}/landing")
    guard_checkpoint(spark, quarantine, f"{checkpoint}/quarantine")
    records = ingest_records(
        spark,
        topic,
        checkpoint,
        starting=starting,
        first_start=first_start,
        drop_repeats=drop_repeats,
        source_options=source_options,
    )
    judged = with_fault_reason(records, keep_event=True)
    if schema == EVENT:
        ok = judged.filter(F.col("reason").isNull())
        clean = ok.select(*[F.col("_event")[f.name].alias(f.name) for f in EVENT.fields])
    else:
        clean = decode_events(judged.filter(F.col("reason").isNull()), schema)
    faulty = judged.filter(F.col("reason").isNotNull()).select(*COORDINATES, "reason", "value")
    landed = land_json(clean, landing, f"{checkpoint}/landing", trigger, state_partitions=state_partitions)
    writer = (
        faulty.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .option("path", quarantine)
    )
    with state_partitions_for_start(spark, state_partitions):
        return landed, with_trigger(writer, trigger).start()


def read_landed(spark: SparkSession, landing: str, schema: T.StructType = EVENT) -> DataFrame:
    """A landing folder read back by directory, so that Spark follows the
    commit log and never reads an uncommitted file."""
    return spark.read.schema(schema).json(landing)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a bounded (available-now) query and raise its error, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
