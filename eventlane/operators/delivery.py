"""Delivering landed files to an object store.

Objects are written by the executors, each task writing the files of its own
partition, so delivery scales with the cluster instead of running file by
file on the driver. Object names are the files' own names, so a retried task
or batch overwrites with the same bytes: delivery is at-least-once and
idempotent.

A destination is either a file-system URI that ``pyarrow.fs`` understands
(``file:///...``, ``s3://...``, ``gs://...``, ``hdfs://...``), under which
objects land at ``<dest>/<container>/<name>``, or an ``http(s)://`` object
store URL that accepts ``PUT <dest>/<container>/<name>`` with an
``X-Auth-Token`` header.
"""

from __future__ import annotations

from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_SCHEMA = "path string, name string, container string, bytes bigint, md5 string"
DEFAULT_CONTAINER = "device-landing"
# Files per Arrow batch handed to the writer: each row holds a whole file.
FILES_PER_BATCH = 1
_ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def bounded_file_batches(spark: SparkSession, files_per_batch: int = FILES_PER_BATCH):
    """Run the enclosed actions with Arrow batches of at most
    ``files_per_batch`` rows, so a writer task holds one file in memory at
    a time whatever the number of files in its partition."""
    before = spark.conf.get(_ARROW_BATCH_CONF, None)
    spark.conf.set(_ARROW_BATCH_CONF, str(files_per_batch))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_ARROW_BATCH_CONF)
        else:
            spark.conf.set(_ARROW_BATCH_CONF, before)


def list_container(spark: SparkSession, dest: str, container: str = DEFAULT_CONTAINER) -> DataFrame:
    """What a file-system destination's container holds, shaped like an
    object listing (container, name, bytes, hash, last_modified,
    content_type). The executors read and hash the objects; nothing passes
    through the driver. The folder is read by glob so no commit log of a
    landing folder is applied to it."""
    files = spark.read.format("binaryFile").load(f"{dest.rstrip('/')}/{container}/*")
    return files.select(
        F.lit(container).alias("container"),
        F.regexp_extract("path", r"([^/]*)$", 1).alias("name"),
        F.col("length").alias("bytes"),
        F.md5("content").alias("hash"),
        F.col("modificationTime").alias("last_modified"),
        F.lit("application/json").alias("content_type"),
    )


def digests(files: DataFrame) -> DataFrame:
    """Committed files without their bytes: path, name, modificationTime,
    length and the MD5 hex of the content, computed where the file is read."""
    return files.select("path", "name", "modificationTime", "length", F.md5("content").alias("md5"))


def one_per_name(files: DataFrame) -> DataFrame:
    """Where several files share a name, the one with the latest
    modificationTime, then the greatest path, stands for it. Works on
    :func:`digests` rows, so no file content is shuffled."""
    cols = [c for c in files.columns if c != "name"]
    picked = files.groupBy("name").agg(
        F.max_by(F.struct(*cols), F.struct("modificationTime", "path")).alias("_f")
    )
    return picked.select("name", *[F.col("_f")[c].alias(c) for c in cols])


def current_objects(objects: DataFrame, container: str = DEFAULT_CONTAINER) -> DataFrame:
    """One row per object name of ``container`` (listing copies count once)."""
    return objects.filter(F.col("container") == container).dropDuplicates(["container", "name"])


def reconcile(files: DataFrame, objects: DataFrame, container: str = DEFAULT_CONTAINER) -> DataFrame:
    """Per name in either side: ok, differs, missing (file only) or extra
    (object only), with both sizes. MD5 hex compares case-insensitively."""
    f = one_per_name(digests(files)).select("name", F.col("length").alias("file_bytes"), "md5")
    o = current_objects(objects, container).select(
        "name", F.col("bytes").alias("object_bytes"), F.lower("hash").alias("_hash")
    )
    j = f.join(o, "name", "full_outer")
    status = (
        F.when(F.col("object_bytes").isNull(), "missing")
        .when(F.col("file_bytes").isNull(), "extra")
        .when((F.col("file_bytes") == F.col("object_bytes")) & (F.lower("md5") == F.col("_hash")), "ok")
        .otherwise("differs")
    )
    return j.select("name", status.alias("status"), "file_bytes", "object_bytes")


def needing_delivery(files: DataFrame, objects: DataFrame, container: str = DEFAULT_CONTAINER) -> DataFrame:
    """Committed files whose object is missing or differs: path, name,
    length, md5 and reason (no content; see :func:`with_content`)."""
    f = one_per_name(digests(files))
    o = current_objects(objects, container).select("name", "bytes", F.lower("hash").alias("_hash"))
    j = f.join(o, "name", "left")
    reason = (
        F.when(F.col("bytes").isNull(), "missing")
        .when((F.col("bytes") != F.col("length")) | (F.col("_hash") != F.lower("md5")), "differs")
    )
    return (
        j.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("path", "name", "length", "md5", "reason")
    )


def with_content(chosen: DataFrame, files: DataFrame) -> DataFrame:
    """The content of each chosen file, joined from the file rows by path.
    The chosen set has one short row per file, so Spark broadcasts it unless
    it is large, and contents stay where they were read."""
    side = chosen
    return files.select("path", "content").join(side, "path")


def object_store(dest: str, container: str, token: str | None = None, timeout: float = 60.0):
    """A function that connects to the store where it is called and returns
    ``put(name, content)``, which writes one object and raises if that fails.

    ``content`` is the object's bytes, or an iterable of its pieces, which are
    never all in memory: a file system takes them as they come, and for HTTP,
    which needs the length first, they wait in a temporary file.

    The function refers to nothing but the standard library and pyarrow, so
    executors can run it without this package installed.
    """
    if dest.startswith("file:/") and not dest.startswith("file:///"):
        dest = "file:///" + dest[len("file:/"):].lstrip("/")
    elif dest.startswith("/"):
        dest = "file://" + dest

    def connect():
        import tempfile
        import urllib.request

        if dest.startswith(("http://", "https://")):
            base = dest.rstrip("/")
            headers = {"X-Auth-Token": token} if token else {}

            def send(name, data, headers):
                req = urllib.request.Request(f"{base}/{container}/{name}", data=data, method="PUT", headers=headers)
                with urllib.request.urlopen(req, timeout=timeout) as resp:
                    if not 200 <= resp.status < 300:
                        raise OSError(f"PUT {container}/{name} returned {resp.status}")

            def put(name, content):
                if isinstance(content, bytes):
                    return send(name, content, headers)
                with tempfile.TemporaryFile() as held:
                    held.writelines(content)
                    length = held.tell()
                    held.seek(0)
                    send(name, held, {**headers, "Content-Length": str(length)})
        else:
            from pyarrow import fs as pafs

            filesystem, root = pafs.FileSystem.from_uri(dest)
            folder = f"{root.rstrip('/')}/{container}"
            filesystem.create_dir(folder, recursive=True)

            def put(name, content):
                with filesystem.open_output_stream(f"{folder}/{name}", buffer_size=1 << 20) as out:
                    out.writelines([content] if isinstance(content, bytes) else content)

        return put

    return connect


def object_writer(dest: str, container: str, token: str | None = None, timeout: float = 60.0):
    """A ``mapInPandas`` function that writes each file of its batches as one
    object and yields the manifest rows. Any failed write raises, failing the
    task (and so the batch), which Spark retries.

    Like :func:`object_store`, it runs on executors without this package.
    """
    connect = object_store(dest, container, token, timeout)

    def write(batches):
        put = connect()
        for pdf in batches:
            for name, content in zip(pdf["name"], pdf["content"]):
                put(name, bytes(content))
            yield pd.DataFrame(
                {
                    "path": pdf["path"],
                    "name": pdf["name"],
                    "container": container,
                    "bytes": pdf["length"].astype("int64"),
                    "md5": pdf["md5"],
                }
            )

    return write


def publish_files(
    files: DataFrame, dest: str, container: str = DEFAULT_CONTAINER, token: str | None = None
) -> DataFrame:
    """Copy each file (path, name, length, content), byte for byte, to
    ``<dest>/<container>/<name>``. Lazy: the writes happen when the returned
    manifest (path, name, container, bytes, md5) is computed; compute it
    inside :func:`bounded_file_batches`."""
    if "md5" not in files.columns:
        files = files.withColumn("md5", F.md5("content"))
    src = files.select("path", "name", "length", "content", "md5")
    return src.mapInPandas(object_writer(dest, container, token), MANIFEST_SCHEMA)
