"""Working folders and file-system checks.

Jobs that need folders of their own (checkpoints, landing folders, staging
tables) put them under the cluster's shared checkpoint folder, read from the
session's ``spark.checkpoint.dir``. Only a local-mode session without that
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

_ROOT_CONF = "spark.checkpoint.dir"


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for this application's working data."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(_ROOT_CONF, None) or sc.getConf().get(_ROOT_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_ROOT_CONF} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="eventlane-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder path (not yet created) under the scratch root."""
    return f"{scratch_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Run the enclosed actions with these session settings, then put the old
    ones back."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def has_entries(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder holding at least one visible entry."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    return any(not s.getPath().getName().startswith(".") for s in fs.listStatus(p))


def file_uri(path: str) -> str:
    """A Hadoop-style local path (``file:/x``) as a standard URI (``file:///x``);
    other URIs pass through unchanged."""
    if path.startswith("file:/") and not path.startswith("file:///"):
        return "file:///" + path[len("file:/"):].lstrip("/")
    if path.startswith("/"):
        return "file://" + path
    return path


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(p))
