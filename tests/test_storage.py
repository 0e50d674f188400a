"""Working folders: a cluster must name a shared folder; only local sessions
fall back to a temporary one."""

import pytest

from eventlane import storage


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint_dir=None):
        self.master = master
        self.dir = checkpoint_dir

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, d):
        self.dir = d

    def getConf(self):
        return _Conf({})


class _Session:
    def __init__(self, master, conf=None, checkpoint_dir=None):
        self.sparkContext = _Context(master, checkpoint_dir)
        self.conf = _Conf(conf or {})


def test_cluster_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        storage.scratch_root(_Session("yarn"))


def test_cluster_setting_is_used():
    s = _Session("yarn", conf={"spark.checkpoint.dir": "hdfs://nn/shared/ckpt"})
    assert storage.scratch_root(s) == "hdfs://nn/shared/ckpt"


def test_session_checkpoint_dir_wins():
    s = _Session("k8s://x", checkpoint_dir="s3a://bucket/ckpt/abc")
    assert storage.scratch_root(s) == "s3a://bucket/ckpt/abc"


def test_local_session_gets_a_temporary_folder():
    s = _Session("local[2]")
    root = storage.scratch_root(s)
    assert root and s.sparkContext.getCheckpointDir() == root


def test_new_folders_are_unique(spark):
    a, b = storage.new_folder(spark, "x"), storage.new_folder(spark, "x")
    assert a != b and a.startswith(storage.scratch_root(spark))


def test_file_uri():
    assert storage.file_uri("file:/tmp/a") == "file:///tmp/a"
    assert storage.file_uri("/tmp/a") == "file:///tmp/a"
    assert storage.file_uri("s3://b/k") == "s3://b/k"
