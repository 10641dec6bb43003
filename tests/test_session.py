"""The shared scratch folder of sessions with and without a checkpoint folder."""

import os

import pytest

from marketlake import session


class StubContext:
    """What ``shared_root`` asks of a Spark context."""

    applicationId = "app-1"

    def __init__(self, master):
        self.master, self.checkpoint = master, None

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class StubSession:
    """A session whose static settings cannot be changed, as in a running one."""

    def __init__(self, master, **settings):
        self.sparkContext, self.settings, self.conf = StubContext(master), settings, self

    def get(self, name, default=None):
        return self.settings.get(name, default)


def test_local_session_gets_one_folder():
    spark = StubSession("local[2]")
    root = session.shared_root(spark)
    assert os.path.isdir(root) and session.shared_root(spark) == root
    spark.sparkContext.checkpoint = None
    assert session.shared_root(spark) == root


def test_cluster_needs_a_shared_folder():
    with pytest.raises(RuntimeError):
        session.shared_root(StubSession("spark://host:7077"))
    assert session.shared_root(StubSession("yarn", **{"spark.checkpoint.dir": "hdfs:///scratch/"})) == "hdfs:///scratch"
