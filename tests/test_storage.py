"""Where jobs write: the configured shared folder, a fresh local one only for
local sessions, and never a machine-local folder on a cluster."""

from __future__ import annotations

import pytest

from routemeter.sources.storage import new_folder, shared_dir


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master, current=None):
        self.master = master
        self.current = current

    def getCheckpointDir(self):
        return self.current

    def setCheckpointDir(self, path):
        self.current = path


class _Session:
    """Stands in for a session: only the settings ``shared_dir`` reads."""

    def __init__(self, master, configured=None, current=None):
        self.conf = _Conf(configured)
        self.sparkContext = _Context(master, current)


def test_configured_folder_is_used_and_bound():
    s = _Session("yarn", configured="hdfs://cluster/shared/")
    assert shared_dir(s) == "hdfs://cluster/shared"
    assert s.sparkContext.current == "hdfs://cluster/shared/"
    a, b = new_folder(s, "outbox"), new_folder(s, "outbox")
    assert a != b and a.startswith("hdfs://cluster/shared/outbox-")


def test_cluster_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        shared_dir(_Session("yarn"))


def test_local_session_gets_its_own_folder():
    s = _Session("local[4]")
    folder = shared_dir(s)
    assert folder and s.sparkContext.current == folder
