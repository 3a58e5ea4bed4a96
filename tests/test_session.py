"""Where jobs put their intermediate tables."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from mdengine.session import checkpoint_dir


def session(master, **settings):
    """Stands in for a session with the given master and settings."""
    conf = {name.replace("_", "."): value for name, value in settings.items()}
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: conf.get(key, default)),
                           sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None))


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://https://host", "local-cluster[2,1,1024]"])
def test_a_cluster_must_name_its_shared_folder(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(session(master, spark_sql_warehouse_dir="/warehouse"))
    assert checkpoint_dir(session(master, spark_checkpoint_dir="s3a://shared/tmp/")) == "s3a://shared/tmp"


@pytest.mark.parametrize("master", ["local", "local[8]", "local[*]"])
def test_a_local_session_may_use_its_warehouse(master):
    assert checkpoint_dir(session(master, spark_sql_warehouse_dir="/warehouse")).startswith("/warehouse/")
