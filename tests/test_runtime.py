from __future__ import annotations

import threading
from types import SimpleNamespace

import pytest

from contractflow.runtime import (
    checkpoint_with_metrics,
    default_setting,
    new_scratch_path,
    get_shared_dir,
    run_concurrently,
)
from contractflow.sinks.database import Database


def make_fake_session(master, settings):
    """Return a fake session with no checkpoint directory and a list that records ``setCheckpointDir`` calls."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings), checkpoint_dirs


def test_configured_directory_is_used_for_scratch_paths_and_checkpoints():
    session, checkpoint_dirs = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(session, "warehouse").startswith(
        "hdfs:///shared/warehouse-"
    )
    assert checkpoint_dirs == ["hdfs:///shared/"]


def test_cluster_never_falls_back_to_local_storage():
    session, _ = make_fake_session("yarn", {})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)
    with pytest.raises(RuntimeError, match="jdbc.url"):
        Database.configured(session)


def test_checkpoint_returns_metrics_even_for_empty_input(spark):
    for row_count, max_id in ((0, None), (5, 4)):
        checkpointed_df, metrics = checkpoint_with_metrics(
            spark.range(row_count).distinct(), "count(*)", "max(id)"
        )
        assert metrics == [checkpointed_df.count(), max_id] == [row_count, max_id]


def test_concurrent_actions_inherit_job_description_and_finish_before_error_propagates(
    spark,
):
    spark.sparkContext.setJobDescription("nightly")
    try:
        assert run_concurrently(
            spark, lambda: spark.sparkContext.getLocalProperty("spark.job.description")
        ) == ["nightly"]
    finally:
        spark.sparkContext.setJobDescription(None)
    finished = threading.Event()
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.wait(0.2) or finished.set()
        )
    assert finished.is_set()


def test_default_setting_is_unset_on_exit_and_does_not_override_session_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with pytest.raises(ValueError), default_setting(session, config_key, 3):
        assert session.conf.get(config_key) == "3"
        raise ValueError("no luck")
    assert session.conf.get(config_key, None) is None
    session.conf.set(config_key, 5)
    with default_setting(session, config_key, 3):
        assert session.conf.get(config_key) == "5"
    assert session.conf.get(config_key) == "5"
