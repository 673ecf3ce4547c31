"""Tests that intermediate results are written to the cluster's shared checkpoint directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from watchmill.scaling.scratch import (
    CHECKPOINT_DIR_SETTING,
    checkpoint,
    materialize_as_parquet,
    get_scratch_dir,
)
from watchmill.session import session_settings


def mock_unconfigured_session(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


@pytest.mark.parametrize(
    "keep",
    [checkpoint, lambda df: materialize_as_parquet(df, "rows")],
    ids=["checkpoint", "table"],
)
def test_results_are_materialized_in_checkpoint_dir(spark, keep):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_SETTING))
    files_before = set(checkpoint_dir.rglob("part-*"))
    assert keep(spark.range(10)).count() == 10
    assert set(checkpoint_dir.rglob("part-*")) > files_before


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_scratch_dir(mock_unconfigured_session(master))


def test_local_session_falls_back_to_temp_dir():
    assert Path(get_scratch_dir(mock_unconfigured_session("local[2]"))).is_dir()


def test_session_settings_are_restored_after_exception(spark):
    overrides = {"spark.sql.shuffle.partitions": "77", "spark.watchmill.example": "1"}
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    with pytest.raises(KeyError), session_settings(spark, overrides):
        raise KeyError
    assert {key: spark.conf.get(key, None) for key in overrides} == original_conf
