"""Tests for scratch storage in the shared checkpoint directory and for session helpers."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from millrace.session import run_concurrently, session_settings
from millrace.sources.scratch import materialize, new_scratch_path, staged


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(10), "numbers").inputFiles()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert files
    assert all(urlparse(file).path.startswith(checkpoint_dir) for file in files)


def test_staging_dir_is_removed_on_failure(spark):
    with pytest.raises(ZeroDivisionError), staged(
        spark.range(10), "numbers"
    ) as staged_df:
        staging_dir = Path(urlparse(staged_df.inputFiles()[0]).path).parent
        assert staging_dir.exists()
        raise ZeroDivisionError
    assert not staging_dir.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(**{"conf.get.return_value": None})
    mock_spark.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "numbers")


def test_session_settings_restores_previous_config(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "some.setting": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("some.setting", None) is None


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
