"""Tests for the shared checkpoint directory and the runtime helpers."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from lakemart.runtime import (
    CHECKPOINT_SETTING,
    run_concurrently,
    create_scratch_dir,
    checkpoint_with_metrics,
    get_shared_dir,
)


def test_checkpoint_is_written_to_configured_directory(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    df, metrics = checkpoint_with_metrics(session.range(10), total=F.sum("id"))
    assert (df.count(), metrics) == (10, {"total": 45})
    assert list(tmp_path.glob("*/rdd-*/part-*"))
    assert Path(
        create_scratch_dir(session, "work").removeprefix("file:")
    ).is_relative_to(tmp_path)
    assert len(list(tmp_path.iterdir())) == 1


def test_cluster_requires_configured_shared_directory():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_dir(cluster_session)


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
