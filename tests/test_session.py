from pathlib import Path
from types import SimpleNamespace

import pytest

from sprintloom.session import (
    checkpoint,
    resolve_output_dir,
    run_concurrently,
    get_shared_dir,
    checkpoint_to_parquet,
    repartition_if_small,
)
from tests.support import get_physical_plan


def test_intermediate_results_are_written_to_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        shared_dir in path
        for path in checkpoint_to_parquet(spark.range(5)).inputFiles()
    )
    checkpointed_df = checkpoint(spark.range(5))
    assert any(Path(shared_dir).glob("*/rdd-*")) and checkpointed_df.count() == 5
    assert resolve_output_dir(spark, None).startswith(
        shared_dir
    ) and resolve_output_dir(spark, None) != resolve_output_dir(spark, None)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(stub_session)


def test_only_small_inputs_are_repartitioned(spark):
    assert "Exchange" in get_physical_plan(repartition_if_small(spark.range(100)))
    assert "Exchange" not in get_physical_plan(
        repartition_if_small(spark.range(10**13))
    )


def test_run_concurrently_preserves_order_and_job_description(spark):
    sc = spark.sparkContext
    sc.setJobDescription("outer")
    results = run_concurrently(
        spark, lambda n: (n, sc.getLocalProperty("spark.job.description")), range(3)
    )
    sc.setJobDescription(None)
    assert results == [(0, "outer"), (1, "outer"), (2, "outer")]
