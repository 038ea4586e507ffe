from pathlib import Path
from unittest.mock import Mock

import pytest

from spendprint.cluster import (
    OUTPUT_DIR_KEY,
    materialise,
    make_unique_path,
    get_output_dir,
    get_shared_dir,
    repartition_for_parallelism,
)


def mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    spark = mock_session("yarn", "hdfs:///shared")
    assert make_unique_path(spark, "job").startswith("hdfs:///shared/job-")
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_session(master, None))


def test_local_mode_does_not_require_checkpoint_config():
    assert Path(get_shared_dir(mock_session("local[2]", None))).is_dir()


def test_output_dir_is_stable_once_root_is_configured(spark):
    session = spark.newSession()
    assert get_output_dir(session, "features") != get_output_dir(session, "features")
    session.conf.set(OUTPUT_DIR_KEY, "hdfs:///results")
    assert get_output_dir(session, "features") == "hdfs:///results/features"


def test_repartitions_only_when_partition_count_is_too_low(spark):
    assert (
        repartition_for_parallelism(
            materialise(spark.range(99, numPartitions=9)), "id"
        ).rdd.getNumPartitions()
        == 9
    )
    assert (
        repartition_for_parallelism(
            spark.range(99, numPartitions=1), "id"
        ).rdd.getNumPartitions()
        == 4
    )
