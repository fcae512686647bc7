"""Test scratch directories for intermediate results and temporary Spark config overrides."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from vanehouse.session import (
    ScratchSpace,
    overridden,
    get_checkpoint_dir,
    new_work_dir,
    materialize_as_parquet,
)


def make_session_without_shared_dir(master: str) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_work_dirs_are_under_configured_checkpoint_dir(spark, tmp_path):
    get_checkpoint_dir(spark)
    session = SimpleNamespace(
        sparkContext=spark.sparkContext, conf={"spark.checkpoint.dir": f"{tmp_path}/"}
    )
    first_dir = new_work_dir(session, "trial")
    second_dir = new_work_dir(session, "trial")
    assert first_dir != second_dir
    assert first_dir.startswith(f"{tmp_path}/trial-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_session_without_shared_dir(master))


def test_overridden_settings_are_restored_after_failure(spark):
    original_conf = spark.conf.getAll
    settings = {"spark.sql.shuffle.partitions": "17", "spark.vanehouse.trial": "on"}
    with pytest.raises(KeyError), overridden(spark, settings):
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_scratch_space_cleans_up_only_its_own_dirs_on_failure(spark):
    def get_storage_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    with pytest.raises(OSError), ScratchSpace(spark) as scratch:
        first_df = scratch.store(spark.range(3))
        second_df = scratch.replace(first_df.filter("id > 0"))
        result_df = materialize_as_parquet(second_df)
        assert (
            get_storage_dir(second_df).exists()
            and not get_storage_dir(first_df).exists()
        )
        raise OSError("the machine was lost")
    assert result_df.count() == 2 and not get_storage_dir(second_df).exists()
