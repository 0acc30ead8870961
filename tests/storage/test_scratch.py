from types import SimpleNamespace

import pytest

from tests.compare import to_local_path
from tiffin.storage.scratch import (
    IterationCheckpointer,
    materialize,
    get_checkpoint_dir,
)


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_cluster_uses_configured_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            make_fake_cluster_session({"spark.checkpoint.dir": "/shared"})
        )
        == "/shared"
    )


def test_cluster_requires_explicit_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_cluster_session({}))


def test_materialized_rows_are_stored_in_checkpoint_dir_and_not_recomputed(spark):
    df = materialize(spark.range(5).selectExpr("uuid() AS token"), "tokens")
    assert (
        to_local_path(get_checkpoint_dir(spark))
        in to_local_path(df.inputFiles()[0]).parents
    )
    assert sorted(df.collect()) == sorted(df.select("*").collect())


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    with IterationCheckpointer() as checkpointer:
        first_df = checkpointer.advance(spark.range(3), "step")
        first_file = to_local_path(first_df.inputFiles()[0])
        second_df = checkpointer.advance(first_df.selectExpr("id + 1 AS id"), "step")
        second_file = to_local_path(second_df.inputFiles()[0])
        assert not first_file.exists() and sorted(second_df.collect()) == [
            (1,),
            (2,),
            (3,),
        ]
    assert not second_file.exists()
