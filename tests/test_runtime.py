"""Tests for the Spark execution helpers."""

from types import SimpleNamespace

import pytest

from starmart.runtime import (
    Scratch,
    materialize,
    run_concurrently,
    create_scratch_folder,
    session_setting,
)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_concurrent_actions_inherit_job_group_and_finish_before_raising(spark):
    context, job_groups = spark.sparkContext, []
    context.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        with pytest.raises(ZeroDivisionError):
            run_concurrently(
                spark,
                lambda: 1 / 0,
                lambda: job_groups.append(
                    context.getLocalProperty("spark.jobGroup.id")
                ),
            )
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == ["nightly"]


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with Scratch(spark, "test") as scratch:
        assert scratch.store(spark.range(3)).count() == 3
    assert not scratch.folder.exists()


def test_session_setting_is_restored_on_context_exit(spark):
    conf_key = "spark.sql.variant.allowDuplicateKeys"
    original_value = spark.conf.get(conf_key)
    with session_setting(spark, conf_key, "true"):
        assert spark.conf.get(conf_key) == "true"
    assert spark.conf.get(conf_key) == original_value
