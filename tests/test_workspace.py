"""Tests for intermediate table storage and for cleanup of scratch and shuffle files."""

from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest

from cellmill.queries import catalog
from cellmill.workspace import (
    run_concurrently,
    materialize,
    own_scratch,
    get_shared_folder,
    eager_shuffle_cleanup,
)


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def materialize_to_path(df) -> Path:
        return Path(materialize(df).inputFiles()[0].removeprefix("file://"))

    outer_path = materialize_to_path(spark.range(3))
    with own_scratch(spark):
        (inner_path,) = run_concurrently(spark, materialize_to_path, [spark.range(3)])
        assert inner_path.exists()
    assert outer_path.exists() and not inner_path.exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_scope_exits(
    spark, configure
):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    configure({config_key: "false"})
    with ExitStack() as first_scope:
        first_scope.enter_context(eager_shuffle_cleanup(spark))
        with eager_shuffle_cleanup(spark):
            first_scope.close()
            assert spark.conf.get(config_key) == "true"
    assert spark.conf.get(config_key) == "false"
