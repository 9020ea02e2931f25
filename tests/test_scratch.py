"""Tests that intermediate files are deleted as soon as they are no longer needed, leaving other files intact."""

import time
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from tests.rows import collect_sorted
from tickloom import session


def get_input_files(df: DataFrame) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_scratch_space_removes_only_its_own_checkpoints_on_failure(spark):
    existing_df = session.checkpoint(spark.range(3))
    with session.scratch_space(spark):
        outer_df = session.checkpoint(spark.range(4))
        with pytest.raises(OSError, match="planned crash"), session.scratch_space(
            spark
        ):
            (inner_files,) = session.run_concurrently(
                spark, lambda: get_input_files(session.checkpoint(spark.range(5)))
            )
            assert inner_files and all(file.exists() for file in inner_files)
            raise OSError("planned crash")
        assert not any(file.exists() for file in inner_files)
        assert outer_df.count() == 4
    assert existing_df.count() == 3


def test_transform_in_passes_does_not_split_keys_and_cleans_up_between_passes(spark):
    df = spark.range(1_000).selectExpr("nullif(id % 40, 0) AS key", "id")
    files_by_pass = []

    def sum_by_key(pass_df: DataFrame) -> DataFrame:
        assert not any(file.exists() for files in files_by_pass for file in files)
        checkpointed_df = session.checkpoint(pass_df)
        files_by_pass.append(get_input_files(checkpointed_df))
        return checkpointed_df.groupBy("key").sum("id")

    assert collect_sorted(
        session.transform_in_passes(df, "key", sum_by_key, pass_rows=10)
    ) == collect_sorted(df.groupBy("key").sum("id"))
    assert len(files_by_pass) == session.MAX_PASSES and all(files_by_pass)


def test_brief_shuffles_removes_shuffle_files_and_restores_config(spark, tmp_path):
    local_dir = Path(SparkFiles.getRootDirectory()).parent.parent
    original_setting = spark.conf.get(session.SHUFFLE_CLEANUP_SETTING)
    existing_files = set(local_dir.glob("blockmgr-*/*/shuffle_*"))
    with session.brief_shuffles(spark):
        with session.brief_shuffles(spark):
            df = spark.range(1_000).repartition(4, "id")
        df.write.parquet(f"{tmp_path}/rows")
    assert spark.conf.get(session.SHUFFLE_CLEANUP_SETTING) == original_setting

    deadline = time.monotonic() + 10
    while (
        remaining_files := set(local_dir.glob("blockmgr-*/*/shuffle_*"))
        - existing_files
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not remaining_files
