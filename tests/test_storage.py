"""Tests for table storage, the tick archive, candle files and the shared directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.rows import at, make_candle_rows, collect_sorted, frame, write
from tickloom.session import checkpoint, lookup_table, get_shared_dir, new_working_dir
from tickloom.sources import schemas, tables
from tickloom.sources.archive import TickArchive, read_archive
from tickloom.sources.candle_store import read_candle_files
from tickloom.sources.inputs import Source, read_source
from tickloom.sources.tables import AppendTable, KeyedTable, SnapshotTable, StateTable

SCHEMA = "key STRING, value INT"


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = AppendTable(spark, tmp_path, SCHEMA)
    assert table.read().isEmpty()
    append_results = [
        table.append(frame(spark, SCHEMA, [("a", value)]), version)
        for value, version in enumerate((1, 1, 2))
    ]
    assert append_results == [True, False, True]
    assert (
        collect_sorted(table.read())
        == collect_sorted(spark.read.parquet(str(tmp_path)).drop("batch"))
        == [("a", 0), ("a", 2)]
    )
    assert collect_sorted(table.read(through=1)) == [("a", 0)]


def test_read_ignores_uncommitted_snapshot(spark, tmp_path, crash_at):
    table = SnapshotTable(spark, tmp_path, SCHEMA)
    table.replace(frame(spark, SCHEMA, [("old", 1)]), version=9)
    with crash_at("snapshot=10"):
        table.replace(frame(spark, SCHEMA, [("lost", 2)]))
    assert collect_sorted(table.read()) == [("old", 1)]
    table.replace(frame(spark, SCHEMA, [("new", 3)]))
    assert collect_sorted(table.read()) == [("new", 3)]


def test_file_scan_ignores_uncommitted_append(spark, tmp_path, crash_at):
    table = AppendTable(spark, tmp_path, schemas.STORED_CANDLES)
    table.append(frame(spark, schemas.STORED_CANDLES, make_candle_rows([1])))
    with crash_at("batch=2"):
        table.append(frame(spark, schemas.STORED_CANDLES, make_candle_rows([2])))
    assert collect_sorted(read_candle_files(spark, tmp_path), "close") == [(1.0,)]


def test_upserts_and_deletes_are_preserved_by_compaction(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"])
    batches = [
        [("a", 1), ("b", 1), ("c", 1), ("x", -1)],
        [("a", None), ("b", -1), ("d", 2)],
        [("b", 3), ("d", -1)],
    ]
    for version, rows in enumerate(batches, 1):
        upsert_results = [
            table.upsert(frame(spark, SCHEMA, rows), version, "value <=> -1")
            for _ in range(2)
        ]
        assert upsert_results == [True, False]
    assert collect_sorted(table.read()) == [("a", None), ("b", 3), ("c", 1)]
    assert table.compact() and not table.compact()
    table.upsert(frame(spark, SCHEMA, [("c", 4)]))
    assert collect_sorted(table.read()) == [("a", None), ("b", 3), ("c", 4)]


def test_duplicate_version_is_skipped_for_same_writer_and_rejected_for_another(
    spark, tmp_path
):
    table = AppendTable(spark, tmp_path, SCHEMA)
    df = frame(spark, SCHEMA, [("a", 1)])
    assert [table.append(df, 1, "ours") for _ in range(2)] == [True, False]
    with pytest.raises(OSError, match="another job"):
        table.append(df, 1, "theirs")
    assert collect_sorted(table.read()) == [("a", 1)]


def test_state_table_expires_only_old_snapshots_from_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "KEPT_SNAPSHOTS", 2)
    StateTable(spark, tmp_path, SCHEMA).replace(frame(spark, SCHEMA, [("a", 1)]))
    table = StateTable(spark, tmp_path, SCHEMA)
    for version in range(1, 6):
        table.replace(frame(spark, SCHEMA, [("a", version)]), version)
    assert table.folder.names("snapshot=") == ["snapshot=1", "snapshot=4", "snapshot=5"]


def make_daily_ticks(spark, *days: str | None, count: int = 40):
    rows = [
        ("AB"[i % 2], i % 7 * 1.1, None, None, None, at(i % 5), i // 2, day)
        for day in days
        for i in range(count)
    ]
    return frame(spark, schemas.ARCHIVED_TICKS, rows + rows[:5])


def test_compaction_is_crash_safe_and_skips_compact_partitions(
    spark, tmp_path, crash_at
):
    archive = TickArchive(spark, tmp_path)
    for _ in range(2):
        archive.append(make_daily_ticks(spark, "2024-03-12", "2024-03-13", None))
    archive.append(make_daily_ticks(spark, "2024-03-14").coalesce(1))
    original_rows = collect_sorted(archive.read())
    untouched_files = archive.read("2024-03-14").inputFiles()

    with crash_at("dt=2024-03-13"):
        archive.compact()
    assert collect_sorted(archive.read()) == original_rows
    assert archive.compact() == ["dt=2024-03-13", "dt=__HIVE_DEFAULT_PARTITION__"]
    assert archive.compact() == []
    assert collect_sorted(archive.read()) == original_rows
    assert len(archive.read().inputFiles()) == 4
    assert archive.read("2024-03-14").inputFiles() == untouched_files
    assert len(archive.superseded()) == 6 and all(
        Path(directory).is_dir() for directory in archive.superseded()
    )

    archive.append(make_daily_ticks(spark, "2024-03-12"), version=2)
    assert archive.read().count() == len(original_rows)
    archive.append(make_daily_ticks(spark, "2024-03-12"))
    assert archive.read().count() == len(original_rows) + 45


def test_large_partition_is_compacted_into_multiple_zstd_files(spark, tmp_path):
    archive = TickArchive(spark, tmp_path, file_bytes=20_000)
    archive.append(make_daily_ticks(spark, "2024-03-12", count=20_000))
    original_file_count = len(archive.read().inputFiles())
    archive.compact()
    compacted_files = list(tmp_path.glob("dt=*/*-merged/*.parquet"))
    assert 1 < len(compacted_files) < original_file_count / 4
    assert max(file.stat().st_size for file in compacted_files) <= 20_000
    assert (
        pq.read_metadata(compacted_files[0]).row_group(0).column(0).compression
        == "ZSTD"
    )


def test_reading_one_day_prunes_other_partitions(spark, tmp_path):
    archive = TickArchive(spark, tmp_path)
    archive.append(make_daily_ticks(spark, "2024-03-12", "2024-03-13"))
    filtered_df = read_archive(spark, str(tmp_path), "2024-03-13", ["A", "NEVER"])
    assert all("dt=2024-03-13" in file for file in filtered_df.inputFiles())
    assert collect_sorted(filtered_df, "pair", "dt") == [("A", "2024-03-13")] * 20
    assert archive.read("1999-01-01").isEmpty()


def test_read_candle_files_skips_empty_files_and_optionally_corrupt_files(
    spark, tmp_path
):
    write(
        tmp_path / "a/b/data-0.parquet",
        "close DOUBLE, pair STRING",
        make_candle_rows([5]),
    )
    write(
        tmp_path / "a/changelog-0.parquet",
        schemas.STORED_CANDLES,
        make_candle_rows([6]),
    )
    (tmp_path / "data-empty.parquet").touch()

    def read_candles(**options) -> list:
        return collect_sorted(
            read_candle_files(spark, tmp_path, "data-*.parquet", **options),
            "pair",
            "close",
            "tick_count",
        )

    assert read_candles() == [("A-USD", 5.0, None)]
    # Write a deliberately corrupt Parquet file.
    (tmp_path / "data-damaged.parquet").write_text("these bytes are no Parquet file")
    assert read_candles(skip_corrupt=True) == [("A-USD", 5.0, None)]
    with pytest.raises(Exception, match="data-damaged"):
        read_candle_files(spark, tmp_path, "data-*.parquet").collect()


@pytest.mark.parametrize("file_format", ["json", "csv", "orc"])
def test_read_source_supports_non_parquet_formats(spark, tmp_path, file_format):
    frame(spark, SCHEMA, [("a", 1), ("b", None)]).write.save(
        f"{tmp_path}/input", file_format, header=True
    )
    source = Source(f"{tmp_path}/input", file_format, {"header": "true"})
    assert collect_sorted(read_source(spark, source, SCHEMA)) == [("a", 1), ("b", None)]


def test_checkpoints_and_working_tables_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in new_working_dir(spark, "test")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpoint(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints


def test_shared_dir_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize(
    ("limits", "join"),
    [
        ((10, 100), "BroadcastHashJoin"),
        ((9, 100), "SortMergeJoin"),
        ((10, 20), "SortMergeJoin"),
    ],
)
def test_lookup_table_is_broadcast_only_within_size_limits(spark, capsys, limits, join):
    spark.range(100).join(lookup_table(spark.range(10), *limits), "id").explain()
    assert join in capsys.readouterr().out
