"""Test table storage, catalog registration and scratch space management."""

import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest

from cardlake.errors import CardlakeError
from cardlake.incremental.compaction import compact, file_layout
from cardlake.lake import Lake
from cardlake.sources import files
from cardlake.sources.batch_log import BatchLog
from cardlake.sources.literals import create_local_df
from cardlake.sources.tables import Table
from cardlake.workspace import (
    latest_only,
    materialise,
    materialised,
    release_scratch,
    shared_folder,
)
from tests.support import (
    collect_rows,
    settings,
    data_file_mtimes,
    collect_values,
    write_files,
)

SCHEMA = "id bigint, month int"


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, SCHEMA)


@pytest.fixture
def table(spark, tmp_path, rows):
    partitioned_table = Table(spark, str(tmp_path / "table"), SCHEMA, ("month",))
    partitioned_table.overwrite(rows((1, 1), (2, 2), (3, 3)))
    return partitioned_table


@pytest.fixture
def catalog(spark, tmp_path):
    return Lake(spark, str(tmp_path)).catalog()


def test_paths_are_joined_with_single_slashes():
    assert (
        files.join("s3a://bucket/lake/", "/silver/", "cards")
        == "s3a://bucket/lake/silver/cards"
    )


def test_overwrite_removes_old_partitions_even_in_dynamic_mode(spark, table, rows):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        table.overwrite(rows((4, 2)))
    assert table.partitions() == {(2,)}
    assert all(
        filename.endswith(".snappy.parquet")
        for filename in data_file_mtimes(table.path)
    )
    table.overwrite(rows())
    assert collect_rows(table.read()) == []


def test_add_appends_rows_and_replaces_or_drops_only_specified_partitions(table, rows):
    mtimes_before = data_file_mtimes(Path(table.path, "month=1"))
    table.add(rows((4, 1), (5, 2), (6, 9)), replacing={(2,), (3,)})
    assert collect_rows(table.read()) == [(1, 1), (4, 1), (5, 2), (6, 9)]
    assert table.partitions() == {(1,), (2,), (9,)}
    assert mtimes_before.items() < data_file_mtimes(Path(table.path, "month=1")).items()


@pytest.mark.parametrize("moves_before_stop", range(5))
def test_interrupted_write_is_atomic_after_recovery(
    table, rows, monkeypatch, moves_before_stop
):
    rows_before = collect_rows(table.read())
    remaining_moves = iter(range(moves_before_stop))
    original_move = files.move

    def move_or_raise(*args):
        if next(remaining_moves, None) is None:
            raise InterruptedError
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", move_or_raise)
        table.add(rows((4, 1), (5, 2), (6, 9)), replacing={(2,), (3,)})
    table.prepare()
    table.prepare()
    assert collect_rows(table.read()) == (
        [(1, 1), (4, 1), (5, 2), (6, 9)] if moves_before_stop else rows_before
    )


def test_replaced_partition_is_written_once(table, rows):
    staged_paths = []
    table.add(
        rows((5, 2)),
        replacing={(2,)},
        check=lambda staged_df: staged_paths.extend(staged_df.inputFiles()),
    )
    assert list(data_file_mtimes(Path(table.path, "month=2"))) == [
        Path(path).name for path in staged_paths
    ]


def test_compaction_interrupted_after_partition_drop_loses_no_rows(
    table, rows, monkeypatch
):
    table.add(rows((4, 2)))
    rows_before = collect_rows(table.read())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_publish", Mock(side_effect=InterruptedError))
        compact(table, "id")
    shutil.rmtree(Path(table.path, "month=2"))
    assert compact(table, "id") == set()
    assert collect_rows(table.read()) == rows_before
    assert len(data_file_mtimes(table.path)) == 3


def test_compaction_uses_target_file_size_and_skips_compact_partitions(spark, table):
    table.add(spark.range(10, 20_000, numPartitions=8).selectExpr("id", "2 AS month"))
    rows_before = collect_rows(table.read())
    mtimes_before = data_file_mtimes(Path(table.path, "month=1"))
    _, partition_bytes = file_layout(table)[2,]
    assert compact(table, "id", target_bytes=partition_bytes // 3 + 1) == {(2,)}
    assert {
        partition: num_files for partition, (num_files, _) in file_layout(table).items()
    } == {(1,): 1, (2,): 3, (3,): 1}
    assert collect_rows(table.read()) == rows_before
    assert data_file_mtimes(Path(table.path, "month=1")) == mtimes_before


def test_batch_log_writes_are_idempotent(spark, tmp_path, rows):
    log = BatchLog(spark, str(tmp_path / "log"), SCHEMA)
    assert collect_rows(log.read()) == collect_rows(log.previous(0)) == []
    for batch_id in (2, 10, 10):
        log.write(batch_id, rows((batch_id, 1)))
    log.write_batches(rows((10, 1), (11, 1)).selectExpr("*", "id AS batch"))
    assert collect_values(log.read(), "id") == [2, 10, 11]
    assert collect_values(log.read(before=10), "id") == [2]
    assert collect_values(log.previous(11), "id") == [10]


def test_catalog_refresh_syncs_partitions_without_modifying_files(catalog, table, rows):
    assert catalog.register_table("t", table) == {"id": "ADDED", "month": "ADDED"}
    table.add(rows((4, 4)), replacing={(1,)})
    mtimes_before = data_file_mtimes(table.path)
    assert (4,) not in catalog.partitions("t")
    assert catalog.register_table("t", table) == {
        "id": "UNCHANGED",
        "month": "UNCHANGED",
    }
    assert catalog.partitions("t") == {(2,), (3,), (4,)}
    assert collect_values(catalog.read("t"), "id") == [2, 3, 4]
    assert data_file_mtimes(table.path) == mtimes_before


def test_catalog_refresh_handles_schema_evolution(catalog, table, rows):
    catalog.register_table("t", table)
    table.overwrite(rows((1, 1)).selectExpr("*", "'x' AS note"))
    assert catalog.register_table("t", table) == {
        "id": "UNCHANGED",
        "note": "ADDED",
        "month": "UNCHANGED",
    }
    assert collect_rows(catalog.read("t")) == [(1, "x", 1)]
    table.overwrite(rows((1, 1)).selectExpr("string(id)", "month"))
    assert catalog.register_table("t", table) == {"id": "RETYPED", "month": "UNCHANGED"}
    assert collect_rows(catalog.read("t")) == [("1", 1)]


def test_missing_table_location_is_logged_and_catalog_entry_is_preserved(
    catalog, table, caplog
):
    catalog.register_table("t", table)
    listing_before = catalog.listing("t")
    shutil.rmtree(table.path)
    assert set(catalog.register_table("t", table).values()) == {"SOURCE_MISSING"}
    assert catalog.listing("t") == listing_before
    assert table.path in caplog.text


def test_register_table_rejects_existing_managed_table(catalog, table, rows):
    rows((7, 7)).write.saveAsTable(catalog.full_name("t"))
    with pytest.raises(CardlakeError, match="no external table"):
        catalog.register_table("t", table)
    assert collect_rows(catalog.read("t")) == [(7, 7)]


def test_register_csv_handles_reordered_header(catalog, tmp_path):
    for csv_text in ("a,odd name\n1,2\n", "odd name,a\n2,1\n"):
        catalog.register_csv("t", write_files(tmp_path / "csv", one=csv_text))
        assert collect_rows(catalog.read("t"), "a", "`odd name`") == [("1", "2")]


def test_scratch_tables_use_configured_checkpoint_dir(spark, rows):
    paths = materialise(rows((1, 1))).inputFiles()
    assert paths and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )


def test_materialised_deletes_files_on_exit(spark, rows):
    with materialised(rows((1, 1))) as materialised_df:
        assert collect_rows(materialised_df) == [(1, 1)]
        paths = materialised_df.inputFiles()
    assert not any(files.exists(spark, path) for path in paths)


def test_latest_only_deletes_superseded_tables(spark, rows):
    with latest_only() as checkpoint:
        first_df = checkpoint(rows((1, 1)))
        second_df = checkpoint(first_df.selectExpr("id + 1 AS id"))
        assert collect_rows(second_df) == [(2,)] and not files.exists(
            spark, first_df.inputFiles()[0]
        )
    assert not files.exists(spark, second_df.inputFiles()[0])


def test_release_scratch_drops_database_and_preserves_table_files(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr("cardlake.workspace._scratch", {})
    monkeypatch.setattr("cardlake.workspace._release_steps", [])
    catalog = Lake(spark, str(tmp_path)).catalog()
    mtimes_before = data_file_mtimes(table.path)
    catalog.register_table("t", table)
    release_scratch()
    assert not spark.catalog.databaseExists(catalog.database)
    assert data_file_mtimes(table.path) == mtimes_before


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(CardlakeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)
