"""Table write tests: what readers see after a successful write, a failed write and a crash at each step."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from uuid import uuid4

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, raise_error, when

from hireforge.concurrency import run_for_each
from hireforge.folder import ScratchWarehouse
from hireforge.sources import versions
from hireforge.sources.catalog import CatalogEntry
from hireforge.sources.files import StoragePath
from hireforge.sources.scratch import ScratchFolder, get_checkpoint_dir
from hireforge.sources.tables import ConcurrentWriteError, Table, TableSpec
from hireforge.warehouse import BIGINT, TEXT, Warehouse, columns
from tests.support.frames import to_multiset, create_df, read_table_rows
from tests.support.jobs import list_data_files, failing_at, killed_at

UNPARTITIONED_SPEC = TableSpec("plain", columns(id=BIGINT, part=TEXT))
PARTITIONED_SPEC = TableSpec("split", UNPARTITIONED_SPEC.schema, "part")
OLD = [(1, "a"), (2, None)]
NEW = [(3, "a"), (4, "b: 100%/x")]


@pytest.fixture
def warehouse(tmp_path):
    """Return an empty warehouse whose path needs escaping and matches Spark's secret redaction pattern."""
    return Warehouse(f"test_{uuid4().hex}", str(tmp_path / "two words + 100% token"))


@pytest.fixture
def rows(spark):
    return lambda data: create_df(spark, data, UNPARTITIONED_SPEC.schema)


@pytest.fixture
def table_with_old_rows(spark, warehouse, rows):
    def create_table(spec):
        table = Table(spark, warehouse.create(spark, spec))
        table.append(rows(OLD))
        return table

    return create_table


@pytest.fixture
def after_restart(spark, warehouse):
    """Return a function that reads a table as a restarted process would, from the warehouse directory alone."""
    restarted_warehouse = replace(warehouse, database=f"{warehouse.database}_restarted")
    return lambda spec: read_table_rows(spark, restarted_warehouse.create(spark, spec))


@pytest.mark.parametrize(
    "spec", [UNPARTITIONED_SPEC, PARTITIONED_SPEC], ids=lambda spec: spec.name
)
def test_append_matches_columns_by_name(table_with_old_rows, rows, after_restart, spec):
    table = table_with_old_rows(spec)
    assert table.append(rows(NEW).select("part", "id")) == 2
    assert to_multiset(table.read()) == after_restart(spec) == to_multiset(OLD + NEW)


@pytest.mark.parametrize("selection", [["id"], ["id", "part", "id AS extra"]])
def test_append_rejects_missing_and_extra_columns(table_with_old_rows, rows, selection):
    with pytest.raises(ValueError, match="has the columns"):
        table_with_old_rows(UNPARTITIONED_SPEC).append(rows(NEW).selectExpr(*selection))


def test_concurrent_appends_succeed(spark, table_with_old_rows, rows):
    table_name = table_with_old_rows(PARTITIONED_SPEC).name
    run_for_each(
        spark,
        lambda df: Table(spark, table_name).append(df),
        [rows([(key, "new")]) for key in range(8)],
    )
    assert read_table_rows(spark, table_name) == to_multiset(
        OLD + [(key, "new") for key in range(8)]
    )


@pytest.mark.parametrize(
    ("owner", "method"),
    [
        (StoragePath, "write_text"),
        (StoragePath, "move_files"),
        (CatalogEntry, "add_partitions"),
    ],
    ids=["before the receipt", "before the move", "after the move"],
)
def test_append_with_token_is_idempotent(
    spark, table_with_old_rows, rows, owner, method
):
    table_name = table_with_old_rows(PARTITIONED_SPEC).name
    with killed_at(owner, method):
        Table(spark, table_name).append_once(rows(NEW), "token")
    assert [
        Table(spark, table_name).append_once(rows(NEW), "token") for _ in range(2)
    ] == [2, 2]
    assert read_table_rows(spark, table_name) == to_multiset(OLD + NEW)


def _is_second_move_into_table(moved_paths):
    """Return a predicate that records renames from staging into the table and matches the second one."""
    return (
        lambda source, target: "_staging" in str(source)
        and not moved_paths.append(source)
        and len(moved_paths) == 2
    )


def test_new_partition_is_committed_with_single_rename(
    spark, table_with_old_rows, rows
):
    table = table_with_old_rows(PARTITIONED_SPEC)
    moved_paths = []
    with failing_at(
        StoragePath,
        "rename",
        OSError("made-up fault"),
        _is_second_move_into_table(moved_paths),
    ):
        assert (
            table.append(rows([(key, "new") for key in range(8)]).repartition(4)) == 8
        )
    assert len(moved_paths) == 1 < len(list_data_files(spark, table.name, "part=new"))


def test_append_adds_files_to_concurrently_created_partition(
    table_with_old_rows, rows, after_restart
):
    table = table_with_old_rows(PARTITIONED_SPEC)
    original_exists = StoragePath.exists
    with patch.object(
        StoragePath,
        "exists",
        lambda path: not str(path).endswith("split/part=a") and original_exists(path),
    ):
        table.append(rows(NEW))
    assert (
        to_multiset(table.read())
        == after_restart(PARTITIONED_SPEC)
        == to_multiset(OLD + NEW)
    )


@pytest.mark.parametrize(
    "spec", [UNPARTITIONED_SPEC, PARTITIONED_SPEC], ids=lambda spec: spec.name
)
def test_append_interrupted_during_file_move_is_all_or_nothing(
    table_with_old_rows, rows, after_restart, spec
):
    table = table_with_old_rows(spec)
    new_rows = [(key, "a") for key in range(10, 18)]
    with failing_at(
        StoragePath, "rename", OSError("made-up fault"), _is_second_move_into_table([])
    ), pytest.raises(OSError):
        table.append(rows(new_rows).repartition(4))
    assert to_multiset(table.read()) == to_multiset(OLD)
    with killed_at(StoragePath, "rename", _is_second_move_into_table([])):
        table.append(rows(new_rows).repartition(4))
    assert after_restart(spec) == to_multiset(OLD + new_rows)


def test_retried_tasks_write_and_count_their_rows_once(spark, table_with_old_rows):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    input_df = spark.range(1000, numPartitions=2).withColumn("part", lit("n"))
    table = table_with_old_rows(UNPARTITIONED_SPEC)
    assert (
        table.append(input_df.mapInArrow(fail_at_end_of_first_attempt, input_df.schema))
        == 1000
    )
    assert to_multiset(table.read()) == to_multiset(OLD) + to_multiset(input_df)


def test_table_can_be_replaced_from_itself(
    table_with_old_rows, after_restart, warehouse
):
    table = table_with_old_rows(UNPARTITIONED_SPEC)
    for step in range(4):
        assert (
            table.replace(
                table.read().withColumn("id", col("id") * 10), {f"mark{step % 2}": step}
            )
            == 2
        )
    assert (
        to_multiset(table.read())
        == after_restart(UNPARTITIONED_SPEC)
        == to_multiset([(10_000, "a"), (20_000, None)])
    )
    assert table.progress == {"mark0": 2, "mark1": 3}
    retained_versions = sorted(
        folder.name[:9]
        for folder in Path(warehouse.root, UNPARTITIONED_SPEC.name).glob("v*")
    )
    assert retained_versions == ["v00000000", "v00000003", "v00000004"]


def test_failed_write_leaves_table_unchanged(table_with_old_rows, rows, after_restart):
    table = table_with_old_rows(UNPARTITIONED_SPEC)
    failing_df = rows(NEW).withColumn(
        "part", when(col("id") == 4, raise_error("made-up fault")).otherwise("x")
    )
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="made-up fault"):
            write(failing_df.repartition(2))
    assert (
        to_multiset(table.read())
        == after_restart(UNPARTITIONED_SPEC)
        == to_multiset(OLD)
    )


def test_crash_before_version_commit_preserves_old_rows(
    table_with_old_rows, rows, after_restart
):
    table = table_with_old_rows(UNPARTITIONED_SPEC)
    with killed_at(versions, "finish_version"):
        table.replace(rows(NEW))
    assert (
        to_multiset(table.read())
        == after_restart(UNPARTITIONED_SPEC)
        == to_multiset(OLD)
    )


def test_setup_completes_replace_interrupted_before_catalog_update(
    spark, warehouse, table_with_old_rows, rows
):
    table = table_with_old_rows(UNPARTITIONED_SPEC)
    with killed_at(CatalogEntry, "set_location"):
        table.replace(rows(NEW))
    assert to_multiset(table.read()) == to_multiset(OLD)
    assert read_table_rows(
        spark, warehouse.create(spark, UNPARTITIONED_SPEC)
    ) == to_multiset(NEW)


def test_replace_from_stale_snapshot_is_rejected(spark, table_with_old_rows, rows):
    stale_table = table_with_old_rows(UNPARTITIONED_SPEC)
    stale_df = stale_table.read()
    Table(spark, stale_table.name).replace(rows(NEW))
    with pytest.raises(ConcurrentWriteError):
        stale_table.replace(stale_df)
    assert read_table_rows(spark, stale_table.name) == to_multiset(NEW)


def test_replace_partitions_leaves_other_partitions_untouched(
    spark, table_with_old_rows, rows, after_restart
):
    table = table_with_old_rows(PARTITIONED_SPEC)
    table.append(rows([(9, "spared")]))
    untouched_files = list_data_files(spark, table.name, "part=spared")
    assert table.replace_partitions(rows(NEW), values=["a", None]) == 2
    assert table.partitions() == ["a", "b: 100%/x", "spared"]
    assert (
        to_multiset(table.read())
        == after_restart(PARTITIONED_SPEC)
        == to_multiset([*NEW, (9, "spared")])
    )
    assert list_data_files(spark, table.name, "part=spared") == untouched_files


def test_external_files_are_readable_but_never_modified(
    spark, warehouse, rows, tmp_path
):
    extract_dir = tmp_path / "extract"
    rows(OLD).write.parquet(str(extract_dir))
    files_before = set(extract_dir.iterdir())
    table = Table(
        spark, warehouse.create(spark, UNPARTITIONED_SPEC, first_rows=str(extract_dir))
    )
    with pytest.raises(ValueError, match="outside its own folder"):
        table.append(rows(NEW))
    table.replace(table.read().unionByName(rows(NEW)))
    assert to_multiset(table.read()) == to_multiset(OLD + NEW)
    assert set(extract_dir.iterdir()) == files_before


def test_table_created_with_save_as_table_is_writable(spark, rows):
    table_name = f"foreign_{uuid4().hex}"
    rows(OLD).write.saveAsTable(table_name)
    Table(spark, table_name).append(rows(NEW))
    for _ in range(2):
        table = Table(spark, table_name)
        table.replace(table.read().filter("id > 1"))
    assert read_table_rows(spark, table_name) == to_multiset(OLD[1:] + NEW)


def test_non_parquet_table_falls_back_to_spark_writer(spark, rows):
    table_name = f"in_orc_{uuid4().hex}"
    rows(OLD).write.format("orc").saveAsTable(table_name)
    table = Table(spark, table_name)
    assert run_for_each(
        spark, lambda row: Table(spark, table_name).append(rows([row])), NEW
    ) == [1, 1]
    assert table.replace(table.read().filter("id > 1"), {"mark": 7}) == 3
    with pytest.raises(Exception, match="made-up fault"):
        table.replace(
            rows(NEW).withColumn("part", raise_error("made-up fault").cast("string"))
        )
    with pytest.raises(ValueError, match="exactly once"):
        table.append_once(rows(NEW), "token")
    assert (
        read_table_rows(spark, table_name),
        table.format,
        Table(spark, table_name).progress,
    ) == (to_multiset(OLD[1:] + NEW), "orc", {"mark": 7})


def test_dropping_scratch_warehouse_removes_database_and_keeps_external_files(
    spark, rows, tmp_path
):
    rows(OLD).write.parquet(str(tmp_path / "plain.parquet"))
    scratch = ScratchWarehouse(spark, str(tmp_path))
    scratch.adopt(UNPARTITIONED_SPEC)
    scratch.drop()
    assert not spark.catalog.databaseExists(scratch.warehouse.database)
    assert to_multiset(scratch.source.read(UNPARTITIONED_SPEC)) == to_multiset(OLD)


def test_scratch_folder_is_created_in_checkpoint_dir_and_deletes_only_itself(
    spark, rows
):
    checkpoint_dir = StoragePath.of(spark, spark.conf.get("spark.checkpoint.dir"))
    other_scratch = ScratchFolder(spark)
    with ScratchFolder(spark) as scratch:
        assert str(scratch.folder.parent) == str(checkpoint_dir)
        assert to_multiset(scratch.materialize(rows(OLD))) == to_multiset(OLD)
    assert not scratch.folder.exists()
    assert other_scratch.folder.exists()


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
