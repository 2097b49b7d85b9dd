"""Tests for table storage and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tallyline.sources import store
from tallyline.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_folder,
    temporary_tables,
)
from tallyline.sources.store import (
    AppendTable,
    GroupedTable,
    KeyedTable,
    PartitionedTable,
    Table,
)
from tests.support import collect_sorted_rows

SCHEMA = "key int, value string"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA).coalesce(1)


def test_replace_preserves_old_files_for_existing_readers(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path))
    table.replace(rows((1, "old")))
    old_df, old_dirs = table.read(), table.folders()
    table.replace(rows((2, "new")))
    assert collect_sorted_rows(Table(spark, str(tmp_path)).read()) == [(2, "new")]
    assert collect_sorted_rows(old_df) == [(1, "old")]
    assert table.superseded() == old_dirs


def test_append_is_idempotent_per_label(spark, tmp_path, rows):
    for label in ("first", "second", "first"):
        AppendTable(spark, str(tmp_path)).append(rows((1, label)), label)
    assert collect_sorted_rows(AppendTable(spark, str(tmp_path)).read()) == [
        (1, "first"),
        (1, "second"),
    ]


def test_failed_write_is_not_visible_and_can_be_retried(spark, tmp_path, rows):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    with pytest.raises(PySparkException):
        table.append(
            spark.range(1).selectExpr("1 key", "string(raise_error('lost')) value"),
            "once",
        )
    assert collect_sorted_rows(AppendTable(spark, str(tmp_path), SCHEMA).read()) == []
    table.append(rows((1, "kept")), "once")
    assert collect_sorted_rows(table.read()) == [(1, "kept")]


@pytest.mark.parametrize("compacted", [False, True])
@pytest.mark.parametrize("partitioned", [False, True])
def test_upserts_with_and_without_interleaved_compaction(
    spark, tmp_path, rows, compacted, partitioned
):
    path = str(tmp_path)
    table = KeyedTable(spark, path, ["key"])
    if partitioned:
        table = PartitionedTable(spark, path, ["key"], SCHEMA, "coalesce(key, 0) div 3")
    table.upsert(rows((1, "a"), (2, "a"), (None, "a")), "a")
    table.upsert(rows((2, "b"), (3, "b")), "b")
    table.upsert(rows((3, None), (None, "c")), "c")
    if compacted:
        Table(spark, path).compact()
    table.upsert(rows((2, "again")), "b")
    table.upsert(rows((4, "d"), (1, "d")))
    reopened = Table(spark, path)
    expected = [(1, "d"), (2, "b"), (3, None), (4, "d"), (None, "c")]
    assert (
        collect_sorted_rows(reopened.read())
        == collect_sorted_rows(table.read())
        == expected
    )
    assert len(reopened.superseded()) == (3 if compacted else 0)


@pytest.mark.parametrize("bound", [0, 2, 3], ids=["all", "some", "none"])
def test_upsert_excludes_flagged_rows(spark, tmp_path, rows, bound):
    records = [(1, "a"), (2, "b")]
    valid = [row for row in records if row[0] < bound]
    excluded = [row for row in records if row[0] >= bound]
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(
        rows(*records).selectExpr("*", f"key >= {bound} AS is_bad"), unless="is_bad"
    )
    assert collect_sorted_rows(table.left_out()) == excluded
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(Table(spark, str(tmp_path)).read())
        == valid
    )
    table.upsert(rows((9, "z")))
    table.compact()
    assert collect_sorted_rows(Table(spark, str(tmp_path)).read()) == [*valid, (9, "z")]


def test_only_affected_partitions_are_read_or_compacted(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(store, "MAX_LAYERS", 2)

    def open_table():
        return PartitionedTable(spark, str(tmp_path), ["key"], SCHEMA, "key div 10")

    open_table().upsert(rows((1, "first"), (2, "first"), (3, "first"), (50, "cold")))
    cold_partition_files = open_table().sharing(rows((50, None)), ["key"]).inputFiles()
    for i in range(5):
        open_table().upsert(
            rows((1, f"turn {i}")), instead_of=rows((1, None), (2, None))
        )
        matched_df = open_table().sharing(rows((1, None), (2, None)), ["key"])
        assert (
            collect_sorted_rows(matched_df) == [(1, f"turn {i}")]
            and len(matched_df.inputFiles()) <= 4
        )
    assert (
        open_table().sharing(rows((50, None)), ["key"]).inputFiles()
        == cold_partition_files
    )
    assert collect_sorted_rows(Table(spark, str(tmp_path)).read()) == [
        (1, "turn 4"),
        (3, "first"),
        (50, "cold"),
    ]


def test_partition_is_compacted_when_all_rows_are_deleted(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(store, "MAX_LAYERS", 1)
    table = PartitionedTable(spark, str(tmp_path), ["key"], SCHEMA, "key")
    table.upsert(rows((1, "a")))
    table.upsert(rows(), instead_of=rows((1, "a")))
    assert collect_sorted_rows(table.read()) == [] and len(table.folders()) == 1


def test_small_partitions_share_files_but_are_read_and_compacted_independently(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(store, "MAX_LAYERS", 1)
    table = PartitionedTable(spark, str(tmp_path), ["key"], SCHEMA, "key div 4")
    table.upsert(rows(*((key, "old") for key in range(200))).repartition(4))
    assert len(table.read().inputFiles()) == 1
    table.upsert(rows((0, "new")), instead_of=rows((1, None)))
    expected = [(0, "new"), *((key, "old") for key in range(2, 200))]
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(Table(spark, str(tmp_path)).read())
        == expected
    )
    lookup_keys_df = rows((0, None), (1, None), (9, None))
    assert collect_sorted_rows(table.sharing(lookup_keys_df, ["key"])) == [
        (0, "new"),
        (9, "old"),
    ]


def test_upsert_supports_existing_directory_per_partition_layout(
    spark, tmp_path, rows, monkeypatch
):
    def write_partition_dirs(_, df, path):
        df.selectExpr("*", "_part AS by__part").write.parquet(
            path, partitionBy="by__part"
        )

    def open_table():
        return PartitionedTable(spark, str(tmp_path), ["key"], SCHEMA, "key div 10")

    with monkeypatch.context() as patch:
        patch.setattr(Table, "_save_parts", write_partition_dirs)
        open_table().upsert(rows((1, "a"), (2, "a"), (50, "a")))
    open_table().upsert(rows((2, "b")))
    assert collect_sorted_rows(open_table().read()) == [(1, "a"), (2, "b"), (50, "a")]


def test_upsert_rejects_null_partition_value(spark, tmp_path, rows):
    table = PartitionedTable(spark, str(tmp_path), ["key"], SCHEMA, "key")
    with pytest.raises(PySparkException, match="must not be null"):
        table.upsert(rows((1, "a"), (None, "a")))
    assert Table(spark, str(tmp_path)).labels == []


def test_table_can_be_compacted_without_specifying_key_columns(spark, tmp_path, rows):
    KeyedTable(spark, str(tmp_path), ["key"]).upsert(rows((1, "a"), (2, "a")))
    Table(spark, str(tmp_path)).compact()
    KeyedTable(spark, str(tmp_path), ["key"]).upsert(rows((2, "b")))
    assert collect_sorted_rows(Table(spark, str(tmp_path)).read()) == [
        (1, "a"),
        (2, "b"),
    ]


def test_replace_groups_overwrites_or_deletes_entire_groups(spark, tmp_path, rows):
    table = GroupedTable(spark, str(tmp_path), ["key"])
    initial_df = rows((1, "a"), (1, "b"), (2, "a"), (3, "a"))
    table.replace_groups(initial_df, initial_df)
    table.replace_groups(rows((1, None), (2, None)), rows((1, "c")))
    assert collect_sorted_rows(table.read()) == [(1, "c"), (3, "a")]
    table.replace_groups(rows((2, None)), rows((2, "d"), (2, "d")))
    assert collect_sorted_rows(Table(spark, str(tmp_path)).read()) == [
        (1, "c"),
        (2, "d"),
        (2, "d"),
        (3, "a"),
    ]


def test_missing_table_and_invalid_label_raise_errors(spark, tmp_path, rows):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()
    with pytest.raises(ValueError):
        Table(spark, str(tmp_path)).replace(rows(), "../elsewhere")


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get(CHECKPOINT_SETTING)).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cleanup_deletes_only_temporary_tables(spark):
    existing_df = materialize(spark.range(1))
    with temporary_tables(spark) as retain:
        temp_df = materialize(spark.range(2))
        result_df = retain(temp_df)
    assert not any(
        Path(path.removeprefix("file://")).exists() for path in temp_df.inputFiles()
    )
    assert (existing_df.count(), result_df.count(), materialize(result_df).count()) == (
        1,
        2,
        2,
    )


def test_scratch_folder_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}))
