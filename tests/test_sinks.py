"""Tests for idempotent table writes and scratch storage."""

from __future__ import annotations

import uuid
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from blotter import settings
from blotter.sources.sinks import AppendTable, KeyedTable, SchemaMismatchError
from blotter.storage import SharedPath, materialize, scratch_path, scratch_scope
from tests.comparing import assert_same_rows
from tests.feeds import create_df

SCHEMA_DDL = "name string, amount long"
SCHEMA = StructType.fromDDL


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, values, SCHEMA_DDL).coalesce(1)


def test_append_preserves_existing_rows_and_skips_duplicate_write(
    spark, rows, tmp_path
):
    path = str(tmp_path / "table")
    rows(("old", 0)).write.parquet(path)
    table = AppendTable(spark, path, SCHEMA(SCHEMA_DDL))
    assert table.append(rows(("a", 1)), "first")
    assert not table.append(rows(("a", 1)), "first")
    table.append(rows(("a", 1)).select("amount", "name"))
    assert_same_rows(spark.read.parquet(path), [("old", 0), ("a", 1), ("a", 1)])


def test_retry_completes_interrupted_append(spark, rows, tmp_path, monkeypatch):
    table = AppendTable(spark, str(tmp_path), SCHEMA(SCHEMA_DDL), max_rows_per_file=2)
    values = [("a", n) for n in range(5)]
    original_move_to = SharedPath.move_to

    def fail_on_second_file(source, destination):
        if list(tmp_path.glob("*.parquet")):
            raise OSError("lost the connection")
        original_move_to(source, destination)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SharedPath, "move_to", fail_on_second_file)
        table.append(rows(*values), "load")
    table.append(rows(*values), "load")
    assert_same_rows(table.read(), values)
    assert len(list(tmp_path.glob("*.parquet"))) == 3


def test_schema_mismatch_is_rejected_before_writing(spark, rows, tmp_path):
    path = tmp_path / "table"
    rows(("old", 0)).write.parquet(str(path))
    files_before = set(path.iterdir())
    with pytest.raises(SchemaMismatchError):
        AppendTable(spark, str(path), SCHEMA("name string, amount double"))
    assert set(path.iterdir()) == files_before
    with pytest.raises(SchemaMismatchError):
        AppendTable(spark, str(path), SCHEMA(SCHEMA_DDL)).append(
            rows(("a", 1)).drop("name")
        )


def test_new_table_is_empty_and_enforces_not_null_columns(spark, rows, tmp_path):
    table = AppendTable(
        spark, str(tmp_path / "new"), SCHEMA("name string, amount long NOT NULL")
    )
    with pytest.raises(PySparkException, match="amount is null"):
        table.append(rows(("a", 1), ("b", None)))
    assert table.read().isEmpty()
    with pytest.raises(SchemaMismatchError):
        AppendTable(spark, str(tmp_path / "new"), SCHEMA("name string"))


@pytest.mark.parametrize("partition_by", [[], ["name"]])
def test_creates_and_appends_to_catalog_table(spark, rows, partition_by):
    table_name = f"default.amounts_{uuid.uuid4().hex}"
    for amount in (1, 2):
        AppendTable(spark, table_name, SCHEMA(SCHEMA_DDL), partition_by).append(
            rows(("a", amount))
        )
        assert spark.table(table_name).count() == amount
    with pytest.raises(SchemaMismatchError):
        AppendTable(spark, table_name, SCHEMA("name string"))


def test_upsert_replaces_by_key_and_compacts_into_snapshots(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "MAX_CHANGE_PARTS", 2)
    KeyedTable(spark, str(tmp_path), SCHEMA(SCHEMA_DDL), ["name"]).upsert(
        rows(("kept", 0)), 0
    )
    table = KeyedTable(spark, str(tmp_path), SCHEMA(SCHEMA_DDL), ["name"])
    expected = {"kept": 0}
    for version, name in enumerate(["a", None, "a", None, "b", "a", None], start=1):
        assert table.upsert(rows((name, version)), version)
        assert not table.upsert(rows((name, -1)), version)
        assert_same_rows(table.read(before=version), expected.items())
        expected[name] = version
        assert_same_rows(table.read(), expected.items())
    assert_same_rows(table.read(matching=rows((None, 0), ("z", 0))), [(None, 7)])
    assert (tmp_path / "000000000000-snapshot").exists(), "it belongs to another run"
    assert not (tmp_path / "000000000001-changes").exists()


def test_small_changes_are_compacted_without_new_snapshot(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "MAX_CHANGE_PARTS", 3)
    table = KeyedTable(spark, str(tmp_path), SCHEMA(SCHEMA_DDL), ["name"])
    table.upsert(
        spark.range(20_000).selectExpr("string(id) AS name", "0L AS amount"), 0
    )
    for version in range(1, 11):
        table.upsert(rows((str(version % 4), version)), version)
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3
    assert (
        len(list(tmp_path.glob("0*"))) <= 6
        and len(list(tmp_path.glob("*-snapshot"))) == 1
    )
    matched_df = table.read(matching=rows(("1", 0), ("2", 0), ("3", 0), ("77", 0)))
    assert_same_rows(matched_df, [("1", 9), ("2", 10), ("3", 7), ("77", 0)])


def test_keyed_table_rejects_writes_from_another_job(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA(SCHEMA_DDL), ["name"])
    assert table.read().isEmpty()
    table.write_batch(rows(("a", 1)), "one job", 0)
    with pytest.raises(ValueError, match="another checkpoint"):
        table.write_batch(rows(("a", 2)), "another job", 0)


def test_scratch_path_is_unique_and_under_checkpoint_dir(spark, tmp_path):
    session = settings.clone_session(spark, {"spark.checkpoint.dir": str(tmp_path)})
    path = scratch_path(session, "test")
    assert path.startswith(str(tmp_path))
    assert path != scratch_path(session, "test")
    assert not scratch_path(spark, "test").startswith(str(tmp_path))


def test_scratch_scope_deletes_only_data_materialized_in_scope(spark, rows):
    outer_df = materialize(rows(("a", 1)))
    with scratch_scope(spark):
        (scoped_file,) = materialize(outer_df).inputFiles()
        assert SharedPath(spark, scoped_file).exists()
    assert not SharedPath(spark, str(Path(scoped_file).parent)).exists()
    assert outer_df.count() == 1


def test_add_files_writes_each_file_to_its_partition_once(spark, tmp_path):
    df = spark.range(130).selectExpr("id", "id % 3 AS part")
    table = AppendTable(
        spark, str(tmp_path / "table"), df.schema, ["part"], max_rows_per_file=1
    )
    assert len(table.add_files(df, "load")) == 130
    assert table.add_files(df, "load") == []
    assert sorted(table.read().collect()) == [(n, n % 3) for n in range(130)]
