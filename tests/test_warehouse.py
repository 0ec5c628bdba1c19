import os
from pathlib import Path

import pytest

from coverbook.session import run_concurrently
from coverbook.sources import catalog
from coverbook.storage import files, scratch
from coverbook.storage.warehouse import MAX_UPSERTS, Warehouse
from coverbook.tables import INTEGER, RAW_CLAIMS, STG_CLAIMS, TEXT, Table
from tests.support import create_df, stop_while_writing, collect_sorted_tuples

SAMPLE_TABLE = Table("things", dict(key=TEXT, value=INTEGER), key=("key",))


@pytest.fixture
def things(spark):
    return lambda *rows: create_df(spark, "key string, value int", rows)


def test_missing_table_is_empty_unless_required(warehouse):
    assert warehouse.read(SAMPLE_TABLE).schema == SAMPLE_TABLE.schema
    with pytest.raises(LookupError, match="things"):
        warehouse.require(SAMPLE_TABLE)
    warehouse.create(SAMPLE_TABLE)
    assert collect_sorted_tuples(warehouse.require(SAMPLE_TABLE)) == []


def test_append_replace_and_create(warehouse, things):
    warehouse.append(SAMPLE_TABLE, things(("a", 1)))
    warehouse.append(SAMPLE_TABLE, things(("a", 1)))
    warehouse.create(SAMPLE_TABLE)
    snapshot_df = warehouse.read(SAMPLE_TABLE)
    warehouse.replace(SAMPLE_TABLE, snapshot_df.distinct().union(things(("b", 2))))
    assert collect_sorted_tuples(warehouse.read(SAMPLE_TABLE)) == [("a", 1), ("b", 2)]
    assert collect_sorted_tuples(snapshot_df) == [("a", 1), ("a", 1)]
    warehouse.compact(SAMPLE_TABLE)
    assert len(warehouse.superseded(SAMPLE_TABLE)) == 2


def test_root_path_is_not_treated_as_glob(spark, tmp_path, things):
    warehouse = Warehouse(spark, str(tmp_path / "book [2025]"))
    warehouse.append(SAMPLE_TABLE, things(("a", 1)))
    assert collect_sorted_tuples(warehouse.read(SAMPLE_TABLE)) == [("a", 1)]


def test_append_is_idempotent_per_tag(warehouse, things):
    warehouse.append(SAMPLE_TABLE, things(("a", 1)), "monday")
    assert collect_sorted_tuples(
        warehouse.append(SAMPLE_TABLE, things(("b", 2)), "monday")
    ) == [("a", 1)]
    assert collect_sorted_tuples(warehouse.read(SAMPLE_TABLE)) == [("a", 1)]
    with pytest.raises(ValueError, match="tag"):
        warehouse.append(SAMPLE_TABLE, things(), "../monday")


def test_partial_write_is_not_visible_to_readers(warehouse, things):
    warehouse.replace(SAMPLE_TABLE, things(("a", 1)))
    with stop_while_writing(SAMPLE_TABLE):
        warehouse.replace(SAMPLE_TABLE, things(("b", 2)), "second")
    assert collect_sorted_tuples(warehouse.read(SAMPLE_TABLE)) == [("a", 1)]
    warehouse.replace(SAMPLE_TABLE, things(("b", 2)), "second")
    assert collect_sorted_tuples(warehouse.read(SAMPLE_TABLE)) == [("b", 2)]


def test_upsert_replaces_all_rows_with_matching_key(warehouse, things):
    warehouse.replace(SAMPLE_TABLE, things(("a", 1), ("a", 2), ("b", 3), (None, 4)))
    warehouse.upsert(SAMPLE_TABLE, things(("a", 5), (None, 6), ("c", 7), ("c", 8)))
    warehouse.append(SAMPLE_TABLE, things(("a", 9)))
    assert collect_sorted_tuples(warehouse.read(SAMPLE_TABLE)) == [
        ("a", 5),
        ("a", 9),
        ("b", 3),
        ("c", 7),
        ("c", 8),
        (None, 6),
    ]


def test_upsert_limit_triggers_compaction_and_preserves_tags(warehouse, things):
    for i in range(MAX_UPSERTS):
        warehouse.upsert(SAMPLE_TABLE, things((f"k{i % 2}", i)), f"batch-{i}")
    warehouse.upsert(SAMPLE_TABLE, things(("k0", 0)), "batch-0")
    parquet_df = warehouse.spark.read.parquet(warehouse.location(SAMPLE_TABLE))
    assert collect_sorted_tuples(parquet_df) == [
        ("k0", MAX_UPSERTS - 2),
        ("k1", MAX_UPSERTS - 1),
    ]
    warehouse.compact(SAMPLE_TABLE)
    assert len(warehouse.superseded(SAMPLE_TABLE)) == MAX_UPSERTS


def test_compaction_preserves_rows_and_tags(warehouse, things):
    for i in range(3):
        warehouse.append(SAMPLE_TABLE, things(("a", i)), f"batch-{i}")
    warehouse.compact(SAMPLE_TABLE)
    warehouse.compact(SAMPLE_TABLE)
    warehouse.append(SAMPLE_TABLE, things(("a", 0)), "batch-0")
    assert collect_sorted_tuples(warehouse.read(SAMPLE_TABLE)) == [
        ("a", 0),
        ("a", 1),
        ("a", 2),
    ]
    assert warehouse.tags(SAMPLE_TABLE)[-1] == "batch-2"
    assert len(warehouse.superseded(SAMPLE_TABLE)) == 3


def test_writes_recorded_in_ledger_skip_success_marker_listing(
    spark, warehouse, things, monkeypatch
):
    monkeypatch.setattr("coverbook.storage.warehouse.WRITES_PER_LEDGER", 9)
    tags = [f"batch-{i}" for i in range(11)]
    for i, tag in enumerate(tags):
        warehouse.replace(SAMPLE_TABLE, things(("a", i)), tag)

    listed_paths = []
    original_matching = files.matching
    monkeypatch.setattr(
        files,
        "matching",
        lambda *args: listed_paths.extend(paths := original_matching(*args)) or paths,
    )
    reopened = Warehouse(spark, warehouse.root)
    assert reopened.tags(SAMPLE_TABLE) == tags
    assert sum(path.endswith("_SUCCESS") for path in listed_paths) == 2
    assert collect_sorted_tuples(reopened.read(SAMPLE_TABLE)) == [("a", 10)]


def test_scratch_path_uses_configured_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get)
    assert Path(scratch.new_scratch_path(spark, "test")).parent == tmp_path


def test_scratch_path_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(spark, "test")


def test_only_temporary_scratch_files_are_removed(spark):
    def input_files_exist(df):
        return all(
            os.path.exists(uri.removeprefix("file://")) for uri in df.inputFiles()
        )

    persistent_df = scratch.pin(spark.range(3))
    with scratch.temporary_pins(spark):
        (temporary_df,) = run_concurrently(spark, lambda: scratch.pin(spark.range(3)))
        assert input_files_exist(temporary_df)
    assert input_files_exist(persistent_df)
    assert not input_files_exist(temporary_df)


def test_catalog_lists_by_sql_pattern_and_keeps_existing_tables(spark, data, tmp_path):
    claims_path = f"{data['awkward']}/raw_claims.parquet"
    catalog.create_database(spark, "audited", str(tmp_path))
    for table in (
        RAW_CLAIMS,
        STG_CLAIMS,
        Table("rawx", RAW_CLAIMS.types),
        Table("raw", RAW_CLAIMS.types),
    ):
        catalog.register_table(spark, "audited", table, claims_path)
    catalog.register_table(
        spark, "audited", RAW_CLAIMS, f"{data['empty']}/raw_claims.parquet"
    )
    matched_tables = catalog.find_tables(spark, "audited", like="raw_%")
    assert list(matched_tables) == ["raw_claims", "rawx"]
    assert (
        matched_tables["raw_claims"].count() == spark.read.parquet(claims_path).count()
    )
