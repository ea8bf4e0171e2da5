"""Tests for the warehouse, keyed tables and scratch directories."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from retail_marts.errors import SPARK_ERRORS
from retail_marts.functions.frames import create_local_df
from retail_marts.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from retail_marts.sources.paths import (
    ScratchFolder,
    SharedPath,
    materialize,
    scratch_scope,
)
from retail_marts.sources.tables import MissingTableError, read_table
from retail_marts.sources.versions import Version
from retail_marts.sources.warehouse import VIEW, SchemaMismatchError
from tests.support import (
    assert_same_rows,
    make_failing_df,
    make_df,
    reopen_warehouse,
    stop,
    collect_tuples,
    write_table,
)


def test_replace_allows_schema_change_and_views_read_new_version(spark, warehouse):
    warehouse.replace("raw.things", spark.range(2))
    warehouse.define_view(
        "mart.total", f"SELECT count(*) AS n FROM {warehouse.identifier('raw.things')}"
    )
    previous_version_df = warehouse.table("raw.things")
    warehouse.replace("raw.things", spark.range(3).selectExpr("'x' AS `odd name.1`"))

    assert warehouse.table("raw.things").columns == ["odd name.1"]
    assert collect_tuples(
        spark.sql(f"SELECT * FROM {warehouse.identifier('mart.total')}")
    ) == [(3,)]
    assert previous_version_df.count() == 2
    assert [
        folder.rpartition("warehouse/")[2] for folder in warehouse.superseded_folders()
    ] == ["raw/things/v00000001"]


def test_failed_writes_leave_table_unchanged_and_can_be_retried(spark, warehouse):
    warehouse.replace("raw.things", spark.range(2))
    with pytest.raises(SPARK_ERRORS):
        warehouse.replace("raw.things", make_failing_df(spark))
    with pytest.raises(SPARK_ERRORS):
        warehouse.append("raw.things", make_failing_df(spark), "batch")
    assert (
        warehouse.table("raw.things").count()
        == reopen_warehouse(warehouse).table("raw.things").count()
        == 2
    )

    assert warehouse.append("raw.things", spark.range(1), "batch")
    assert warehouse.table("raw.things").count() == 3
    warehouse.replace("raw.things", spark.range(5))
    assert warehouse.table("raw.things").count() == 5


def test_catalog_rolls_back_when_publish_fails(spark, warehouse, monkeypatch):
    warehouse.replace("raw.things", spark.range(2))
    monkeypatch.setattr(Version, "publish", stop)
    with pytest.raises(InterruptedError):
        warehouse.replace("raw.things", spark.range(9))
    assert spark.table(warehouse.identifier("raw.things")).count() == 2


def test_append_is_idempotent_and_rejects_schema_mismatch(spark, warehouse):
    warehouse.replace("raw.things", spark.range(1))
    appended = [
        warehouse.append("raw.things", spark.range(1), batch_id)
        for batch_id in ("a/1", "a/1", "a 2")
    ]
    assert appended == [True, False, True]
    assert collect_tuples(warehouse.table("raw.things")) == [(0,)] * 3
    with pytest.raises(SchemaMismatchError):
        warehouse.append(
            "raw.things", spark.range(1).selectExpr("id", "id AS extra"), "wider"
        )


def test_attached_files_are_not_modified_or_copied(spark, warehouse, tmp_path):
    source_dir = tmp_path / "given" / "till_sales.parquet"
    write_table(source_dir / "part.parquet", "till_sales", [{"customer_id": 1}])
    warehouse.attach_raw_tables(str(source_dir.parent), ["till_sales"])
    warehouse.append(
        "raw.till_sales", make_df(spark, "till_sales", [{"customer_id": 2}]), "batch"
    )
    assert_same_rows(
        reopen_warehouse(warehouse).table("raw.till_sales"), [(1, None), (2, None)]
    )
    assert [path.name for path in source_dir.iterdir()] == ["part.parquet"]
    warehouse_files = map(str, (tmp_path / "warehouse").rglob("*.parquet"))
    assert collect_tuples(spark.read.parquet(*warehouse_files)) == [(2, None)]


def test_attached_table_preserves_partition_columns(spark, warehouse, tmp_path):
    deal_uses_df = make_df(
        spark,
        "deal_uses",
        [{"customer_id": 1, "date": date(2025, 1, 5)}, {"customer_id": 2}],
    )
    deal_uses_df.write.partitionBy("date").parquet(str(tmp_path / "deal_uses.parquet"))
    warehouse.attach_raw_tables(str(tmp_path), ["deal_uses"])
    assert_same_rows(
        warehouse.table("raw.deal_uses").select(*deal_uses_df.columns), deal_uses_df
    )
    assert_same_rows(read_table(spark, str(tmp_path), "deal_uses"), deal_uses_df)


def test_replace_with_same_schema_preserves_catalog_entry(spark, warehouse):
    warehouse.replace("raw.things", spark.range(1))
    identifier = warehouse.identifier("raw.things")
    spark.sql(f"ALTER TABLE {identifier} SET TBLPROPERTIES (team = 'finance')")
    warehouse.replace("raw.things", spark.range(2))
    assert spark.table(identifier).count() == 2
    assert collect_tuples(spark.sql(f"SHOW TBLPROPERTIES {identifier} (team)")) == [
        ("team", "finance")
    ]


def test_reopened_warehouse_registers_tables_and_views_in_catalog(spark, warehouse):
    warehouse.replace("raw.things", spark.range(4))
    warehouse.define_view(
        "mart.even",
        f"SELECT id FROM {warehouse.identifier('raw.things')} WHERE id IN (0, 2)",
    )
    warehouse.define_view(
        "mart.above", f"SELECT id FROM {warehouse.identifier('mart.even')} WHERE id > 0"
    )
    assert reopen_warehouse(warehouse).names("mart", VIEW) == [
        "mart.above",
        "mart.even",
    ]
    assert collect_tuples(spark.table(warehouse.identifier("mart.above"))) == [(2,)]


def test_catalog_object_can_switch_between_table_and_view(spark, warehouse):
    warehouse.replace("mart.answer", spark.range(1))
    with pytest.raises(AnalysisException):
        warehouse.define_view("mart.answer", "SELECT no_such_column")
    assert collect_tuples(spark.table(warehouse.identifier("mart.answer"))) == [(0,)]
    warehouse.define_view("mart.answer", "SELECT 42 AS id")
    assert collect_tuples(warehouse.table("mart.answer")) == [(42,)]
    warehouse.replace("mart.answer", spark.range(7, 8))
    assert collect_tuples(warehouse.table("mart.answer")) == [(7,)]


@pytest.mark.parametrize("by_month_of", ["date", None])
def test_reads_months_from_partitioned_and_unpartitioned_tables(
    spark, warehouse, by_month_of
):
    dates = [date(2025, 1, 5), date(2025, 2, 5), None]
    deal_uses_df = make_df(spark, "deal_uses", [{"date": day} for day in dates])
    warehouse.replace("raw.deal_uses", deal_uses_df, by_month_of=by_month_of)
    warehouse.append("raw.deal_uses", deal_uses_df, "again")
    filtered_df = warehouse.months("raw.deal_uses", "date", [date(2025, 2, 1), None])
    assert (
        filtered_df.columns
        == warehouse.table("raw.deal_uses").columns
        == deal_uses_df.columns
    )
    assert_same_rows(filtered_df.select("date"), [(dates[1],), (None,)] * 2)


def test_monthly_partitions_have_one_file_each_and_support_partition_pruning(
    spark, warehouse
):
    deal_uses_df = make_df(
        spark, "deal_uses", [{"date": date(2025, 1 + n % 2, 1 + n)} for n in range(20)]
    )
    warehouse.replace("raw.deal_uses", deal_uses_df.repartition(5), by_month_of="date")
    february_df = spark.sql(
        f"SELECT * FROM {warehouse.identifier('raw.deal_uses')} WHERE stored_month = '2025-02-01'"
    )
    assert (
        "PartitionFilters: [isnotnull(stored_month"
        in february_df._jdf.queryExecution().executedPlan().toString()
    )
    assert (
        february_df.count() == 10
        and sum("=2025-" in file for file in february_df.inputFiles()) == 2
    )


def test_rejects_unknown_and_unsafe_table_names(spark, warehouse, tmp_path):
    with pytest.raises(MissingTableError, match="raw.nothing"):
        warehouse.table("raw.nothing")
    with pytest.raises(MissingTableError, match="members"):
        read_table(spark, str(tmp_path), "members")
    with pytest.raises(ValueError, match="layer.name"):
        warehouse.replace("raw.../outside", spark.range(1))


def test_keyed_table_upserts_match_reference_dict_across_compactions(spark, tmp_path):
    table = KeyedTable(
        SharedPath(spark, str(tmp_path)),
        "key string, value long",
        ["key"],
        full_copy_every=3,
    )
    assert table.read().collect() == []
    expected = {}
    batches = [
        {"a": 1, None: 2, "b": 3},
        {None: 4, "b": None},
        {"b": 5, "c": 6},
        {"a": None, "x": None},
        {None: None},
    ]
    for batch_id, changes in enumerate(batches):
        rows = [(key, value, value is None) for key, value in changes.items()]
        table.upsert(
            batch_id,
            create_local_df(
                spark, rows, f"key string, value long, {TOMBSTONE_COLUMN} boolean"
            ),
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert_same_rows(table.read(), list(expected.items()))

    table.upsert(
        4, create_local_df(spark, [("repeated batch", 0)], "key string, value long")
    )
    assert_same_rows(table.read(), list(expected.items()))
    superseded = [
        folder.removeprefix(f"{tmp_path}/") for folder in table.superseded_folders()
    ]
    assert superseded == [
        "v00000001",
        "v00000002",
        "v00000003",
        "v00000004/changes/stored_day=none",
    ]


def test_scratch_folders_are_created_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in materialize(spark.range(3), "test").inputFiles()
    )
    with ScratchFolder(spark, "test") as folder:
        assert folder.hold(spark.range(3)).count() == 3
    assert Path(checkpoint_dir).exists() and not folder.exists()


def test_scratch_scope_cleans_up_only_folders_created_inside_it(spark):
    result_folder = ScratchFolder(spark, "test")
    with scratch_scope():
        intermediate_folder = ScratchFolder(spark, "test")
        result_df = result_folder.hold(intermediate_folder.hold(spark.range(3)))
    assert result_df.count() == 3 and not intermediate_folder.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ScratchFolder(SimpleNamespace(conf={}, sparkContext=spark_context), "test")
