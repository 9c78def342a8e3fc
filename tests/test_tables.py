"""Tests for warehouse tables and input datasets."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shopledger.schemas import COST_PER_DAY, SchemaMismatchError
from shopledger.sources.datasets import Dataset
from shopledger.sources.files import HadoopFolder
from shopledger.sources.warehouse import Warehouse
from tests.awkward import write_tables
from tests.support import make_df, get_query_plan, rows_of, collect_values


def costs(spark, *days_and_costs):
    return make_df(
        spark, COST_PER_DAY, [(day, "s", cost, "shop") for day, cost in days_and_costs]
    )


@pytest.fixture
def table(spark, warehouse):
    warehouse.cost_per_day.append(
        costs(spark, ("2020-01-31", 1), ("2020-02-01", 2), (None, 3))
    )
    return warehouse.cost_per_day


def test_missing_table_is_empty_with_expected_schema(warehouse):
    assert dict(warehouse.cost_per_day.read().dtypes) == COST_PER_DAY
    assert warehouse.cost_per_day.read().count() == 0
    assert warehouse.cost_per_day.newest() is None


def test_read_scans_only_requested_partitions(table):
    assert table.partitions() == ["2020-01-01", "2020-02-01", "undated"]
    assert [
        Path(path).parent.name for path in table.read(["2020-02-01"]).inputFiles()
    ] == ["part=2020-02-01"]
    assert table.newest() == date(2020, 2, 1)


def test_append_keeps_duplicates_and_drops_extra_columns(spark, table):
    table.append(
        costs(spark, ("2020-02-01", 2)).selectExpr("9 AS id", *sorted(COST_PER_DAY))
    )
    assert table.read().columns == list(COST_PER_DAY)
    assert collect_values(table.read(), "cost") == [1, 2, 2, 3]


def test_empty_batch_does_not_create_version(spark, table):
    table.append(costs(spark))
    assert table.version().number == 1


def test_append_rejects_missing_column_or_type_mismatch(spark, table):
    with pytest.raises(
        SchemaMismatchError, match="cost should be bigint but is missing"
    ):
        table.append(costs(spark).drop("cost"))
    with pytest.raises(
        SchemaMismatchError, match="cost should be bigint but is double"
    ):
        table.append(costs(spark).withColumn("cost", F.lit(1.5)))


def test_failed_write_leaves_table_unchanged(spark, table):
    batch_df = costs(spark, ("2020-01-01", 1), ("2020-02-01", 0))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.overwrite(batch_df.withColumn("cost", F.expr("1 div cost")))
    assert collect_values(table.read(), "cost") == [1, 2, 3]


def test_uncommitted_files_from_interrupted_job_are_ignored(spark, table, monkeypatch):
    def interrupt_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopFolder, "create", interrupt_commit)
        table.overwrite(costs(spark, ("2020-01-01", 9)))
    assert collect_values(table.read(), "cost") == [1, 2, 3]
    assert len(table.superseded()) == 1


def test_replace_drops_empty_partitions_and_preserves_reader_snapshots(spark, table):
    snapshot_df = table.read()
    table.replace(["2020-02-01", "undated"], costs(spark, ("2020-01-01", 4)))
    assert table.partitions() == ["2020-01-01"]
    assert collect_values(table.read(), "cost") == [1, 4]
    assert collect_values(snapshot_df, "cost") == [1, 2, 3]


def test_replace_keys_rewrites_only_partitions_with_matching_keys(spark, table):
    updates_df = costs(spark, (None, 7))
    table.replace_keys(updates_df.select("date"), updates_df)
    assert collect_values(table.read(), "cost") == [1, 2, 7]
    assert table.changed_since(1) == ["undated"]
    inserts_df = costs(spark, ("2020-02-02", 8))
    table.replace_keys(inserts_df.select("date"), inserts_df, among=["2020-02-01"])
    assert len(table.version().folders["2020-02-01"]) == 2


def test_compaction_preserves_rows_and_supersedes_old_directories(spark, table):
    table.append(costs(spark, ("2020-02-02", 4)))
    table.compact()
    assert collect_values(table.read(), "cost") == [1, 2, 3, 4]
    assert len(table.read().inputFiles()) == 3
    assert [Path(folder).name for folder in table.superseded()] == [
        "part=2020-02-01"
    ] * 2


def test_second_write_of_same_version_fails(spark, tmp_path):
    folder = HadoopFolder(spark, str(tmp_path))
    folder.create("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create("1.json", "second")
    assert folder.read("1.json") == "first"


def test_updating_adopted_data_leaves_source_file_unchanged(spark, warehouse, tmp_path):
    stored_rows = [
        (1, "2020-01-01", "s", 1),
        (2, "2020-02-01", "s", 2),
        (3, None, "s", 3),
    ]
    dataset = Dataset(
        spark, write_tables(tmp_path / "in", {"stored_cost_per_day": stored_rows})
    )
    path = Path(dataset.path("stored_cost_per_day"))
    table = warehouse.cost_per_day
    original_bytes = path.read_bytes()
    table.adopt(str(path))
    table.replace(["2020-02-01"], costs(spark, ("2020-01-02", 4), ("2020-02-02", 5)))
    table.adopt(str(path))
    assert collect_values(table.read(), "cost") == [1, 3, 4, 5]
    assert path.read_bytes() == original_bytes
    with pytest.raises(FileExistsError):
        table.adopt(dataset.path("stored_order_source"))


def test_path_with_glob_characters_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        Warehouse(spark, str(tmp_path / "copy[1]")).tables()


def test_adopted_data_uses_predicate_pushdown_until_compacted_into_warehouse(
    spark, warehouse, awkward_dir
):
    dataset = Dataset(spark, awkward_dir)
    table = warehouse.cost_per_day
    table.adopt(dataset.path("stored_cost_per_day"))
    pushed_filters = (
        "GreaterThanOrEqual(date,2020-07-01), LessThanOrEqual(date,2020-08-31)"
    )
    assert pushed_filters in get_query_plan(table.read(["2020-07-01", "2020-08-01"]))
    table.compact()
    assert all(warehouse.root in path for path in table.read().inputFiles())
    assert rows_of(table.read()) == rows_of(
        dataset.read("stored_cost_per_day"), *COST_PER_DAY
    )


def test_table_keeps_original_daily_partitioning(spark, warehouse):
    daily_warehouse = Warehouse(spark, warehouse.root, daily=True)
    daily_warehouse.cost_per_day.append(costs(spark, ("2020-01-30", 1)))
    warehouse.cost_per_day.append(costs(spark, ("2020-01-31", 2)))
    assert warehouse.cost_per_day.partitions() == ["2020-01-30", "2020-01-31"]


def test_out_of_range_timestamps_are_preserved(spark, warehouse):
    rows = [(1, 2**63 - 1), (2, -(2**63)), (3, 0)]
    warehouse.calls.append(make_df(spark, "stored_calls", rows))
    assert warehouse.calls.partitions() == ["1970-01-01", "undated"]
    assert warehouse.calls.newest() == 2**63 - 1


def test_input_file_listing_is_refreshed_on_every_read(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    for expected in ([0], [0, 0]):
        spark.range(1).write.parquet(dataset.path("crm_item_order_status"), "append")
        assert collect_values(dataset.read("crm_item_order_status"), "id") == expected


def test_fetched_since_filters_out_older_responses(spark, tmp_path):
    responses = [(1, 0, 0, "2020-01-01 23:59:59"), (2, 0, 0, "2020-01-02")]
    input_dir = write_tables(tmp_path, {"call_responses": responses})
    dataset = Dataset(spark, input_dir, fetched_since=datetime(2020, 1, 2))
    assert collect_values(dataset.responses("call_responses"), "response_id") == [2]


def test_input_with_missing_column_is_rejected(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "crm_shops.parquet"))
    with pytest.raises(SchemaMismatchError, match="title_eng"):
        rows_of(Dataset(spark, str(tmp_path)).read("crm_shops"))
