"""End-to-end CLI tests, from argument parsing to output tables."""

import json
import uuid
from pathlib import Path

import pytest
from shopledger.cli import main
from shopledger.functions.times import period_epoch_bounds
from shopledger.operators.marketing_feed import get_dated_costs
from shopledger.plans import sql
from shopledger.plans.queries import EXTRACTED_AT
from shopledger.reports.queries import call_line_service
from shopledger.reports.sql import TOP_VARIANTS
from shopledger.sources.datasets import Dataset
from shopledger.sources.warehouse import LEGACY_ORDER_SALES, SUMMARY_LAYOUTS
from tests.awkward import write_tables
from tests.feeds import day
from tests.support import assert_matches_sql, data_dir, rows_of, collect_values


def run(command, warehouse, input_dir, *options):
    path_args = ["--warehouse", warehouse.root] + (
        ["--input", str(input_dir)] if input_dir else []
    )
    return main([*command.split(), *path_args, *map(str, options)])


def test_nothing_is_written_if_any_input_has_the_wrong_schema(warehouse, tmp_path):
    tables = {"crm_orders": [(1, "A", "2020-01-01")], "crm_item_order": [(1, 1)]}
    input_dir = Path(write_tables(tmp_path / "in", tables))
    (input_dir / "call_responses.parquet").write_bytes(
        (input_dir / "crm_shops.parquet").read_bytes()
    )
    assert run("sync", warehouse, input_dir) == 1
    assert not Path(warehouse.root).exists()


def test_ingests_calls_end_to_end(warehouse, tmp_path, capsys):
    today = EXTRACTED_AT.date()
    landing_dir = tmp_path / "in"
    midnight, _ = period_epoch_bounds(today, "day")
    fetch_args = (
        "--address",
        tmp_path.as_uri() + "/{date_from}",
        "--as-of",
        EXTRACTED_AT,
    )
    for date_from, start, only_args in [
        (midnight, midnight, ("--only", today)),
        (midnight + 1, midnight + 5, ()),
    ]:
        (tmp_path / str(date_from)).write_text(json.dumps([{"start": start}]))
        assert run("fetch-calls", warehouse, landing_dir, *fetch_args, *only_args) == 0
        assert run("stream calls", warehouse, landing_dir) == 0
    assert run("compact", warehouse, None) == 0
    assert run("list-superseded", warehouse, None) == 0
    assert capsys.readouterr().out.count("/calls/data/") == 2
    assert run("merge-calls", warehouse, landing_dir) == 0
    assert (
        run(
            "backfill-calls", warehouse, landing_dir, "--date", today, "--unit", "month"
        )
        == 0
    )
    assert collect_values(warehouse.calls.read(), "start") == [midnight, midnight + 5]


def test_ingests_marketing_end_to_end(warehouse, tmp_path):
    landing_dir = tmp_path / "in"
    as_of = ("--as-of", "2017-03-05")
    address = ("--address", tmp_path.as_uri() + "/{shop}-{date_from}-{date_to}")
    for name, cost in {
        "a-2017-03-01-2017-03-04": 1,
        "a-2017-03-02-2017-03-02": 2,
    }.items():
        response = {"status": "success", "data": [day("2017-03-02", {"search": cost})]}
        (tmp_path / name).write_text(json.dumps(response))
    assert (
        run("fetch-marketing", warehouse, landing_dir, *address, *as_of, "--shops", "a")
        == 0
    )
    assert run("sync", warehouse, landing_dir, *as_of, "--jobs", "marketing") == 0
    assert collect_values(warehouse.cost_per_day.read(), "cost") == [1]
    assert (
        run("fetch-marketing", warehouse, landing_dir, *address, "--only", "2017-03-02")
        == 0
    )
    assert (
        run("backfill-marketing", warehouse, landing_dir, "--date", "2017-03-02") == 0
    )
    assert collect_values(warehouse.cost_per_day.read(), "cost") == [2]


def test_poll_commands_fetch_and_load_responses(warehouse, tmp_path):
    responses = {
        "calls": [{"start": 1_600_000_000}],
        "a": {"status": "success", "data": [day("2017-03-02", {"search": 4})]},
    }
    for name, response in responses.items():
        (tmp_path / name).write_text(json.dumps(response))
    landing_dir = tmp_path / "in"
    base_url = tmp_path.as_uri()
    assert (
        run(
            "poll-calls",
            warehouse,
            landing_dir,
            "--address",
            f"{base_url}/calls",
            "--delay",
            9,
        )
        == 0
    )
    marketing_args = ("--address", base_url + "/{shop}", "--shops", "a")
    assert run("poll-marketing", warehouse, landing_dir, *marketing_args) == 0
    assert collect_values(warehouse.calls.read(), "start") == [1_600_000_000]
    assert collect_values(warehouse.cost_per_day.read(), "cost") == [4]


@pytest.mark.parametrize("start", ["adopt", "import-tables"])
def test_deduplication_keeps_last_inserted_row_after_migration(
    spark, warehouse, tmp_path, start
):
    duplicates = [(n, n * 7 % 10) for n in range(10)]
    tables = {
        "stored_cost_per_day": [
            (n, "2020-01-01", "s", cost, "a") for n, cost in duplicates
        ],
        "stored_calls": [
            {"id": n, "start": 5, "call_duration": duration}
            for n, duration in duplicates
        ],
    }
    input_dir = write_tables(tmp_path / "in", tables)
    export_dir = str(tmp_path / "exported")
    assert run(start, warehouse, input_dir) == 0
    assert run("compact", warehouse, None) == 0
    assert run("merge-calls", warehouse, input_dir) == 0
    assert collect_values(warehouse.calls.read(), "call_duration") == [3]
    assert run("export", warehouse, None, "--to", export_dir) == 0
    costs = Dataset(spark, export_dir).read("stored_cost_per_day")
    assert collect_values(get_dated_costs(costs), "cost") == [3]


def test_credentials_are_redacted_from_logs(warehouse, monkeypatch, capsys):
    # Fake JDBC URL and password, both of which appear in the resulting error message.
    monkeypatch.setenv(
        "SHOPLEDGER_CRM_URL", "jdbc:nothing://crm.invalid?password=made-up-secret"
    )
    assert run("sync", warehouse, data_dir("sf0.001"), "--jobs", "orders") == 1
    log = capsys.readouterr().err
    assert "the orders job failed" in log and "made-up-secret" not in log


def test_query_writes_report_to_output_path(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    output_dir = str(tmp_path / "report")
    assert (
        main(["query", "top_variants", "--input", input_dir, "--output", output_dir])
        == 0
    )
    assert_matches_sql(spark.read.parquet(output_dir), TOP_VARIANTS, input_dir)


def test_reports_run_on_an_exported_warehouse(spark, warehouse, tmp_path):
    unfinished = {"start": 100, "call_type": "in", "answer": 105, "finish": 0}
    finished = {**unfinished, "finish": 165, "call_duration": 60}
    tables = {
        "stored_calls": [
            {"id": n, **call} for n, call in enumerate([unfinished, finished])
        ],
        "stored_order_sales": [("A", "2020-01-01")],
    }
    assert (
        run("adopt", warehouse, write_tables(tmp_path / "in", tables), "--legacy") == 0
    )
    assert run("rebuild-summaries", warehouse, None) == 0
    for layout in (LEGACY_ORDER_SALES, *SUMMARY_LAYOUTS.values()):
        assert warehouse.table(layout).read().count() == 1

    export_dir = str(tmp_path / "exported")
    assert run("export", warehouse, None, "--to", export_dir) == 0
    assert rows_of(call_line_service(spark, export_dir), "calls", "talk_seconds") == [
        (1, 60)
    ]
    assert run("export", warehouse, None, "--to", export_dir) == 1


def test_invalid_timestamp_is_a_usage_error(warehouse):
    with pytest.raises(SystemExit, match="2"):
        run("sync", warehouse, "anywhere", "--as-of", "yesterday")
