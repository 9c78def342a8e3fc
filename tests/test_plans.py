"""Tests for physical plan properties that only matter at scale."""

from datetime import date, datetime
from types import SimpleNamespace

import pytest

from shopledger.cli import QUERIES
from shopledger.models.recommendations import recommend_variants
from shopledger.operators.call_feed import extract_call_records, decode_calls
from shopledger.operators.order_facts import order_facts
from shopledger.session import new_scratch_path, get_shared_folder
from shopledger.sources.datasets import Dataset
from tests.support import data_dir, get_query_plan, rows_of, collect_values

UNSCALABLE_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "SinglePartition",
    "BatchEvalPython",
)


@pytest.mark.parametrize(
    "name",
    [
        "order_sales",
        "order_lines_enriched",
        "crm_integrity_audit",
        "calls_reconcile",
        "call_fetch_gaps",
        "marketing_gaps",
        "marketing_incremental",
        "sales_moving_totals",
        "variant_cost_classes",
        "variant_pairs",
        "order_preceding_call",
        "shop_daily_profit",
    ],
)
def test_plans_avoid_unscalable_nodes_and_forced_broadcasts(
    spark, like_a_cluster, name
):
    plan = get_query_plan(QUERIES[name](spark, data_dir("sf0.001")))
    assert [
        node for node in (*UNSCALABLE_PLAN_NODES, "BroadcastExchange") if node in plan
    ] == []
    # The only Python UDF allowed is the fallback for response bodies the JVM cannot parse.
    assert plan.count(") ArrowEvalPython") == plan.count("read_exactly(")


def test_scans_use_predicate_pushdown_and_column_pruning(spark):
    plan = get_query_plan(QUERIES["order_sales"](spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(created_at,2017-01-01T00:00:01)" in plan
    assert "ReadSchema: struct<order_id:bigint,item_modification_id:bigint>" in plan


def test_incremental_load_pushes_order_id_range_down_to_line_scan(spark):
    crm = Dataset(spark, data_dir("sf0.001")).crm(
        datetime(2021, 3, 1), datetime(2021, 3, 8)
    )
    order_ids = collect_values(crm.orders, "id")
    facts = order_facts(crm.narrowed())
    assert f"GreaterThanOrEqual(order_id,{order_ids[0]})" in get_query_plan(facts)
    assert rows_of(facts) == rows_of(order_facts(crm))
    assert set(collect_values(crm.narrowed().lines, "order_id")) <= set(order_ids)


def test_top_variants_apply_partial_limit_before_shuffle(spark):
    assert "10, Partial" in get_query_plan(
        QUERIES["top_variants"](spark, data_dir("sf0.001"))
    )


def test_filters_do_not_duplicate_json_parsing(spark):
    responses = Dataset(spark, data_dir("sf0.001")).read("call_responses")
    records = extract_call_records(decode_calls(responses))
    filtered = records.filter("start > 0 AND answer > start AND call_type = 'in'")
    for expression in ("parseJson", "variant_get"):
        assert get_query_plan(filtered).count(expression) == get_query_plan(
            records
        ).count(expression)


def test_order_facts_use_skew_join_when_variants_are_not_broadcast(
    spark, like_a_cluster, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1m",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        }
    )
    totals = (
        order_facts(Dataset(spark, data_dir("sf0.1")).crm()).groupBy().sum("net_price")
    )
    totals.collect()
    assert "skew=true" in get_query_plan(totals)


def test_recommendations_use_skew_join_for_hot_profile(
    spark, like_a_cluster, configure
):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )
    orders = spark.range(1, 3_000).selectExpr(
        "id",
        "string(id) AS phone_key",
        "TIMESTAMP_NTZ '2020-01-01' AS created_at",
        "1L AS shop_id",
    )
    lines = orders.selectExpr("id AS order_id", "least(id, 5) AS item_modification_id")
    recommended = recommend_variants(lines, orders, date(2021, 1, 1), 2)
    recommended.collect()
    assert "skew=true" in get_query_plan(recommended)


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    assert new_scratch_path(spark, "trial").startswith(
        f"{get_shared_folder(spark)}/trial-"
    )
    assert new_scratch_path(spark, "trial") != new_scratch_path(spark, "trial")


def test_cluster_without_shared_folder_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
