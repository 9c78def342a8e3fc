"""Order totals by shop and day, month or year."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.operators.keys import join_null_safe
from shopledger.schemas import ORDER_SUMMARY

MEASURES = ("order_count", "order_sum", "net_price", "extra_expence", "item_count")


def build_daily_summary(facts_df: DataFrame) -> DataFrame:
    """Aggregate order facts by shop and day. A sum is null if all of its inputs are null."""
    dated_df = facts_df.withColumns(
        {"period": F.to_date("created_at"), "order_count": F.lit(1)}
    )
    return _sum_measures(dated_df)


def roll_up_summary(summary_df: DataFrame, grain: str) -> DataFrame:
    """Roll up a finer-grained summary to ``"month"`` or ``"year"`` without rereading the facts."""
    return _sum_measures(summary_df.withColumn("period", F.trunc("period", grain)))


def _sum_measures(df: DataFrame) -> DataFrame:
    sums = [
        F.expr(f"CAST(sum({name}) AS {ORDER_SUMMARY[name]}) AS {name}")
        for name in MEASURES
    ]
    return df.groupBy("period", "project_name").agg(*sums)


def union_summaries(summaries: Mapping[str, DataFrame]) -> DataFrame:
    """Union the summaries into one DataFrame with a leading ``grain`` column."""
    labelled_dfs = (
        df.select(F.lit(grain).alias("grain"), "*") for grain, df in summaries.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def diff_summaries(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return rows added, removed or changed between two unioned summaries, with the old totals."""
    join_keys = ["grain", "period", "project_name"]
    measures_struct = f"struct({', '.join(MEASURES)})"
    joined_df = join_null_safe(
        before_df.selectExpr(*join_keys, f"{measures_struct} AS old"),
        after_df.selectExpr(*join_keys, f"{measures_struct} AS new"),
        join_keys,
        "full",
    )
    return joined_df.filter("old IS DISTINCT FROM new").selectExpr(
        *join_keys,
        """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                ELSE 'changed' END AS outcome""",
        "new.*",
        "old.order_count AS old_order_count",
        "old.order_sum AS old_order_sum",
    )
