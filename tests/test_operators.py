"""Tests comparing the distributed operators with brute-force reference implementations."""

import random
from collections import Counter
from itertools import accumulate, combinations, groupby

import pytest
from pyspark.sql import functions as F

from shopledger.operators.components import connected_components
from shopledger.operators.intervals import (
    get_covered_intervals,
    find_coverage_gaps,
    with_coverage,
)
from shopledger.operators.keys import with_group_totals
from shopledger.operators.pairs import count_cooccurrences
from shopledger.operators.ranking import with_position_in_group, compute_running_totals
from tests.support import make_df, rows_of, collect_values

pytestmark = pytest.mark.usefixtures("like_a_cluster")

REQUEST_SCHEMA = {"date_from": "bigint", "date_to": "bigint", "succeeded": "boolean"}


def make_bigint_df(spark, columns, rows):
    return make_df(spark, dict.fromkeys(columns, "bigint"), rows)


def test_running_totals_accumulate_across_partitions(spark):
    amounts = [random.Random(n).randrange(-9, 99) for n in range(500)]
    df = make_bigint_df(spark, ["n", "amount"], enumerate(amounts))
    running_totals, grand_totals = compute_running_totals(
        df, ["n"], {"total": "amount"}
    )
    assert rows_of(running_totals, "n", "total") == list(enumerate(accumulate(amounts)))
    assert grand_totals == {"total": sum(amounts)}


def test_position_resets_per_group_when_groups_span_partitions(spark):
    sizes = [1, 300, 2, 90, 1]
    rows = [(group, n) for group, size in enumerate(sizes) for n in range(size)]
    ranked = with_position_in_group(
        make_bigint_df(spark, ["g", "n"], rows), ["g"], [F.desc("n")], weight="2"
    )
    assert rows_of(ranked, "g", "n", "place") == [
        (g, n, 2 * (sizes[g] - n) - 1) for g, n in rows
    ]


def test_group_totals_handle_skewed_and_null_keys(spark):
    df = make_bigint_df(
        spark, ["g", "n"], [(None if n < 3_000 else n, n) for n in range(3_002)]
    )
    totals = with_group_totals(df, ["g"], "n", least=(F.min, "n"), total=(F.sum, "n"))
    assert rows_of(totals.groupBy("g", "least", "total").count()) == [
        (3_000, 3_000, 3_000, 1),
        (3_001, 3_001, 3_001, 1),
        (None, 0, sum(range(3_000)), 3_000),
    ]


@pytest.mark.parametrize(
    ("min_shared", "tile_size"), [(1, 4), (3, 4), (5, 1), (3, 128)]
)
def test_cooccurrence_counts_are_exact_for_any_tile_size(spark, min_shared, tile_size):
    rng = random.Random(min_shared)
    groups = [
        sorted(rng.sample(range(40), size))
        for size in [40, 30, 30, 12, 9, *[3, 1] * 30]
    ]
    item_counts = Counter(item for items in groups for item in items)
    pair_counts = Counter(pair for items in groups for pair in combinations(items, 2))
    members = [(group, item) for group, items in enumerate(groups) for item in items]
    pairs = count_cooccurrences(
        make_bigint_df(spark, ["group_id", "item"], members), min_shared, tile_size
    )
    assert rows_of(pairs) == sorted(
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_shared
    )


def test_cooccurrence_counts_avoid_pair_explosion_in_large_groups(spark):
    # The two large groups alone would produce 40 billion pairs.
    large_groups = spark.range(400_000).selectExpr(
        "id % 2 AS group_id", "id div 2 AS item"
    )
    members = large_groups.union(
        make_bigint_df(spark, large_groups.columns, [(2, 5), (2, 6), (2, -1)])
    )
    assert rows_of(count_cooccurrences(members, min_shared=3)) == [(5, 6, 3, 3, 3)]


def test_connected_components_handle_long_chains_and_star_graphs(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((1_000, leaf) for leaf in range(1_001, 1_400))]
    edges += [(2_000, 2_001), (2_001, 2_000), (3_000, 3_000)]
    components = connected_components(make_bigint_df(spark, "ab", edges))
    component_stats = components.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert rows_of(component_stats.drop("component")) == [
        (0, 299, 300),
        (1_000, 1_399, 400),
        (2_000, 2_001, 2),
    ]


@pytest.mark.parametrize(
    ("seed", "success_rate"), [(1, 0.5), (2, 0.3), (3, 0.0), (4, 1.0)]
)
def test_coverage_gaps_match_brute_force(spark, seed, success_rate):
    rng = random.Random(seed)
    starts = [rng.randrange(-50, 150) for _ in range(70)]
    requests = [
        (start, start + rng.randrange(8), rng.random() < success_rate)
        for start in starts
    ]

    def is_covered(second):
        return any(
            start <= second <= end and succeeded for start, end, succeeded in requests
        )

    expected = []
    timeline = range(min(starts), max(end for _, end, _ in requests) + 1)
    for covered, seconds in groupby(timeline, is_covered):
        if not covered:
            gap = list(seconds)
            failed_count = sum(
                start <= gap[-1] and end >= gap[0] for start, end, _ in requests
            )
            expected.append((gap[0], gap[-1], len(gap), failed_count))
    assert (
        rows_of(find_coverage_gaps(make_df(spark, REQUEST_SCHEMA, requests)))
        == expected
    )


def test_coverage_flags_match_brute_force(spark):
    requests = [(-9_000, -3_590), (-5, 3_600), (10, 20)]
    requests += [(3_601, 3_601), (3_603, 3_700), (7_199, 10**9)]
    intervals = get_covered_intervals(
        make_df(spark, REQUEST_SCHEMA, requests), -4_000, 8_000
    )
    flagged = with_coverage(spark.range(-5_000, 9_000), "id", intervals)
    assert flagged.count() == 14_000
    assert collect_values(flagged.filter("covered"), "id") == [
        second
        for second in range(-4_000, 8_001)
        if any(a <= second <= b for a, b in requests)
    ]
