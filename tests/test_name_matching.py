"""Tests for matching orders to customers by name. All names and phone numbers are synthetic."""

from collections import defaultdict
from statistics import mean

from pyspark.sql import functions as F

from shopledger.functions.names import tokenize_name
from shopledger.functions.phones import is_customer
from shopledger.models.name_matching import match_names, build_named_orders
from shopledger.sources.datasets import Dataset
from tests.support import data_dir, make_df, rows_of, collect_values

ORDER_SCHEMA = {"client_name": "string", "phone_key": "string", "shop": "string"}


def test_matches_name_variants_and_leaves_ambiguous_names_unmatched(spark):
    identified_orders = [
        *[("Анна Смирнова", "1", "toys")] * 12,
        ("Boris Ivanov", "2", "toys"),
        ("Boris Ivanov", "3", "rugs"),
        ("Boris Petrov", "4", "toys"),
        ("Jo Li", "5", "toys"),
        ("Ann Lee", "7", "mugs"),
        ("Aleksandr Petrovsky", "8", "mugs"),
        ("Anna Smirnova", "6", "mugs"),
    ]
    expected = {
        ("SMIRNOVA anna  (ring twice)", "toys"): ("1", "same_name_in_shop"),
        ("Anna Smirnov", "toys"): ("1", "similar_name_in_shop"),
        ("Zanna Smirnova", "toys"): ("1", "similar_name_in_shop"),
        ("Anna Smirnova", None): ("1", "same_name"),
        ("Smirnova Anna", "mugs"): ("6", "same_name_in_shop"),
        ("Anna Smrinova", "rugs"): ("1", "similar_name"),
        ("Boris Petrof", "rugs"): (None, "similar_name"),
        ("Anna", "toys"): ("1", "single_word_in_shop"),
        ("Boris Ivanov", "rugs"): ("3", "same_name_in_shop"),
        ("Ivanov Boris", "mugs"): (None, "same_name"),
        ("Boris", "toys"): (None, "single_word_in_shop"),
        ("Anna Ivanova", "toys"): (None, None),
        ("Bo Li", "toys"): (None, "similar_name_in_shop"),
        ("An Lee", "mugs"): ("7", "similar_name_in_shop"),
        ("A. Petrovsky", "mugs"): ("8", "shortened_name_in_shop"),
        ("Aleksandr P.", "mugs"): ("8", "shortened_name_in_shop"),
        ("Aleks Petrovsky", "mugs"): ("8", "shortened_name_in_shop"),
        ("Aleksandr Petrov", "mugs"): ("8", "shortened_name_in_shop"),
        ("B. Petrovsky", "mugs"): (None, None),
        (None, "toys"): (None, None),
    }
    unidentified_orders = [(name, "0000000000", shop) for name, shop in expected]
    matches = match_names(
        make_df(spark, ORDER_SCHEMA, identified_orders + unidentified_orders)
    ).collect()
    assert len(matches) == len(expected)
    assert {row[0]: row[1:3] for row in matches} == {
        key[0]: expected[key] for key in expected
    }
    assert all(
        (row.phone_key is not None) == ((row.confidence or 0) > 0.5) for row in matches
    )


def test_order_in_both_tables_is_matched_once(spark):
    crm_orders = make_df(spark, "crm_orders", [(1, "A", "2020-01-01", None, "Ann Lee")])
    stored_rows = [
        ("A", "2020-01-01", None, "Ann Lee"),
        *[("B", "2019-01-01", "", "Lee Ann")] * 2,
    ]
    facts = make_df(
        spark, "stored_order_sales", [*stored_rows, ("C", "2018-01-01", "7", "Ann Lee")]
    )
    matches = match_names(build_named_orders(crm_orders, facts))
    assert rows_of(matches, "order_number", "order_id", "phone_key") == [
        ("A", 1, "7"),
        ("B", None, "7"),
    ]


def test_recovers_masked_phone_keys(spark):
    crm_orders = (
        Dataset(spark, data_dir("sf0.1")).read("crm_orders").filter(is_customer())
    )
    orders = crm_orders.select(
        "client_name",
        F.col("shop_id").cast("string").alias("shop"),
        F.when(F.rand(0) > 0.05, F.col("phone_key")).alias("phone_key"),
        F.col("phone_key").alias("truth"),
        F.array_join(tokenize_name("client_name"), " ").alias("plain"),
    )
    phones_by_name = defaultdict(set)
    for row in orders.filter(
        "phone_key IS NOT NULL AND contains(plain, ' ')"
    ).collect():
        phones_by_name[row.plain].add(row.phone_key)
    phones_with_full_name = set().union(*phones_by_name.values())
    matches = match_names(orders).collect()

    is_correct = [row.phone_key == row.truth for row in matches if row.phone_key]
    assert mean(is_correct) >= 0.9
    known_phones = set(
        collect_values(orders.select("phone_key").distinct(), "phone_key")
    )
    assert (
        mean(row.phone_key == row.truth for row in matches if row.truth in known_phones)
        >= 0.85
    )
    # A customer is identifiable only if their full name is on record and no other customer shares it.
    is_correct_when_identifiable = [
        row.phone_key == row.truth
        for row in matches
        if " " in (row.plain or "") and row.truth in phones_with_full_name
        if phones_by_name[row.plain] <= {row.truth}
    ]
    assert (
        len(is_correct_when_identifiable) > 1_000
        and mean(is_correct_when_identifiable) >= 0.98
    )
