"""Link orders without a usable phone number to known customers by fuzzy name matching.

Blocking keys replace pairwise comparison: the full name, the name with one letter deleted, the
name with one word truncated, and its individual words. Names that differ by one typo share a key.
Customers are aggregated per key before the join, so common names do not cause join fan-out.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.names import tokenize_name
from shopledger.functions.phones import is_customer
from shopledger.operators.keys import join_null_safe
from shopledger.session import checkpointed

# Evidence types, strongest first. Each weight is a pseudo-count of orders for the possibility that
# the name belongs to someone else, which is more likely when the evidence is weak.
FALSE_MATCH_WEIGHTS = {
    "same_name_in_shop": 0.05,
    "similar_name_in_shop": 0.5,
    "shortened_name_in_shop": 0.5,
    "same_name": 0.2,
    "single_word_in_shop": 4.0,
    "similar_name": 8.0,
    "shortened_name": 8.0,
}
# Below this length, a one-letter difference is increasingly likely to mean a different person.
MIN_DISTINCTIVE_LENGTH = 8

_NAME_KEY = ["name", "shop"]
_IS_FULL_NAME = "contains(name, ' ')"
_EVIDENCE = f"array{tuple(FALSE_MATCH_WEIGHTS)}"


def build_named_orders(crm_orders: DataFrame, facts: DataFrame) -> DataFrame:
    """Union CRM orders with stored orders no longer in the CRM, which get a null ``order_id``."""
    columns = ("order_number", "created_at", "client_name", "phone_key")
    current = crm_orders.selectExpr(
        "id AS order_id", *columns, "concat('id ', shop_id) AS shop"
    )
    stored = facts.selectExpr(*columns, "concat('title ', project_name) AS shop")
    anonymous = stored.filter(~is_customer()).distinct()
    archived = join_null_safe(
        anonymous, current, ["order_number", "created_at"], "left_anti"
    )
    # Keep all stored orders with a phone number, since they link customers to shop titles.
    historical = stored.filter(is_customer()).union(archived)
    return current.unionByName(historical, allowMissingColumns=True)


def match_names(orders: DataFrame, min_confidence: float = 0.5) -> DataFrame:
    """Return the ``orders`` without a customer, each with a ``phone_key`` matched by name.

    ``orders`` must have ``client_name``, ``phone_key`` and ``shop``. ``evidence`` is the strongest
    evidence type of any candidate customer, or null. Among candidates with that type, the one with
    the most orders is chosen. ``confidence`` is its order count divided by the candidates' total
    plus the false-match weight. ``phone_key`` is set only above ``min_confidence``, since a false
    match is worse than no match.
    """
    normalised_name = F.array_join(tokenize_name("client_name"), " ")
    named_orders = orders.withColumn("name", normalised_name).fillna({"shop": ""})
    anonymous = checkpointed(named_orders.filter(~is_customer()).drop("phone_key"))
    known_names = checkpointed(
        named_orders.filter(is_customer()).groupBy(*_NAME_KEY, "phone_key").count()
    )

    # A single-word name can match any word of a known name, but one shared word cannot match full names.
    query_keys = _explode_blocking_keys(
        anonymous.select(*_NAME_KEY).distinct(), cut_short=False
    )
    query_keys = checkpointed(
        query_keys.filter(f"kind != 'single_word' OR NOT {_IS_FULL_NAME}").distinct()
    )
    known_keys = _explode_blocking_keys(
        known_names.select("name").distinct(), cut_short=True
    )
    matched_keys = known_keys.join(
        checkpointed(query_keys.select("key").distinct()), "key", "left_semi"
    )
    top_candidates = (
        _explode_match_scopes(known_names.join(matched_keys.distinct(), "name"))
        .groupBy("key", "phone_key")
        .agg(F.sum("count").alias("orders"))
        .groupBy("key")
        .agg(
            F.expr("max(struct(orders, phone_key)) AS leader"),
            F.expr("sum(orders) AS total"),
        )
    )
    best_matches = (
        _explode_match_scopes(query_keys)
        .join(checkpointed(top_candidates), "key")
        .groupBy(*_NAME_KEY, "grade", "leader.phone_key")
        .agg(F.max("leader").alias("leader"), F.max("total").alias("total"))
        .groupBy(*_NAME_KEY, "grade")
        .agg(F.max("leader").alias("leader"), F.sum("total").alias("total"))
        .groupBy(*_NAME_KEY)
        .agg(F.expr("min(struct(grade, leader, total)) AS best"))
        .select(*_NAME_KEY, "best.*")
    )
    short_name_penalty = (
        f"pow(greatest(try_divide({MIN_DISTINCTIVE_LENGTH}, length(name)), 1), 2)"
    )
    penalty = (
        f"IF(startswith(get({_EVIDENCE}, grade), 'similar'), {short_name_penalty}, 1)"
    )
    false_match_weight = (
        f"get(array{tuple(FALSE_MATCH_WEIGHTS.values())}, grade) * {penalty}"
    )
    return (
        anonymous.join(checkpointed(best_matches), _NAME_KEY, "left")
        .selectExpr(
            "*", f"leader.orders / double(total + {false_match_weight}) AS confidence"
        )
        .selectExpr(
            *(column for column in anonymous.columns if column not in _NAME_KEY),
            f"IF(confidence > {min_confidence}, leader.phone_key, NULL) AS phone_key",
            f"get({_EVIDENCE}, grade) AS evidence",
            "confidence",
        )
    )


def _explode_blocking_keys(names: DataFrame, cut_short: bool) -> DataFrame:
    """Explode each row into the hashed blocking keys of its ``name``, as ``kind`` and ``key``.

    Set ``cut_short`` for known names to generate every proper prefix of each word. These are
    matched against the untruncated words of the names being looked up.
    """
    words = (
        names.filter("name != ''")
        .selectExpr("*", "split(name, ' ') AS words")
        .selectExpr("*", "posexplode(words) AS (position, word)")
    )
    other_words = (
        "concat(slice(words, 1, position), slice(words, position + 2, size(words)))"
    )
    full_name_words = words.filter(_IS_FULL_NAME).selectExpr(
        "*", f"array_join({other_words}, ' ') AS rest"
    )
    # cut = 0 leaves the word unchanged, and initials are never deleted. Deleting a letter can change
    # which word sorts first.
    deletions = full_name_words.selectExpr(
        "*", "explode(sequence(0, IF(length(word) > 1, length(word), 0))) AS cut"
    ).selectExpr(
        "*", "IF(cut = 0, word, overlay(word PLACING '' FROM cut FOR 1)) AS short"
    )
    truncated_lengths = "IF(length(word) > 1, sequence(1, length(word) - 1), NULL)"
    prefix_lengths = truncated_lengths if cut_short else "array(length(word))"
    prefixes = full_name_words.selectExpr("*", f"explode({prefix_lengths}) AS kept")
    key_specs = {
        "same_name": (names.filter(_IS_FULL_NAME), "name"),
        "similar_name": (deletions, "least(short, rest), greatest(short, rest)"),
        "shortened_name": (prefixes, "left(word, kept), rest"),
        "single_word": (words, "word"),
    }
    keyed_dfs = (
        df.selectExpr(
            *names.columns,
            f"'{kind}' AS kind",
            f"xxhash64('{kind}', {key_expr}) AS key",
        )
        for kind, (df, key_expr) in key_specs.items()
    )
    return reduce(DataFrame.union, keyed_dfs)


def _explode_match_scopes(keys: DataFrame) -> DataFrame:
    """Explode each key into in-shop and cross-shop scopes, with its evidence rank as ``grade``."""
    scopes = "stack(2, kind, key, IF(shop = '', NULL, kind || '_in_shop'), xxhash64(key, shop))"
    return (
        keys.selectExpr("* EXCEPT (kind, key)", f"{scopes} AS (evidence, key)")
        .selectExpr("*", f"int(array_position({_EVIDENCE}, evidence) - 1) AS grade")
        .filter("grade >= 0")
    )
