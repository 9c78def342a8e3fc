"""Extract each shop's daily advertising costs and order attribution from API responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.documents import with_elements
from shopledger.functions.numbers import parse_advertising_cost
from shopledger.operators.keys import get_latest_per_key
from shopledger.operators.responses import get_body_error, explode_elements
from shopledger.schemas import to_ddl
from shopledger.session import checkpointed

DAY_KEY = ("shop", "date")
# Deduplication order: when a day has several records, the last one is current.
FETCH_ORDER = ("fetched_at", "response_id", "position")

# Defined by the API: the success status and the field that holds the attribution list.
SUCCESS = "success"
ATTRIBUTION_FIELD = "roistatStats"

_DAY_RECORD_FIELDS = {
    "date": "string",
    "costs": "map<string, string>",
    ATTRIBUTION_FIELD: "array<struct<id: string, source: string>>",
}
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def decode_marketing(responses: DataFrame) -> DataFrame:
    """Decode response envelopes into day records; see ``operators.responses`` for the schema.

    An element is ``usable`` if it has a valid ``date``. Its ``costs`` map and its attribution
    ``entries`` are parsed independently, and each is null if it does not match the schema.
    """
    elements = explode_elements(
        with_elements(
            responses, f"struct<{to_ddl(_DAY_RECORD_FIELDS)}>", "data", ["id", "source"]
        ),
        member="data",
        fault=get_body_error("{").when(~F.col("status").eqNullSafe(SUCCESS), "refused"),
        is_usable=lambda day: _parse_iso_date(day["date"]).isNotNull(),
    )
    return elements.withColumns(
        {
            "date": _parse_iso_date(F.col("date")),
            "entries": F.array_compact(ATTRIBUTION_FIELD),
        }
    ).drop(ATTRIBUTION_FIELD)


def _parse_iso_date(text: Column) -> Column:
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def extract_day_records(decoded: DataFrame) -> DataFrame:
    """Return the usable elements, with one row for each fetch of a day."""
    return decoded.filter("usable").selectExpr(
        *DAY_KEY, *FETCH_ORDER, "costs", "entries"
    )


def get_latest_day_records(days: DataFrame) -> DataFrame:
    """Return the latest record for each shop and date, even if that record is empty."""
    return get_latest_per_key(days, DAY_KEY, FETCH_ORDER)


def get_first_day_records(days: DataFrame) -> DataFrame:
    """Return the first record of each response, for loading one day per request."""
    return days.filter("position = 0")


def with_entry_counts(days: DataFrame) -> DataFrame:
    """Replace ``costs`` and ``entries`` with their element counts."""
    return days.selectExpr(
        "* EXCEPT (costs, entries)",
        "CAST(IF(costs IS NULL, 0, size(costs)) AS BIGINT) AS cost_entries",
        "CAST(IF(entries IS NULL, 0, size(entries)) AS BIGINT) AS order_entries",
    )


def summarize_day_records(days: DataFrame) -> DataFrame:
    """Return every day record with its cost and attribution counts and an ``is_current`` flag."""
    entry_counts = checkpointed(with_entry_counts(days))
    latest = get_latest_day_records(entry_counts.selectExpr(*DAY_KEY, *FETCH_ORDER))
    # Join on the record's unique key to avoid skew when a day was fetched many times.
    current_flags = latest.selectExpr("response_id", "position", "true AS is_current")
    return entry_counts.join(
        current_flags, ["response_id", "position"], "left"
    ).selectExpr(
        "response_id",
        "position",
        *DAY_KEY,
        "cost_entries",
        "order_entries",
        "is_current IS NOT NULL AS is_current",
    )


def explode_costs(days: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per day and traffic source, including zero, negative and malformed costs."""
    amounts = days.selectExpr(
        *extra_cols, *DAY_KEY, "explode(costs) AS (source, amount)"
    )
    cost = parse_advertising_cost(F.col("amount")).alias("cost")
    return amounts.select(*extra_cols, "date", "source", cost, "shop")


def attribution_rows(days: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per attribution entry, including duplicates."""
    entries = days.selectExpr(*extra_cols, *DAY_KEY, "inline(entries)")
    return entries.selectExpr(*extra_cols, "date", "id AS order_id", "source", "shop")


def union_marketing_tables(
    costs: DataFrame, attribution: DataFrame, *extra_cols: str
) -> DataFrame:
    """Union cost and attribution rows, tagging each with its ``target`` table."""
    combined = costs.withColumn("target", F.lit("cost_per_day")).unionByName(
        attribution.withColumn("target", F.lit("order_source")),
        allowMissingColumns=True,
    )
    return combined.selectExpr(
        "target", *DAY_KEY, "source", "cost", "order_id", *extra_cols
    )


def get_latest_costs(stored_costs: DataFrame) -> DataFrame:
    """Return the last inserted cost and the row count (``copies``) per shop, date and source."""
    return stored_costs.groupBy(*DAY_KEY, "source").agg(
        F.expr("max_by(cost, id) AS cost"), F.expr("count(*) AS copies")
    )


def get_dated_costs(stored_costs: DataFrame) -> DataFrame:
    """Return the latest costs with a non-null date, which the reports use as spend."""
    return get_latest_costs(stored_costs.filter("date IS NOT NULL")).drop("copies")
