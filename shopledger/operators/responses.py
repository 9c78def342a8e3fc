"""Response decoding helpers shared by the call and marketing feeds.

Both decode to the same structure: the response's request columns, its ``verdict``, and one row
per array element, with the element's ``position`` and a ``usable`` flag.
A response with no elements keeps one row with a null position. ``rejected`` holds the raw text of
a failed response or invalid element, so a single pass serves both the load and the quarantine.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.documents import element_texts, is_blank, starts_with_bracket


def get_body_error(bracket: str) -> Column:
    """Return an error code for ``body``, or null if it is valid JSON starting with ``bracket``."""
    return (
        F.when(is_blank("body"), "no_body")
        .when(~F.col("is_json"), "malformed")
        .when(~starts_with_bracket("body", bracket), "wrong_shape")
    )


def explode_elements(
    parsed_df: DataFrame,
    fault: Column,
    is_usable: Callable[[Column], Column],
    member: str | None = None,
) -> DataFrame:
    """Explode the output of ``with_elements``. Responses with a ``fault`` keep a single row."""
    request_cols = parsed_df.drop(
        "body", "is_json", "status", "elements", "document", "texts"
    ).columns
    has_rejects = F.array_contains("usable", False)
    verdict_sql = """CASE sign(array_size(fields))
                 WHEN 1 THEN 'ok' WHEN 0 THEN 'empty' ELSE 'no_data' END"""
    return (
        parsed_df.withColumnRenamed("elements", "fields")
        .withColumn("usable", F.transform("fields", is_usable))
        .withColumn("verdict", F.coalesce(fault, F.expr(verdict_sql)))
        .withColumn(
            "written", F.when(has_rejects, element_texts(member)).otherwise(F.array())
        )
        .selectExpr(
            *request_cols,
            "verdict",
            "IF(verdict IN ('ok', 'empty'), NULL, body) AS failed_body",
            "IF(verdict = 'ok', arrays_zip(fields, usable, written), NULL) AS elements",
        )
        .selectExpr(
            "* EXCEPT (elements)", "posexplode_outer(elements) AS (position, element)"
        )
        .selectExpr(
            *request_cols,
            "verdict",
            "position",
            "element.usable IS TRUE AS usable",
            "IF(NOT element.usable, element.written, failed_body) AS rejected",
            "element.fields.*",
        )
    )


def rejects(decoded_df: DataFrame) -> DataFrame:
    """Return failed responses and invalid elements, with their raw text in ``body``."""
    return decoded_df.filter("NOT usable AND verdict != 'empty'").withColumns(
        {
            "body": F.col("rejected"),
            "verdict": F.expr("IF(verdict = 'ok', 'unusable_element', verdict)"),
        }
    )


def summarize_response_statuses(decoded_df: DataFrame) -> DataFrame:
    """Return one row per response with its verdict and counts of usable and rejected elements."""
    return decoded_df.groupBy("response_id", "verdict").agg(
        F.expr("count_if(usable) AS usable"),
        F.expr("count_if(NOT usable AND position IS NOT NULL) AS rejected"),
    )
