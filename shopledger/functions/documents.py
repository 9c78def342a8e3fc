"""Strict, lossless parsing of arrays in JSON response bodies.

Most bodies are parsed in the JVM as variants, which preserve each value's type, so a mistyped
field or element does not affect the others. The variant parser has size and depth limits, and it
reformats decimals and nested values. Bodies that it would reject or alter fall back to
``exact_json``, which parses them element by element into the same output. All other bodies stay
in the JVM.
"""

import re
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shopledger.functions.exact_json import as_kind, as_text, parse_json_list

# A variant can be several times larger than its source text and must stay below 128 MiB.
_VARIANT_BODY_BYTES = 64 << 20
# JSON path of the body within the ``document`` wrapper array.
_ROOT = "$[0]"

_SHORT_INTEGER = r"(?:0|-?[1-9]\d{0,17})(?![\d.eE])"
# Values that round-trip through a variant unchanged: strings, null, booleans, short
# integers, and arrays of unescaped strings or short integers without spaces.
_STABLE_VALUE = rf'["ntf]|{_SHORT_INTEGER}|\[(?:(?:"[^"\\]*+"|{_SHORT_INTEGER}),?)*+\]'


def with_elements(
    responses: DataFrame,
    element_type: str,
    member: str | None = None,
    verbatim: Iterable[str] = (),
) -> DataFrame:
    """Parse ``body`` and add the ``is_json``, ``status`` and ``elements`` columns.

    ``elements`` holds the array under the key ``member``, or the top-level array by default. Items
    are cast to the SQL type ``element_type``, whose leaves are strings; values that do not match
    it become null. Fields listed in ``verbatim`` keep their original formatting. The ``document``
    and ``texts`` columns are also added, for use by ``element_texts``.
    """
    elements_sql = (
        f"try_variant_get(document, '{_path(member)}', 'array<{element_type}>')"
    )
    return _parse_bodies(responses, element_type, member, as_text, verbatim).selectExpr(
        "* EXCEPT (exact)",
        "document IS NOT NULL OR exact.is_json AS is_json",
        f"coalesce(try_variant_get(document, '{_ROOT}.status', 'string'), exact.status) AS status",
        f"coalesce({elements_sql}, exact.elements) AS elements",
        "exact.written AS texts",
    )


def element_texts(member: str | None = None) -> Column:
    """Return the JSON text of all elements in one lookup, since each lookup copies the variant."""
    items = F.try_variant_get("document", _path(member), "array<variant>")
    return F.coalesce(F.transform(items, lambda item: F.to_json(item)), "texts")


def with_field_kinds(responses: DataFrame) -> DataFrame:
    """Add ``kinds``: a map of field name to JSON type for each object in the ``body`` array.

    The type is ``null``, ``string``, ``number`` or ``other``. Non-object elements yield null.
    """
    objects_sql = f"try_variant_get(document, '{_ROOT}', 'array<map<string, variant>>')"
    kind_sql = """CASE left(schema_of_variant(value), 3)
                WHEN 'STR' THEN 'string' WHEN 'BIG' THEN 'number' WHEN 'VOI' THEN 'null'
                WHEN 'DEC' THEN 'number' WHEN 'DOU' THEN 'number' ELSE 'other' END"""
    kinds_sql = f"transform({objects_sql}, fields -> transform_values(fields, (name, value) -> {kind_sql}))"
    return _parse_bodies(responses, "map<string, string>", None, as_kind).selectExpr(
        *responses.columns, f"coalesce({kinds_sql}, exact.elements) AS kinds"
    )


def is_blank(body: str) -> Column:
    """Check whether a body is null or contains only JSON whitespace."""
    return F.expr(rf"{body} IS NULL OR {body} RLIKE r'\A[ \t\r\n]*+\z'")


def starts_with_bracket(body: str, bracket: str) -> Column:
    """Check whether the first non-whitespace character of a body is ``bracket``."""
    return F.col(body).rlike(rf"\A\s*+\{bracket}")


def _parse_bodies(
    responses: DataFrame,
    element_type: str,
    member: str | None,
    parse_leaf: Callable,
    verbatim: Iterable[str] = (),
) -> DataFrame:
    """Parse each body into the variant ``document``, falling back to ``exact`` if that is null.

    Spark ignores trailing content after the first complete JSON value. To detect it, the body is
    wrapped as ``[body, hash]``: trailing content either invalidates the array or shifts the hash.
    Each step is a separate column so that Spark evaluates it only once.
    """
    body = F.col("body")
    is_variant_safe = F.octet_length(body) <= _VARIANT_BODY_BYTES
    if key_pattern := "|".join(map(_build_json_key_pattern, verbatim)):
        lossy_pattern = rf'"\s*+:\s*+(?!{_STABLE_VALUE})'
        # The first regex is much cheaper and short-circuits the check for most bodies.
        is_variant_safe &= ~(
            body.rlike(lossy_pattern) & body.rlike(f'"(?:{key_pattern}){lossy_pattern}')
        )

    result_schema = DataType.fromDDL(
        f"is_json boolean, status string, elements array<{element_type}>, written array<string>"
    )
    arrow_type = to_arrow_type(result_schema)

    @F.arrow_udf(result_schema)
    def parse_exact_json(bodies: pa.Array) -> pa.Array:
        item_type = arrow_type.field("elements").type.value_type
        payloads = (
            payload.as_py() or b"" for payload in bodies.cast(pa.large_binary())
        )
        texts = (payload.decode(errors="replace") for payload in payloads)
        return pa.array(
            [parse_json_list(text, member, item_type, parse_leaf) for text in texts],
            arrow_type,
        )

    return (
        responses.withColumn("_text", F.when(is_variant_safe, body))
        .selectExpr("*", "CAST(xxhash64(_text) AS STRING) AS _hash")
        .selectExpr("*", "try_parse_json(concat('[', _text, ',', _hash, ']')) AS _list")
        .selectExpr(
            "* EXCEPT (_text, _hash, _list)",
            "IF(try_variant_get(_list, '$[1]', 'string') = _hash, _list, NULL) AS document",
        )
        .withColumn("exact", parse_exact_json(F.when(F.isnull("document"), body)))
    )


def _path(member: str | None) -> str:
    return f"{_ROOT}.{member}" if member else _ROOT


def _build_json_key_pattern(name: str) -> str:
    return "".join(rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in name)
