"""Helpers for building test DataFrames and comparing results."""

import io
import math
import os
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shopledger.operators.order_facts import CRM_TABLES, Crm, created_between
from shopledger.schemas import INPUTS, Columns, to_ddl

# Disable partition coalescing and auto-broadcast joins so small tables execute like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Maps each Spark type to its Arrow type and a converter for test values given as strings.
_TYPES = {
    "string": (pa.string(), str),
    "bigint": (pa.int64(), int),
    "int": (pa.int32(), int),
    "double": (pa.float64(), float),
    "boolean": (pa.bool_(), bool),
    "date": (pa.date32(), lambda value: date.fromisoformat(str(value))),
    "timestamp_ntz": (
        pa.timestamp("us"),
        lambda value: datetime.fromisoformat(str(value)),
    ),
    "decimal(18,2)": (pa.decimal128(18, 2), lambda value: Decimal(str(value))),
}
_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(columns: Columns, rows: Iterable) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    rows = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    arrays = {}
    for name, dtype in columns.items():
        arrow_type, convert = _TYPES[dtype]
        values = (row.get(name) for row in rows)
        arrays[name] = pa.array(
            [None if v is None else convert(v) for v in values], arrow_type
        )
    return pa.table(arrays)


def make_df(spark: SparkSession, columns: Columns | str, rows: Iterable) -> DataFrame:
    """Create a DataFrame with the given schema or the schema of the named input table."""
    columns = INPUTS[columns] if isinstance(columns, str) else columns
    return spark.createDataFrame(make_arrow_table(columns, rows), to_ddl(columns))


def make_crm_source(spark: SparkSession, **rows: Iterable):
    """Create a CRM source from rows keyed by table role, such as ``orders=[...]``."""
    tables = {
        role: make_df(spark, table, rows.get(role, []))
        for role, table in CRM_TABLES.items()
    }

    def read_crm(
        first=datetime.min, last=datetime.max, lines: DataFrame | None = None
    ) -> Crm:
        orders = tables["orders"].filter(created_between(first, last))
        return Crm(**{**tables, "orders": orders, "lines": lines or tables["lines"]})

    return read_crm


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values, with nulls last."""

    def sort_key(row: tuple) -> list:
        return [(value is None, value) for value in row if not isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((result.selectExpr(*columns) if columns else result).collect())


def collect_values(result: DataFrame, column: str) -> list:
    return [value for (value,) in rows_of(result, column)]


def get_query_plan(result: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        result.explain("formatted")
    return buffer.getvalue()


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``input_dir``."""
    connection = duckdb.connect()
    for table in INPUTS:
        path = os.path.join(input_dir, f"{table}.parquet")
        connection.read_parquet(
            f"{path}/*.parquet" if os.path.isdir(path) else path
        ).to_view(table)
    return connection


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order: floats within a tolerance, other values exactly."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, query: str, input_dir: str) -> int:
    """Assert that a result's schema and rows match a DuckDB query, and return the row count."""
    with connect_duckdb(input_dir) as connection:
        expected = connection.sql(query)
        dtypes = [str(dtype).lower() for dtype in expected.types]
        columns = list(
            zip(expected.columns, (_SPARK_TYPE_NAMES.get(t, t) for t in dtypes))
        )
        assert result.dtypes == columns, f"{result.dtypes} != {columns}"
        rows = expected.fetchall()
    assert_same_rows(result.collect(), rows)
    return len(rows)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
