"""Column expressions that several corpus operators share."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of ``key`` as text leaves the remainder ``fold``. Null is in no fold."""
    return (F.crc32(F.col(key).cast("string")) % folds).eqNullSafe(fold)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once.

    An expression that is used inside an array function is otherwise computed for every element.
    """
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def constant(value: list | dict, data_type: str) -> Column:
    """A nested literal, which the optimizer folds before any task starts."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
