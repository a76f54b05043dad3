"""Helpers for composing column expressions."""

import json
import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, from_json, lit, transform


def array_literal(values: list, data_type: str) -> Column:
    """Convert a nested Python list of any size to a single literal."""
    return from_json(lit(json.dumps(values, separators=(",", ":"))), data_type)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it inside a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    conditions = list(conditions)
    return reduce(operator.or_, conditions) if conditions else lit(False)


def quoted_column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
