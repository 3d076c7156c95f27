"""Small helpers for writing column expressions."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    isnotnull,
    lit,
    transform,
    when,
)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where all the given columns are non-null."""
    return all_of(isnotnull(column) for column in columns)


def matching_labels(conditions: dict[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact over the full 64-bit range."""
    return call_function("div", dividend, lit(divisor))


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating an expensive ``expr`` once even if ``func`` reuses it."""
    return transform(array(expr), func)[0]
