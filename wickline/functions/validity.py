"""Validation predicates for numbers, bars and scores.

Spark sorts NaN above infinity, so an upper bound excludes both. The predicates return null for
null input, which a filter treats as false.
"""

import math
import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.schemas import PRICES


def is_finite(value: Column) -> Column:
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: Column) -> Column:
    """Check that the value is finite and greater than 0."""
    return (value > 0) & (value < math.inf)


def is_probability(value: Column) -> Column:
    return value.between(0, 1)


def first_failed_check(checks: dict[str, Column]) -> Column:
    """Return the name of the first check that is false or null, or null if all pass."""
    return F.coalesce(
        *(F.when(~check.eqNullSafe(True), name) for name, check in checks.items())
    )


def _bar_checks(get_field: Callable[[str], Column]) -> dict[str, Column]:
    volume = get_field("volume")
    price_checks = {f"bad_{name}": is_positive(get_field(name)) for name in PRICES}
    return {**price_checks, "bad_volume": (volume >= 0) & (volume < math.inf)}


def is_valid_bar(bar: Column | None = None) -> Column:
    """Check the row or `bar` struct for finite positive prices and finite non-negative volume."""
    return reduce(
        operator.and_, _bar_checks(F.col if bar is None else bar.getField).values()
    )


def invalid_bar_reason() -> Column:
    """Return the reason a bar fails validation, such as `bad_close`, or null if it is valid."""
    return first_failed_check(_bar_checks(F.col))
