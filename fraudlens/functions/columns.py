"""General helpers for building column expressions."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its exact name, quoted so that data-derived names can contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` as a top-level column that is evaluated only once per row.

    Catalyst inlines a column's expression during predicate pushdown, so a parsed column would be
    re-parsed for every reference. Filters on a generator's output are not pushed below it.
    """
    return F.explode(F.array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it while iterating over an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
