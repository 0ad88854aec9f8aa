"""Ordered aggregates. Unlike windows, they pre-aggregate before the shuffle and tolerate skew."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_known(value: Column | str, order: Sequence[Column | str]) -> Column:
    """Return the group's first non-null ``value``, sorted by ``order``."""
    return F.min(_with_sort_key(value, order))["_value"]


def first_known_per_column(
    columns: Sequence[str], order: Sequence[str]
) -> list[Column]:
    """Compute `first_known` for multiple columns.

    Assumes that rows with the same non-null ``order`` key are duplicates. Rows without nulls share
    a single min aggregate, so their sort key is shuffled once rather than once per column.
    """
    is_complete = reduce(operator.and_, map(F.isnotnull, [*order, *columns]))
    first_complete = F.min(F.when(is_complete, F.struct(*order, *columns)))

    def first_non_null(name: str) -> Column:
        candidate = _with_sort_key(
            first_complete[name], [first_complete[c].alias(c) for c in order]
        )
        return F.least(
            candidate, F.min(_with_sort_key(F.when(~is_complete, F.col(name)), order))
        )["_value"]

    return [first_non_null(name).alias(name) for name in columns]


def last_known(value: Column | str, order: Sequence[Column | str]) -> Column:
    """Return the group's last non-null ``value``, sorted by ``order``."""
    return F.max(_with_sort_key(value, order))["_value"]


def _with_sort_key(value: Column | str, order: Sequence[Column | str]) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return F.when(value.isNotNull(), F.struct(*order, value.alias("_value")))
