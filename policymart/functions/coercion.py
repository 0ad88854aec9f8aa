"""Parse strings into timestamps and numbers, returning null for invalid input.

Spark's casts are too lenient for a source feed: they parse ``10:00:00`` as a time on the current
date and ``12d`` as 12. Each cast is therefore guarded by a regex of the accepted formats.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_SECONDS = r":\d\d(?:\.\d{1,9})?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_FULL_TIMESTAMP = rf"\A{_DATE}[T ]\d\d:\d\d{_SECONDS}{_ZONE}\z"
_ANY_TIMESTAMP = rf"\A *({_DATE})(?:[T ](\d\d:\d\d)({_SECONDS})?({_ZONE})?)? *\z"

_DECIMAL = r"\A *+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 date or timestamp. The time defaults to midnight and the zone to UTC."""

    def get_group(group: int, default: str) -> Column:
        extracted = F.regexp_extract(text, _ANY_TIMESTAMP, group)
        return F.regexp_replace(extracted, r"\A\z", default)

    day = F.regexp_extract(text, _ANY_TIMESTAMP, 1)
    normalized = F.concat(
        day, F.lit("T"), get_group(2, "00:00"), get_group(3, ":00"), get_group(4, "Z")
    )
    return (
        F.when(text.rlike(_FULL_TIMESTAMP), text)
        .when(text.rlike(_ANY_TIMESTAMP), normalized)
        .try_cast("timestamp")
    )


def parse_number(text: Column) -> Column:
    """Parse decimal notation, with an optional exponent, as a finite double."""
    return finite_or_null(F.when(text.rlike(_DECIMAL), text).try_cast("double"))


def finite_or_null(number: Column) -> Column:
    """Cast a number to double, replacing NaN and infinite values with null."""
    without_inf = F.nullif(
        F.nullif(number.cast("double"), F.lit(math.inf)), F.lit(-math.inf)
    )
    return F.nanvl(without_inf, F.lit(None).cast("double"))
