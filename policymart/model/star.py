"""Star schema: four dimensions and the event fact table.

Surrogate keys are consecutive and start at 1. They follow natural-key order for dimension members
and input order for events, and do not depend on how the input is partitioned.
"""

import operator
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policymart.functions.aggregates import first_known_per_column
from policymart.functions.dates import utc_date
from policymart.model.events import INPUT_ORDER, POLICY_ATTRIBUTES
from policymart.operators import joins
from policymart.operators.bitmaps import build_bitmap, mark_present
from policymart.operators.frames import union_labelled
from policymart.operators.joins import lookup, null_safe_join
from policymart.operators.numbering import (
    Numbering,
    nulls_last,
    number_rows,
    numbering_by_position,
)
from policymart.schemas import FACT, TABLE_SCHEMAS
from policymart.scratch import materialize

_MEMBER_KEY_COLUMNS = ("dimension", "natural_key", "brand")
_LINE_BITS = 32


@dataclass(frozen=True)
class Dimension:
    """Specification for deriving a dimension from clean events.

    Each column in ``attributes`` independently takes the member's first non-null value in input
    order. ``keeps_nulls`` controls whether natural keys containing nulls are included as members.
    """

    natural_key: tuple[str, ...]
    surrogate_key: str
    attributes: tuple[str, ...] = ()
    keeps_nulls: bool = False

    def members(self, events: DataFrame) -> DataFrame:
        """Return one row per dimension member, without a surrogate key."""
        if not self.keeps_nulls:
            events = events.dropna(subset=list(self.natural_key))
        if not self.attributes:
            return events.select(*self.natural_key).distinct()
        first_non_null_aggs = first_known_per_column(self.attributes, INPUT_ORDER)
        return events.groupBy(*self.natural_key).agg(*first_non_null_aggs)

    def build(self, events: DataFrame, stored: bool = False) -> DataFrame:
        """Build the full dimension. For ``stored`` events, trade extra scans for less shuffling."""
        if stored and self.attributes and not joins.is_tiny(events):
            events = self._attribute_sources(events)
        return self.numbered(self.members(events))

    def build_keys(self, events: DataFrame) -> DataFrame:
        """Build only the key columns, materialized so that lookups have a size estimate."""
        return materialize(replace(self, attributes=()).build(events), "member-keys")

    def additions(self, events: DataFrame, stored: DataFrame, after: int) -> DataFrame:
        """Return members missing from ``stored``, with surrogate keys starting at ``after + 1``."""
        # Force a sort-merge join: sorted keys compress so well that Spark would broadcast millions.
        existing_keys = stored.select(*self.natural_key).hint("merge")
        new_members = null_safe_join(
            self.members(events), existing_keys, self.natural_key, "anti"
        )
        return self.numbered(new_members, after)

    def numbered(self, members: DataFrame, after: int = 0) -> DataFrame:
        """Assign surrogate keys to ``members``, starting at ``after + 1``."""
        materialized = materialize(members, "members")
        return number_rows(
            materialized, nulls_last(*self.natural_key), self.surrogate_key, after
        )

    def _attribute_sources(self, events: DataFrame) -> DataFrame:
        """Keep each member's first complete event and all events that have a null attribute.

        Later complete events cannot contribute a value, and finding them only shuffles the key and
        a position. All events are kept if the file list or the bitmap is too large to broadcast.
        """
        file_col, line_col = INPUT_ORDER
        files = materialize(events.select(file_col).distinct(), "files")
        if not joins.fits_in(files, joins.BROADCAST_LIMIT_BYTES):
            return events
        file_ranks = materialize(number_rows(files, [file_col], "_rank"), "file-ranks")
        # Clamp out-of-range lines to the file's first or last position; ties only keep extra rows.
        clamped_line = F.least(F.greatest(line_col, F.lit(0)), F.lit(2**_LINE_BITS - 1))
        ranked = null_safe_join(events, F.broadcast(file_ranks), [file_col], "left")
        with_position = ranked.withColumn(
            "_place", F.shiftleft("_rank", _LINE_BITS) + clamped_line
        )
        is_complete = reduce(operator.and_, map(F.isnotnull, self.attributes))
        complete_by_key = with_position.filter(is_complete).groupBy(*self.natural_key)
        bitmap = build_bitmap(
            complete_by_key.agg(F.min("_place").alias("_place")), "_place"
        )
        if not joins.fits_in(bitmap, joins.BROADCAST_LIMIT_BYTES):
            return events
        flagged = mark_present(with_position, "_place", bitmap, "_first")
        return flagged.filter(F.col("_first") | ~is_complete).select(*events.columns)


DIMENSIONS = {
    "dim_customer": Dimension(("customer_id",), "customer_sk"),
    "dim_product": Dimension(("product_type", "brand"), "product_sk", keeps_nulls=True),
    "dim_region": Dimension(("region",), "region_sk"),
    "dim_policy": Dimension(("policy_id",), "policy_sk", attributes=POLICY_ATTRIBUTES),
}


class FactRows(NamedTuple):
    """Fact table rows, and whether they are ``clustered`` in contiguous ``event_sk`` ranges."""

    rows: DataFrame
    clustered: bool


def get_max_key(table: DataFrame, key: str) -> int:
    """Return the maximum surrogate key, or 0 for an empty table."""
    return table.agg(F.max(key)).first()[0] or 0


def event_numbering(events: DataFrame, after: int = 0) -> Numbering:
    """Build the ``event_sk`` numbering for clean events, starting at ``after + 1``."""
    return numbering_by_position(events, *INPUT_ORDER, "event_sk", after)


def assign_event_keys(events: DataFrame) -> DataFrame:
    """Add the ``event_sk`` surrogate key to clean events."""
    return event_numbering(events).add(events)


def attach_keys(events: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Look up each dimension's surrogate key by the event's own values; null if unmatched."""
    keyed = events
    for name, table in dimensions.items():
        natural_key = DIMENSIONS[name].natural_key
        keys = table.select(*natural_key, DIMENSIONS[name].surrogate_key)
        keyed = lookup(keyed, keys, natural_key, row_id=INPUT_ORDER, sample_from=events)
    return keyed


def build_fact(
    events: DataFrame, numbering: Numbering, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Build one fact row per event, with ``source_pos`` as an extra last column."""
    return fact_rows(events, numbering, dimensions).rows


def fact_rows(
    events: DataFrame, numbering: Numbering, dimensions: Mapping[str, DataFrame]
) -> FactRows:
    """Build the rows for `build_fact`, shuffling full event rows at most once.

    The same shuffle is used to join all dimensions too large to broadcast, number the events and
    cluster them for storage. Other dimensions are broadcast-joined afterwards, except tiny ones,
    which are joined first so that surrogate keys replace their longer natural keys in the shuffle.
    """
    small, large = {}, {}
    for name, table in dimensions.items():
        key = DIMENSIONS[name].surrogate_key
        members = table.select(*DIMENSIONS[name].natural_key, key)
        (small if joins.fits_in(members, joins.BROADCAST_LIMIT_BYTES) else large)[
            key
        ] = members
    keyed, tiny = events, {}
    if large:
        tiny = {
            key: members for key, members in small.items() if joins.is_tiny(members)
        }
        joined = joins.lookup_in_runs(
            _compact_events(events, tiny), large, numbering.runs
        )
        keyed = _expand_events(joined, tiny)
    keyed = numbering.add(keyed)
    for key, members in small.items():
        if key not in tiny:
            keyed = null_safe_join(
                keyed, F.broadcast(members), members.drop(key).columns, "left"
            )
    fact = keyed.select(*TABLE_SCHEMAS[FACT].names, "source_pos")
    return FactRows(fact, clustered=numbering.clusters or bool(large))


def list_dimension_keys(
    dimensions: Mapping[str, DataFrame], key_name: str
) -> DataFrame:
    """List each member's ``dimension``, ``natural_key``, product ``brand`` and surrogate key."""

    def select_keys(name: str) -> DataFrame:
        first, *rest = DIMENSIONS[name].natural_key
        key = F.col(DIMENSIONS[name].surrogate_key).alias(key_name)
        return dimensions[name].select(F.col(first).alias("natural_key"), *rest, key)

    members = union_labelled(
        {name: select_keys(name) for name in DIMENSIONS}, "dimension"
    )
    return members.select(*_MEMBER_KEY_COLUMNS, key_name)


def build_key_crosswalk(
    old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]
) -> DataFrame:
    """Map surrogate keys between two dimension builds, with null where a member is absent."""
    return null_safe_join(
        list_dimension_keys(old, "old_sk"),
        list_dimension_keys(new, "new_sk"),
        _MEMBER_KEY_COLUMNS,
        "full",
    )


def _compact_events(
    events: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Add surrogate keys, null out the natural keys that matched, and drop ``event_date``."""
    for key, members in dimensions.items():
        natural_key = members.drop(key).columns
        keyed = null_safe_join(events, F.broadcast(members), natural_key, "left")
        events = keyed.withColumns(
            {col: F.when(F.isnull(key), F.col(col)) for col in natural_key}
        )
    return events.drop("event_date")


def _expand_events(events: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Restore the natural keys and date removed by `_compact_events`, keeping surrogate keys."""
    for key, members in dimensions.items():
        natural_key = members.drop(key).columns
        dim = F.broadcast(members.select(key, F.struct(*natural_key).alias("_member")))
        restored = {col: F.coalesce(col, F.col("_member")[col]) for col in natural_key}
        events = (
            null_safe_join(events, dim, [key], "left")
            .withColumns(restored)
            .drop("_member")
        )
    return events.withColumn("event_date", utc_date("event_timestamp"))
