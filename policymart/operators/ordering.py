"""Skew-aware window functions that avoid processing a whole hot key or table in one task.

A hot key's rows are range-partitioned into slices, and the window is evaluated within each slice.
State from the key's other slices, such as their row count or last value, comes from one summary
row per slice. A table without hot keys uses a regular window.

    timeline = Ordering.of(events, keys=["policy_id"], order=["event_timestamp", "event_sk"])
    timeline.scan(events, previous_type=previous("event_type"), earlier_events=count_before())
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from policymart.functions.aggregates import first_known, last_known
from policymart.operators import skew
from policymart.operators.joins import Bucketing, is_tiny, null_safe_join
from policymart.scratch import materialize

Order = Sequence[Column | str]


@dataclass(frozen=True)
class RunningAggregate:
    """A window function over ``value`` that can be evaluated slice by slice.

    ``over(value, window)`` is the window expression, and ``summarise(value, order)`` aggregates a
    slice to one value. ``over`` runs both within each slice and across a key's summaries, and
    ``combine(within, across)`` merges the two. ``across`` is null for a key that was not split.
    """

    value: Column | str
    over: Callable[[Column | str, WindowSpec], Column]
    summarise: Callable[[Column | str, Order], Column]
    combine: Callable[[Column, Column], Column]


def previous(value: Column | str) -> RunningAggregate:
    """Return the last non-null ``value`` in the key's preceding rows."""
    return RunningAggregate(
        value,
        over=lambda column, window: F.last(column, ignorenulls=True).over(
            _earlier(window)
        ),
        summarise=last_known,
        combine=F.coalesce,
    )


def following(value: Column | str) -> RunningAggregate:
    """Return ``value`` from the key's next row. ``value`` must be non-null on every row."""
    return RunningAggregate(
        value,
        over=lambda column, window: F.lead(column).over(window),
        summarise=first_known,
        combine=F.coalesce,
    )


def max_before(value: Column | str) -> RunningAggregate:
    """Return the maximum ``value`` over the key's preceding rows."""
    return RunningAggregate(
        value,
        over=lambda column, window: F.max(column).over(_earlier(window)),
        summarise=lambda column, _order: F.max(column),
        combine=F.greatest,
    )


def sum_before(value: Column | str) -> RunningAggregate:
    """Sum ``value`` over the key's preceding rows, giving 0 if there are none."""
    return RunningAggregate(
        value,
        over=lambda column, window: F.zeroifnull(F.sum(column).over(_earlier(window))),
        summarise=lambda column, _order: F.sum(column),
        combine=lambda within, across: within + F.zeroifnull(across),
    )


def count_before() -> RunningAggregate:
    """Count the key's preceding rows."""
    return sum_before(F.lit(1))


def total(value: Column | str) -> RunningAggregate:
    """Sum ``value`` over all of the key's rows."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return RunningAggregate(
        value,
        over=lambda column, window: F.sum(column).over(
            window.rowsBetween(*unbounded_frame)
        ),
        summarise=lambda column, _order: F.sum(column),
        combine=lambda within, across: F.coalesce(across, within),
    )


class Ordering:
    """An ascending sort order within each key, with the range boundaries that split hot keys."""

    def __init__(
        self, keys: Sequence[str], order: Order, distribution: skew.KeyDistribution
    ) -> None:
        self._keys = list(keys)
        self._order = list(order)
        self._spread = distribution
        self._slice = f"_slice_{uuid.uuid4().hex[:8]}"

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Order,
        row_id: Sequence[str] = (),
    ) -> "Ordering":
        """Sample ``df`` to choose boundaries, which also apply to any subset or aggregate of it."""
        if is_tiny(df):
            return cls(keys, order, skew.KeyDistribution({}, []))
        return cls(keys, order, skew.estimate_key_distribution(df, keys, order, row_id))

    def slices(self) -> Bucketing:
        """Return the slices as buckets. Rows partitioned by them need no shuffle in `scan`."""
        slice_keys = [*self._keys, self._slice]
        return Bucketing(
            self._slice, self._with_slice, lambda df: df.repartition(*slice_keys)
        )

    def stored(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` if there are hot keys, since scans would otherwise recompute it.

        Select only the required columns first.
        """
        return materialize(self._with_slice(df), "sliced") if self._spread.cuts else df

    def scan(
        self,
        df: DataFrame,
        summarise_from: DataFrame | None = None,
        **aggregates: RunningAggregate,
    ) -> DataFrame:
        """Add one column for each running aggregate.

        The result may include a slice ID column. Passing it to the next scan of the same ordering
        avoids another shuffle. ``summarise_from`` is a DataFrame with the same rows that is cheaper
        to read and has the columns used by the sort order and the aggregates.
        """
        if not self._spread.cuts:
            return self._within(df, self._keys, aggregates)

        sliced_df = self._with_slice(df)
        slice_keys = [*self._keys, self._slice]
        within_df = self._within(sliced_df, slice_keys, aggregates)
        summary_input_df = (
            sliced_df if summarise_from is None else self._with_slice(summarise_from)
        )
        across_df = F.broadcast(self._across(summary_input_df, aggregates))
        combined_cols = {
            name: aggregate.combine(F.col(name), F.col("_across")[name])
            for name, aggregate in aggregates.items()
        }
        joined_df = null_safe_join(within_df, across_df, slice_keys, "left")
        return joined_df.withColumns(combined_cols).drop("_across")

    def _across(
        self, sliced_df: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """For each slice of a hot key, compute the contribution of the key's other slices.

        The result has at most ``2 * skew.MAX_SLICES`` rows, regardless of input size.
        """
        key_window = Window.partitionBy(*self._keys).orderBy(self._slice)
        summaries, contributions = [], []
        for name, aggregate in aggregates.items():
            summaries.append(
                aggregate.summarise(aggregate.value, self._order).alias(name)
            )
            contributions.append(aggregate.over(name, key_window).alias(name))
        return (
            sliced_df.filter(skew.has_hash_in(self._keys, self._spread.hot_slices))
            .groupBy(*self._keys, self._slice)
            .agg(*summaries)
            .select(*self._keys, self._slice, F.struct(*contributions).alias("_across"))
        )

    def _within(
        self,
        df: DataFrame,
        partition_cols: Sequence[str],
        aggregates: dict[str, RunningAggregate],
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*self._order)
        window_cols = {
            name: aggregate.over(aggregate.value, window)
            for name, aggregate in aggregates.items()
        }
        return df.withColumns(window_cols)

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add each row's slice ID: the number of range boundaries at or below its sort key.

        Uses a binary search in which each step is one projection and adds one bit to the ID. The
        ID depends only on the row, so a task retried after executor loss assigns the same slices.
        """
        if self._slice in df.columns:
            return df
        boundaries = self._spread.cuts
        sort_key = skew.sort_key(self._keys, self._order)
        df = df.withColumns({"_point": sort_key, self._slice: F.lit(0)})
        boundary_schema = ArrayType(df.schema["_point"].dataType)
        slice_id = F.col(self._slice)
        for level in reversed(range(len(boundaries).bit_length())):
            candidates = ",".join(boundaries[2**level - 1 :: 2 ** (level + 1)])
            boundary = F.get(
                F.from_json(
                    F.lit(f"[{candidates}]"), boundary_schema, skew.BOUNDARY_FORMAT
                ),
                slice_id,
            )
            next_bit = F.when(boundary <= F.col("_point"), 1).otherwise(0)
            df = df.withColumn(self._slice, slice_id * 2 + next_bit)
        return df.drop("_point")


def _earlier(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
