"""Exact quantiles for groups of any size.

Spark's ``median`` and ``percentile`` hold a group's distinct values in a single task's memory.
This module builds a histogram first and finds the target ranks from its cumulative counts.
"""

import math
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policymart.operators import joins
from policymart.operators.joins import lookup
from policymart.operators.ordering import Ordering, sum_before, total
from policymart.scratch import materialize

# Quantiles can first be narrowed down to log-scale bands (histogram bins) about 6% wide. At this
# resolution all finite doubles fall into fewer than 23,000 bands.
_BANDS_PER_LOG_UNIT = 16


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    weight: str | None = None,
    stored: bool = False,
) -> DataFrame:
    """Compute ``row_count`` and one column for each named quantile of ``value``, per key.

    Quantiles use linear interpolation. Rows with a null value count only towards ``row_count``,
    and an all-null group has null quantiles. If ``df`` is pre-aggregated, ``weight`` names the
    column holding each row's frequency.

    Set ``stored`` for materialized input: it is scanned twice so that only values near the
    quantiles are shuffled.
    """
    count = F.sum(weight) if weight else F.count("*")
    if stored and keys and not joins.is_tiny(df):
        df = _collapse_tails(df, keys, value, quantiles.values(), count)
    histogram_df = materialize(
        df.groupBy(*keys, value)
        .agg(count.alias("_rows"))
        .withColumn("_count", F.when(F.isnotnull(value), F.col("_rows")).otherwise(0)),
        "value-counts",
    )
    ranked_df = Ordering.of(histogram_df, keys, [value]).scan(
        histogram_df, _below=sum_before("_count"), _size=total("_count")
    )
    return ranked_df.groupBy(*keys).agg(
        F.sum("_rows").alias("row_count"),
        *(
            _quantile(value, fraction).alias(name)
            for name, fraction in quantiles.items()
        ),
    )


def trailing_median(
    df: DataFrame, keys: Sequence[str], day: str, value: str, days: int
) -> DataFrame:
    """Compute ``row_count`` and the exact ``median`` over a trailing window of ``days`` days.

    Returns one row for each key and day in the input. Exploding every value into every window that
    contains it would multiply the data by ``days``, so only per-band counts are exploded. These
    identify the band containing each window's median, and only its values are joined and ranked.
    """
    band = _band(value)
    histogram_df = materialize(
        df.groupBy(*keys, day, value)
        .agg(F.count("*").alias("_count"))
        .withColumn("_band", band),
        "daily-values",
    )
    lags = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_lag")
    period_keys = [*keys, "_last_day"]

    period_bands_df = (
        histogram_df.groupBy(*keys, day, "_band")
        .agg(F.sum("_count").alias("_rows"))
        .select("*", lags)
        .groupBy(*keys, F.date_add(day, "_lag").alias("_last_day"), "_band")
        .agg(F.sum("_rows").alias("_rows"), F.min("_lag").alias("_lag"))
    )
    median_bands_df = _find_median_bands(period_bands_df, period_keys).select("*", lags)
    target_bands_df = materialize(
        median_bands_df.withColumn(day, F.date_sub("_last_day", "_lag")), "bands"
    )
    candidates_df = materialize(
        lookup(histogram_df, target_bands_df, [*keys, day, "_band"], "inner")
        .groupBy(*period_keys, "row_count", "_size", "_skipped", value)
        .agg(F.sum("_count").alias("_count")),
        "median-candidates",
    )
    ranked_df = Ordering.of(candidates_df, period_keys, [value]).scan(
        candidates_df, _below=sum_before("_count")
    )
    return (
        ranked_df.withColumn("_below", F.col("_below") + F.col("_skipped"))
        .groupBy(*keys, F.col("_last_day").alias(day), "row_count")
        .agg(_quantile(value, 0.5).alias("median"))
    )


def _band(value: Column | str) -> Column:
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT)


def _collapse_tails(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: Collection[float],
    count: Column,
) -> DataFrame:
    """Replace values below and above a key's quantile bands with -inf and +inf.

    No rows are dropped, so the target ranks keep their values, but each tail becomes a single
    histogram entry. Returns ``df`` unchanged if the per-key bounds are too large to broadcast.
    """
    # NaN sorts after every number.
    band = _band(F.nanvl(value, F.lit(math.inf)))
    key_window = Window.partitionBy(*keys)
    count_below = F.sum("_count").over(key_window.orderBy("_band")) - F.col("_count")
    bounds_df = materialize(
        df.filter(F.isnotnull(value))
        .groupBy(*keys, band.alias("_band"))
        .agg(count.alias("_count"))
        .withColumns({"_below": count_below, "_size": F.sum("_count").over(key_window)})
        .filter(
            _contains_rank(F.floor(_place(min(fractions))))
            | _contains_rank(F.ceil(_place(max(fractions))))
        )
        .groupBy(*keys)
        .agg(F.min("_band").alias("_first"), F.max("_band").alias("_last")),
        "bands",
    )
    if not joins.fits_in(bounds_df, joins.BROADCAST_LIMIT_BYTES):
        return df
    tail_value = F.when(band < F.col("_first"), -math.inf).when(
        band > F.col("_last"), math.inf
    )
    with_bounds_df = joins.null_safe_join(df, F.broadcast(bounds_df), keys, "left")
    return with_bounds_df.withColumn(value, F.coalesce(tail_value, value)).select(
        *df.columns
    )


def _find_median_bands(
    period_bands_df: DataFrame, period_keys: Sequence[str]
) -> DataFrame:
    """Return the one or two bands around each period's median and the count of values below them.

    Periods with no rows on their last day are excluded. An all-null period keeps its null band.
    """
    period_window = Window.partitionBy(*period_keys)
    non_null_count = F.when(F.isnotnull("_band"), F.col("_rows")).otherwise(0)
    ranked_df = period_bands_df.withColumns(
        {
            "_count": non_null_count,
            "_below": F.sum(non_null_count).over(period_window.orderBy("_band"))
            - non_null_count,
            "_size": F.sum(non_null_count).over(period_window),
            "row_count": F.sum("_rows").over(period_window),
            "_lag": F.min("_lag").over(period_window),
        }
    )
    rank = _place(0.5)
    is_median_band = (
        _contains_rank(F.floor(rank))
        | _contains_rank(F.ceil(rank))
        | (F.col("_size") == 0)
    )
    return ranked_df.filter(is_median_band & (F.col("_lag") == 0)).select(
        *period_keys,
        "_band",
        "row_count",
        "_size",
        F.min("_below").over(period_window).alias("_skipped"),
    )


def _quantile(value: str, fraction: float) -> Column:
    """Build an aggregate that interpolates a quantile from ``_below``, ``_count`` and ``_size``."""
    rank = _place(fraction)
    low = F.max(F.when(_contains_rank(F.floor(rank)), F.col(value)))
    high = F.max(F.when(_contains_rank(F.ceil(rank)), F.col(value)))
    weight = F.max(rank - F.floor(rank))
    return F.when(low == high, low).otherwise(low * (1 - weight) + high * weight)


def _place(fraction: float) -> Column:
    return (F.col("_size") - 1) * fraction


def _contains_rank(rank: Column) -> Column:
    return (F.col("_below") <= rank) & (rank < F.col("_below") + F.col("_count"))
