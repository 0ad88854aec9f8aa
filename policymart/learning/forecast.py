"""Forecast daily renewal counts.

The full history of daily totals across all products is split into peak days and baseline days.
The baseline is modelled as local trend times yearly seasonality times a day-of-week factor. A peak
is forecast to recur if it fell on the same date in each of at least the last two years. This
captures annual bulk renewals but ignores one-off spikes of duplicates.
"""

from datetime import date, timedelta
from itertools import count, takewhile

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policymart.model.events import RENEWAL, is_event_type
from policymart.operators.joins import null_safe_join
from policymart.scratch import materialize

_MAX_FORECAST_DAYS = 364
# Weights for the trend and product shares decay by a factor of e over this many days.
_MEMORY_DAYS = 180
_SEASON_SMOOTHING_DAYS = 21
_FITTING_PASSES = 4


def forecast_renewals(events: DataFrame, start: date, days: int) -> DataFrame:
    """Return forecast and actual renewals per product for ``days`` days from ``start``.

    Each recently renewed product is allocated its share of the baseline plus its own contribution
    to recurring peaks. Only events before ``start`` are used for fitting. Only the daily totals,
    at most one row per date, are collected to the driver.
    """
    if not 0 < days <= _MAX_FORECAST_DAYS:
        raise ValueError(f"The forecast must cover 1 to {_MAX_FORECAST_DAYS} days")
    day_no = F.datediff("event_date", F.lit(start)).alias("day_no")
    daily_df = materialize(
        events.filter(
            is_event_type(RENEWAL)
            & (F.col("event_date") < start + timedelta(days=days))
        )
        .groupBy(day_no, "product_type")
        .count(),
        "daily-renewals",
    )
    history_df = daily_df.filter(F.col("day_no") < 0)
    totals_by_day = dict(history_df.groupBy("day_no").sum("count").collect())
    totals = np.zeros(-min(totals_by_day, default=-1))
    totals[list(totals_by_day)] = list(totals_by_day.values())

    is_peak = _detect_peaks(totals)
    baseline = _fit_baseline(totals, ~is_peak, days)
    weights = _compute_day_weights(
        totals, is_peak, baseline[: len(totals)], start, days
    )
    weighted_df = history_df.join(
        F.broadcast(events.sparkSession.createDataFrame(weights)), "day_no"
    )
    peaks_df = weighted_df.groupBy(
        "product_type", F.col("recurs_on").alias("day_no")
    ).agg(F.sum(F.col("count") * F.col("in_peak")).alias("peak"))
    forecast_df = (
        weighted_df.groupBy("product_type")
        .agg(
            F.expr("sum(count * in_share)").alias("share"),
            F.max("day_no").alias("last"),
        )
        .filter(F.date_add(F.lit(start), "last") >= F.add_months(F.lit(start), -12))
        .select(
            "*",
            F.posexplode(F.lit(baseline[-days:].tolist())).alias("day_no", "ordinary"),
        )
    )
    for right_df in (peaks_df, daily_df):
        forecast_df = null_safe_join(
            forecast_df, right_df, ["day_no", "product_type"], "left"
        )
    return forecast_df.select(
        F.date_add(F.lit(start), "day_no").alias("event_date"),
        "product_type",
        F.zeroifnull("count").alias("actual_count"),
        (F.col("share") * F.col("ordinary") + F.zeroifnull("peak")).alias(
            "forecast_count"
        ),
    )


def _detect_peaks(totals: np.ndarray) -> np.ndarray:
    """Flag days far above the median for the same weekday within four weeks on either side."""
    padded = np.pad(totals, 28, constant_values=np.nan)
    rolling_median = np.nanmedian(sliding_window_view(padded, 57)[:, ::7], axis=1)
    return totals > 2 * rolling_median + 6 * np.sqrt(rolling_median + 1)


def _fit_baseline(totals: np.ndarray, is_baseline: np.ndarray, days: int) -> np.ndarray:
    """Backfit the components and return expected totals for the history plus ``days`` more days."""
    mask = np.pad(is_baseline * 1.0, (0, days))
    counts = np.pad(totals * is_baseline, (0, days))
    weekday = np.arange(len(mask)) % 7
    day_of_year = (np.arange(len(mask)) % 365.25).astype(int) % 365
    trend = yearly = np.ones(len(mask))

    def smooth_by_day_of_year(values: np.ndarray) -> np.ndarray:
        wrapped = np.pad(
            np.bincount(day_of_year, values, 365), _SEASON_SMOOTHING_DAYS // 2, "wrap"
        )
        # Add a pseudocount of one renewal per day to avoid overfitting seasonality to sparse data.
        return np.convolve(wrapped + 1, np.ones(_SEASON_SMOOTHING_DAYS), "valid")[
            day_of_year
        ]

    for _ in range(_FITTING_PASSES):
        weekly = _safe_divide(
            np.bincount(weekday, counts), np.bincount(weekday, mask * trend * yearly)
        )
        trend = _fit_local_linear_trend(counts, mask * yearly * weekly[weekday])
        yearly = smooth_by_day_of_year(counts) / smooth_by_day_of_year(
            mask * trend * weekly[weekday]
        )
    return trend * yearly * weekly[weekday]


def _fit_local_linear_trend(counts: np.ndarray, exposure: np.ndarray) -> np.ndarray:
    """Estimate each day's count per unit of exposure using local linear regression."""
    distance = np.arange(-8 * _MEMORY_DAYS, 8 * _MEMORY_DAYS + 1) / _MEMORY_DAYS

    def moment(values: np.ndarray, power: int) -> np.ndarray:
        kernel = np.exp(-np.abs(distance)) * distance**power
        return np.correlate(np.pad(values, len(distance) // 2), kernel)

    total_weight = moment(exposure, 0)
    weighted_count = moment(counts, 0)
    mean_offset = _safe_divide(moment(exposure, 1), total_weight)
    # A small ridge penalty shrinks the slope when only a few days have data.
    sum_squares = (
        moment(exposure, 2) - total_weight * mean_offset**2 + 0.01 * total_weight
    )
    slope = _safe_divide(moment(counts, 1) - weighted_count * mean_offset, sum_squares)
    return np.maximum(
        _safe_divide(weighted_count, total_weight) - slope * mean_offset, 0
    )


def _compute_day_weights(
    totals: np.ndarray,
    is_peak: np.ndarray,
    baseline: np.ndarray,
    start: date,
    days: int,
) -> pa.Table:
    """Compute each historical day's per-renewal weights for product shares and recurring peaks."""
    day_no = np.arange(-len(totals), 0, dtype=np.int32)
    recency_weight = np.exp(day_no / _MEMORY_DAYS) * ~is_peak
    recurs_on = np.full(len(totals), -1, np.int32)
    peak_weight = np.zeros(len(totals))
    peak_days = {
        (start + timedelta(days=int(d))).timetuple()[:3]: d for d in day_no[is_peak]
    }
    for days_ahead in range(days):
        year, *month_day = (start + timedelta(days=days_ahead)).timetuple()[:3]
        peak_idx = list(
            takewhile(
                bool, (peak_days.get((year - lag, *month_day)) for lag in count(1))
            )
        )
        if len(peak_idx) > 1:
            recurs_on[peak_idx] = days_ahead
            peak_weight[peak_idx] = np.maximum(
                1 - baseline[peak_idx] / totals[peak_idx], 0
            ) / len(peak_idx)
    share_weight = _safe_divide(recency_weight, recency_weight @ totals)
    columns = {
        "day_no": day_no,
        "in_share": share_weight,
        "recurs_on": recurs_on,
        "in_peak": peak_weight,
    }
    return pa.table(columns).filter(totals > 0)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros(len(numerator)), where=denominator > 0
    )
