"""Premium analytics: totals, renewal price changes, trends, outliers and tariff fitting."""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import reduce
from itertools import permutations
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policymart.functions.dates import month_sequence
from policymart.model.events import (
    EVENT_ORDER,
    INPUT_ORDER,
    RENEWAL,
    is_activating,
    is_lifecycle,
    is_event_type,
    policy_timeline,
)
from policymart.operators.balancing import balance_marginals
from policymart.operators.joins import lookup
from policymart.operators.ordering import following, previous
from policymart.operators.quantiles import exact_quantiles, trailing_median
from policymart.scratch import materialize

RATING_FACTORS = ("product_type", "brand", "region")

# Premiums within a tenth of a cent of an IQR fence are not flagged as outliers.
_FENCE_TOLERANCE = 0.001


def premium_cube(events: DataFrame) -> DataFrame:
    """Aggregate written premium for every grouping set of year, product type, brand and region.

    ``rollup_level`` is a bitmask that distinguishes subtotals from null dimension values. The
    dimensions contribute 8, 4, 2 and 1 respectively when rolled up.
    """
    dims = ["event_year", *RATING_FACTORS]
    sums = [
        F.sum(name).alias(name) for name in ("event_count", "priced", "premium_total")
    ]
    dim_bits = {dim: 2**position for position, dim in enumerate(reversed(dims))}
    rollup_cols = {
        dim: F.when(F.col("rollup_level").bitwiseAND(bit) == 0, F.col(dim))
        for dim, bit in dim_bits.items()
    }
    cells = (
        events.filter(is_activating())
        .groupBy(
            F.year("event_date").alias("event_year"), *RATING_FACTORS, "customer_id"
        )
        .agg(
            F.count("*").alias("event_count"),
            F.count("premium_amount").alias("priced"),
            F.sum("premium_amount").alias("premium_total"),
        )
    )
    # ``cube`` with a distinct count would expand every customer-level row 16 times. Flagging one
    # row per customer and subtotal makes the counts additive, so only aggregated rows are expanded.
    customer_counts = F.array(
        *(F.count_if(f"_first_{level}") for level in range(2 ** len(dims)))
    )
    return (
        _mark_first_cells(cells, dim_bits)
        .groupBy(*dims)
        .agg(*sums, customer_counts.alias("customers"))
        .select("*", F.posexplode("customers").alias("rollup_level", "customer_count"))
        .withColumns(rollup_cols)
        .groupBy("rollup_level", *dims)
        .agg(sums[0], F.sum("customer_count").alias("customer_count"), *sums[1:])
        .withColumn("premium_mean", F.try_divide("premium_total", "priced"))
        .drop("priced")
    )


def _mark_first_cells(cells: DataFrame, dim_bits: Mapping[str, int]) -> DataFrame:
    """Add ``_first_<level>`` flags marking one row per customer and group at each rollup level.

    A sort order covers every grouping set that is a prefix of it, so a few sorts cover all 16.
    """

    def get_unmarked_levels(sort_cols: tuple[str, ...]) -> dict[str, tuple[str, ...]]:
        prefix_lengths = range(len(sort_cols) + 1)
        levels = {
            f"_first_{sum(map(dim_bits.get, sort_cols[n:]))}": sort_cols[:n]
            for n in prefix_lengths
        }
        return {
            name: dims for name, dims in levels.items() if name not in cells.columns
        }

    while levels := max(map(get_unmarked_levels, permutations(dim_bits)), key=len):
        window = Window.partitionBy("customer_id").orderBy(
            *max(levels.values(), key=len)
        )
        is_first_row = F.row_number().over(window) == 1
        dim_changed = {
            dim: ~F.lag(dim).over(window).eqNullSafe(F.col(dim)) for dim in dim_bits
        }
        cells = cells.withColumns(
            {
                name: reduce(or_, map(dim_changed.get, dims), is_first_row)
                for name, dims in levels.items()
            }
        )
    return cells


def price_changes(events: DataFrame) -> DataFrame:
    """Return each renewal's premium with ``previous_at``, ``previous_premium`` and ``price_ratio``.

    The previous price is the policy's last non-null premium with a strictly earlier timestamp, so
    a redelivered event is never compared with its own duplicate.
    """
    output_cols = ["policy_id", *EVENT_ORDER, "premium_amount"]
    timeline = policy_timeline(events.filter(is_activating()))
    terms = timeline.stored(
        events.filter(is_activating()).select(*output_cols, "event_type")
    )
    price = F.struct(
        F.col("event_timestamp").alias("at"), F.col("premium_amount").alias("amount")
    )
    with_last_price = timeline.scan(
        terms, last=previous(F.when(F.isnotnull("premium_amount"), price))
    )
    # If the preceding price has the same timestamp, forward-fill the last strictly earlier price.
    strictly_earlier_price = F.when(
        F.col("last.at") < F.col("event_timestamp"), F.col("last")
    )
    prior_price = F.coalesce(strictly_earlier_price, "inherited")
    return (
        timeline.scan(with_last_price, inherited=previous(strictly_earlier_price))
        .filter(is_event_type(RENEWAL))
        .select(
            *output_cols,
            prior_price["at"].alias("previous_at"),
            prior_price["amount"].alias("previous_premium"),
            F.when(
                prior_price["amount"] > 0,
                F.col("premium_amount") / prior_price["amount"],
            ).alias("price_ratio"),
        )
    )


def rolling_renewal_median(events: DataFrame, days: int = 28) -> DataFrame:
    """Compute the trailing ``days`` count and exact median premium per renewal date and product."""
    renewals = events.filter(is_event_type(RENEWAL))
    return trailing_median(
        renewals, ["product_type"], "event_date", "premium_amount", days
    ).select(
        "event_date",
        "product_type",
        F.col("row_count").alias(f"renewal_count_{days}d"),
        F.col("median").alias(f"median_premium_{days}d"),
    )


def renewals_year_over_year(events: DataFrame, year: int) -> DataFrame:
    """Compare monthly renewal counts and median premiums with those of the prior year."""
    in_date_range = F.col("event_date").between(
        date(year - 1, 1, 1), date(year, 12, 31)
    )
    renewals = events.filter(is_event_type(RENEWAL) & in_date_range)
    with_month = renewals.withColumn("month", F.trunc("event_date", "month"))
    monthly = exact_quantiles(
        with_month, ["month", "product_type"], "premium_amount", {"median": 0.5}
    )

    def value_for_year(col_name: str, target_year: int) -> Column:
        return F.max(F.when(F.year("month") == target_year, F.col(col_name)))

    count = F.zeroifnull(value_for_year("row_count", year))
    prior_count = F.zeroifnull(value_for_year("row_count", year - 1))
    return monthly.groupBy(F.month("month").alias("month_no"), "product_type").agg(
        count.alias("renewal_count"),
        prior_count.alias("prior_count"),
        F.try_divide(count, prior_count).alias("count_ratio"),
        value_for_year("median", year).alias("median_premium"),
        value_for_year("median", year - 1).alias("prior_median"),
    )


def premium_outliers(events: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Return premiums outside the interquartile range (IQR) fences for their product type and year.

    The fences lie ``iqr_multiplier`` times the IQR below Q1 and above Q3, using exact quartiles.
    """
    group_cols = ["product_type", "event_year"]
    premium = F.col("premium_amount")
    year = F.year("event_date").alias("event_year")
    output_cols = [*INPUT_ORDER, "policy_id", "product_type", year, premium]
    written_premiums = materialize(
        events.filter(is_activating()).select(output_cols), "written-premiums"
    )
    quartiles = exact_quantiles(
        written_premiums, group_cols, "premium_amount", {"q1": 0.25, "q3": 0.75}
    )
    quartile_lookup = materialize(quartiles.drop("row_count"), "quartiles")
    margin = iqr_multiplier * (F.col("q3") - F.col("q1"))
    side = F.when(F.col("q1") - margin - premium > _FENCE_TOLERANCE, "low").when(
        premium - (F.col("q3") + margin) > _FENCE_TOLERANCE, "high"
    )
    flagged = lookup(
        written_premiums, quartile_lookup, group_cols, "inner", row_id=INPUT_ORDER
    ).withColumn("side", side)
    return flagged.filter(F.isnotnull("side"))


def earned_premium_monthly(
    events: DataFrame, year: int, term_days: int = 365
) -> DataFrame:
    """Compute earned premium per month and product type for ``year``.

    A premium is earned daily, pro rata, from its event date until the policy's next lifecycle
    event, capped at ``term_days``. Zero-day terms, such as those of duplicate events, earn nothing.
    """
    first_day = date(year, 1, 1)
    last_day = date(year, 12, 31)
    # Events more than one term outside the year cannot start or truncate a term that overlaps it.
    max_term = timedelta(days=term_days)
    in_date_range = F.col("event_date").between(
        first_day - max_term, last_day + max_term
    )
    lifecycle = events.filter(is_lifecycle() & in_date_range)
    term_length = F.least(F.datediff("next_day", "event_date"), F.lit(term_days))
    terms = (
        policy_timeline(lifecycle)
        .scan(lifecycle, next_day=following("event_date"))
        .filter(is_activating() & F.isnotnull("premium_amount"))
        .select(
            "product_type",
            F.try_divide("premium_amount", term_length).alias("per_day"),
            F.greatest("event_date", F.lit(first_day)).alias("first"),
            F.least(F.date_add("event_date", term_length - 1), F.lit(last_day)).alias(
                "last"
            ),
        )
        .filter(F.col("first") <= F.col("last"))
    )
    covered_days = 1 + F.datediff(
        F.least("last", F.last_day("report_month")), F.greatest("first", "report_month")
    )
    return (
        terms.withColumn(
            "report_month", F.explode(month_sequence(F.col("first"), F.col("last")))
        )
        .groupBy("report_month", "product_type")
        .agg(
            F.count("*").alias("term_count"),
            F.sum(F.col("per_day") * covered_days).alias("earned_premium"),
        )
    )


def fit_tariff(events: DataFrame) -> DataFrame:
    """Fit a multiplicative tariff and return the mean and fitted premium for each rating cell.

    The fit reproduces the marginal premium totals for each product type, brand and region.
    """
    premium = F.when(F.col("premium_amount") > 0, F.col("premium_amount"))
    totals = (
        events.filter(is_activating())
        .groupBy(*RATING_FACTORS)
        .agg(
            F.count(premium).alias("event_count"), F.sum(premium).alias("premium_total")
        )
    )
    cells = materialize(totals, "tariff-cells").dropna()
    return balance_marginals(
        cells, RATING_FACTORS, "event_count", "premium_total"
    ).select(
        *RATING_FACTORS,
        "event_count",
        (F.col("premium_total") / F.col("event_count")).alias("mean_premium"),
        F.col("fitted").alias("fitted_premium"),
    )
