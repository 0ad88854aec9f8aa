"""Feature engineering helpers."""

from collections.abc import Iterable, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policymart.model.events import has_plausible_age
from policymart.operators.joins import lookup
from policymart.scratch import materialize

# Expected outcome count at which a category's own rate and the overall rate have equal weight.
_PRIOR_OUTCOME_COUNT = 10


def add_target_encoding(
    df: DataFrame, train_df: DataFrame, categorical_cols: Sequence[str], outcome: Column
) -> DataFrame:
    """Add ``<column>_effect``: the log ratio of a category's ``outcome`` rate to the overall rate.

    The columns are free text, so cardinality is unbounded. Each category in ``train_df``, including
    null, gets its own effect, with rarer categories shrunk more towards 0. Unseen categories get 0.
    """
    (base_rate,) = train_df.agg(F.avg(outcome.cast("double"))).first()
    ratio = (F.count_if(outcome) + _PRIOR_OUTCOME_COUNT) / (
        F.count("*") * base_rate + _PRIOR_OUTCOME_COUNT
    )
    encoded_df = df
    for name in categorical_cols:
        effects_df = train_df.groupBy(name).agg(F.log(ratio).alias(f"{name}_effect"))
        encoded_df = lookup(
            encoded_df, materialize(effects_df, "effects"), [name], sample_from=df
        )
    return encoded_df.fillna({f"{name}_effect": 0.0 for name in categorical_cols})


def age_in_decades() -> Column:
    """Return the insured's age in decades relative to age 45, or null if missing or implausible."""
    return F.when(has_plausible_age(), (F.col("age_of_insured") - 45) / 10)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clip ``value`` to ``[low, high]`` to limit the influence of outliers. Nulls are preserved."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def feature_vector(columns: Iterable[Column]) -> Column:
    """Assemble ``columns`` into an ML vector, replacing nulls with 0."""
    return array_to_vector(
        F.array(*(F.zeroifnull(column.cast("double")) for column in columns))
    )
