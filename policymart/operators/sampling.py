"""Exact hash-based stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policymart.operators.frames import with_columns_once
from policymart.operators.joins import lookup
from policymart.scratch import materialize

# Grouping hashes by a hex prefix of this length splits each stratum into 4,096 even ranges.
_RANGE_DIGITS = 3


def stratified_sample_by_hash(
    df: DataFrame,
    strata: Sequence[str],
    row_hash: Column,
    one_in: int,
    row_id: Sequence[str],
) -> DataFrame:
    """Sample the ``ceil(stratum_size / one_in)`` rows with the smallest hashes from each stratum.

    ``row_hash`` is a hexadecimal digest. Row counts per hash range identify the ranges containing
    the sample, so the number of rows sorted is close to the sample size. The result adds
    ``stratum_size`` and ``sample_size``.
    """
    hashed_df = with_columns_once(df, {"_lot": row_hash}).withColumn(
        "_range", F.substring("_lot", 1, _RANGE_DIGITS)
    )
    range_keys = [*strata, "_range"]
    stratum_window = Window.partitionBy(*strata)
    ranges_df = (
        hashed_df.groupBy(range_keys)
        .count()
        .select(
            *range_keys,
            F.sum("count").over(stratum_window).alias("stratum_size"),
            (
                F.sum("count").over(stratum_window.orderBy("_range")) - F.col("count")
            ).alias("_below"),
        )
        .withColumn(
            "sample_size", F.expr(f"(stratum_size + {one_in - 1}) div {one_in}")
        )
        .filter(F.col("_below") < F.col("sample_size"))
    )
    rank_in_range = F.row_number().over(
        Window.partitionBy(range_keys).orderBy("_lot", *row_id)
    )
    return (
        lookup(
            hashed_df, materialize(ranges_df, "lot-ranges"), range_keys, "inner", row_id
        )
        .withColumn("_rank", F.col("_below") + rank_in_range)
        .filter(F.col("_rank") <= F.col("sample_size"))
        .drop("_lot", "_range", "_below", "_rank")
    )
