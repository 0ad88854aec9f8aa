"""Exact integer sets as bitmaps of 64 consecutive values per row, so millions can be broadcast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policymart.operators.joins import lookup
from policymart.scratch import materialize


def build_bitmap(df: DataFrame, value_col: str) -> DataFrame:
    """Build and materialize a bitmap of the values in ``value_col``."""
    return materialize(_aggregate_blocks(df, value_col).drop("_rows"), "bitmap")


def find_duplicate_candidates(df: DataFrame, value_col: str) -> DataFrame:
    """Materialize a bitmap of all non-null duplicates, plus the other values in their blocks."""
    candidate_blocks = _aggregate_blocks(df, value_col).filter(
        F.col("_rows") > F.bit_count("_mask")
    )
    return materialize(candidate_blocks.drop("_rows"), "bitmap")


def mark_present(
    df: DataFrame,
    value_col: str,
    bitmap: DataFrame,
    output_col: str,
    row_id: Sequence[str] = (),
) -> DataFrame:
    """Add a boolean ``output_col`` for whether ``value_col`` is in the bitmap; false for nulls."""
    joined = lookup(_with_block(df, value_col), bitmap, ["_block"], row_id=row_id)
    is_present = F.expr(f"coalesce((_mask & {_bit_mask_sql(value_col)}) != 0, false)")
    return joined.select(*df.columns, is_present.alias(output_col))


def _aggregate_blocks(df: DataFrame, value_col: str) -> DataFrame:
    mask = F.expr(f"bit_or({_bit_mask_sql(value_col)})").alias("_mask")
    return (
        _with_block(df, value_col)
        .groupBy("_block")
        .agg(mask, F.count("*").alias("_rows"))
    )


def _with_block(df: DataFrame, value_col: str) -> DataFrame:
    return df.withColumn("_block", F.shiftright(value_col, 6))


def _bit_mask_sql(value_col: str) -> str:
    return f"shiftleft(1L, int(`{value_col}` & 63))"
