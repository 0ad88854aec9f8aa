"""Gapless global row numbering without a single-partition sort."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policymart.operators import joins
from policymart.operators.ordering import Order, Ordering, count_before, sum_before
from policymart.scratch import materialize

# Rows per bucket, small enough for one task to sort wide rows in memory.
RUN_ROWS = 250_000


class Numbering(NamedTuple):
    """A row numbering that ``add`` applies to the same rows, which may have extra columns.

    If ``clusters`` is true, ``add`` repartitions the rows into ``runs`` (buckets of consecutive
    row numbers), unless they are already partitioned that way.
    """

    add: Callable[[DataFrame], DataFrame]
    clusters: bool
    runs: joins.Bucketing


def number_rows(
    df: DataFrame,
    order: Order,
    output_col: str,
    after: int = 0,
    row_id: Sequence[str] = (),
) -> DataFrame:
    """Assign consecutive row numbers in ``order``, starting at ``after + 1``.

    ``df`` is scanned three times, twice only for its ``order`` columns. Materialize it first if it
    is the result of a shuffle.
    """
    return _numbering_by_sort(df, order, output_col, after, row_id).add(df)


def numbering_by_position(
    df: DataFrame, group_col: str, position_col: str, output_col: str, after: int = 0
) -> Numbering:
    """Build a row numbering ordered by a group and an integer position, such as file and line.

    If positions are unique within each group, no sort is needed. Each block of 64 positions is
    encoded as a bitmask of those present. A row's number is the row count of all preceding blocks
    plus the number of set bits up to its own. Falls back to sorting if there are duplicate
    positions or too many blocks to broadcast.
    """
    block_keys = [group_col, "_block"]
    bit_index = f"int(`{position_col}` & 63)"
    block_cols = {"_block": F.shiftright(position_col, 6)}
    mask = F.expr(f"bit_or(shiftleft(1L, {bit_index}))").alias("_mask")
    blocks_df = materialize(
        df.withColumns(block_cols)
        .groupBy(block_keys)
        .agg(mask, F.count("*").alias("_rows")),
        "blocks",
    )
    row_count, distinct_count = blocks_df.agg(
        F.sum("_rows"), F.sum(F.bit_count("_mask"))
    ).first()
    if distinct_count != row_count or not joins.fits_in(
        blocks_df, joins.BROADCAST_LIMIT_BYTES
    ):
        return _numbering_by_sort(
            df,
            [group_col, position_col],
            output_col,
            after,
            row_id=[group_col, position_col],
        )

    cumulative_df = Ordering.of(blocks_df, (), block_keys).scan(
        blocks_df, _earlier=sum_before("_rows")
    )
    offsets_df = materialize(
        cumulative_df.select(*block_keys, "_mask", "_earlier"), "block-offsets"
    )
    row_number = (
        F.expr(f"_earlier + bit_count(shiftleft(_mask, 63 - {bit_index}))") + after
    )

    def add_column(column: Column, wide_df: DataFrame) -> DataFrame:
        with_block_df = wide_df.withColumns(block_cols)
        joined_df = joins.null_safe_join(
            with_block_df, F.broadcast(offsets_df), block_keys, "left"
        )
        return joined_df.select(*wide_df.columns, column)

    def repartition_by_bucket(labelled_df: DataFrame) -> DataFrame:
        return labelled_df.repartitionById((row_count or 0) // RUN_ROWS + 1, "_run")

    add_bucket_id = partial(
        add_column, F.expr(f"int(_earlier DIV {RUN_ROWS})").alias("_run")
    )
    bucketing = joins.Bucketing("_run", add_bucket_id, repartition_by_bucket)
    return Numbering(
        partial(add_column, row_number.alias(output_col)),
        clusters=False,
        runs=bucketing,
    )


def nulls_last(*names: str) -> Order:
    """Return an ascending sort order on these columns with nulls last."""
    return [expr for name in names for expr in (F.isnull(name), F.col(name))]


def _numbering_by_sort(
    df: DataFrame, order: Order, output_col: str, after: int, row_id: Sequence[str]
) -> Numbering:
    ordering = Ordering.of(df, (), order, row_id)

    def add_row_numbers(wide_df: DataFrame) -> DataFrame:
        ranked_df = ordering.scan(
            wide_df, None if wide_df is df else df, _earlier=count_before()
        )
        return ranked_df.select(
            *wide_df.columns, (F.col("_earlier") + after + 1).alias(output_col)
        )

    return Numbering(add_row_numbers, clusters=True, runs=ordering.slices())
