"""Null-safe and skew-aware equi-joins."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policymart.operators import skew
from policymart.operators.frames import estimated_bytes, union_all

# Maximum uncompressed size of a broadcast table.
BROADCAST_LIMIT_BYTES = 128 * 1024 * 1024

# Range of Parquet compression ratios for a table of mostly distinct keys.
_MIN_PACKING = 4
_MAX_PACKING = 128
# Warehouse tables use Zstandard, which can compress sorted keys by this additional factor.
_DENSE_PACKING = 8


class Bucketing(NamedTuple):
    """A partitioning of rows into buckets that each fit in one task.

    ``label`` adds the bucket ID as ``column``, and ``gather`` repartitions labelled rows by it.
    """

    column: str
    label: Callable[[DataFrame], DataFrame]
    gather: Callable[[DataFrame], DataFrame]


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared column names using null-safe equality, keeping one copy of each join key."""
    right_keys = {name: f"_right_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_keys.items()
    ]
    joined_df = left.join(right.withColumnsRenamed(right_keys), conditions, how)
    if how in ("full", "right"):
        joined_df = joined_df.withColumns(
            {name: F.coalesce(name, alias) for name, alias in right_keys.items()}
        )
    return joined_df.drop(*right_keys.values())


def is_tiny(table: DataFrame) -> bool:
    """Return whether the on-disk size alone shows that the table fits in a single task."""
    return estimated_bytes(table) * _MAX_PACKING <= BROADCAST_LIMIT_BYTES


def fits_in(table: DataFrame, limit: int) -> bool:
    """Return whether the table's uncompressed size is at most ``limit`` bytes.

    Uses the on-disk size when it is conclusive, and otherwise scans the rows to measure them.
    """
    compressed_bytes = estimated_bytes(table)
    if compressed_bytes * _MIN_PACKING > limit:
        return False
    if compressed_bytes * _MAX_PACKING * _DENSE_PACKING <= limit:
        return True
    (uncompressed_bytes,) = table.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    return (uncompressed_bytes or 0) <= limit


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    row_id: Sequence[str] = (),
    sample_from: DataFrame | None = None,
    broadcast_limit: int | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per key.

    The join is null-safe, and ``how`` is left, inner, semi or anti. The table is broadcast if it
    fits in ``broadcast_limit`` bytes, which is easiest to determine if it is materialized.
    Otherwise both sides are shuffled, and each hot key is salted in proportion to its row count.

    ``row_id`` lists the columns that identify a row. ``sample_from`` is a DataFrame with the same
    keys as ``rows`` that is cheaper to scan for hot keys.
    """
    if fits_in(table, broadcast_limit or BROADCAST_LIMIT_BYTES):
        return null_safe_join(rows, F.broadcast(table), on, how)

    sample_source_df = rows if sample_from is None else sample_from
    hot_slices = skew.estimate_key_distribution(
        sample_source_df, on, row_id=row_id
    ).hot_slices
    if not hot_slices:
        return null_safe_join(rows, table, on, how)

    slice_counts = F.create_map(
        *(F.lit(item) for entry in hot_slices.items() for item in entry)
    )
    num_salts = F.when(
        skew.has_hash_in(on, hot_slices), slice_counts[skew.key_hash(on)]
    ).otherwise(1)
    # Derive the salt from the row's content so partitioning is deterministic across task retries.
    salt = F.pmod(F.xxhash64(*(row_id or rows.columns)), num_salts).cast("int")
    cast_table_df = table.withColumns(
        {key: F.col(key).cast(rows.schema[key].dataType) for key in on}
    )
    return null_safe_join(
        rows.withColumn("_salt", salt),
        cast_table_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        ),
        [*on, "_salt"],
        how,
    ).drop("_salt")


def lookup_in_runs(
    rows: DataFrame, tables: Mapping[str, DataFrame], runs: Bucketing
) -> DataFrame:
    """Repartition wide ``rows`` by ``runs`` and add a column from each large lookup table.

    ``tables`` maps a value column's name to a table with one row per key; its other columns form
    the join key. Matching is null-safe, and unmatched keys get null. Regular joins would shuffle
    the wide rows again for every table. Instead, only their keys are shuffled with each table, and
    each value is routed to the buckets that need it. ``rows`` is rescanned for each table's keys,
    so materialize it first.
    """
    labelled_df = runs.label(rows)
    join_keys = {
        value_col: table.drop(value_col).columns for value_col, table in tables.items()
    }
    lookup_dfs = [
        union_all([labelled_df.select(*key_cols, runs.column), tables[value_col]])
        .groupBy(*key_cols)
        .agg(
            F.collect_set(runs.column).alias("_runs"), F.max(value_col).alias("_answer")
        )
        .select(*key_cols, F.explode("_runs").alias(runs.column), "_answer")
        .withColumn("_table", F.lit(index))
        for index, (value_col, key_cols) in enumerate(join_keys.items())
    ]
    bucketed_df = runs.gather(union_all([labelled_df, *lookup_dfs]))
    for index, (value_col, key_cols) in enumerate(join_keys.items()):
        is_lookup_row = F.col("_table").eqNullSafe(index)
        value = F.max(F.when(is_lookup_row, F.col("_answer")))
        window = Window.partitionBy(*key_cols, runs.column)
        bucketed_df = bucketed_df.withColumn(value_col, value.over(window)).filter(
            ~is_lookup_row
        )
    return bucketed_df.drop("_answer", "_table")
