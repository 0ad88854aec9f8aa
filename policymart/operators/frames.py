"""DataFrame helpers for unions, schema alignment, filtering and size estimation."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# By default Spark's splits are at least 4 MB, but 1 MB of compressed text keeps a core busy.
_MIN_BYTES_PER_TASK = 1024 * 1024
# 5 to 14 October 1582. Spark rebases these dates during predicate pushdown and misses rows.
_CALENDAR_REFORM_DAYS = range(-141_437, -141_427)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union as in `union_all`, prepending ``label_col`` with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table, with its ``table_name`` and ``row_count``."""
    counts = {
        name: table.agg(F.count("*").alias("row_count"))
        for name, table in tables.items()
    }
    return union_labelled(counts, "table_name")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``, filling missing columns with null."""
    missing_columns = {
        name: F.lit(None) for name in schema.names if name not in df.columns
    }
    return df.withColumns(missing_columns).to(schema.toNullable())


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Spark inlines a regular column's expression into every filter that references it, which would
    parse the same string several times per row. Generators are never inlined. Filters on other
    columns are still pushed down to the scan, so they run before the expensive expressions.
    """
    computed = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(computed)))


def build_date_filter(df: DataFrame, date_col: str) -> Column:
    """Build a predicate matching the distinct dates in ``date_col`` of ``df``.

    Dates have low enough cardinality to collect. Unlike a semi join, this enables data skipping.
    """
    epoch_days = {
        day for (day,) in df.select(F.unix_date(date_col)).dropna().distinct().collect()
    }
    in_list = ", ".join(f"date_from_unix_date({day})" for day in sorted(epoch_days))
    predicate = F.expr(f"`{date_col}` IN ({in_list})") if epoch_days else F.lit(False)
    if reform_days := epoch_days.intersection(_CALENDAR_REFORM_DAYS):
        predicate |= F.unix_date(date_col).isin(reform_days)
    return predicate


def repartition_if_small(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Repartition to increase parallelism when the input is too small for Spark to split well."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    target_partitions = estimated_bytes(df) // _MIN_BYTES_PER_TASK
    if (
        1 < target_partitions <= parallelism
        and 2 * df.rdd.getNumPartitions() <= target_partitions
    ):
        return df.repartition(target_partitions, *partition_cols)
    return df


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate: the file size for a stored table, conservative otherwise."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
