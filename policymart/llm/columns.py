"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Composite key: rows with equal keys have the same text, even if ids are null or duplicated.
TEXT_KEY = ["id", "text_hash"]


def pack_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name clashes with ``working_columns``."""
    aliased = (column.alias(name) for name, column in working_columns.items())
    return df.select(F.struct("*").alias("row"), *aliased)


def unpack_columns(df: DataFrame, **output_columns: Column) -> DataFrame:
    """Undo `pack_columns`. Each output column replaces one of the same name or is appended."""
    row = F.col("row")
    for name, column in output_columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def text_key(id_column: str, text: str) -> dict[str, Column]:
    """Return the `TEXT_KEY` column expressions by name."""
    return dict(zip(TEXT_KEY, [F.col(id_column), F.xxhash64(text)]))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def to_utf8(text: Column | str) -> Column:
    """Convert text to UTF-8 bytes for tasks, mapping null to empty and invalid bytes to U+FFFD."""
    return F.make_valid_utf8(null_to_empty(text)).cast("binary")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` and the loops inside it reference it."""
    return F.transform(F.array(value), body)[0]


def partition_point(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count items matching ``predicate`` by binary search. All matching items must come first."""
    highest_bit = F.log2(F.size(items) + 1).cast("int")

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + shift_left(F.lit(1), bit)
        return F.when(predicate(F.get(items, candidate - 1)), candidate).otherwise(
            count
        )

    return F.aggregate(F.sequence(highest_bit, F.lit(0)), F.lit(0), advance)


def shift_left(value: Column, bits: Column) -> Column:
    """Apply ``shiftleft`` with the number of bits given as a column."""
    return F.call_function("shiftleft", value, bits)
