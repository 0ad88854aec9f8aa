"""Removal of boilerplate lines repeated across a site's pages, such as menus and footers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policymart.llm.columns import TEXT_KEY, let, pack_columns, text_key, unpack_columns
from policymart.operators.joins import lookup
from policymart.scratch import materialize

_PAGE_KEY = [*TEXT_KEY, "host"]


def remove_boilerplate(
    pages: DataFrame,
    max_ratio: float = 0.1,
    min_pages: int = 3,
    host_column: str = "source",
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Remove lines that appear on more than ``max_ratio`` of their host's pages.

    A line must also appear on at least ``min_pages`` pages, or small hosts would lose every line.
    Returns all rows with ``text_column`` cleaned, and adds ``n_lines`` and ``n_lines_removed``,
    overwriting existing columns with those names.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns.
    Blank lines are kept. A line is counted once per page, but all its occurrences are removed.
    Every row counts as a page, including duplicates and rows with a null id or text. Rows with a
    null host are grouped as one host. A null text has zero lines and stays null; a page containing
    only boilerplate becomes empty.

    Only line hashes are counted, with map-side aggregation, so hot hosts and hot lines do not cause
    skew. The texts are shuffled at most once, by page.
    """
    keyed = pack_columns(
        pages, **text_key(id_column, text_column), host=F.col(host_column)
    )
    lines = F.split(F.col("row")[text_column], "\n")
    hashed = materialize(
        keyed.select(*_PAGE_KEY, F.transform(lines, _line_hash).alias("lines")),
        "page-lines",
    )
    exploded = hashed.select(
        *_PAGE_KEY, F.posexplode("lines").alias("place", "line")
    ).filter(F.isnotnull("line"))
    boilerplate = materialize(
        _find_frequent_lines(hashed, max_ratio, min_pages), "boilerplate"
    )
    removals = (
        lookup(
            exploded, boilerplate, ["host", "line"], "semi", row_id=[*TEXT_KEY, "place"]
        )
        .groupBy(_PAGE_KEY)
        .agg(F.collect_set("place").alias("places"))
    )
    with_removals = lookup(
        keyed,
        materialize(removals, "line-cuts"),
        _PAGE_KEY,
        row_id=TEXT_KEY,
        sample_from=hashed,
    )
    drop_indices = F.col("places")
    original = F.col("row")[text_column]
    cleaned = F.when(drop_indices.isNull(), original).otherwise(
        _join_remaining_lines(lines, drop_indices)
    )
    return unpack_columns(
        with_removals,
        **{text_column: cleaned},
        n_lines=F.zeroifnull(F.array_size(lines)).cast("long"),
        n_lines_removed=F.zeroifnull(F.array_size(drop_indices)).cast("long"),
    )


def _line_hash(line: Column) -> Column:
    """Hash the trimmed line, or return null if it is blank."""
    trimmed = F.btrim(line, F.lit(" \t\r"))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _find_frequent_lines(
    hashed: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    host_counts = materialize(
        hashed.groupBy("host").agg(F.count("*").alias("host_pages")), "hosts"
    )
    repeated_lines = (
        hashed.select(
            "host", F.explode(F.array_distinct(F.array_compact("lines"))).alias("line")
        )
        .groupBy("host", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    return (
        lookup(repeated_lines, host_counts, ["host"], "inner", sample_from=hashed)
        .filter(F.col("pages") / F.col("host_pages") > max_ratio)
        .select("host", "line")
    )


def _join_remaining_lines(lines: Column, drop_indices: Column) -> Column:
    def join_lines(lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), drop_indices
        )
        return F.array_join(F.transform(keep_indices, lambda index: lines[index]), "\n")

    return let(lines, join_lines)
