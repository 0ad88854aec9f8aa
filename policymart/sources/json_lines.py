"""Read a directory of JSON Lines files, tracking each line's file name and line number.

All files ending in ``.json`` are read. Subdirectories are not searched.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from policymart import storage
from policymart.functions.json_text import parse_record
from policymart.operators.frames import with_columns_once
from policymart.operators.joins import lookup
from policymart.operators.numbering import number_rows
from policymart.schemas import EVENT_FIELDS
from policymart.scratch import materialize
from policymart.sources.text_files import original_file_name, scan_files

INPUT_SUFFIX = ".json"

_PARSED_COLUMNS = ("record", "line_kind")


def list_input_files(spark: SparkSession, input_dir: str) -> list[storage.ListedFile]:
    """List a load's input files in read order. Raise FileNotFoundError if there are none."""
    if files := storage.list_files(spark, input_dir, INPUT_SUFFIX):
        return files
    raise FileNotFoundError(f"No *{INPUT_SUFFIX} files directly in {input_dir}")


def list_input_file_names(spark: SparkSession, input_dir: str) -> list[str]:
    """Return the file names from `list_input_files`."""
    return [file.name for file in list_input_files(spark, input_dir)]


def read_lines(
    spark: SparkSession,
    input_dir: str,
    names: Sequence[str] | None = None,
    parse: bool = False,
) -> DataFrame:
    """Read lines as ``source_file``, ``source_pos`` (1-based), ``landed_at`` and ``line_text``.

    ``names`` limits which files are read. ``landed_at`` is the file's modification time. ``parse``
    adds the ``record`` and ``line_kind`` columns so `records` and `corrupt_lines` can reuse them.

    Large files are split across tasks, which do not know their starting line numbers. The files are
    therefore scanned once into a scratch table, and line numbers are derived from per-split line
    counts without sorting the lines.
    """
    scan_df = scan_files(
        spark,
        input_dir,
        list_input_file_names(spark, input_dir) if names is None else names,
    )
    if parse:
        scan_df = _parse_lines(scan_df).withColumn(
            "line_kind", line_kind(F.col("record"))
        )
    lines = materialize(scan_df, "lines")
    split_keys = ["file_name", "file_block_start"]
    running_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("file_block_start")
    )
    line_offset = (running_count - F.col("last_id")).alias("shift")
    offsets_df = materialize(
        lines.groupBy(split_keys)
        .agg(F.count("*").alias("lines"), F.max("scan_id").alias("last_id"))
        .select(*split_keys, original_file_name().alias("source_file"), line_offset),
        "file-splits",
    )
    return lookup(lines, offsets_df, split_keys, row_id=["scan_id"]).select(
        "source_file",
        (F.col("scan_id") + F.col("shift")).alias("source_pos"),
        F.col("file_modification_time").alias("landed_at"),
        "line_text",
        *(_PARSED_COLUMNS if parse else ()),
    )


def archived_lines(landing_lines: DataFrame) -> DataFrame:
    """Filter an archived input directory to the lines that a load would read."""
    path = F.col("file_path")
    input_df = landing_lines.filter(path.endswith(INPUT_SUFFIX) & ~path.contains("/"))
    return input_df.select(path.alias("source_file"), "line_text")


def records(lines: DataFrame) -> DataFrame:
    """Return one row per record with lineage, string event fields and the original ``raw_line``."""
    return (
        _parse_lines(lines)
        .filter(F.isnotnull("record"))
        .select(
            *lines.drop("line_text", *_PARSED_COLUMNS).columns,
            *(f"record.{name}" for name in EVENT_FIELDS),
            F.col("line_text").alias("raw_line"),
        )
    )


def corrupt_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines that cannot be parsed as records."""
    if "line_kind" not in lines.columns:
        lines = with_columns_once(lines, {"line_kind": line_kind()})
    return lines.filter(F.col("line_kind") == "corrupt").drop(*_PARSED_COLUMNS)


def line_kind(record: Column | None = None) -> Column:
    """Classify a line as ``blank``, ``record`` or ``corrupt``.

    If no parsed ``record`` is given, the line is parsed without decoding its values.
    """
    text = F.col("line_text")
    return (
        F.when(text.rlike(r"\A[ \t]*+\z"), "blank")
        .when(F.isnotnull(parse_record(text) if record is None else record), "record")
        .otherwise("corrupt")
    )


def file_inventory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each input file's sequence number and line counts by kind, including empty files."""
    names = list_input_file_names(spark, input_dir)
    files_df = spark.createDataFrame(pa.table({"source_file": names}))
    conditions = {
        f"{kind}_count": F.col("line_kind") == kind
        for kind in ("blank", "corrupt", "record")
    }
    counts_df = (
        scan_files(spark, input_dir, names)
        .select(
            original_file_name().alias("source_file"), line_kind().alias("line_kind")
        )
        .unionByName(files_df, allowMissingColumns=True)
        .groupBy("source_file")
        .agg(
            F.count("line_kind").alias("line_count"),
            *(F.count_if(is_kind).alias(name) for name, is_kind in conditions.items()),
        )
    )
    numbered_df = number_rows(
        materialize(counts_df, "file-inventory"), ["source_file"], "file_no"
    )
    return numbered_df.select("source_file", "file_no", "line_count", *conditions)


def _parse_lines(lines: DataFrame) -> DataFrame:
    if "record" in lines.columns:
        return lines
    return with_columns_once(
        lines, {"record": parse_record(F.col("line_text"), EVENT_FIELDS)}
    )
