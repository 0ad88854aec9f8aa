"""Readers for staged input tables, each stored as ``<name>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from policymart import schemas, storage


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged extract: one row per record, as strings, with file, line and arrival time."""
    return spark.read.schema(schemas.RAW_EVENTS).parquet(_path(data_dir, "raw_events"))


def next_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivery that follows the staged extract and shares its schema."""
    return spark.read.schema(schemas.RAW_EVENTS).parquet(
        _path(data_dir, "raw_events_next")
    )


def typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed events from an upstream system, using that system's schema."""
    return spark.read.parquet(_path(data_dir, "typed_events"))


def event_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read data stewards' corrections to the staged extract, one field per row."""
    return spark.read.schema(schemas.EVENT_FIXES).parquet(
        _path(data_dir, "event_fixes")
    )


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an archived input directory, with one row per physical line of each file."""
    return spark.read.schema(schemas.LANDING_LINES).parquet(
        _path(data_dir, "landing_lines")
    )


def stream_raw_events(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream staged events from Parquet files as they arrive in ``folder``."""
    reader = storage.file_stream(spark, files_per_batch).schema(schemas.RAW_EVENTS)
    return reader.parquet(storage.escape_glob(folder))


def _path(data_dir: str, name: str) -> str:
    return storage.escape_glob(storage.join_path(data_dir, f"{name}.parquet"))
