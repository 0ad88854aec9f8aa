"""Readers for the corpus tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from policymart import storage


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return _read_table(spark, data_dir, "documents")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the test items that must be excluded from training data: ``item_id`` and ``text``."""
    return _read_table(spark, data_dir, "benchmark")


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations, one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return _read_table(spark, data_dir, "conversations")


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(
        storage.escape_glob(storage.join_path(data_dir, f"{name}.parquet"))
    )
