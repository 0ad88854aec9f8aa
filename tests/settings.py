"""Temporary config overrides that exercise large-input code paths with small inputs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from policymart.operators import joins, skew


@contextmanager
def splitting_everything() -> Iterator[None]:
    """Treat keys with a few dozen rows as hot keys and all tables as too large to broadcast."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "SAMPLE_ONE_IN", 1)
        patch.setattr(skew, "SAMPLES_PER_SLICE", 4)
        patch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
        yield


@contextmanager
def sql_settings(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Override Spark session settings and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
