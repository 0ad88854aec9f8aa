"""Hot key detection and range boundary estimation from a bounded sample.

The sample only affects partitioning. Results never depend on which rows are sampled.
"""

from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A slice is about an eighth of a shuffle partition, with a minimum of roughly
# SAMPLE_ONE_IN * SAMPLES_PER_SLICE rows. A key is hot if it fills at least half a partition.
SAMPLE_ONE_IN = 256
SAMPLES_PER_SLICE = 16
SLICES_PER_PARTITION = 8
HOT_KEY_SLICES = 4
MAX_SLICES = 32_768

# The default JSON format drops microseconds, so rows with the same timestamp could not be split.
BOUNDARY_FORMAT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"}


@dataclass(frozen=True)
class KeyDistribution:
    """The estimated distribution of a table's rows across its keys.

    ``hot_slices`` maps the hash of each hot key to the number of slices that its rows fill.
    ``cuts`` holds the range boundaries between those slices as JSON, in ascending order. Each has
    at most ``MAX_SLICES`` entries.
    """

    hot_slices: dict[int, int]
    cuts: list[str]


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key. With no key columns, all rows share one hash."""
    return F.xxhash64(*keys) if keys else F.lit(0).cast("long")


def has_hash_in(keys: Sequence[str], hashes: Collection[int]) -> Column:
    """Return a predicate matching rows whose key hash is in ``hashes``."""
    return key_hash(keys).isin(list(hashes))


def sort_key(keys: Sequence[str], order: Sequence[Column | str]) -> Column:
    """Return a struct that sorts rows by key hash and then by ``order``."""
    fields = [
        key_hash(keys),
        *(F.col(field) if isinstance(field, str) else field for field in order),
    ]
    return F.struct(
        *(field.alias(f"part{index}") for index, field in enumerate(fields))
    )


def estimate_key_distribution(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str] = (),
    row_id: Sequence[str] = (),
) -> KeyDistribution:
    """Sample ``df`` once to find hot keys and the boundaries that split them evenly by ``order``.

    Passing the ``row_id`` columns that identify a row lets the sampling filter be pushed down to
    the scan, before any expensive columns are computed.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_samples = (
        min(num_partitions * SLICES_PER_PARTITION, MAX_SLICES) * SAMPLES_PER_SLICE
    )
    sample_hash = F.xxhash64(*row_id) if row_id else F.xxhash64(F.rand(seed=0))
    hash_bucket = F.pmod("draw", F.lit(max_samples * SAMPLE_ONE_IN))
    sample = (
        df.select(sort_key(keys, order).alias("point"), sample_hash.alias("draw"))
        .filter(hash_bucket < max_samples)
        .groupBy(hash_bucket)
        .agg(F.min_by("point", "draw").alias("point"))
        .orderBy("point")
        .limit(max_samples)
        .select("point.part0", F.to_json("point", BOUNDARY_FORMAT))
        .collect()
    )
    hot_slices = {
        hash_value: count // SAMPLES_PER_SLICE
        for hash_value, count in Counter(hash_value for hash_value, _ in sample).items()
        if count >= HOT_KEY_SLICES * SAMPLES_PER_SLICE or not keys
    }
    hot_sort_keys = [
        key_json for hash_value, key_json in sample if hash_value in hot_slices
    ]
    return KeyDistribution(
        hot_slices, list(dict.fromkeys(hot_sort_keys[::SAMPLES_PER_SLICE]))
    )
