"""A pseudonymized event export for wider use, with no direct customer or policy identifiers."""

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from policymart import storage
from policymart.model.events import has_plausible_age
from policymart.model.star import assign_event_keys

# The block size of SHA-256 and the two padding bytes of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def export_masked_events(events_df: DataFrame, path: str, secret: str) -> DataFrame:
    """Write the output of `mask_events` to ``path``, which must not exist, and read it back."""
    masked_df = mask_events(events_df, secret)
    storage.write_table(masked_df, path, mode="errorifexists")
    return storage.read_table(events_df.sparkSession, path, masked_df.schema)


def mask_events(events_df: DataFrame, secret: str) -> DataFrame:
    """Mask clean events: tokenize IDs, reduce timestamps to dates and ages to decades, drop region.

    A token is the HMAC-SHA256 of the ID, keyed by ``secret``. Exports that share a secret can be
    joined. Without the secret, a token cannot be linked to an ID, even by enumerating likely IDs.
    """
    tokenize = _hmac_sha256(events_df.sparkSession, secret)
    age_band = F.floor(F.col("age_of_insured") / 10) * 10
    return assign_event_keys(events_df).select(
        "event_sk",
        tokenize("policy_id").alias("policy_token"),
        tokenize("customer_id").alias("customer_token"),
        "event_date",
        "event_type",
        "product_type",
        "brand",
        F.when(has_plausible_age(), age_band).cast("int").alias("age_band"),
        "premium_amount",
    )


def _hmac_sha256(spark: SparkSession, secret: str) -> Callable[[str], Column]:
    if not secret:
        raise ValueError("The secret must not be empty")
    key = secret.encode()
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()

    def pad_key(pad: int) -> Column:
        # Use a scalar subquery: a literal would leak the key into query plans and Spark's logs.
        block = bytes(byte ^ pad for byte in key.ljust(_BLOCK_BYTES, b"\0"))
        return spark.createDataFrame(pa.table({"block": [block]})).scalar()

    inner_key = pad_key(_INNER_PAD)
    outer_key = pad_key(_OUTER_PAD)

    def tokenize(col_name: str) -> Column:
        inner_digest = F.unhex(
            F.sha2(F.concat(inner_key, F.col(col_name).cast("binary")), 256)
        )
        return F.sha2(F.concat(outer_key, inner_digest), 256)

    return tokenize
