"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policymart.llm import tasks
from policymart.llm.columns import (
    TEXT_KEY,
    pack_columns,
    text_key,
    unpack_columns,
    to_utf8,
)
from policymart.llm.hamming_trie import link_near_values
from policymart.operators.graph import connected_components
from policymart.operators.joins import lookup
from policymart.scratch import materialize

_SEED = 42
_SHINGLES_PER_BATCH = 2**16 - 1


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return each row's ``id``, ``text_hash``, ``fingerprint`` and near-duplicate group ``leader``.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A fingerprint bit is set if
    it is set in the XXH64 of more than half of the shingles, including repeats, so ties give 0.
    A text with fewer than ``shingle_words`` words forms a single shingle. Null, empty and blank
    texts have fingerprint 0 and are therefore duplicates of each other.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is a group. Its leader is a struct of the smallest ``id`` (nulls last) and its ``text_hash``.
    Fingerprints are deduplicated before the search, so exact duplicates add no search cost.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("shingle_words must be positive and max_distance not negative")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(doc_text, shingle_words) for doc_text in texts.to_pylist()],
            pa.int64(),
        )

    fingerprint_expr = tasks.map_blocks(
        docs, to_utf8(text), compute_fingerprints, "long"
    )
    fingerprints = materialize(
        pack_columns(
            docs, **text_key(id_column, text), fingerprint=fingerprint_expr
        ).drop("row"),
        "fingerprints",
    )
    sort_key = F.struct(F.isnull("id").alias("unnamed"), *TEXT_KEY)
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "firsts",
    )
    edges = link_near_values(distinct_fingerprints.select("fingerprint"), max_distance)
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    groups = materialize(
        distinct_fingerprints.join(components, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        ),
        "groups",
    )
    leaders = groups.groupBy("component").agg(F.min("first").alias("leader"))
    # Both tables have nearly one row per document, so use salted joins and disable broadcasting.
    groups_with_leaders = lookup(
        groups, leaders, ["component"], row_id=["fingerprint"], broadcast_limit=-1
    )
    return lookup(
        fingerprints,
        groups_with_leaders,
        ["fingerprint"],
        row_id=TEXT_KEY,
        broadcast_limit=-1,
    ).select(
        *TEXT_KEY, "fingerprint", F.col("leader").dropFields("unnamed").alias("leader")
    )


def keep_representatives(
    docs: DataFrame, groups: DataFrame, text: str = "text", id_column: str = "doc_id"
) -> DataFrame:
    """Deduplicate to exactly one row per `group_near_duplicates` group, preserving all columns.

    If several rows share the leader's id and text, keep the one whose JSON encoding sorts first.
    """
    is_leader = F.struct(*TEXT_KEY).eqNullSafe(F.col("leader")).alias("leads")
    duplicate_keys = materialize(
        groups.groupBy(*TEXT_KEY, is_leader)
        .count()
        .filter("NOT leads OR count > 1")
        .drop("count"),
        "duplicates",
    )
    keyed_docs = pack_columns(docs, **text_key(id_column, text))
    flagged_docs = lookup(
        keyed_docs,
        duplicate_keys,
        TEXT_KEY,
        row_id=TEXT_KEY,
        sample_from=duplicate_keys,
    )
    representatives = flagged_docs.filter(F.isnull("leads")).select("row")
    if not duplicate_keys.filter("leads").isEmpty():
        first_row = F.min_by("row", F.to_json("row")).alias("row")
        representatives = representatives.union(
            flagged_docs.filter("leads").groupBy(TEXT_KEY).agg(first_row).select("row")
        )
    return unpack_columns(representatives)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash fingerprint of UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )
