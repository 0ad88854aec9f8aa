"""Tests for Order MinHash signatures."""

import random
import struct
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from policymart.llm.order_minhash import add_signatures, signature_similarity, to_hex
from tests.comparing import rows
from tests.llm import made_up


def compute_similarities(spark, text, other_texts, **parameters):
    pairs = spark.createDataFrame(list(enumerate(other_texts)), "n int, other string")
    signatures_df = add_signatures(pairs.withColumn("text", F.lit(text)), **parameters)
    signatures_df = add_signatures(
        signatures_df, text="other", output="theirs", **parameters
    )
    return [
        value
        for _, value in rows(
            signatures_df.select("n", signature_similarity("signature", "theirs"))
        )
    ]


def upper_bits(parts):
    """Return the upper 34 bits of Spark's xxhash64, where each part's hash seeds the next."""
    digest = 42
    for part in parts:
        digest = xxhash.xxh64_intdigest(part, digest)
    return (digest - (digest >> 63 << 64)) >> 30


def selected_kmers(words, kmer_size, start, tuple_size):
    """Brute-force the k-mers whose occurrence hashes rank lowest from ``start``, in text order."""
    occurrences, ranked = Counter(), []
    for pos in range(len(words) - kmer_size + 1):
        kmer = upper_bits(word.encode() for word in words[pos : pos + kmer_size])
        ring_position = (
            upper_bits([struct.pack("<q", kmer), struct.pack("<i", occurrences[kmer])])
            << 30
        )
        ranked.append(((ring_position - start) % 2**64, pos, kmer))
        occurrences[kmer] += 1
    return [
        kmer
        for _, _, kmer in sorted(
            sorted(ranked)[:tuple_size], key=lambda entry: entry[1]
        )
    ]


def test_signature_matches_brute_force(spark):
    words = random.Random(0).choices("abc", k=200)
    starts = [slot * 2**60 - 2**63 for slot in range(16)]
    tuples = [(start, selected_kmers(words, 2, start, 3)) for start in starts]
    expected_df = spark.createDataFrame(tuples, "start long, kmers array<long>").select(
        "start", F.hash("start", "kmers")
    )
    signatures_df = add_signatures(
        made_up.documents(spark, [(1, " ".join(words))]), 2, 3, slots=16
    )
    assert signatures_df.first().signature == [value for _, value in rows(expected_df)]


def test_similarity_decreases_with_edit_count(spark):
    words = made_up.generate_text(1, 1000).split()
    edited = [
        " ".join([*words[:n], made_up.generate_text(2, 1000 - n)])
        for n in (1000, 900, 500, 0)
    ]
    identical, few_edits, half_edited, unrelated = compute_similarities(
        spark, " ".join(words), edited, slots=256
    )
    assert identical == 1 and unrelated == 0
    assert abs(few_edits - 9 / 11) < 0.1 and abs(half_edited - 1 / 3) < 0.1


def test_similarity_depends_on_word_order_and_repetition(spark):
    words = [f"w{n}" for n in range(300)]
    other_texts = [" ".join(reversed(words)), " ".join(words * 4)]
    reversed_score, repeated_score = compute_similarities(
        spark, " ".join(words), other_texts, kmer_words=1
    )
    assert reversed_score == 0 and repeated_score < 0.5


def test_edge_case_rows_get_one_signature_per_distinct_text(spark):
    docs = made_up.documents(
        spark, made_up.edge_case_rows() + [(9, "la " * 50_000), (10, "la")]
    )
    signatures_df = add_signatures(made_up.with_colliding_columns(docs))
    actual = rows(signatures_df.select("text", to_hex("signature")))
    distinct = {(tuple((text or "").split()), signature) for text, signature in actual}
    assert len(actual) == docs.count() and {
        len(signature) for _, signature in actual
    } == {512}
    assert (
        len(distinct)
        == len(dict(distinct))
        == len({signature for _, signature in distinct})
    )
    made_up.assert_colliding_columns_preserved(signatures_df)
    made_up.assert_no_python_udfs(signatures_df)
    assert add_signatures(made_up.documents(spark, [])).isEmpty()
