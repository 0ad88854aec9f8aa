"""Tests for SimHash fingerprints and the trie-based Hamming distance join."""

import random
from itertools import combinations

import pytest
import xxhash

from policymart.llm import hamming_trie, queries, simhash, tables
from policymart.scratch import materialize
from tests.comparing import rows
from tests.llm import made_up


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(("distance", "subtree_size"), [(0, 1000), (2, 1000), (3, 20)])
def test_trie_connected_components_match_brute_force(
    spark, monkeypatch, distance, subtree_size
):
    monkeypatch.setattr(hamming_trie, "SUBTREE_SIZE", subtree_size)
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(bits) for bits in [64, 56] * 25)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), n % 5)) for n in range(10**6)
    )
    values = {
        (centre ^ next(flip_masks)) - 2**63 for centre in centres for _ in range(10)
    }
    values_df = materialize(
        spark.createDataFrame([(value,) for value in values], "v long"), "values"
    )
    near_pairs = [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    edges = rows(hamming_trie.link_near_values(values_df, distance))
    assert reference_components(values, edges) == reference_components(
        values, near_pairs
    )


def test_sample_near_duplicate_groups_match_brute_force(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    texts = rows(tables.documents(spark, data_dir), "doc_id", "text")
    fingerprints = {n: reference_fingerprint(text) for n, text in texts}
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    component_ids = reference_components(fingerprints, near_pairs)
    expected = [(n, f"{fingerprints[n]:016x}", component_ids[n]) for n in fingerprints]
    assert (
        near_pairs and rows(queries.near_duplicate_groups(spark, data_dir)) == expected
    )


@pytest.mark.parametrize("words", [0, 1, 2, 3, 4, 70_000])
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(words):
    text = made_up.generate_text(1, words, "bb").title().replace(" ", "\v \t", 2)
    assert simhash.fingerprint(text.encode(), 3) % 2**64 == reference_fingerprint(text)


def test_deduplicates_edge_case_rows_to_one_per_group(spark, as_if_large):
    long_text = made_up.generate_text(4, 40_000)
    duplicates = [
        (n, made_up.generate_text(5, 300)) for n in [None, *range(100, 160)]
    ] + [(20, long_text + " more")]
    docs = made_up.with_colliding_columns(
        made_up.documents(spark, made_up.edge_case_rows() + duplicates)
    )
    groups = simhash.group_near_duplicates(docs)
    deduplicated_df = simhash.keep_representatives(docs, groups)
    assert groups.count() == docs.count()
    expected = [(1, "aa"), (4, "aa"), (5, "aa"), (5, "bb"), (8, None), (None, "cc")]
    assert rows(deduplicated_df, "doc_id", "lang") == expected
    made_up.assert_colliding_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_groups(spark):
    assert rows(simhash.group_near_duplicates(made_up.documents(spark, [])), "id") == []
