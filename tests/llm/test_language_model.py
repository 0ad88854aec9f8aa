"""Tests for the attention language model and its unigram baseline."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from policymart.llm import byte_bpe, language_model, queries, ragged, tables, unigrams
from policymart.llm.attention import Network, NetworkConfig, Windows, flat_class_indices
from policymart.llm.subword_tree import SubwordTree
from policymart.llm.words import store_features
from tests.comparing import rows
from tests.llm import made_up

SMALL_SHAPE = NetworkConfig(width=4, window=6, stride=4, classes=3)


def reference_tokenize(text):
    return (text or "").encode().lower().split() + [None]


def reference_baseline(text, counts):
    total = counts.total() + len(counts) + 1
    token_counts = [counts[token] for token in reference_tokenize(text)]
    score = sum(math.log10((count + 1) / total) for count in token_counts)
    return (
        len(token_counts),
        sum(count > 0 for count in token_counts),
        pytest.approx(score),
    )


def build_features(docs, counts):
    subwords = language_model.subword_ids(docs.sparkSession, common=counts.common)
    return store_features(docs, subwords, unigrams.common_word_lookup(counts))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = rng.normal(
        0, 0.4, Network.untrained(SMALL_SHAPE, 7, seed=0).weights.shape
    )
    windows = rng.integers(7, size=(5, 6))
    classes = rng.integers(3, size=(5, 4))
    mask = rng.random((5, 4)) < 0.8

    def loss(weights):
        target_probs = (
            Network(SMALL_SHAPE, weights)
            .predict(windows)
            .take(flat_class_indices(classes))
        )
        return -np.log(target_probs[mask.reshape(-1)]).mean()

    indices, gradient = Network(SMALL_SHAPE, weights).gradient(windows, classes, mask)
    steps = np.eye(weights.size).reshape(-1, *weights.shape) * 1e-5
    differences = [
        (loss(weights + step) - loss(weights - step)) / 2e-5 for step in steps
    ]
    numerical_gradient = np.reshape(differences, weights.shape)
    np.testing.assert_allclose(
        gradient, numerical_gradient[indices], rtol=0.02, atol=3e-4
    )


@pytest.fixture
def subword_logs():
    """Return classes, tree, random weights and a log-prob function for 7 subwords in 3 classes."""
    classes = np.array([0, 1, 1, 2, 2, 2, 2])
    tree = SubwordTree.of(classes, np.log10([1, 0.3, 0.7, 0.5, 0.3, 0.15, 0.05]))
    weights_shape = Network.untrained(SMALL_SHAPE, 7, seed=0, forks=4).weights.shape

    def compute_log_probs(weights, windows, targets, mask):
        paths = tree.paths(targets, mask)
        return Network(SMALL_SHAPE, weights).log_probabilities(
            windows, classes[targets], paths
        )

    return (
        classes,
        tree,
        np.random.default_rng(0).normal(0, 0.4, weights_shape),
        compute_log_probs,
    )


def test_subword_probabilities_sum_to_one(subword_logs):
    *_, weights, compute_log_probs = subword_logs
    windows = np.array([[1, 2, 3, 4, 5, 6]])
    mask = np.ones((1, 4), bool)
    total = sum(
        np.exp(compute_log_probs(weights, windows, np.full((1, 4), n), mask))
        for n in range(7)
    )
    np.testing.assert_allclose(total, 1, rtol=1e-6)


def test_subword_tree_gradient_matches_finite_differences(subword_logs):
    (classes, tree, weights, compute_log_probs), rng = (
        subword_logs,
        np.random.default_rng(1),
    )
    windows = rng.integers(7, size=(5, 6))
    targets = rng.integers(7, size=(5, 4))
    mask = rng.random((5, 4)) < 0.8

    def loss(weights):
        return -compute_log_probs(weights, windows, targets, mask)[mask].mean()

    paths = tree.paths(targets, mask)
    indices, gradient = Network(SMALL_SHAPE, weights).gradient(
        windows, classes[targets], mask, paths
    )
    steps = np.eye(weights.size).reshape(-1, *weights.shape) * 1e-5
    differences = [
        (loss(weights + step) - loss(weights - step)) / 2e-5 for step in steps
    ]
    assert indices.tolist() == list(range(len(weights)))
    np.testing.assert_allclose(
        gradient, np.reshape(differences, weights.shape), rtol=0.02, atol=3e-4
    )


def test_context_distinguishes_subwords_within_class(spark):
    # Each synthetic text is a rotation of the same 600 ids, far more than there are classes.
    cycle = np.random.default_rng(0).permutation(np.arange(1000, 1600, dtype=np.uint16))
    texts = [(n, np.roll(cycle, n).tobytes()) for n in range(600)]
    encoded = spark.createDataFrame(texts, "doc_id long, subwords binary").coalesce(2)
    model = language_model.train(encoded.filter("doc_id > 0"))
    held_out = language_model.add_scores(encoded.filter("doc_id = 0"), model).first()
    best_class_only_score = model.log_shares[cycle].sum()
    assert held_out.score > best_class_only_score / 2


def test_predictions_depend_only_on_earlier_subwords():
    windows = np.array([[1, 2, 3, 4, 5, 6], [1, 2, 3, 4, 0, 6]])
    first, second = (
        Network.untrained(SMALL_SHAPE, 7, seed=0).predict(windows).T.reshape(2, 4, 3)
    )
    assert np.isclose(first, second, rtol=1e-4).all(axis=1).tolist() == [
        True,
        True,
        False,
        False,
    ]
    np.testing.assert_allclose(first.sum(axis=1), 1, rtol=1e-5)


def test_overlapping_windows_target_each_subword_and_end_token_once():
    offsets = ragged.lengths_to_offsets([0, 3, 4, 9])
    windows = Windows.over(np.arange(16), offsets, 99, SMALL_SHAPE)
    targets = windows.ids[:, -SMALL_SHAPE.stride :][windows.counted].tolist()
    assert targets == [99, 0, 1, 2, 99, 3, 4, 5, 6, 99, *range(7, 16), 99]
    assert windows.offsets.tolist() == [0, 1, 2, 4, 7]
    assert windows.ids[4:6].tolist() == [
        [99, 99, 99, 7, 8, 9, 10],
        [8, 9, 10, 11, 12, 13, 14],
    ]


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    def generate_sentences(seed):
        rng = random.Random(seed)
        slots = [
            ["a", "the"],
            ["cat", "dog"],
            ["likes", "sees"],
            ["fish", "milk"],
            ["now", "well"],
        ]
        return [rng.choice(slot) for _ in range(200) for slot in slots]

    texts = [generate_sentences(seed) for seed in range(301)]
    texts.append(random.Random(0).sample(texts[-1], 1000))
    docs = made_up.documents(
        spark, [(n, " ".join(words)) for n, words in enumerate(texts)]
    )
    encoded = store_features(docs, language_model.subword_ids(spark))
    model = language_model.train(encoded.filter("doc_id < 300"))
    scores = dict(rows(language_model.add_scores(encoded, model), "doc_id", "score"))
    ideal_score = 1000 * math.log10(1 / 2)
    unigram_score = 1000 * math.log10(1 / 10)
    assert ideal_score > scores[300] > 1.2 * ideal_score and scores[301] < unigram_score
    class_totals = np.bincount(model.classes, 10.0**model.log_shares)
    np.testing.assert_allclose(class_totals[class_totals > 0], 1, rtol=1e-4)


def test_edge_case_rows_get_exact_baselines_and_finite_scores(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(unigrams, "COMMON_WORDS", 50)
    base_docs = made_up.documents(
        spark, made_up.edge_case_rows() + [(9, "Long" * 5000 + " ÜBER  The")]
    )
    docs = made_up.with_colliding_columns(base_docs.withColumn("copy", base_docs.text))
    train_docs = docs.filter("doc_id IN (1, 4, 5, 9)")
    reference_counts = Counter(
        token
        for (text,) in rows(train_docs, "text")
        for token in reference_tokenize(text)
    )
    word_counts = unigrams.count_words(train_docs)
    encoded = build_features(docs, word_counts)
    scored = unigrams.add_baseline_scores(encoded, word_counts)
    expected = [
        (text, *reference_baseline(text, reference_counts))
        for (text,) in rows(docs, "text")
    ]
    assert rows(scored, "copy", "n_tokens", "n_known", "base_score") == expected
    made_up.assert_colliding_columns_preserved(scored)

    encoded_without_lookup = store_features(docs, language_model.subword_ids(spark))
    assert rows(encoded, "copy", "subwords") == rows(
        encoded_without_lookup, "copy", "subwords"
    )

    scored = language_model.add_scores(encoded, language_model.train(encoded))
    bpe = byte_bpe.load(byte_bpe.read_definition())
    scores = {}
    for text, subwords, score in rows(scored, "copy", "subwords", "score"):
        normalized = b"".join(
            b" " + word for word in reference_tokenize(text)[:-1]
        ).decode()
        assert bpe.decode(np.frombuffer(subwords, bpe.id_type)) == normalized
        assert -math.inf < score < 0
        assert score == pytest.approx(scores.setdefault(normalized, score), rel=1e-4)
    made_up.assert_colliding_columns_preserved(scored)


def test_subwords_match_bpe_when_all_words_are_common(spark):
    texts = ["zebra über a", "a zebra", "日本 a"]
    docs = made_up.documents(spark, list(enumerate(texts)))
    bpe = byte_bpe.load(byte_bpe.read_definition())
    assert rows(
        build_features(docs, unigrams.count_words(docs)), "doc_id", "subwords"
    ) == [
        (n, bpe.encode(f" {text}".encode()).tobytes()) for n, text in enumerate(texts)
    ]


def test_models_trained_on_empty_input_return_scores(spark):
    empty_df = made_up.documents(spark, [])
    single_doc_df = made_up.documents(spark, [(1, "a b")])
    counts = unigrams.count_words(empty_df)
    empty_df = build_features(empty_df, counts)
    single_doc_df = build_features(single_doc_df, counts)
    baselines = unigrams.add_baseline_scores(single_doc_df, counts)
    assert rows(baselines, "n_tokens", "n_known", "base_score") == [(3, 0, 0)]
    model = language_model.train(empty_df)
    assert -math.inf < language_model.add_scores(single_doc_df, model).first().score < 0
    assert language_model.add_scores(empty_df, model).isEmpty()


def test_job_excludes_held_out_documents_from_training(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    texts = dict(rows(tables.documents(spark, data_dir), "doc_id", "text"))
    held_out = {n: zlib.crc32(str(n).encode()) % 7 == 2 for n in texts}
    counts = Counter(
        token
        for n in texts
        if not held_out[n]
        for token in reference_tokenize(texts[n])
    )
    columns = [
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
    ]
    assert rows(queries.language_model_scores(spark, data_dir), *columns) == [
        (n, held_out[n], counts.total(), *reference_baseline(text, counts))
        for n, text in texts.items()
    ]
