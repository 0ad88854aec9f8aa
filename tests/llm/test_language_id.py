"""Tests for language identification."""

import math
from collections import Counter

import pytest

from policymart.llm import queries, tables
from policymart.llm.language_id import NGramFeatures, fit_classifier, identify_language
from tests.comparing import rows
from tests.llm import made_up


def test_posteriors_match_naive_bayes_on_unhashed_ngrams(spark):
    def extract_ngrams(text):
        padded = f" {text.lower()} "
        return [*padded[1:], *map("".join, zip(padded, padded[1:]))]

    examples = [
        (0, "abab", "x"),
        (1, "Abba ab", "x"),
        (2, "bcb ca", "y"),
        (3, "zzz", None),
    ]
    model = fit_classifier(
        made_up.documents(spark, examples), NGramFeatures(2, 20), smoothing=1
    )
    joint_scores = {}
    for lang, prior in [("x", 2 / 3), ("y", 1 / 3)]:
        counts = Counter(
            ngram
            for _, text, label in examples
            if label == lang
            for ngram in extract_ngrams(text)
        )
        likelihoods = (
            (counts[ngram] + 1) / (counts.total() + 2**20)
            for ngram in extract_ngrams("cbc")
        )
        joint_scores[lang] = prior * math.sqrt(math.prod(likelihoods))
    predictions = identify_language(made_up.documents(spark, [(0, "CBC")]), model)
    posterior = pytest.approx(joint_scores["y"] / sum(joint_scores.values()), rel=1e-4)
    assert rows(predictions, "lang_pred", "score") == [("y", posterior)]


def test_accuracy_on_held_out_sample_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    labelled_docs = tables.documents(spark, data_dir)
    predictions = queries.document_languages(spark, data_dir).join(
        labelled_docs, "doc_id"
    )
    is_correct = [
        predicted == label
        for predicted, label in rows(
            predictions.filter("held_out"), "lang_pred", "lang"
        )
    ]
    assert len(is_correct) > 250 and sum(is_correct) / len(is_correct) > 0.97


def test_classifies_edge_case_rows_by_full_text_only(spark):
    mixed_language_text = (
        made_up.generate_text(1, 3000) + " " + made_up.generate_text(2, 30_000, "cc")
    )
    training_docs = made_up.documents(spark, made_up.edge_case_rows())
    docs = made_up.documents(
        spark, made_up.edge_case_rows() + [(9, "12 + 3 = ?"), (10, mixed_language_text)]
    )
    model = fit_classifier(made_up.with_colliding_columns(training_docs))
    predictions = identify_language(made_up.with_colliding_columns(docs), model)
    assert [lang for _, lang in rows(predictions, "doc_id", "lang_pred")] == [
        *["und", "und", "und", "aa", "aa", "aa", "bb", "aa", "und", "cc"],
        *["cc", "und"],
    ]
    assert all(
        (lang == "und") == (score == 0)
        for lang, score in rows(predictions, "lang_pred", "score")
    )
    made_up.assert_colliding_columns_preserved(predictions)


def test_ties_resolve_to_first_language_alphabetically(spark):
    docs = made_up.documents(spark, [(1, "same", "y"), (2, "same", "x")])
    model = fit_classifier(docs)
    assert (
        rows(identify_language(docs, model), "lang_pred", "score") == [("x", 0.5)] * 2
    )
    assert identify_language(made_up.documents(spark, []), model).isEmpty()
    with pytest.raises(ValueError, match="hash bits"):
        fit_classifier(docs, NGramFeatures(hash_bits=24))


def test_predicts_undetermined_without_training_labels(spark):
    model = fit_classifier(made_up.documents(spark, []))
    predictions = identify_language(made_up.documents(spark, [(1, "words")]), model)
    assert rows(predictions, "lang_pred", "score") == [("und", 0.0)]
