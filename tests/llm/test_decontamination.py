"""Tests for the phrase index and benchmark contamination detection."""

import random

import pytest

from policymart.llm import phrase_index
from policymart.llm.decontamination import drop_contaminated, find_contamination
from policymart.llm.phrase_index import PhraseIndex
from tests.comparing import rows
from tests.llm import made_up

BENCHMARK_SCHEMA = "item_id long, text string"


def numbered(prefix, count):
    return " ".join(f"{prefix}{n}" for n in range(count))


def find_phrase_matches(words, phrase, slop):
    for start in (position for position, word in enumerate(words) if word == phrase[0]):
        search_window = words[: start + len(phrase) + slop]
        end = start + 1
        try:
            for word in phrase[1:]:
                end = search_window.index(word, end) + 1
        except ValueError:
            continue
        yield start, end


@pytest.mark.parametrize("slop", [0, 2])
def test_index_search_matches_full_scan(spark, tmp_path, monkeypatch, slop):
    monkeypatch.setattr(phrase_index, "PHRASE_BLOCK_BYTES", 150)
    rng = random.Random(slop)
    texts = [
        rng.choices("abcdé", [9, 5, 3, 2, 1], k=rng.randint(0, 40)) for _ in range(60)
    ]
    phrases = {tuple(rng.choices("abcdéz", k=rng.randint(1, 6))) for _ in range(50)}
    docs = made_up.documents(
        spark, [(doc_id, ", ".join(words)) for doc_id, words in enumerate(texts)]
    )
    PhraseIndex.build(docs, str(tmp_path / "index"), segment_bytes=500)
    query_rows = [(" ".join(phrase),) for phrase in phrases] * 2 + [(None,), ("?!",)]
    matches = PhraseIndex(spark, str(tmp_path / "index")).search(
        spark.createDataFrame(query_rows, "phrase string"), slop
    )
    assert rows(matches) == sorted(
        (" ".join(phrase), doc_id, *span)
        for phrase in phrases
        for doc_id, words in enumerate(texts)
        for span in find_phrase_matches(words, phrase, slop)
    )


def test_counts_union_of_matched_windows_and_flags_at_five_percent(spark):
    items = [(10, numbered("w", 15)), (9, numbered("w", 13)), (9, numbered("w", 13))]
    items += [(3, "Short Élan"), (None, "no id"), (4, "..."), (5, None)]
    texts = [
        numbered("W", 15).replace(" ", "_-"),
        numbered("w", 12),
        f"{numbered('w', 13)} {numbered('x', 247)}",
        f"{numbered('w', 13)} {numbered('x', 248)}",
        "short Élan, short élan; SHORT Élan! no id short",
        "Élan",
    ]
    docs = made_up.documents(spark, list(enumerate(texts)))
    contamination = find_contamination(
        PhraseIndex.build(docs), spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    assert rows(contamination, "id", "n_words", "n_hit", "items", "contaminated") == [
        (0, 15, 15, [9, 10], True),
        (1, 12, 0, [], False),
        (2, 260, 13, [9, 10], True),
        (3, 261, 13, [9, 10], False),
        (4, 9, 6, [3], True),
        (5, 1, 0, [], False),
    ]


def test_drops_only_contaminated_edge_case_rows(spark, as_if_large):
    docs = made_up.documents(spark, made_up.edge_case_rows())
    leaked_texts = [made_up.generate_text(5, 300), made_up.generate_text(7, 300, "cc")]
    benchmark = made_up.with_colliding_columns(
        spark.createDataFrame(list(enumerate(leaked_texts)), BENCHMARK_SCHEMA)
    )
    contamination = find_contamination(
        PhraseIndex.build(made_up.with_colliding_columns(docs)), benchmark
    )
    clean_docs = drop_contaminated(made_up.with_colliding_columns(docs), contamination)
    assert contamination.count() == docs.count()
    assert rows(clean_docs, *docs.columns) == [
        row for row in rows(docs) if row[1] not in leaked_texts
    ]
    made_up.assert_colliding_columns_preserved(clean_docs)


@pytest.mark.parametrize(
    ("texts", "items"), [([], ["a"]), (["a"], []), ([None], ["a"])]
)
def test_no_contamination_when_corpus_or_benchmark_has_no_words(spark, texts, items):
    index = PhraseIndex.build(made_up.documents(spark, list(enumerate(texts))))
    contamination = find_contamination(
        index, spark.createDataFrame(list(enumerate(items)), BENCHMARK_SCHEMA)
    )
    assert rows(contamination, "n_hit", "items", "contaminated") == [
        (0, [], False)
    ] * len(texts)
