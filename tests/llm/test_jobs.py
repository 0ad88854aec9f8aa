"""Tests comparing corpus jobs with their DuckDB queries, plus end-to-end pipeline tests."""

import hashlib

import duckdb
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from policymart import crosscheck
from policymart.llm import byte_bpe, queries
from tests.comparing import assert_same_rows, rows
from tests.llm import made_up

LEAKED_TEXT = made_up.generate_text(99, 30)


def write_corpus(spark, data_dir, document_rows):
    docs = made_up.with_colliding_columns(made_up.documents(spark, document_rows))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.createDataFrame([(1, LEAKED_TEXT)], "item_id long, text string")
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "job", [queries.texts_without_boilerplate, queries.benchmark_contamination]
)
def test_job_matches_duckdb_query(spark, sample_data, job):
    data_dir = sample_data / "sf0.01"
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        expected = connection.sql(crosscheck.statement(job.__name__)).to_arrow_table()
    assert_same_rows(job(spark, str(data_dir)), expected)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_texts = {
        n: made_up.generate_text(n, 60, lang)
        for n, lang in enumerate(["aa", "bb", "cc"] * 10, 100)
    }
    document_rows = [
        (n, f"{text}\nthe footer", ["cc", "aa", "bb"][n % 3])
        for n, text in clean_texts.items()
    ]
    document_rows += [
        (200, "12 34"),
        (201, clean_texts[100]),
        (202, f"{made_up.generate_text(0, 60)} {LEAKED_TEXT}"),
    ]
    data_dir = write_corpus(spark, tmp_path, document_rows + made_up.edge_case_rows())
    result = corpus_pipeline.run(spark, data_dir)

    expected_docs = {
        row[:2] for row in made_up.edge_case_rows() if (row[1] or "").strip()
    } | clean_texts.items()
    tokenizer = Tokenizer.from_str(byte_bpe.read_definition())
    actual_rows = rows(
        result, "doc_id", "token_ids", "n_chars", "ids_sha256", "decoded_sha256"
    )
    assert len(actual_rows) == len(expected_docs)
    for doc_id, ids, n_chars, ids_digest, text_digest in actual_rows:
        text = tokenizer.decode(ids)
        assert (doc_id, text) in expected_docs and n_chars == len(text)
        assert (
            ids_digest == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        )
        assert text_digest == hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(("number", "kept"), list(enumerate([6, 10, 6, 10, 10])))
def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path, number, kept):
    data_dir = write_corpus(spark, tmp_path, made_up.edge_case_rows())
    name, stage = corpus_pipeline.STAGES[number]
    result = stage(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir)
    assert len(result.collect()) == kept
    assert name == "bpe_encoding" or result.columns == corpus_pipeline.DOCUMENT_COLUMNS


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()


def test_language_filter_without_labels_drops_only_texts_without_letters(spark):
    docs = made_up.documents(spark, [(1, "words", None), (2, "123", None)])
    assert rows(corpus_pipeline.keep_known_languages(spark, docs, ""), "doc_id") == [
        (1,)
    ]
