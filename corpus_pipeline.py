"""Corpus preprocessing pipeline that turns raw documents into token IDs.

Each stage takes a Spark session, the previous stage's output and the data directory. Every stage
except the last returns exactly `DOCUMENT_COLUMNS` and drops all other columns. Inputs may contain
nulls in any column and duplicate rows; each stage documents how it handles them. Long texts are
never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policymart import storage
from policymart.llm import (
    boilerplate,
    chunked_encoding,
    decontamination,
    language_id,
    simhash,
    tables,
)
from policymart.llm.phrase_index import PhraseIndex
from policymart.llm.queries import encoding_digests
from policymart.scratch import new_folder, scratch_scope

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or scores below `MIN_LANGUAGE_SCORE`.

    The classifier is trained on the input's own labels, and its predictions fill null ``lang``
    values. If no document is labeled, scoring is skipped and every text with a letter is kept.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    model = language_id.fit_classifier(docs)
    if not model.languages:
        return docs.filter(language_id.has_letter("text"))
    return (
        language_id.identify_language(docs, model)
        .filter(F.col("score") >= MIN_LANGUAGE_SCORE)
        .withColumn("lang", F.coalesce("lang", "lang_pred"))
        .select(DOCUMENT_COLUMNS)
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars``. No rows are dropped."""
    cleaned = boilerplate.remove_boilerplate(docs.select(DOCUMENT_COLUMNS))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) from each group of near duplicates.

    Identical rows count as duplicates, and all texts without words are duplicates of each other.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return simhash.keep_representatives(docs, simhash.group_near_duplicates(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose overlap with benchmark passages reaches 5%. Null texts are kept."""
    docs = docs.select(DOCUMENT_COLUMNS)
    benchmark = tables.benchmark(spark, sf_dir)
    contamination = decontamination.find_contamination(
        PhraseIndex.build(docs), benchmark
    )
    return decontamination.drop_contaminated(docs, contamination)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token IDs, plus digests of the IDs and the decoded text.

    No rows are dropped, and a null text has no token IDs.
    """
    encoded = chunked_encoding.encode(docs.select(DOCUMENT_COLUMNS), with_decoded=True)
    return encoded.select(
        "doc_id", "lang", "source", "n_chars", "token_ids", *encoding_digests()
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to Parquet."""
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        output_dir = new_folder(spark, name)
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            storage.write_table(result, output_dir, mode="append")
        docs = storage.read_table(spark, output_dir, result.schema)
    return docs
