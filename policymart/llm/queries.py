"""Jobs that run the corpus operators on a data directory with production parameters."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from policymart import storage
from policymart.llm import (
    boilerplate,
    chunked_encoding,
    decontamination,
    language_id,
    language_model,
    pseudonyms,
    sharding,
    simhash,
    tables,
    unigrams,
)
from policymart.llm.columns import null_to_empty
from policymart.llm.phrase_index import PhraseIndex
from policymart.llm.words import store_features
from policymart.scratch import new_folder

SECRET_CONFIG_KEY = "spark.policymart.pseudonym.secret"

_DEMO_SECRET = "public trial secret"
_SHARDS = 40
_RECORD_HEADER_BYTES = 16

_log = logging.getLogger(__name__)


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that appear in over 10% of its source's documents."""
    cleaned = boilerplate.remove_boilerplate(tables.documents(spark, data_dir))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_lines_removed")


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document and report the kinds that were replaced.

    The secret is read from the session config `SECRET_CONFIG_KEY`. If unset, a public demo secret
    is used, which is only suitable for trial runs.
    """
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        _log.warning(
            "%s is not set, so anyone can reverse these pseudonyms", SECRET_CONFIG_KEY
        )
    masked = pseudonyms.pseudonymise(
        tables.documents(spark, data_dir), secret or _DEMO_SECRET
    )
    return masked.select(
        "doc_id",
        "text",
        F.size("pii_kinds").cast("long").alias("n_replaced"),
        F.array_join("pii_kinds", ",").alias("pii_kinds"),
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to 40 shards clustered by language, source and length; return a manifest."""
    docs = tables.documents(spark, data_dir)
    sharded_docs = sharding.assign_shards(docs, ["lang", "source", "n_chars"], _SHARDS)
    stored_docs = sharding.write_shards(
        sharded_docs, storage.join_path(new_folder(spark, "shards"), "corpus")
    )
    text_bytes = null_to_empty("text").cast("binary")
    return stored_docs.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + _RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarise the matched items."""
    index = PhraseIndex.build(tables.documents(spark, data_dir))
    contamination = decontamination.find_contamination(
        index, tables.benchmark(spark, data_dir)
    )
    items_csv = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return contamination.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under an attention model and a unigram baseline.

    Both models are trained with one seventh of the documents held out.
    """
    docs = tables.documents(spark, data_dir).select(
        "doc_id", _is_held_out(2, of=7), "text"
    )
    counts = unigrams.count_words(docs.filter("NOT held_out"))
    subwords = language_model.subword_ids(spark, common=counts.common)
    features = store_features(docs, subwords, unigrams.common_word_lookup(counts))
    model = language_model.train(features.filter("NOT held_out"))
    scored = language_model.add_scores(features, model).drop(language_model.SUBWORDS)
    return unigrams.add_baseline_scores(scored, counts).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(counts.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents from training."""
    docs = tables.documents(spark, data_dir).select(
        "doc_id", _is_held_out(1, of=3), "text", "lang"
    )
    model = language_id.fit_classifier(docs.filter("NOT held_out"))
    predictions = language_id.identify_language(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    encoded = chunked_encoding.encode(
        tables.documents(spark, data_dir), with_decoded=True
    )
    return encoded.select("doc_id", *encoding_digests())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return simhash.group_near_duplicates(tables.documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"),
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        F.col("leader.id").alias("component_id"),
    )


def encoding_digests() -> list[Column]:
    """Return token count and digest columns for comparing runs of `chunked_encoding.encode`."""
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _is_held_out(fold: int, of: int) -> Column:
    """Return whether the document id hashes to ``fold``. Null ids are never held out."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % of).eqNullSafe(fold).alias("held_out")
