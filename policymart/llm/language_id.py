"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policymart.llm import ragged, tasks
from policymart.llm.columns import null_to_empty, pack_columns, unpack_columns, to_utf8
from policymart.operators.frames import with_columns_once

UNDETERMINED = "und"

# Upper limit on languages times buckets, because the matrix is broadcast.
_MAX_MATRIX_CELLS = 2**24
# Small enough for a block's arrays to fit in the CPU cache.
_BLOCK_BYTES = 128 * 1024
_HASH_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NGramFeatures:
    """Lowercase character n-grams of length 1 to ``longest``, hashed to ``hash_bits`` bits."""

    longest: int = 4
    hash_bits: int = 16

    def matrices(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a sparse text-by-bucket matrix (bucket indices, row offsets) per n-gram length."""
        # Pad with spaces to mark text boundaries and stop n-grams from spanning adjacent texts.
        padding = " " * (self.longest - 1)
        padded = [text.decode().lower() + padding for text in texts.to_pylist()]
        offsets = ragged.lengths_to_offsets([len(text) for text in padded])
        code_points = np.frombuffer(
            "".join([padding, *padded]).encode("utf-32-le"), "<u4"
        )
        hashes = np.ones(offsets[-1], np.uint32)
        for lag in range(self.longest):
            hashes += code_points[len(padding) - lag : len(code_points) - lag]
            hashes *= _HASH_FACTOR
            yield (hashes >> (32 - self.hash_bits)).astype(np.intp), offsets


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted model, with one prior and one row of bucket probabilities per language."""

    features: NGramFeatures
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def classify(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language and its posterior probability for each UTF-8 text."""
        log_likelihoods = np.zeros((len(self.languages), len(texts)))
        for buckets, offsets in self.features.matrices(texts):
            for total, weights in zip(log_likelihoods, self.log_probabilities):
                total += ragged.segment_sums(weights.take(buckets), offsets)
        # Each n-gram length covers the whole text, so average over lengths to avoid overcounting.
        log_joint = log_likelihoods / self.features.longest + self.log_priors[:, None]
        return ragged.to_struct(
            language=pa.array(self.languages).take(log_joint.argmax(axis=0)),
            score=1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0),
        )


def fit_classifier(
    docs: DataFrame,
    features: NGramFeatures = NGramFeatures(),
    smoothing: float = 0.1,
    text: str = "text",
    label: str = "lang",
) -> LanguageClassifier:
    """Fit on the full text of every row with a non-null label and text, including duplicates.

    Counts are pre-aggregated per task, so a dominant language causes no skew, and only the matrix
    is collected. Raises `ValueError` if there are too many languages to broadcast the matrix.
    """
    num_buckets = 2**features.hash_bits
    max_languages = _MAX_MATRIX_CELLS // num_buckets
    labelled_df = docs.filter(F.isnotnull(label) & F.isnotnull(text)).select(
        to_utf8(text).alias("text"), F.col(label).cast("string").alias("label")
    )
    label_counts = dict(
        labelled_df.groupBy("label").count().orderBy("label").take(max_languages + 1)
    )
    if len(label_counts) > max_languages:
        raise ValueError(
            f"Over {max_languages} languages need fewer than {features.hash_bits} hash bits"
        )
    languages = list(label_counts)

    def count_ngrams(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(num_buckets, np.int64))
        for block in blocks:
            for language in block["label"].unique().to_pylist():
                texts = block["text"].filter(pc.equal(block["label"], language))
                for block_slice in tasks.block_slices(texts, _BLOCK_BYTES):
                    for buckets, _ in features.matrices(texts[block_slice]):
                        totals[language] += np.bincount(buckets, minlength=num_buckets)
        for language, counts in totals.items():
            nonzero_buckets = np.flatnonzero(counts)
            cells = languages.index(language) * num_buckets + nonzero_buckets
            yield pa.record_batch({"cell": cells, "count": counts[nonzero_buckets]})

    partial_counts_df = tasks.map_partitions(
        labelled_df, count_ngrams, "cell long, count long"
    )
    cell_counts = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    matrix = np.full((len(languages), num_buckets), smoothing, np.float64)
    matrix.reshape(-1)[cell_counts["cell"].to_numpy()] += cell_counts[
        "count"
    ].to_numpy()
    class_sizes = np.array(list(label_counts.values()))
    return LanguageClassifier(
        features,
        languages,
        np.log(class_sizes / class_sizes.sum()),
        np.log(matrix / matrix.sum(axis=1, keepdims=True)).astype(np.float32),
    )


def identify_language(
    docs: DataFrame, model: LanguageClassifier, text: str = "text"
) -> DataFrame:
    """Add or replace ``lang_pred`` and its posterior probability ``score``.

    Predictions depend only on the full text, so identical texts get identical results. Ties go to
    the first language by name. Texts that are null or have no letters are `UNDETERMINED` with
    score 0, as are all texts if the model has no languages. No shuffle is required.
    """
    packed_df = pack_columns(docs)
    text_col = F.col("row")[text]
    if not model.languages:
        return unpack_columns(
            packed_df, lang_pred=F.lit(UNDETERMINED), score=F.lit(0.0)
        )
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    prediction = tasks.map_blocks(
        docs,
        to_utf8(text_col),
        lambda texts: model_bc.value.classify(texts),
        "language string, score double",
        _BLOCK_BYTES,
    )
    predictions_df = with_columns_once(
        packed_df, {"verdict": prediction, "has_letter": has_letter(text_col)}
    )
    return unpack_columns(
        predictions_df,
        lang_pred=F.when(F.col("has_letter"), F.col("verdict.language")).otherwise(
            UNDETERMINED
        ),
        score=F.when(F.col("has_letter"), F.col("verdict.score")).otherwise(0.0),
    )


def has_letter(text: Column | str) -> Column:
    """Return whether the text contains a letter in any script."""
    return null_to_empty(text).rlike(r"\p{L}")
