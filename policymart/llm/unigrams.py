"""A baseline word unigram model with add-one smoothing over exact corpus counts."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import log10

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policymart.llm import ragged, tasks
from policymart.llm.columns import pack_columns, unpack_columns, to_utf8
from policymart.llm.words import (
    WHITESPACE_TOKENIZER,
    ROW_NUMBER,
    Lexicon,
    WordFeature,
    TokenizedBlock,
)
from policymart.operators.joins import lookup
from policymart.scratch import materialize

# At most this many short words are broadcast. The counts of all others are joined.
COMMON_WORDS = 1 << 20
_COMMON_WORD_BYTES = 32

# Words are never empty, so the empty string is a safe end-of-text token.
_END_TOKEN = b""


@dataclass(frozen=True)
class WordCounts:
    """A materialized ``table`` of ``word`` and ``count``, including the end-of-text token."""

    table: DataFrame
    tokens: int
    distinct: int
    texts: int
    common_from: int

    @property
    def is_common(self) -> Column:
        """Whether a row of the table is in the broadcast set of at most `COMMON_WORDS` words."""
        return (F.col("count") >= self.common_from) & (
            F.length("word") <= _COMMON_WORD_BYTES
        )

    @cached_property
    def common(self) -> Broadcast[Lexicon]:
        """The broadcast lexicon of words matching `is_common`, excluding the end-of-text token."""
        common_counts = self.table.filter(
            self.is_common & (F.col("word") != _END_TOKEN)
        ).toArrow()
        words = common_counts["word"].combine_chunks().cast(pa.binary())
        lexicon = Lexicon(words, common_counts["count"].to_numpy())
        return self.table.sparkSession.sparkContext.broadcast(lexicon)


def count_words(docs: DataFrame, text: str = "text") -> WordCounts:
    """Count `WHITESPACE_TOKENIZER` words plus one end token per row, treating null as empty."""

    def count_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            words = WHITESPACE_TOKENIZER.split(block["text"])
            yield pa.record_batch(
                {"word": words.vocabulary, "count": np.bincount(words.ids)}
            )
            yield pa.record_batch({"word": [_END_TOKEN], "count": [len(block)]})

    texts = docs.select(to_utf8(text).alias("text"))
    partials = tasks.map_partitions(texts, count_partition, "word binary, count long")
    table = materialize(
        partials.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    buckets = (
        table.groupBy(F.floor(2 * F.log2("count")))
        .agg(
            F.min("count").alias("lowest"),
            F.count("*").alias("words"),
            F.sum("count").alias("tokens"),
            F.sum(
                F.when(F.col("word") == _END_TOKEN, F.col("count")).otherwise(0)
            ).alias("texts"),
        )
        .collect()
    )
    buckets.sort(key=lambda bucket: -bucket.lowest)
    total_tokens = sum(bucket.tokens for bucket in buckets)
    cumulative_words = accumulate(bucket.words for bucket in buckets)
    cutoffs = [
        bucket.lowest
        for bucket, n in zip(buckets, cumulative_words)
        if n <= COMMON_WORDS
    ]
    return WordCounts(
        table,
        total_tokens,
        distinct=sum(bucket.words for bucket in buckets),
        texts=sum(bucket.texts for bucket in buckets),
        common_from=min(cutoffs, default=total_tokens + 1),
    )


def common_word_lookup(counts: WordCounts) -> WordFeature:
    """Build the feature for `add_baseline_scores`: each text's common-word sums and rare words."""
    common = counts.common
    schema = "struct<words:long,common:long,log_counts:double,rare:array<binary>>"
    return WordFeature(
        "word_lookup", schema, lambda words: _lookup_common_words(words, common.value)
    )


def add_baseline_scores(features_df: DataFrame, counts: WordCounts) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` and ``base_score`` to rows stored with `common_word_lookup`.

    The tokens are the text's words plus the end token. A token is known if it is in ``counts``. The
    score sums ``log10((count + 1) / (tokens + distinct + 1))``, so it is 0 if ``counts`` is empty.
    The three columns replace the feature column and any existing columns with the same names. Only
    the rare words are shuffled.
    """
    rare_words = features_df.select(
        ROW_NUMBER, F.explode("word_lookup.rare").alias("word")
    )
    rare_counts = counts.table.filter(~counts.is_common)
    rare_stats = (
        lookup(
            rare_words,
            rare_counts,
            ["word"],
            "inner",
            rare_words.columns,
            broadcast_limit=-1,
        )
        .groupBy(F.col(ROW_NUMBER).alias("number"))
        .agg(
            F.count("*").alias("known"),
            F.sum(F.log10(F.col("count") + 1)).alias("log_rare"),
        )
    )
    sums = {
        name: F.col("word_lookup")[name] for name in ("words", "common", "log_counts")
    }
    packed = pack_columns(features_df, number=F.col(ROW_NUMBER), **sums).withColumn(
        "row", F.col("row").dropFields("word_lookup")
    )
    n_tokens = F.col("words") + 1
    log_counts = (
        F.col("log_counts") + F.zeroifnull("log_rare") + log10(counts.texts + 1)
    )
    return unpack_columns(
        packed.join(rare_stats, "number", "left"),
        n_tokens=n_tokens,
        n_known=F.col("common") + F.zeroifnull("known") + int(counts.texts > 0),
        base_score=log_counts - n_tokens * log10(counts.tokens + counts.distinct + 1),
    )


def _lookup_common_words(words: TokenizedBlock, common: Lexicon) -> pa.Array:
    indices = words.places_in(common)
    counts = np.zeros(len(indices), np.int64)
    counts[indices >= 0] = common.counts[indices[indices >= 0]]
    rare_positions = np.flatnonzero((counts == 0)[words.ids])
    rare_offsets = np.searchsorted(rare_positions, words.offsets)
    return ragged.to_struct(
        words=np.diff(words.offsets),
        common=np.diff(words.offsets - rare_offsets),
        log_counts=ragged.segment_sums(np.log10(counts + 1)[words.ids], words.offsets),
        rare=ragged.to_lists(
            words.vocabulary.take(words.ids[rare_positions]), rare_offsets
        ),
    )
