"""Train a causal self-attention language model on a corpus and score texts with it.

The model factors a subword's probability into two terms (Goodman, "Classes for Fast Maximum Entropy
Training", 2001): the probability of its class and that of its path in the class's `subword_tree`.
The network in `attention` predicts both from the context. This gives an exact distribution over
the full vocabulary at a cost logarithmic in the vocabulary size.

    encoded = store_features(docs, subword_ids(spark))
    scored = add_scores(encoded, train(encoded.where("NOT held_out")))
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policymart.llm import byte_bpe, ragged, tasks
from policymart.llm.attention import Network, NetworkConfig, Windows
from policymart.llm.subword_tree import SubwordTree
from policymart.llm.words import Lexicon, WordFeature, TokenizedBlock

SUBWORDS = "subwords"

# Each epoch hashes texts into 16 buckets and trains on them in three steps of increasing size. The
# small early steps move all tasks into the same loss basin, where weight averaging works well.
_LOT_BORDERS = (0, 1, 4, 16)
_TARGETS_PER_BATCH = 4608
_BLOCK_BYTES = 4 * 1024 * 1024
# Matches a word and its leading space, split into pieces of bounded length.
_WORD_PIECE_PATTERN = r" ?[^ ]{1,64}"


@dataclass(frozen=True)
class LanguageModel:
    """Network weights plus each token id's class and tree position. The last id is end-of-text.

    ``log_shares`` holds each id's log10 unigram probability in its class, used for initialization.
    """

    shape: NetworkConfig
    weights: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    tree: SubwordTree
    id_type: type

    @property
    def batch_windows(self) -> int:
        """The number of windows per batch."""
        return -(-_TARGETS_PER_BATCH // self.shape.stride)

    def windows(self, encoded: pa.Array) -> Windows:
        """Build the context windows for a block of the `SUBWORDS` column."""
        ids, offsets = ragged.from_binary(encoded, self.id_type)
        return Windows.over(ids, offsets, len(self.classes) - 1, self.shape)

    def score(self, encoded: pa.Array) -> pa.Array:
        """Return the log10 probability of each text in a block of the `SUBWORDS` column."""
        network = Network(self.shape, self.weights)
        windows = self.windows(encoded)
        scores = np.empty(windows.counted.shape, np.float32)
        for start in range(0, len(scores), self.batch_windows):
            batch = slice(start, start + self.batch_windows)
            targets = windows.ids[batch, -self.shape.stride :].astype(np.intp)
            paths = self.tree.paths(targets, windows.counted[batch])
            log_probs = network.log_probabilities(
                windows.ids[batch, :-1], self.classes[targets], paths
            )
            scores[batch] = log_probs / np.log(10)
        scores *= windows.counted
        return pa.array(
            ragged.segment_sums(scores.reshape(-1), windows.offsets * self.shape.stride)
        )


def subword_ids(
    spark: SparkSession,
    tokenizer_file: str | None = None,
    common: Broadcast[Lexicon] | None = None,
) -> WordFeature:
    """Build the `SUBWORDS` feature: packed BPE ids of a text's words, each with a leading space.

    ``common`` words are encoded once up front instead of per block. This does not change the ids.
    """
    broadcast = spark.sparkContext.broadcast
    definition = byte_bpe.read_definition(tokenizer_file)
    common = common or broadcast(
        Lexicon(pa.array([], pa.binary()), np.zeros(0, np.int64))
    )
    encoder_state_bc = broadcast(
        (definition, _encode_words(definition, common.value.words))
    )
    return WordFeature(
        SUBWORDS,
        "binary",
        lambda words: _encode_block(words, common.value, *encoder_state_bc.value),
    )


def train(
    encoded_df: DataFrame,
    tokenizer_file: str | None = None,
    config: NetworkConfig = NetworkConfig(),
    epochs: int = 1,
    learning_rate: float = 0.2,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on all subwords of the rows encoded by `subword_ids`, including duplicates.

    In each step, every task runs Adagrad on its partition from the same initial weights, and Spark
    averages the updates, weighted by subword count. Only the weights are collected. Failed tasks
    are safe to retry. The weights depend on the seed and on the input partitioning. Empty input
    produces a valid but untrained model.
    """
    bpe = byte_bpe.load(byte_bpe.read_definition(tokenizer_file))
    texts_df = encoded_df.select(F.coalesce(SUBWORDS, F.lit(b"")).alias(SUBWORDS))
    counts = _count_subwords(texts_df, len(bpe.pieces), bpe.id_type)
    classes = _assign_classes(bpe.pieces, counts, config.classes)
    smoothed = counts + 0.1
    unigram_log_probs = np.log10(
        smoothed / np.bincount(classes, smoothed)[classes]
    ).astype(np.float32)
    tree = SubwordTree.of(classes, unigram_log_probs)
    weights = Network.untrained(
        config, len(counts), seed, len(tree.parents) - len(counts)
    ).weights
    model = LanguageModel(
        config, weights, classes, unigram_log_probs, tree, bpe.id_type
    )
    for epoch in range(epochs):
        bucket = F.pmod(
            F.xxhash64(SUBWORDS, F.lit(seed + epoch)), F.lit(_LOT_BORDERS[-1])
        )
        for start, end in pairwise(_LOT_BORDERS):
            decayed_rate = learning_rate / (1 + epoch + start / _LOT_BORDERS[-2])
            model = _train_step(
                texts_df.filter(bucket.between(start, end - 1)),
                model,
                decayed_rate,
                seed,
            )
    return model


def add_scores(encoded_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``score``: the log10 probability of a row's subwords and end-of-text token.

    A text without subwords is scored on the end-of-text token alone. Rows are scored independently,
    without a shuffle; longer texts just use more windows.
    """
    model_bc = encoded_df.sparkSession.sparkContext.broadcast(model)
    subwords = F.coalesce(SUBWORDS, F.lit(b""))
    score = tasks.map_blocks(
        encoded_df,
        subwords,
        lambda block: model_bc.value.score(block),
        "double",
        _BLOCK_BYTES,
    )
    return encoded_df.withColumn("score", score)


@lru_cache(maxsize=2)
def _build_word_encoder(definition: str) -> tiktoken.Encoding:
    return byte_bpe.load(definition).merging_within(_WORD_PIECE_PATTERN)


def _encode_words(definition: str, words: pa.Array) -> pa.Array:
    """Return the packed token ids of each word, encoded with a leading space."""
    if not len(words):
        return words
    bpe = byte_bpe.load(definition)
    word_bytes, byte_offsets = ragged.from_binary(
        pc.binary_join_element_wise(b"", words, b" ")
    )
    ids = _build_word_encoder(definition).encode_to_numpy(
        str(word_bytes, "utf-8"), disallowed_special=()
    )
    id_offsets = np.searchsorted(
        ragged.lengths_to_offsets(bpe.lengths[ids]), byte_offsets
    )
    return ragged.to_binary(ids.astype(bpe.id_type), id_offsets)


def _encode_block(
    words: TokenizedBlock, common: Lexicon, definition: str, encoded_common: pa.Array
) -> pa.Array:
    """Encode each distinct rare word in the block once, then assemble all ids in text order."""
    lexicon_indices = words.places_in(common)
    is_rare = lexicon_indices < 0
    encoded_rare = _encode_words(definition, words.vocabulary.filter(is_rare))
    encoded = pa.concat_arrays(
        [encoded_rare, encoded_common.take(lexicon_indices[~is_rare])]
    )
    indices = (
        np.where(is_rare, np.cumsum(is_rare), len(encoded_rare) + np.cumsum(~is_rare))
        - 1
    )
    ordered = encoded.take(indices).take(words.ids)
    data, word_offsets = ragged.from_binary(ordered)
    return ragged.to_binary(data, word_offsets[words.offsets])


def _count_subwords(texts_df: DataFrame, vocab_size: int, id_type: type) -> np.ndarray:
    """Return the count of each token id, followed by the number of texts."""

    def count_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(vocab_size + 1, np.int64)
        for block in blocks:
            totals += np.bincount(
                ragged.from_binary(block[0], id_type)[0], minlength=len(totals)
            )
            totals[-1] += len(block)
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    partial_counts_df = tasks.map_partitions(
        texts_df, count_partition, "id long, count long", _BLOCK_BYTES
    )
    aggregated = (
        partial_counts_df.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(vocab_size + 1, np.int64)
    counts[aggregated["id"].to_numpy()] = aggregated["count"].to_numpy()
    return counts


def _assign_classes(
    pieces: pa.Array, counts: np.ndarray, num_classes: int
) -> np.ndarray:
    """Bin alphabetically sorted subwords into equal-frequency classes to group similar prefixes."""
    order = np.append(pc.sort_indices(pieces).to_numpy().astype(np.intp), len(pieces))
    cumulative_counts = ragged.lengths_to_offsets(counts[order])
    classes = np.empty(len(order), np.intp)
    classes[order] = cumulative_counts[:-1] * num_classes // (cumulative_counts[-1] + 1)
    return classes


def _train_step(
    texts_df: DataFrame, model: LanguageModel, learning_rate: float, seed: int
) -> LanguageModel:
    model_bc = texts_df.sparkSession.sparkContext.broadcast(model)
    delta_columns = [f"change{column}" for column in range(model.shape.width)]

    def train_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        delta, num_tokens = _run_adagrad_pass(
            model_bc.value, (block[0] for block in blocks), learning_rate, seed
        )
        rows = np.flatnonzero(delta.any(axis=1))
        weighted_deltas = dict(
            zip(delta_columns, delta[rows].T.astype(np.float64) * num_tokens)
        )
        yield pa.record_batch(
            {"row": rows, "seen": np.full(len(rows), num_tokens), **weighted_deltas}
        )

    schema = ", ".join(
        ["row long, seen long", *(f"{name} double" for name in delta_columns)]
    )
    aggregated = (
        tasks.map_partitions(texts_df, train_partition, schema, _BLOCK_BYTES)
        .groupBy("row")
        .agg(*(F.sum(name).alias(name) for name in ["seen", *delta_columns]))
        .toArrow()
    )
    model_bc.unpersist()
    weights = model.weights.copy()
    # Every task updates the output weight rows, so the largest sum is the total across all tasks.
    total_tokens = aggregated["seen"].to_numpy().max(initial=1)
    weights[aggregated["row"].to_numpy()] += (
        np.column_stack(aggregated.select(delta_columns).columns) / total_tokens
    )
    return replace(model, weights=weights)


def _run_adagrad_pass(
    model: LanguageModel, blocks: Iterator[pa.Array], learning_rate: float, seed: int
) -> tuple[np.ndarray, int]:
    """Run one Adagrad pass and return the weight delta and the number of tokens processed."""
    network = Network(model.shape, model.weights.copy())
    rng = np.random.default_rng(seed)
    squared_grad_sums = np.full_like(model.weights, 1e-5)
    num_tokens = 0
    for block in blocks:
        windows = model.windows(block)
        num_tokens += np.count_nonzero(windows.counted)
        order = rng.permutation(len(windows.ids))
        for batch in np.array_split(order, -(-len(order) // model.batch_windows)):
            ids = windows.ids.take(batch, axis=0)
            loss_mask = windows.counted[batch]
            targets = ids[:, -model.shape.stride :].astype(np.intp)
            classes = model.classes.take(targets)
            paths = model.tree.paths(targets, loss_mask)
            rows, grad = network.gradient(ids[:, :-1], classes, loss_mask, paths)
            updated_sums = squared_grad_sums.take(rows, axis=0) + grad * grad
            squared_grad_sums[rows] = updated_sums
            step = learning_rate * grad / np.sqrt(updated_sums)
            network.weights[rows] = network.weights.take(rows, axis=0) - step
    return np.subtract(network.weights, model.weights, out=network.weights), num_tokens
