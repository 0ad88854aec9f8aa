"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is partitioned by document: each task turns a few megabytes of text into a segment with
one posting list per term. Building it requires no shuffle, and posting lists are bounded by the
segment size even for very frequent terms. A search reads the posting lists of the query terms and
intersects them within each segment.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policymart import storage
from policymart.llm import ragged, tasks
from policymart.llm.columns import TEXT_KEY, text_key, to_utf8
from policymart.llm.words import ALPHANUMERIC_TOKENIZER, TokenizedBlock
from policymart.operators.frames import union_all
from policymart.scratch import materialize, new_folder

# Uniquely identifies an indexed row, even when ids are null or duplicated.
ROW_KEY = ["segment", "doc"]

# Phrases are searched in blocks of roughly this size to bound the broadcast size.
PHRASE_BLOCK_BYTES = 16 * 1024 * 1024

_CANDIDATES_PER_BATCH = 1 << 20
_TERM_STRIDE = 1 << 32


class PhraseIndex:
    """A persisted index. Uses `ALPHANUMERIC_TOKENIZER`, so ASCII punctuation and case are ignored."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        entries = storage.read_table(spark, path)
        self.documents = entries.filter(F.isnotnull("doc")).select(
            *ROW_KEY, *TEXT_KEY, "n_words"
        )
        self.postings = entries.filter(F.isnotnull("term")).select(
            "segment", "term", "positions"
        )

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        text: str = "text",
        id_column: str = "doc_id",
        segment_bytes: int = 4 * 1024 * 1024,
    ) -> "PhraseIndex":
        """Index every word of every row into a new directory at ``path`` (default: scratch space).

        Null text has no words. Duplicate rows are each indexed separately.
        """
        key_columns = (
            column.alias(name) for name, column in text_key(id_column, text).items()
        )
        schema = (
            "segment long, term binary, positions array<int>, doc int, "
            f"id {docs.schema[id_column].dataType.simpleString()}, text_hash long, n_words long"
        )
        texts = docs.select(to_utf8(text).alias("text"), *key_columns)
        path = path or storage.join_path(
            new_folder(docs.sparkSession, "index"), "entries"
        )
        entries = tasks.map_partitions(texts, _build_segments, schema, segment_bytes)
        storage.write_table(entries, path, mode="errorifexists")
        return cls(docs.sparkSession, path)

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return ``id``, ``start`` and ``end`` for every match of each value in the ``phrase`` column.

        A match contains the phrase's words in order, with at most ``slop`` intervening words.
        Positions are zero-based word offsets in the document, and ``end`` is exclusive. Matches may
        overlap, but only the shortest is returned for each start position. Phrases without words
        never match, and duplicate phrases are searched once.
        """
        matches = self.locate(phrases, slop).join(self.documents, ROW_KEY)
        return matches.select("phrase", "id", "start", "end")

    def locate(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Like `search`, but materialized and keyed by the `ROW_KEY` of ``documents`` instead of id."""
        if slop < 0:
            raise ValueError("slop must not be negative")
        has_words = F.size(ALPHANUMERIC_TOKENIZER.column("phrase")) > 0
        distinct_phrases = materialize(
            phrases.select("phrase").filter(has_words).distinct(), "phrases"
        )
        (total_bytes,) = distinct_phrases.agg(
            F.zeroifnull(F.sum(F.octet_length("phrase")))
        ).first()
        n_blocks = total_bytes // PHRASE_BLOCK_BYTES + 1
        block_id = F.pmod(F.xxhash64("phrase"), F.lit(n_blocks))
        return union_all(
            self._locate_block(distinct_phrases.filter(block_id == i), slop)
            for i in range(n_blocks)
        )

    def _locate_block(self, phrases: DataFrame, slop: int) -> DataFrame:
        spark = phrases.sparkSession
        texts = phrases.toArrow()["phrase"].combine_chunks()
        tokens = ALPHANUMERIC_TOKENIZER.split(texts)
        broadcast_phrases = spark.sparkContext.broadcast((texts, tokens))
        terms = _with_document_start(tokens.vocabulary)
        query_terms = F.broadcast(spark.createDataFrame(pa.table({"term": terms})))

        def match_segment(postings: pa.Table) -> pa.Table:
            return _match_phrases(postings, *broadcast_phrases.value, slop)

        tasks.ship_package(spark)
        matches = materialize(
            self.postings.join(query_terms, "term", "semi")
            .groupBy("segment")
            .applyInArrow(
                match_segment,
                "segment long, doc int, phrase string, start int, end int",
            ),
            "matches",
        )
        broadcast_phrases.unpersist()
        return matches


def _with_document_start(vocabulary: pa.Array) -> pa.Array:
    """Append the empty term, which no word can equal, as a sentinel for document start positions."""
    return pa.concat_arrays([vocabulary, pa.array([b""])])


def _build_segments(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build a segment from each block: one row per term, followed by one row per document."""
    for block_index, block in enumerate(blocks):
        tokens = ALPHANUMERIC_TOKENIZER.split(block["text"])
        posting_keys = np.sort(
            tokens.ids.astype(np.int64) * _TERM_STRIDE + np.arange(len(tokens.ids))
        )
        postings = {
            "term": _with_document_start(tokens.vocabulary),
            "positions": ragged.to_lists(
                np.append(posting_keys % _TERM_STRIDE, tokens.offsets[:-1]).astype(
                    np.int32
                ),
                ragged.lengths_to_offsets(
                    np.append(np.bincount(tokens.ids), len(block))
                ),
            ),
        }
        documents = {
            "doc": np.arange(len(block), dtype=np.int32),
            **{name: block[name] for name in TEXT_KEY},
            "n_words": np.diff(tokens.offsets),
        }
        entries = pa.concat_tables(
            map(pa.table, [postings, documents]), promote_options="default"
        )
        segment_ids = np.full(
            len(entries), TaskContext.get().partitionId() << 32 | block_index
        )
        yield from entries.add_column(0, "segment", pa.array(segment_ids)).to_batches()


@dataclass(frozen=True)
class _Postings:
    """A segment's posting lists as one sorted array of ``list_id * _TERM_STRIDE + position``."""

    keys: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, positions: pa.ChunkedArray) -> "_Postings":
        """Build from the given posting lists, appending an empty list shared by all missing terms."""
        lengths = np.append(pc.list_value_length(positions).to_numpy(), 0)
        keys = np.repeat(np.arange(len(lengths)) * _TERM_STRIDE, lengths)
        keys += pc.list_flatten(positions).to_numpy()
        return cls(
            np.append(keys, len(lengths) * _TERM_STRIDE),
            ragged.lengths_to_offsets(lengths),
        )

    def lengths(self, list_ids: np.ndarray) -> np.ndarray:
        return self.offsets[list_ids + 1] - self.offsets[list_ids]

    def positions(self, list_ids: np.ndarray) -> np.ndarray:
        return (
            self.keys[
                ragged.concat_ranges(self.offsets[list_ids], self.lengths(list_ids))
            ]
            % _TERM_STRIDE
        )

    def gaps(self, list_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the distance to the first posting at or after each position; very large if none."""
        search_keys = list_ids * _TERM_STRIDE + positions
        return self.keys[np.searchsorted(self.keys, search_keys)] - search_keys


def _match_phrases(
    segment: pa.Table, texts: pa.Array, phrases: TokenizedBlock, slop: int
) -> pa.Table:
    postings = _Postings.of(segment["positions"])
    query_terms = _with_document_start(phrases.vocabulary)
    segment_terms = segment["term"].combine_chunks().cast(pa.binary())
    term_to_list_id = (
        pc.index_in(query_terms, segment_terms)
        .fill_null(len(segment_terms))
        .to_numpy()
        .astype(np.int64)
    )
    occurrences = _find_occurrences(
        postings, term_to_list_id[phrases.ids], phrases.offsets, slop
    )
    phrase_idx, start, end = np.concatenate(
        [np.empty((3, 0), np.int64), *occurrences], axis=1
    )

    doc_offsets = postings.positions(term_to_list_id[-1:])
    start_doc, end_doc = np.searchsorted(doc_offsets, [start, end - 1], "right") - 1
    matches = {
        "segment": pa.repeat(segment["segment"][0], len(start_doc)),
        "doc": start_doc.astype(np.int32),
        "phrase": texts.take(phrase_idx),
        "start": (start - doc_offsets[start_doc]).astype(np.int32),
        "end": (end - doc_offsets[start_doc]).astype(np.int32),
    }
    return pa.table(matches).filter(start_doc == end_doc)


def _find_occurrences(
    postings: _Postings, list_ids: np.ndarray, offsets: np.ndarray, slop: int
) -> Iterator[np.ndarray]:
    """Yield the phrase index, start and end of all matches, given each phrase word's posting list.

    Candidate starts are the rarest word's positions minus its offset in the phrase. The remaining
    words prune candidates in order of increasing frequency, so long posting lists are probed last.
    """
    lengths = np.diff(offsets)
    term_freqs = postings.lengths(list_ids)
    eligible_phrases = np.flatnonzero(
        ragged.segment_sums(term_freqs == 0, offsets) == 0
    )
    phrase_offsets = offsets[eligible_phrases]
    lengths = lengths[eligible_phrases]
    word_indices = ragged.concat_ranges(phrase_offsets, lengths)
    words_by_freq = word_indices[
        np.lexsort((term_freqs[word_indices], np.repeat(eligible_phrases, lengths)))
    ]
    rank_offsets = ragged.lengths_to_offsets(lengths)[:-1]
    rarest_words = words_by_freq[rank_offsets]

    for batch in ragged.batch_slices(
        term_freqs[rarest_words] * (slop + 1), _CANDIDATES_PER_BATCH
    ):
        phrase_idx = np.repeat(
            np.arange(batch.start, batch.stop), term_freqs[rarest_words[batch]]
        )
        max_starts = (
            postings.positions(list_ids[rarest_words[batch]])
            - (rarest_words - phrase_offsets)[phrase_idx]
        )
        starts = max_starts[:, None] - np.arange(slop + 1)
        candidates = np.unique(
            (phrase_idx[:, None] * _TERM_STRIDE + starts)[starts >= 0]
        )
        phrase_idx, start = np.divmod(candidates, _TERM_STRIDE)
        for rank in range(1, lengths[batch].max()):
            word_idx = words_by_freq[
                rank_offsets[phrase_idx] + np.minimum(rank, lengths[phrase_idx] - 1)
            ]
            within_slop = (
                postings.gaps(
                    list_ids[word_idx], start + word_idx - phrase_offsets[phrase_idx]
                )
                <= slop
            )
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
        n_skipped = _count_skipped_words(
            postings,
            list_ids,
            phrase_offsets[phrase_idx],
            lengths[phrase_idx],
            start,
            slop,
        )
        end = start + lengths[phrase_idx] + n_skipped
        yield np.stack([eligible_phrases[phrase_idx], start, end])[:, n_skipped <= slop]


def _count_skipped_words(
    postings: _Postings,
    list_ids: np.ndarray,
    phrase_offsets: np.ndarray,
    lengths: np.ndarray,
    start: np.ndarray,
    slop: int,
) -> np.ndarray:
    """Count the words skipped when matching each candidate in order, capped at ``slop + 1``."""
    n_skipped = np.where(
        postings.gaps(list_ids[phrase_offsets], start) == 0, 0, slop + 1
    )
    for word_offset in range(1, lengths.max(initial=0)):
        active = (word_offset < lengths) & (n_skipped <= slop)
        gaps = postings.gaps(
            list_ids[phrase_offsets[active] + word_offset],
            (start + word_offset + n_skipped)[active],
        )
        n_skipped[active] = np.minimum(n_skipped[active] + gaps, slop + 1)
    return n_skipped
