"""Order MinHash: document signatures sensitive to edit distance as well as shared content.

Implements Marçais et al., "Locality-sensitive hashing for the edit distance" (2019).
Numbering the occurrences of each k-mer captures repetition, and keeping the selected k-mers in
text order captures reordered passages.

Each numbered k-mer is hashed once onto a hash ring. Each signature slot scans the ring from its
own start offset, which gives it a uniformly random ordering of the k-mers. A text therefore
requires two sorts, regardless of the number of slots.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policymart.llm.columns import partition_point, let, null_to_empty

TUPLE_SIZE = 2

# A long packs a hash (high bits) and a word position. A Spark string has fewer than 2**30 words.
_POSITION_BITS = 30
_POSITION_MASK = 2**_POSITION_BITS - 1


def add_signatures(
    docs: DataFrame,
    kmer_words: int = 5,
    tuple_size: int = TUPLE_SIZE,
    slots: int = 64,
    text: str = "text",
    output: str = "signature",
) -> DataFrame:
    """Add or replace the ``output`` column with an array of ``slots`` tuple hashes of the full text.

    A k-mer is ``kmer_words`` consecutive words, split on ASCII whitespace and compared exactly. A
    shorter text forms a single k-mer, so null, empty and blank texts share a signature. Rows are
    processed independently, without a shuffle, and identical texts get identical signatures.
    """
    if min(kmer_words, tuple_size, slots) < 1:
        raise ValueError("kmer_words, tuple_size and slots must be positive")
    slot_starts = F.lit([slot * 2**64 // slots - 2**63 for slot in range(slots)])

    def build_signature(kmers: Column) -> Column:
        return let(
            F.sort_array(let(F.sort_array(kmers), _rehash_by_occurrence)),
            lambda ring: F.transform(
                slot_starts, lambda start: _tuple_hash(kmers, ring, start, tuple_size)
            ),
        )

    words = F.regexp_extract_all(null_to_empty(text), F.lit(r"\S+"), 0)
    return docs.withColumn(
        output,
        let(
            let(words, lambda tokens: _hash_kmers(tokens, kmer_words)), build_signature
        ),
    )


def signature_similarity(
    left: Column | str, right: Column | str, tuple_size: int = TUPLE_SIZE
) -> Column:
    """Return the similarity of two signatures, from 0 to 1.

    A slot matches if all its k-mers are shared and in the same order. The ``tuple_size``-th root of
    the match rate is therefore comparable to Jaccard similarity, but lower for reordered text.
    """
    matching_slots = F.array_remove(F.zip_with(left, right, lambda x, y: x == y), False)
    return F.pow(F.size(matching_slots) / F.size(left), 1 / tuple_size)


def to_hex(signature: Column | str) -> Column:
    """Encode a signature as a hex string with eight digits per slot."""
    hex_slots = F.transform(
        signature, lambda slot: F.hex(slot.cast("long").bitwiseAND(0xFFFFFFFF))
    )
    return F.lower(
        F.array_join(F.transform(hex_slots, lambda slot: F.lpad(slot, 8, "0")), "")
    )


def _pack_hash_position(hash_value: Column, position: Column) -> Column:
    return hash_value.bitwiseAND(~_POSITION_MASK).bitwiseOR(position)


def _unpack_hash(packed: Column) -> Column:
    return F.shiftright(packed, _POSITION_BITS)


def _unpack_position(packed: Column) -> Column:
    return packed.bitwiseAND(_POSITION_MASK)


def _hash_kmers(words: Column, kmer_words: int) -> Column:
    positions = F.sequence(F.lit(0), F.greatest(F.size(words) - kmer_words, F.lit(0)))
    return F.transform(
        positions,
        lambda pos: _pack_hash_position(
            F.xxhash64(F.slice(words, pos + 1, kmer_words)), pos
        ),
    )


def _rehash_by_occurrence(grouped: Column) -> Column:
    """Rehash each k-mer with its occurrence number. Equal k-mers must be adjacent in ``grouped``."""

    def rehash(kmer: Column, index: Column) -> Column:
        kmer_hash = _unpack_hash(kmer)
        is_repeat = _unpack_hash(F.get(grouped, index - 1)) == kmer_hash
        occurrence = index - partition_point(
            grouped, lambda other: _unpack_hash(other) < kmer_hash
        )
        return _pack_hash_position(
            F.xxhash64(kmer_hash, F.when(is_repeat, occurrence).otherwise(0)),
            _unpack_position(kmer),
        )

    return F.transform(grouped, rehash)


def _tuple_hash(kmers: Column, ring: Column, start: Column, tuple_size: int) -> Column:
    """Select the first ``tuple_size`` k-mers on the ring from ``start`` and hash them in text order."""

    def select_positions(start_index: Column) -> Column:
        return F.array(
            *(
                _unpack_position(ring[(start_index + i) % F.size(ring)])
                for i in range(tuple_size)
            )
        )

    positions = F.sort_array(
        let(partition_point(ring, lambda kmer: kmer < start), select_positions)
    )
    return F.hash(start, F.transform(positions, lambda pos: _unpack_hash(kmers[pos])))
