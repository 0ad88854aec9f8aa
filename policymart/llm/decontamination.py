"""Detect benchmark contamination by searching a corpus's phrase index for benchmark n-grams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policymart.llm.columns import TEXT_KEY, let, pack_columns, text_key, unpack_columns
from policymart.llm.phrase_index import ROW_KEY, PhraseIndex
from policymart.llm.words import ALPHANUMERIC_TOKENIZER
from policymart.operators.joins import lookup
from policymart.scratch import materialize


def find_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: float = 5,
    slop: int = 0,
) -> DataFrame:
    """Return ``id``, ``text_hash``, ``n_words`` and the benchmark overlap for each indexed row.

    Each item's ``text`` is split into n-grams of ``window_words`` words; a shorter item yields one
    n-gram, and an item without words yields none. ``n_hit`` counts the document words covered by
    any n-gram match, allowing up to ``slop`` inserted words. ``items`` lists the ``item_id`` of
    every matched item in ascending order. A document is ``contaminated`` if it has matches and
    they cover at least ``min_percent`` of its words.

    Items with a null id can match but are not listed, and duplicate items are listed once. Null
    and empty documents are never flagged, and an empty benchmark flags no documents.
    """
    ngrams = let(
        ALPHANUMERIC_TOKENIZER.column("text"),
        lambda words: _word_ngrams(words, window_words),
    )
    phrases_df = materialize(
        benchmark.select("item_id", F.explode(ngrams).alias("phrase")).distinct(),
        "windows",
    )
    matches_df = index.locate(phrases_df, slop)
    hit_counts_df = matches_df.groupBy(ROW_KEY).agg(
        _span_union_length(F.sort_array(F.collect_set(F.struct("start", "end")))).alias(
            "n_hit"
        )
    )
    matched_phrases_df = matches_df.select(*ROW_KEY, "phrase").distinct()
    matched_items_df = (
        lookup(
            matched_phrases_df,
            phrases_df,
            ["phrase"],
            "inner",
            row_id=ROW_KEY,
            sample_from=matches_df,
        )
        .groupBy(ROW_KEY)
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    n_hit = F.zeroifnull("n_hit").cast("long")
    return (
        index.documents.join(hit_counts_df, ROW_KEY, "left")
        .join(matched_items_df, ROW_KEY, "left")
        .select(
            *TEXT_KEY,
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("items", F.array()).alias("items"),
            ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame, findings: DataFrame, text: str = "text", id_column: str = "doc_id"
) -> DataFrame:
    """Return the rows not flagged by `find_contamination`, preserving columns and duplicates."""
    flagged_df = materialize(
        findings.filter("contaminated").select(TEXT_KEY), "contaminated"
    )
    keyed_df = pack_columns(docs, **text_key(id_column, text))
    return unpack_columns(
        lookup(
            keyed_df,
            flagged_df,
            TEXT_KEY,
            "anti",
            row_id=TEXT_KEY,
            sample_from=flagged_df,
        )
    )


def _word_ngrams(words: Column, n: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - n + 1, F.lit(1)))
    return F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, n), " ")
    )


def _span_union_length(spans: Column) -> Column:
    """Return the length of the union of ``spans``, which must be sorted by start."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        added_length = max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(
            (acc["size"] + added_length).alias("size"), max_end.alias("reach")
        )

    initial = F.struct(F.lit(0).alias("size"), F.lit(0).alias("reach"))
    return F.aggregate(spans, initial, merge_span)["size"]
