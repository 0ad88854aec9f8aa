"""Shard documents by Hilbert curve clustering on their metadata.

Rows that are adjacent on the curve are close in every dimension. Each shard file therefore has a
narrow min/max range in all dimensions, so a filter on any of them lets readers skip most files.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policymart import storage
from policymart.llm.columns import (
    partition_point,
    let,
    pack_columns,
    shift_left,
    unpack_columns,
)
from policymart.operators import skew
from policymart.operators.numbering import number_rows
from policymart.operators.ordering import Ordering, sum_before
from policymart.scratch import materialize, scratch_scope
from policymart.session import run_concurrently

# The Hilbert state transition table has n * 4**n entries for n dimensions.
_MAX_DIMENSIONS = 6


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    bits: int = 10,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add or replace the ``curve_index``, ``shard`` and ``slot`` columns.

    Each dimension is quantised into ``2**bits`` cells using exact quantiles over all rows, nulls
    first. Rows are sorted by Hilbert index, then by id, and split into contiguous shards whose row
    counts differ by at most one. ``slot`` is the zero-based position within a shard. Rows with the
    same cells and id are all retained and adjacent, in arbitrary order. If there are fewer rows
    than shards, some shards are empty.

    Rows are shuffled once, range-partitioned by Hilbert index, with skewed cells split by id.
    """
    if (
        not 0 < len(dimensions) <= _MAX_DIMENSIONS
        or not 0 < bits * len(dimensions) < 64
    ):
        raise ValueError(
            f"Use 1 to {_MAX_DIMENSIONS} dimensions and at most 63 bits in all"
        )
    if shards < 1 or bits > 16:
        raise ValueError("Use at least one shard and at most 16 bits per dimension")
    n_rows = max(docs.count(), 1)
    quantisers = {
        name: partial(_quantise_dimension, docs, name, n_rows, bits)
        for name in dimensions
    }
    cells = run_concurrently(docs.sparkSession, quantisers)
    indexed = pack_columns(
        docs, index=hilbert_index(list(cells.values()), bits), id=F.col(id_column)
    )
    ranked = number_rows(
        indexed, ["index", "id"], "rank", after=-1, row_id=["index", "id"]
    )
    shard_expr = f"rank * {shards} div {n_rows}"
    return unpack_columns(
        ranked,
        curve_index=F.col("index"),
        shard=F.expr(shard_expr).cast("int"),
        slot=F.expr(f"rank - (({shard_expr}) * {n_rows} + {shards - 1}) div {shards}"),
    )


def write_shards(sharded_docs: DataFrame, path: str) -> DataFrame:
    """Write the output of `assign_shards` to a new directory and read it back.

    The output is partitioned by shard, and each file holds a contiguous range of slots.
    """
    sorted_docs = sharded_docs.sortWithinPartitions("shard", "slot")
    storage.write_table(sorted_docs, path, partition_by=["shard"], mode="errorifexists")
    return storage.read_table(sharded_docs.sparkSession, path, sharded_docs.schema)


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of a point whose coordinates are less than ``2**bits``."""
    n_corners = 2 ** len(coordinates)
    transitions = F.from_json(
        F.lit(str(_hilbert_transitions(len(coordinates)))), "array<int>"
    )

    def apply_transition(point: Column, acc: Column, level: Column) -> Column:
        corner = sum(
            F.getbit(point[axis], level) * 2**axis for axis in range(len(coordinates))
        )
        return let(
            transitions[acc["state"] * n_corners + corner],
            lambda transition: F.struct(
                (acc["index"] * n_corners + transition % n_corners).alias("index"),
                F.shiftright(transition, len(coordinates)).alias("state"),
            ),
        )

    initial = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("state"))
    levels = F.sequence(F.lit(bits - 1), F.lit(0))
    return let(
        F.array(*coordinates),
        lambda point: F.aggregate(
            levels, initial, lambda acc, level: apply_transition(point, acc, level)
        ),
    )["index"]


def _hilbert_transitions(n_dimensions: int) -> list[int]:
    """Build the table mapping each state and hypercube corner to its next state and traversal rank.

    A state encodes the corner where the curve enters the cube and the axis along which it crosses,
    as in Hamilton, "Compact Hilbert Indices" (2006).
    """
    n_corners = 2**n_dimensions

    def gray_code(value: int) -> int:
        return value ^ value >> 1

    transitions = [0] * (n_dimensions * n_corners * n_corners)
    for state in range(n_dimensions * n_corners):
        axis, entry = divmod(state, n_corners)
        rotated = [
            (corner << axis + 1) % (n_corners - 1) for corner in range(n_corners - 1)
        ]
        oriented = [corner ^ entry for corner in [*rotated, n_corners - 1]]
        for rank in range(n_corners):
            next_entry = gray_code((rank - 1) & ~1) if rank else 0
            step = (rank - 1) | 1 if rank else 0
            next_axis = (
                axis + (gray_code(step) ^ gray_code(step + 1)).bit_length()
            ) % n_dimensions
            next_state = next_axis * n_corners + oriented[next_entry]
            transitions[state * n_corners + oriented[gray_code(rank)]] = (
                next_state * n_corners + rank
            )
    return transitions


def _quantise_dimension(
    docs: DataFrame, dimension: str, total: int, bits: int
) -> Column:
    """Return each row's cell index: the midrank of its value, scaled to ``2**bits`` cells."""
    with scratch_scope():
        counts = materialize(
            docs.groupBy(F.col(dimension).alias("value")).count(), "values"
        )
        ranked = Ordering.of(counts, (), ["value"]).scan(
            counts, below=sum_before("count")
        )
        scaled_midrank = (
            shift_left(2 * F.col("below") + F.col("count"), F.lit(bits - 1)) / total
        )
        boundaries_df = (
            ranked.filter(F.isnotnull("value"))
            .groupBy(scaled_midrank.cast("int").alias("cell"))
            .agg(F.min("value").alias("lowest"))
            .agg(
                F.sort_array(F.collect_list(F.struct("cell", "lowest"))).alias(
                    "borders"
                )
            )
        )
        (boundaries_json,) = boundaries_df.select(
            F.to_json("borders", skew.BOUNDARY_FORMAT)
        ).first()
    boundaries = F.from_json(
        F.lit(boundaries_json),
        boundaries_df.schema["borders"].dataType,
        skew.BOUNDARY_FORMAT,
    )
    insertion_point = partition_point(
        boundaries, lambda boundary: boundary["lowest"] <= F.col(dimension)
    )
    return F.zeroifnull(F.get(boundaries, insertion_point - 1)["cell"])
