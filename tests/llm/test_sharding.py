"""Tests for Hilbert curve sharding."""

import zlib
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from policymart.llm import queries, tables
from policymart.llm.sharding import assign_shards, hilbert_index, write_shards
from tests.comparing import rows
from tests.llm import made_up

DIMENSIONS = ["lang", "source", "n_chars"]


def assert_balanced_contiguous_shards(sharded_df, num_shards):
    assignments = rows(sharded_df, "shard", "slot", "curve_index")
    sizes = Counter(shard for shard, _, _ in assignments)
    expected = [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert [assignment[:2] for assignment in assignments] == expected
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1
    assert all(prev[2] <= curr[2] for prev, curr in pairwise(assignments))


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 3), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    coords = [F.shiftright("id", axis * bits) % 2**bits for axis in range(dimensions)]
    grid = spark.range(2 ** (dimensions * bits))
    curve = rows(
        grid.select(
            hilbert_index(coords, bits).alias("index"), F.array(*coords).alias("at")
        )
    )
    assert [index for index, _ in curve] == list(range(len(curve)))
    for (_, prev), (_, curr) in pairwise(curve):
        assert sum(abs(a - b) for a, b in zip(prev, curr)) == 1


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    grid = spark.range(1024).selectExpr(
        "id AS doc_id", "pow(id % 32, 3) AS x", "id div 32 AS y"
    )
    sharded_df = assign_shards(grid, ["x", "y"], shards=16, bits=5)
    made_up.assert_no_python_udfs(sharded_df)
    assert_balanced_contiguous_shards(
        write_shards(sharded_df, str(tmp_path / "out")), 16
    )
    row_groups = {
        path: pq.read_metadata(path).row_group(0)
        for path in tmp_path.glob("out/*/*.parquet")
    }
    for column, value in [(1, 27.0), (2, 20)]:
        shard_stats = {
            path.parent: group.column(column).statistics
            for path, group in row_groups.items()
        }
        assert (
            sum(stats.min <= value <= stats.max for stats in shard_stats.values()) == 4
        )
    with pytest.raises(AnalysisException):
        write_shards(sharded_df, str(tmp_path / "out"))


def test_shards_are_balanced_with_edge_case_rows_and_skew(spark, as_if_large):
    docs = made_up.documents(
        spark, made_up.edge_case_rows() + [(n, "same") for n in range(100, 300)]
    )
    colliding_df = made_up.with_colliding_columns(docs).withColumn("Shard", F.lit(""))
    sharded_df = assign_shards(colliding_df, DIMENSIONS, 8)
    assert_balanced_contiguous_shards(sharded_df, 8)
    assert rows(sharded_df, *docs.columns) == rows(docs)
    made_up.assert_colliding_columns_preserved(sharded_df)


@pytest.mark.parametrize("size", [0, 3])
def test_fewer_rows_than_shards(spark, tmp_path, size):
    docs = made_up.documents(spark, [(n, "x") for n in range(size)])
    sharded_df = assign_shards(docs, DIMENSIONS, 40)
    assert (
        rows(write_shards(sharded_df, str(tmp_path / "out")), "slot") == [(0,)] * size
    )


def test_written_shards_contain_all_sample_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    sharded_df = queries.sharded_documents(spark, data_dir)
    assert_balanced_contiguous_shards(sharded_df, 40)
    assert rows(sharded_df, "doc_id", "size", "text_crc32") == [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in rows(tables.documents(spark, data_dir), "doc_id", "text")
    ]
