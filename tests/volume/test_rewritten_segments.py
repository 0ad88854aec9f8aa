"""Tests for rewriting segments when an update deletes rows from them."""

from policymart.schemas import STATUS_MART
from policymart.scratch import materialize
from policymart.sources.warehouse import Warehouse
from tests.comparing import rows


def test_detects_segment_fragmented_across_small_files(spark, tmp_path):
    statuses = spark.range(400, numPartitions=4).selectExpr(
        "int(id >= 100) AS segment", "'active' AS status"
    )
    materialized_df = materialize(statuses, "statuses")
    assert Warehouse(spark, str(tmp_path)).scattered_segments(
        STATUS_MART, materialized_df
    ) == {1}
