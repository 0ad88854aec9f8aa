"""Tests for warehouse file compression and table size estimates."""

import pyarrow.parquet as pq

from policymart.operators.joins import fits_in
from policymart.plans.merge import merge_delivery
from policymart.plans.refresh import load_extract, stage_extract
from policymart.scratch import materialize
from policymart.sources.warehouse import Warehouse
from tests.made_up import event, raw_frame


def test_load_and_merge_compress_all_tables_with_zstd(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    history = raw_frame(
        spark, [event("P1", source_file="b.json"), event("P2"), event(None)]
    )
    load_extract(warehouse, stage_extract(warehouse, history, "first"), "first")
    merge_delivery(warehouse, raw_frame(spark, [event("P3", "renewal"), event(None)]))
    footers = (pq.read_metadata(path) for path in tmp_path.rglob("part-*"))
    codecs = {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }
    assert codecs == {"ZSTD"}


def test_size_of_highly_compressed_keys_is_not_underestimated(spark):
    keys = spark.range(100_000, numPartitions=1).selectExpr(
        "lpad(id, 200, '0') AS policy_id"
    )
    assert not fits_in(materialize(keys, "keys", dense=True), 20_000_000)
