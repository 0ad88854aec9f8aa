"""Test generic operators against brute-force results on synthetic data with a hot key."""

import hashlib
import math
import random
import statistics
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from policymart.operators import joins, ordering, skew
from policymart.operators.balancing import balance_marginals
from policymart.operators.frames import estimated_bytes, build_date_filter
from policymart.operators.graph import connected_components, find_roots
from policymart.operators.joins import fits_in, lookup, null_safe_join
from policymart.operators.numbering import (
    nulls_last,
    number_rows,
    numbering_by_position,
)
from policymart.operators.ordering import Ordering
from policymart.operators.quantiles import exact_quantiles, trailing_median
from policymart.operators.sampling import stratified_sample_by_hash
from policymart.scratch import materialize
from tests.comparing import assert_same_rows, final_plan, rows
from tests.settings import sql_settings

ROW_COUNT = 1500
FIXED_PARTITIONS = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed data: the keys ``hot`` and null each hold a third of the rows, many on one day."""
    rng = random.Random(0)
    values = [None, 0.0, -1.5, 7.25, 7.25, 1e300]
    records = [
        (
            row_id,
            rng.choice(["hot", None, f"k{rng.randrange(200)}"]),
            date(2024, 1, 1) + timedelta(days=rng.choice([3, rng.randrange(40)])),
            rng.choice([rng.choice(values), rng.uniform(-5, 30)]),
        )
        for row_id in range(ROW_COUNT)
    ]
    df = spark.createDataFrame(records, "id long, key string, day date, value double")
    return materialize(df, "skewed")


def largest_task_share(df) -> float:
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


def test_sliced_scans_match_window_functions(skewed, as_if_large):
    window = Window.partitionBy("key").orderBy("day", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    sparse_id = F.when(F.col("id") % 400 == 0, F.col("id"))
    expected = {
        "previous": F.last(sparse_id, True).over(preceding_window),
        "following": F.lead("id").over(window),
        "highest": F.max("value").over(preceding_window),
        "sum": F.zeroifnull(F.sum(sparse_id).over(preceding_window)),
        "count": F.count("*").over(preceding_window),
        "total": F.sum(sparse_id).over(Window.partitionBy("key")),
    }
    scanned_df = Ordering.of(skewed, ["key"], ["day", "id"], row_id=["id"]).scan(
        skewed,
        previous=ordering.previous(sparse_id),
        following=ordering.following("id"),
        highest=ordering.max_before("value"),
        sum=ordering.sum_before(sparse_id),
        count=ordering.count_before(),
        total=ordering.total(sparse_id),
    )
    assert_same_rows(
        scanned_df.select(*skewed.columns, *expected), skewed.withColumns(expected)
    )


def test_default_settings_distribute_duplicate_events_across_tasks(spark):
    key = F.greatest("id", F.lit(300_000))
    timestamp = F.timestamp_micros(F.col("key") + 123)
    df = spark.range(600_000).withColumn("key", key).withColumn("at", timestamp)
    with sql_settings(spark, FIXED_PARTITIONS):
        scanned_df = Ordering.of(df, ["key"], ["at", "id"]).scan(
            df, n=ordering.count_before()
        )
        stats = (
            scanned_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("n"))
            .collect()
        )
    assert max(size for _, size, _ in stats) < 150_000
    assert max(max_count for _, _, max_count in stats) == 300_000


def test_skew_sample_is_bounded_and_reports_only_hot_keys(spark):
    uniform_df = spark.range(3_000_000).withColumn("key", F.col("id") % 1000)
    assert skew.estimate_key_distribution(
        uniform_df, ["key"], ["id"]
    ) == skew.KeyDistribution({}, [])
    assert (
        len(skew.estimate_key_distribution(uniform_df, [], ["id"]).cuts)
        == 8 * skew.SLICES_PER_PARTITION
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_contiguous_for_any_partitioning(
    skewed, as_if_large, partitions
):
    df = number_rows(
        skewed.repartition(partitions), nulls_last("key", "id"), "n", after=10
    )
    assert [n for _, _, n in rows(df, "key", "id", "n")] == list(
        range(11, ROW_COUNT + 11)
    )


@pytest.mark.parametrize("limit", [-1, 2**27])
def test_numbering_by_position_matches_sorted_numbering(
    skewed, as_if_large, limit, monkeypatch
):
    extreme_position = F.when(F.col("id") == 0, -(2**63)).when(
        F.col("id") == 1, 2**63 - 1
    )
    df = skewed.withColumn("place", extreme_position.otherwise(F.col("id") - 700))
    with monkeypatch.context() as patch:
        patch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
        numbering = numbering_by_position(
            df.select("key", "place"), "key", "place", "n", 10
        )
    assert numbering.clusters == (limit < 0)
    assert_same_rows(
        numbering.add(df), number_rows(df, ["key", "place"], "n", after=10)
    )


def test_duplicate_positions_get_unique_row_numbers(skewed):
    duplicated_df = materialize(skewed.union(skewed), "doubled")
    numbered_df = numbering_by_position(duplicated_df, "key", "id", "n").add(
        duplicated_df
    )
    sorted_rows = numbered_df.orderBy("key", "id", "n").collect()
    assert [row.n for row in sorted_rows] == list(range(1, 2 * ROW_COUNT + 1))


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_unsalted_join(spark, skewed, as_if_large, how):
    dim_df = spark.createDataFrame(
        [(None, 1), ("k1", 2), ("k1", 3), ("x", 4)], "key string, n int"
    )
    assert_same_rows(
        lookup(skewed, dim_df, ["key"], how),
        null_safe_join(skewed, dim_df, ["key"], how),
    )


def test_large_lookup_table_is_not_broadcast_and_hot_keys_are_salted(
    spark, skewed, as_if_large
):
    with sql_settings(spark, FIXED_PARTITIONS):
        joined_df = lookup(skewed, skewed.groupBy("key").count(), ["key"])
        assert "Broadcast" not in final_plan(joined_df)
        assert largest_task_share(joined_df) < 0.25


def test_small_lookup_table_is_broadcast(spark, skewed):
    with sql_settings(spark, FIXED_PARTITIONS):
        plan = final_plan(
            lookup(skewed, materialize(skewed.groupBy("key").count(), "n"), ["key"])
        )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_fits_in_uses_uncompressed_size(spark):
    df = materialize(spark.range(20_000).withColumn("note", F.lit("x" * 200)), "packed")
    assert estimated_bytes(df) < 250_000
    assert not fits_in(df, 3_000_000) and fits_in(df, 6_000_000)


@pytest.mark.parametrize(
    "day", [date(2024, 2, 29), date(1582, 10, 5), date(1582, 10, 14)]
)
def test_date_filter_matches_stored_rows(spark, day):
    dates_df = spark.range(-1, 2).select(
        F.expr(f"date_add(DATE '{day}', int(id))").alias("day")
    )
    stored_df = materialize(dates_df, "days")
    assert rows(
        stored_df.filter(build_date_filter(dates_df.filter(f"day = '{day}'"), "day"))
    ) == [(day,)]


def test_quantiles_are_exact(skewed, as_if_large):
    groups = defaultdict(list)
    for key, value in rows(skewed, "key", "value"):
        groups[key].append(value)
    fractions = {"lowest": 0, "q1": 0.25, "median": 0.5, "highest": 1}
    actual = rows(exact_quantiles(skewed, ["key"], "value", fractions))
    assert [row[:2] for row in actual] == [
        (key, len(values)) for key, values in groups.items()
    ]
    for key, _, *quantiles in actual:
        non_null = [value for value in groups[key] if value is not None]
        expected = (
            list(np.quantile(non_null, list(fractions.values())))
            if non_null
            else [None] * 4
        )
        assert quantiles == pytest.approx(expected)


def test_trailing_medians_are_exact(skewed, as_if_large):
    records = rows(skewed, "key", "day", "value")

    def brute_force(key, day):
        window_values = [
            v for k, d, v in records if k == key and 0 <= (day - d).days < 5
        ]
        non_null = [value for value in window_values if value is not None]
        return (
            key,
            day,
            len(window_values),
            statistics.median(non_null) if non_null else None,
        )

    expected = [
        brute_force(*key_day) for key_day in dict.fromkeys(row[:2] for row in records)
    ]
    assert rows(trailing_median(skewed, ["key"], "day", "value", 5)) == expected


def test_stratified_sample_selects_lowest_hashes_per_stratum(skewed):
    strata = defaultdict(list)
    for key, row_id in rows(skewed, "key", "id"):
        strata[key].append(
            (hashlib.sha256(str(row_id // 2).encode()).hexdigest(), row_id)
        )
    expected = [
        (row_id, len(hashed_rows), math.ceil(len(hashed_rows) / 7))
        for hashed_rows in strata.values()
        for _, row_id in sorted(hashed_rows)[: math.ceil(len(hashed_rows) / 7)]
    ]
    sample_df = stratified_sample_by_hash(
        skewed, ["key"], F.expr("sha2(string(id div 2), 256)"), 7, ["id"]
    )
    assert rows(sample_df, "id", "stratum_size", "sample_size") == sorted(expected)


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((299, leaf) for leaf in range(200, 299))]
    edges += [(400, 401), (401, 402), (402, 400), (401, 400), (500, 500)]
    expected = [
        (node, node // 100 * 100)
        for node in (*range(1, 100), *range(201, 300), 401, 402)
    ]
    assert (
        rows(connected_components(spark.createDataFrame(edges, "a int, b int")))
        == expected
    )


def test_find_roots_on_deep_chain_and_wide_tree(spark, as_if_large):
    parents = [(node, node - 1) for node in range(1, 18)] + [
        (node, 5) for node in range(100, 200)
    ]
    expected = [(node, 0, node) for node in range(1, 18)] + [
        (n, 0, 6) for n in range(100, 200)
    ]
    assert (
        rows(find_roots(spark.createDataFrame(parents, "node int, parent int")))
        == expected
    )


def cell_table(spark, cells):
    df = spark.createDataFrame(cells, "a string, b string, weight long, total double")
    return materialize(df, "cells")


def test_fit_matches_all_marginal_totals(spark):
    rng = random.Random(0)
    pairs = {(f"a{rng.randrange(8)}", f"b{rng.randrange(12)}") for _ in range(40)} | {
        ("", "")
    }
    cells = [
        (a, b, rng.choice([1, 3, 500]), rng.uniform(1, 9000)) for a, b in sorted(pairs)
    ]
    fitted_df = balance_marginals(
        cell_table(spark, cells), ["a", "b"], "weight", "total"
    )
    for factor in ("a", "b"):
        ratio = F.sum(F.col("fitted") * F.col("weight")) / F.sum("total")
        assert all(
            r == pytest.approx(1, abs=1e-9)
            for _, r in rows(fitted_df.groupBy(factor).agg(ratio))
        )


@pytest.mark.parametrize("levels", [4, 5000])
def test_fit_recovers_exact_rates_with_highly_correlated_factors(spark, levels):
    rates = {("x", "u"): 2, ("x", "v"): 10, ("y", "u"): 6, ("y", "v"): 30}
    rates |= {("xy"[n % 2], f"rare{n}"): 1 + n % 97 for n in range(levels - 4)}
    weights = [1_000_000, 1, 1, 1_000_000, *(1 + n % 5 for n in range(levels - 4))]
    cells = [
        (*cell, n, float(n * rate)) for (cell, rate), n in zip(rates.items(), weights)
    ]
    fitted_df = balance_marginals(
        cell_table(spark, cells), ["a", "b"], "weight", "total"
    )
    assert {
        (cell.a, cell.b): cell.fitted for cell in fitted_df.collect()
    } == pytest.approx(rates)


def test_fit_with_equal_weights_matches_product_of_marginals(spark, as_if_large):
    cells = [
        ("x", "u", 1, 50.0),
        ("x", "v", 1, 90.0),
        ("y", "u", 1, 20.0),
        ("y", "v", 1, 40.0),
    ]
    fitted_df = balance_marginals(
        cell_table(spark, cells), ["a", "b"], "weight", "total"
    )
    assert [cell[-1] for cell in rows(fitted_df)] == pytest.approx(
        [49, 91, 21, 39], rel=1e-9
    )
    assert balance_marginals(
        cell_table(spark, []), ["a", "b"], "weight", "total"
    ).isEmpty()
