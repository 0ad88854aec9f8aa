"""Check that every job with a DuckDB reference query returns the same rows as that query."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from policymart import cli, crosscheck
from policymart.jobs import discover_jobs
from tests.comparing import assert_same_rows, run_sql
from tests.settings import splitting_everything

JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if name in crosscheck.list_statement_names()
}


@pytest.fixture(scope="module", params=["sample", "odd"])
def comparisons(request, spark, sample_data, odd_dir) -> Iterator[dict[str, Future]]:
    """Run selected jobs concurrently. Edge-case rows use the code paths for large, skewed data."""
    is_edge_case = request.param == "odd"
    data_dir = odd_dir if is_edge_case else str(sample_data / "sf0.001")
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]

    def compare(name: str) -> None:
        actual = JOBS[name](spark.newSession(), data_dir)
        assert_same_rows(actual, run_sql(data_dir, crosscheck.statement(name)))

    with splitting_everything() if is_edge_case else nullcontext(), ThreadPoolExecutor(
        4
    ) as pool:
        job_names = [
            case["name"] for case in cases if case["comparisons"] == request.param
        ]
        yield {name: pool.submit(compare, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_query(comparisons, name):
    comparisons[name].result()


def test_cli_runs_job_by_name(spark, odd_dir, tmp_path):
    argv = ["job", "renewals_due", "--data-dir", odd_dir, "--output-dir", str(tmp_path)]
    assert cli.main(argv, spark) == 0
    actual = spark.read.parquet(str(tmp_path / "renewals_due.parquet"))
    assert_same_rows(actual, run_sql(odd_dir, crosscheck.statement("renewals_due")))
