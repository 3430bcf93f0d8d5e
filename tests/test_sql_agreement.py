"""Tests that jobs with exact results match reference SQL on realistic, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerlens.catalog import JOBS
from tests.comparing import JOBS_WITH_SQL, assert_matches_sql, get_reference_sql

CASES = [
    *(
        (bank, name)
        for bank in ("sample_bank", "awkward_bank")
        for name in JOBS_WITH_SQL
    ),
    *(("empty_bank", name) for name in JOBS),
]


def compare(spark, bank: str, folder: str, name: str) -> None:
    session = spark.newSession()
    if bank == "awkward_bank":
        # Disable auto-broadcast to simulate joins on tables that are too large to broadcast.
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result = JOBS[name](session, folder)
    if name not in JOBS_WITH_SQL:
        assert result.collect() == []
        return
    row_count = assert_matches_sql(result, get_reference_sql(name), folder)
    assert (
        row_count > 0 or bank != "sample_bank"
    ), "the comparison proves nothing without rows"


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Submit all selected cases to a thread pool, since a serial run leaves most cores idle."""
    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (bank, name): pool.submit(
            compare, spark, bank, request.getfixturevalue(bank), name
        )
        for bank, name in ((params["bank"], params["name"]) for params in selected)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("bank", "name"), CASES)
def test_job_matches_reference_sql(comparisons, bank, name):
    comparisons[bank, name].result()
