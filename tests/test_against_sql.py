"""Compare each job that has an exact expected result with its reference SQL."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec
from typing import NamedTuple

import pyarrow as pa
import pytest

from dropvault.jobs import PACKAGES, get_archive_jobs
from dropvault.landing import sql as landing_sql
from tests.building import lower_skew_threshold
from tests.comparing import assert_matches_sql

JOBS = get_archive_jobs()
STATEMENTS = {
    name.lower(): statement
    for package in PACKAGES
    if find_spec(f"dropvault.{package}.sql")
    for name, statement in vars(import_module(f"dropvault.{package}.sql")).items()
    if name.lower() in JOBS
}
UNTIMED_STATEMENTS = {
    "land_customer_full": landing_sql.LANDED_CUSTOMERS,
    "land_orders_append": landing_sql.LANDED_ORDERS,
}


class JobResults(NamedTuple):
    archive: str
    of: dict[str, Future]


@pytest.fixture(scope="module", params=["delivered", "awkward"])
def results(request, spark, test_data, awkward_archive):
    """Run the selected jobs on an archive. They run concurrently because they mostly wait on Spark's planner."""
    archive = (
        awkward_archive if request.param == "awkward" else str(test_data / "sf0.001")
    )
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_job(name: str) -> pa.Table:
        return JOBS[name](spark, archive).toArrow()

    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(5) as pool:
        if request.param == "awkward":
            lower_skew_threshold(monkeypatch)
        yield JobResults(
            archive,
            {
                name: pool.submit(run_job, name)
                for name in JOBS
                if name in selected_jobs
            },
        )


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(results, name):
    assert_matches_sql(results.of[name].result(), STATEMENTS[name], results.archive)


@pytest.mark.parametrize("name", UNTIMED_STATEMENTS)
def test_landed_rows_match_reference_sql_with_one_timestamp_per_load(results, name):
    landed = results.of[name].result()
    assert_matches_sql(
        landed.drop_columns("load_dts"), UNTIMED_STATEMENTS[name], results.archive
    )
    load_timestamps = {(row["load_id"], row["load_dts"]) for row in landed.to_pylist()}
    assert len(load_timestamps) == len(
        {load_id for load_id, load_dts in load_timestamps if load_dts}
    )
