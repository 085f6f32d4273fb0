"""Test each job against its reference SQL, including on empty tables.

The ``shuffled`` cases disable automatic broadcasts to exercise the join strategies used for very
large tables.
"""

from concurrent.futures import ThreadPoolExecutor
from inspect import signature

import pytest

from tallyboard.jobs import JOBS
from tallyboard.specs import spec_files, load_spec_sql
from tests.support.awkward import make_edge_case_rows
from tests.support.compare import assert_same_rows, connect_duckdb
from tests.support.plans import build_cluster_like_session
from tests.support.tables import write_source

JOBS_WITH_SPECS = sorted(JOBS.keys() & spec_files().keys())


@pytest.fixture(scope="module")
def sources(small, awkward, tmp_path_factory):
    return dict(
        small=small,
        awkward=awkward,
        shuffled=write_source(
            tmp_path_factory.mktemp("shuffled"), **make_edge_case_rows(seed=1)
        ),
        empty=write_source(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture(scope="module")
def results(request, spark, sources):
    """Yield a future per selected case. Small jobs are latency-bound, so they run concurrently."""

    def run_job(job: str, source: str):
        # Cases run concurrently and share the catalog, so each needs its own namespace.
        accepts_namespace = "namespace" in signature(JOBS[job]).parameters
        options = {"namespace": f"{job}_{source}"} if accepts_namespace else {}
        session = (
            build_cluster_like_session(spark)
            if source == "shuffled"
            else spark.newSession()
        )
        return JOBS[job](session, sources[source], **options).toArrow()

    items = (item for item in request.session.items if "results" in item.fixturenames)
    cases = [
        (item.callspec.params["job"], item.callspec.params["source"]) for item in items
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("source", ["small", "awkward", "shuffled", "empty"])
@pytest.mark.parametrize("job", JOBS_WITH_SPECS)
def test_job_matches_reference_sql(results, sources, job, source):
    expected = connect_duckdb(sources[source]).sql(load_spec_sql(job)).to_arrow_table()
    assert expected.num_rows > 0 or source != "awkward"
    assert_same_rows(results[job, source].result(), expected)
