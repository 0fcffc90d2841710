"""Compare every job expressible in SQL with its reference query on sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from fluebook.cli import discover_jobs
from tests.building import write_inputs
from tests.comparing import assert_same_table, get_physical_plan, recorded_plans
from tests.odd_tables import make_edge_case_tables
from tests.statements import compute_expected_result

# Approximations and models are tested for accuracy instead, and outlines against a reference polygon union.
NO_REFERENCE_SQL_PATTERN = re.compile(
    r"\.(estimates(?!\.areas)|models)\.|\.(load_sites|publication_gate|build_country_outlines)$"
)
JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if not NO_REFERENCE_SQL_PATTERN.search(f"{job.__module__}.{name}")
}

UNSCALABLE_PLAN_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow"
)


@pytest.fixture(scope="module")
def folders(small_data, tmp_path_factory):
    return {
        "sample": small_data,
        "odd": write_inputs(tmp_path_factory.mktemp("odd"), **make_edge_case_tables()),
        "empty": write_inputs(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Yield a future per selected test case, run concurrently because query planning dominates on tiny tables."""

    def run_job(name, tables):
        spark.sparkContext.setLocalProperty("job", f"{name} on {tables}")
        result_df = JOBS[name](spark, folders[tables])
        all_plans = "".join(
            [*plans[f"{name} on {tables}"], get_physical_plan(result_df)]
        )
        return (
            result_df.toArrow(),
            all_plans,
            compute_expected_result(name, folders[tables]),
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    with recorded_plans(spark) as plans:
        yield {
            (case["name"], case["tables"]): pool.submit(run_job, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_job_matches_reference_sql(runs, name, tables):
    actual, plan, expected = runs[name, tables].result()
    assert_same_table(actual, expected)
    assert not UNSCALABLE_PLAN_PATTERN.search(plan)
