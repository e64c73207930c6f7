"""Check that every job with an exact result matches its reference SQL statement."""

import threading
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from appmarts.jobs import discover_jobs
from appmarts.plain_sql import list_statements
from tests.support.compare import assert_same_rows, get_physical_plan, run_reference_sql

JOBS = discover_jobs()
JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in list_statements()]
MARTS = [
    "push_attribution_unified",
    "push_attribution_mart",
    "user_attribution",
    "funnel_weekly",
    "rfm_snapshots",
    "sku_sales",
]

# Operators that compare all pairs of rows or serialize each row out of the JVM to Python.
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def awkward_runs(request, spark, awkward_dir):
    """Run each selected job, capturing its rows and its result, write and checkpoint plans.

    Jobs this small spend most of their time waiting, so they run concurrently.
    """
    thread_state = threading.local()
    dataframe_cls = type(spark.range(0))

    def patch_to_record_plan(target_cls, method_name, get_df):
        original = getattr(target_cls, method_name)

        def record_plan(self, *args, **kwargs):
            getattr(thread_state, "plans", []).append(get_physical_plan(get_df(self)))
            return original(self, *args, **kwargs)

        return patch.object(target_cls, method_name, record_plan)

    def run_job(name):
        thread_state.plans = []
        result = JOBS[name](spark, awkward_dir)
        return result.toArrow(), "".join(
            [*thread_state.plans, get_physical_plan(result)]
        )

    selected_tests = [
        item for item in request.session.items if "awkward_runs" in item.fixturenames
    ]
    job_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(max_workers=4)
    with (
        patch_to_record_plan(DataFrameWriter, "parquet", lambda writer: writer._df),
        patch_to_record_plan(dataframe_cls, "checkpoint", lambda df: df),
    ):
        yield {name: pool.submit(run_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql_on_edge_cases(awkward_dir, awkward_runs, name):
    rows, plan = awkward_runs[name].result()
    assert rows.num_rows > 0
    assert_same_rows(rows, run_reference_sql(awkward_dir, name))
    assert "Exchange" in plan or name not in MARTS
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", MARTS)
def test_mart_matches_reference_sql_on_sample_tables(spark, sample_dir, name):
    assert_same_rows(
        JOBS[name](spark, sample_dir(0.01)), run_reference_sql(sample_dir(0.01), name)
    )


@pytest.mark.parametrize("name", MARTS)
def test_mart_is_empty_for_empty_input(spark, inputs, name):
    assert JOBS[name](spark, inputs()).isEmpty()
