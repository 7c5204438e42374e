"""Tests that jobs match their reference SQL, where one exists, and that every job handles empty tables.

On tables this small, runtime is mostly Spark overhead, so each group of tests runs its jobs concurrently.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from panelcast.operators.segments import LARGE_GROUP_CONF_KEY
from panelcast.plans.catalog import JOBS
from panelcast.plans.sql import list_definition_names
from panelcast.plans.stored import get_or_build_prepared_panel
from tests.support import assert_tables_equal, run_reference_sql

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in list_definition_names()]
# These reports emit one row per reported item even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "information_ratio": 1,
    "period_split": 3,
    "configured_runs": 9,
    "ir_all_signals": 36,
    "missing_value_profile": 38,
    "feature_target_screen": 77,
    "generated_feature_screen": 740,
    "feature_correlations": 2926,
}


def run_jobs(spark, job_names, data_dir):
    """Run jobs concurrently and return completed futures by job name. A failed job raises on `result()`."""
    get_or_build_prepared_panel(spark, data_dir)
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in job_names
        }


@pytest.fixture(scope="module")
def on_generated_tables(spark, small_data):
    return run_jobs(spark, JOBS_WITH_REFERENCE_SQL, small_data)


@pytest.fixture(scope="module")
def on_odd_rows(spark, odd_data):
    low_threshold_session = spark.newSession()
    low_threshold_session.conf.set(LARGE_GROUP_CONF_KEY, "24")
    return run_jobs(low_threshold_session, JOBS_WITH_REFERENCE_SQL, odd_data)


@pytest.fixture(scope="module")
def on_empty_tables(spark, empty_data):
    return run_jobs(spark, JOBS, empty_data)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_generated_tables(
    on_generated_tables, small_data, name
):
    assert_tables_equal(
        on_generated_tables[name].result(), run_reference_sql(name, small_data)
    )


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_edge_cases_with_hot_keys_split(
    on_odd_rows, odd_data, name
):
    assert_tables_equal(on_odd_rows[name].result(), run_reference_sql(name, odd_data))


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(on_empty_tables, name):
    assert on_empty_tables[name].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


@pytest.mark.parametrize("name", ["ir_all_signals", "generated_feature_screen"])
def test_single_scan_jobs_do_not_materialize_panel(spark, odd_data, tmp_path, name):
    assert_tables_equal(
        JOBS[name](spark, odd_data, str(tmp_path)), run_reference_sql(name, odd_data)
    )
    assert not list(tmp_path.iterdir())
