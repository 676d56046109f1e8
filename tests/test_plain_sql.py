"""Test that every exact job matches its reference SQL and has a scalable plan on sample, edge-case and empty tables."""

import re
from functools import partial
from typing import NamedTuple

import pytest

from tests.compare import assert_tables_equal, run_sql
from tests.jobs import (
    JOBS,
    SQL,
    recorded_plans,
    run_concurrently,
    run_job,
    get_selected_params,
)

_CASES = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("spread_out", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


class JobResult(NamedTuple):
    data_dir: str
    results: dict
    plans: dict


@pytest.fixture(scope="module", params=_CASES)
def outcome(request):
    session, data_dir = map(request.getfixturevalue, _CASES[request.param])
    with recorded_plans(session) as plans:
        return JobResult(
            data_dir,
            run_concurrently(
                partial(run_job, session, data_dir), get_selected_params(request)
            ),
            plans,
        )


@pytest.mark.parametrize("name", SQL)
def test_job_matches_reference_sql(outcome, name):
    assert_tables_equal(
        outcome.results[name].result(), run_sql(SQL[name], outcome.data_dir)
    )


@pytest.mark.parametrize("name", SQL)
def test_plan_has_no_cross_join_python_udf_or_single_partition_window(outcome, name):
    plans = "\n".join(outcome.plans[name])
    assert plans and not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plans)
    single_partition_inputs = re.findall(r"Exchange SinglePartition.*\n(.*)", plans)
    assert all(
        re.search(r"Aggregate\(keys?=\[\]", node) for node in single_partition_inputs
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("spend_labels", ["customer_id", "order_date", "total"]),
        ("spend_stats", ["customer_id", "order_date", "price", "total"]),
        ("tenure_means", ["customer_id", "order_date", "total"]),
        ("over_threshold_rate", ["customer_id", "order_date", "total"]),
        ("cohort_retention", ["customer_id", "order_date"]),
    ],
)
def test_job_scans_once_with_date_pushdown_and_column_pruning(
    spark, sample_dir, capsys, job, columns
):
    JOBS[job](spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert [
        re.findall(r"(\w+):", schema) for schema in re.findall("ReadSchema: (.*)", plan)
    ] == [columns]
    assert re.search(r"PushedFilters: .*LessThan\(order_date", plan)
