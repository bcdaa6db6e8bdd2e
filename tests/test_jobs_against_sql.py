"""Compare each job that has reference SQL against DuckDB, on realistic and edge-case data."""

import importlib.util
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from spendlens.cli import jobs
from spendlens.scaling.joins import MAX_BROADCAST_BYTES, ROWS_PER_SALT_BUCKET
from tests.support import assert_matches_sql, physical_plan


def _get_reference_sql(name: str) -> str | None:
    module_name = f"{jobs()[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


REFERENCE_QUERIES = {name: sql for name in jobs() if (sql := _get_reference_sql(name))}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""

    def compare(name, data_dir):
        result_df = jobs()[name](spark, data_dir)
        assert not re.search(
            "Cartesian|NestedLoop|EvalPython", physical_plan(result_df)
        )
        assert_matches_sql(result_df, data_dir, REFERENCE_QUERIES[name])

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.function is test_job_matches_its_sql
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            (name, tables): pool.submit(compare, name, request.getfixturevalue(tables))
            for name, tables in selected_cases
        }


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_its_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize(
    "name", ["customer_history", "dropoff_cohort_history", "merchant_top_customers"]
)
def test_job_matches_sql_with_broadcast_joins_disabled(
    spark, configure, awkward_dir, name
):
    configure(MAX_BROADCAST_BYTES[0], 0)
    configure(ROWS_PER_SALT_BUCKET[0], 20)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_matches_sql(
        jobs()[name](spark, awkward_dir), awkward_dir, REFERENCE_QUERIES[name]
    )
