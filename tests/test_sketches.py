"""Tests that sketch estimates match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from decimal import Decimal
from itertools import combinations

import pytest

from spendlens.operators import sketches
from spendlens.queries import panel as jobs
from spendlens.queries.shared_sql import MERCHANT
from spendlens.sources.tables import table_path
from tests.support import query_duckdb, make_panel_df, collect_sorted_rows


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write synthetic data with member and description cardinality too high for sketches to be exact."""
    output_dir = str(tmp_path_factory.mktemp("crowded"))
    spark.range(0, 240_000, numPartitions=8).selectExpr(
        "id AS txn_id",
        "string(pmod(hash(id), 40000) + id % 3 * 15000) AS unique_mem_id",
        "id % 2 AS cobrand_id",
        "date_add(DATE '2022-12-01', int(id % 70)) AS ir_date",
        "'debit' AS type",
        "CAST(pmod(hash(id, 1), 300000) / 100 - 50 AS decimal(18,2)) AS amount",
        "string(IF(id % 5 = 0, floor(sqrt(id / 60)), id)) AS description",
        "concat('Shop', id % 3) AS primary_merchant_name",
    ).write.parquet(table_path(output_dir, "panel_txns"))
    return output_dir


@pytest.fixture(params=["awkward_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_user_counts_from_stored_sketches(spark, data_dir):
    sql = f"""
        SELECT {MERCHANT} AS merchant, grain,
               CASE WHEN grain <> 'all' THEN date_trunc(grain, ir_date)::DATE END,
               count(*), count(DISTINCT unique_mem_id)
        FROM panel_txns, unnest(['month', 'year', 'all']) g(grain)
        WHERE merchant IS NOT NULL AND ir_date IS NOT NULL AND unique_mem_id IS NOT NULL
        GROUP BY ALL"""
    exact = {row[:4]: row[4] for row in query_duckdb(data_dir, sql)[1]}
    estimated = {
        row[:4]: row[4]
        for row in collect_sorted_rows(jobs.approx_merchant_users(spark, data_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.03)


def assert_quantiles_within_tolerance(estimates, amounts):
    assert list(estimates) == sorted(estimates)
    for quantile, estimate in zip(sketches.QUANTILES.values(), estimates, strict=True):
        lower_rank = bisect_left(amounts, estimate)
        upper_rank = bisect_right(amounts, estimate)
        assert lower_rank < upper_rank
        assert upper_rank >= (quantile - 0.0005) * len(amounts) - 1
        assert lower_rank <= (quantile + 0.0005) * len(amounts) + 1


def test_amount_quantiles(spark, data_dir):
    sql = f"""
        SELECT {MERCHANT} AS merchant, list_sort(list(amount)) FROM panel_txns
        WHERE merchant IS NOT NULL AND type = 'debit' AND amount IS NOT NULL GROUP BY 1"""
    exact = dict(query_duckdb(data_dir, sql)[1])
    results = collect_sorted_rows(jobs.approx_amount_quantiles(spark, data_dir))
    assert [row[0] for row in results] == sorted(exact)
    for merchant, txn_count, over_cap_count, *estimates in results:
        amounts = exact[merchant]
        assert (txn_count, over_cap_count) == (
            len(amounts),
            sum(a > 1500 for a in amounts),
        )
        assert_quantiles_within_tolerance(estimates, amounts)


def test_quantiles_of_amounts_exceeding_double_precision(spark):
    amounts = sorted(
        Decimal("9999999999999999.99") - Decimal("0.01") * n for n in range(40)
    )
    df = make_panel_df(
        spark, ({"primary_merchant_name": "Acme", "amount": a} for a in amounts)
    )
    [result] = collect_sorted_rows(sketches.estimate_amount_quantiles(df, 1500))
    assert_quantiles_within_tolerance(result[3:], amounts)


def test_frequent_descriptions(spark, data_dir):
    sql = """
        SELECT cobrand_id, upper(trim(description, ' ')) AS text, count(*),
               sum(count(*)) OVER (PARTITION BY cobrand_id)
        FROM panel_txns WHERE cobrand_id IS NOT NULL AND text <> '' GROUP BY 1, 2"""
    exact = {row[:2]: row[2:] for row in query_duckdb(data_dir, sql)[1]}
    results = collect_sorted_rows(jobs.approx_frequent_descriptions(spark, data_dir))
    estimated = {row[:2]: row[2:] for row in results}
    frequent_keys = {
        key for key, (count, total_rows) in exact.items() if count > 0.002 * total_rows
    }
    assert estimated.keys() >= frequent_keys != set()
    for key, (estimate, cobrand_rows) in estimated.items():
        count, total_rows = exact[key]
        assert cobrand_rows == total_rows
        assert count >= 0.001 * total_rows >= abs(estimate - count)


def test_member_overlap(spark, data_dir):
    sql = f"""
        SELECT {MERCHANT} AS merchant, list(DISTINCT unique_mem_id) FROM panel_txns
        WHERE merchant IS NOT NULL AND unique_mem_id IS NOT NULL GROUP BY 1
        QUALIFY 200 * count(*) >= sum(count(*)) OVER ()"""
    members = {merchant: set(ids) for merchant, ids in query_duckdb(data_dir, sql)[1]}
    exact = {
        (a, b): len(members[a] & members[b]) / len(members[a] | members[b])
        for a, b in combinations(sorted(members), 2)
    }
    estimated = {
        row[:2]: row[2]
        for row in collect_sorted_rows(jobs.approx_member_overlap(spark, data_dir))
    }
    assert estimated == pytest.approx(exact, abs=0.02)


def test_member_overlap_includes_merchant_at_min_share_threshold(spark):
    names = ["A"] * 397 + ["B"] * 2 + ["C"]
    rows = [{"primary_merchant_name": name, "unique_mem_id": name} for name in names]
    assert collect_sorted_rows(
        sketches.estimate_member_overlap(make_panel_df(spark, rows))
    ) == [("A", "B", 0)]
