"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from debitwatch.plans import estimates, estimates_sql
from tests.compare import assert_matches_sql, run_sql
from tests.hostile import generate_adversarial_tables
from tests.tables import debit, deliver


@pytest.fixture(params=["sample", "hostile", "empty"])
def data_dir(request, large_sample_dir, tmp_path):
    if request.param == "sample":
        return large_sample_dir
    return deliver(
        tmp_path,
        **(generate_adversarial_tables(seed=8) if request.param == "hostile" else {})
    )


def index_by_key(table, *key_cols):
    return {tuple(row[name] for name in key_cols): row for row in table.to_pylist()}


def test_approx_active_cards_are_within_five_percent(spark, data_dir):
    key_cols = ("terminal_city", "trans_day")
    estimated = index_by_key(
        estimates.approx_active_cards(spark, data_dir).toArrow(), *key_cols
    )
    exact = index_by_key(run_sql(data_dir, estimates_sql.EXACT_ACTIVE_CARDS), *key_cols)
    assert estimated.keys() == exact.keys()
    for group, expected in exact.items():
        assert estimated[group]["operation_count"] == expected["operation_count"]
        for name in ("cards_day", "cards_to_date"):
            assert estimated[group][name] == pytest.approx(expected[name], rel=0.05)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    key_cols = ("terminal_city", "oper_type")
    estimated = index_by_key(
        estimates.approx_amount_quantiles(spark, data_dir).toArrow(), *key_cols
    )
    exact = index_by_key(
        run_sql(data_dir, estimates_sql.SORTED_DEBIT_AMOUNTS), *key_cols
    )
    assert estimated.keys() == exact.keys()
    for group, row in estimated.items():
        amounts = exact[group]["amounts"]
        size = len(amounts)
        tolerance = 0.001 * len(amounts) + 1
        assert row["debit_count"] == size
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * size <= max_rank + tolerance


def test_quantiles_preserve_amounts_beyond_double_precision(spark, tmp_path):
    large_amount = Decimal("9999999999999999.99")
    data_dir = deliver(tmp_path, transactions=[debit(amt=large_amount)])
    assert (
        estimates.approx_amount_quantiles(spark, data_dir).first().p99 == large_amount
    )


def test_heavy_cards_are_exactly_those_above_share_threshold(spark, data_dir):
    heavy_cards_df = estimates.approx_heavy_cards(spark, data_dir)
    assert_matches_sql(heavy_cards_df, data_dir, estimates_sql.EXACT_HEAVY_CARDS)
