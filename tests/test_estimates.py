"""Check that approximate aggregates stay within their documented error bounds."""

import math
from datetime import date

import pytest

from retail_marts.operators import audience
from retail_marts.periods import Period
from retail_marts.queries.deals import approx_revenue_percentiles
from retail_marts.queries.web import approx_rolling_users
from retail_marts.sources.tables import read_table
from tests.support import fetch_sql_rows, collect_tuples


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, data_root, awkward_data, empty_data) -> str:
    return {
        "sample": str(data_root / "sf0.1"),
        "awkward": awkward_data,
        "empty": empty_data,
    }[request.param]


def test_approx_rolling_users_are_close_to_exact_counts(spark, data_dir):
    exact_rows = fetch_sql_rows(
        """
        WITH seen AS (SELECT DISTINCT ts::DATE AS day, user_id FROM web_events WHERE user_id IS NOT NULL)
        SELECT last_day, count(DISTINCT user_id) FILTER (day = last_day),
            count(DISTINCT user_id) FILTER (day > last_day - 7), count(DISTINCT user_id)
        FROM (SELECT DISTINCT day AS last_day FROM seen) JOIN seen ON day BETWEEN last_day - 30 AND last_day
        GROUP BY 1 ORDER BY 1
        """,
        data_dir,
    )
    for estimated, exact in zip(
        sorted(collect_tuples(approx_rolling_users(spark, data_dir))),
        exact_rows,
        strict=True,
    ):
        assert estimated[0] == exact[0]
        assert estimated[1:] == pytest.approx(exact[1:], rel=0.03, abs=1)


def test_daily_sketches_estimate_distinct_users_for_any_period(spark, small_data):
    sketches_df = audience.daily_user_sketches(
        read_table(spark, small_data, "web_events")
    )
    [(exact,)] = fetch_sql_rows(
        "SELECT count(DISTINCT user_id) FROM web_events WHERE month(ts) = 5", small_data
    )
    may = Period(date(2025, 5, 1), date(2025, 5, 31))
    empty_period = Period(date(2000, 1, 1), date(2000, 1, 2))
    assert audience.estimate_period_users(
        sketches_df, may
    ).first().users == pytest.approx(exact, rel=0.03)
    assert audience.estimate_period_users(sketches_df, empty_period).first().users == 0


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = fetch_sql_rows(
        """
        SELECT category, date_trunc('month', date)::DATE, list(revenue::DOUBLE ORDER BY revenue)
        FROM deal_uses WHERE revenue IS NOT NULL GROUP BY 1, 2
        """,
        data_dir,
    )
    estimates = {
        (row.category, row.month): row
        for row in approx_revenue_percentiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(groups)
    for category, month, amounts in groups:
        row, tolerance = estimates[category, month], 0.001 * len(amounts) + 1
        assert row.uses == len(amounts)
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            rank = quantile * len(amounts)
            assert (
                estimate
                in amounts[
                    max(math.ceil(rank - tolerance), 1)
                    - 1 : math.floor(rank + tolerance)
                ]
            )
