"""Tests that the models beat simple baselines on a holdout period, avoid data leakage and handle minimal data."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, explode, lit, lower, when

from retail_marts.models.cancellations import cancellation_prediction
from retail_marts.models.clusters import MEASURES, customer_clusters
from retail_marts.models.customer_value import customer_value_prediction
from retail_marts.models.dormancy import dormancy_prediction
from retail_marts.models.forecast import revenue_forecast
from retail_marts.models.recommendations import deal_recommendations
from retail_marts.queries import models
from retail_marts.queries.defaults import LATEST_MONTH, LATEST_QUARTER, TODAY
from retail_marts.sources.tables import read_table
from tests.support import assert_same_rows, make_df, fetch_sql_rows, collect_tuples

CUTOFF = LATEST_QUARTER.start


@pytest.fixture(scope="module")
def large_data(data_root) -> str:
    return str(data_root / "sf0.1")


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def compute_relative_brier_score(scores: pd.Series, labels: pd.Series) -> float:
    return ((scores - labels) ** 2).mean() / labels.var(ddof=0)


def add_duplicate_rows(df: DataFrame, condition: str, copies: int) -> DataFrame:
    """Append `copies` duplicates of one row matching `condition` to simulate a faulty load."""
    duplicates_df = (
        df.where(condition)
        .limit(1)
        .withColumn("copy", explode(array_repeat(lit(0), copies)))
    )
    return df.unionByName(duplicates_df.drop("copy"))


def get_codes_by_customer(data_dir: str, condition: str) -> dict[int, set[str]]:
    codes_sql = "SELECT customer_id, list(pricing_code) FROM deal_uses WHERE customer_id IS NOT NULL AND pricing_code <> ''"
    return {
        customer_id: set(codes)
        for customer_id, codes in fetch_sql_rows(
            f"{codes_sql} AND {condition} GROUP BY 1", data_dir
        )
    }


def test_dormancy_risk_meets_auc_and_brier_thresholds_on_holdout(spark, large_data):
    predictions_pdf = models.dormancy_prediction(spark, large_data).toPandas()
    labels_sql = f"""
        SELECT customer_id, count(*) FILTER (date BETWEEN '{CUTOFF}' AND '{TODAY}') = 0 FROM deal_uses
        WHERE customer_id IS NOT NULL GROUP BY 1 HAVING min(date) < '{CUTOFF}'
    """
    assert sorted(
        zip(predictions_pdf.customer_id, predictions_pdf.dormant, strict=True)
    ) == sorted(fetch_sql_rows(labels_sql, large_data))
    assert compute_roc_auc(predictions_pdf.risk, predictions_pdf.dormant) >= 0.8
    assert (
        compute_relative_brier_score(predictions_pdf.risk, predictions_pdf.dormant)
        <= 0.75
    )


def test_dormancy_risk_has_no_holdout_leakage(spark, awkward_data):
    uses_df = read_table(spark, awkward_data, "deal_uses")
    members_df = read_table(spark, awkward_data, "members")
    pre_cutoff_members_df = members_df.where(col("signup_date") < CUTOFF).select(
        "customer_id", "signup_date"
    )
    with_holdout_df = dormancy_prediction(uses_df, members_df, LATEST_QUARTER)
    without_holdout_df = dormancy_prediction(
        uses_df.where(col("date") < CUTOFF).repartition(3),
        pre_cutoff_members_df,
        LATEST_QUARTER,
    )
    assert sorted(collect_tuples(with_holdout_df.drop("dormant"))) == sorted(
        collect_tuples(without_holdout_df.drop("dormant"))
    )


@pytest.mark.parametrize("copies", [0, 75_000])
def test_predicted_revenue_beats_mean_and_previous_quarter_baselines(
    spark, large_data, copies
):
    revenue_sql = f"""
        SELECT customer_id, coalesce(sum(revenue) FILTER (date BETWEEN '2024-12-31' AND '2025-03-31'), 0)::DOUBLE,
            coalesce(sum(revenue) FILTER (date BETWEEN '{CUTOFF}' AND '{TODAY}'), 0)::DOUBLE
        FROM deal_uses WHERE customer_id IS NOT NULL GROUP BY 1 HAVING min(date) < '{CUTOFF}' ORDER BY count(*) DESC
    """
    (outlier_id, *_), *expected = fetch_sql_rows(revenue_sql, large_data)
    outlier_filter = f"customer_id = {outlier_id} AND date BETWEEN '2025-01-01' AND '2025-03-01' AND revenue > 0"
    uses_df = add_duplicate_rows(
        read_table(spark, large_data, "deal_uses"), outlier_filter, copies
    )
    predictions_pdf = customer_value_prediction(uses_df, LATEST_QUARTER).toPandas()
    assert (
        np.isfinite(predictions_pdf.predicted).all()
        and predictions_pdf.predicted.min() >= 0
    )

    predictions_pdf = predictions_pdf[predictions_pdf.customer_id != outlier_id]
    assert sorted(
        zip(
            predictions_pdf.customer_id,
            predictions_pdf.previous,
            predictions_pdf.actual,
            strict=True,
        )
    ) == sorted(expected)
    mse = ((predictions_pdf.predicted - predictions_pdf.actual) ** 2).mean()
    assert (
        mse <= 0.55 * predictions_pdf.actual.var(ddof=0)
        and mse
        <= 0.85 * ((predictions_pdf.previous - predictions_pdf.actual) ** 2).mean()
    )


def test_predicted_revenue_has_no_holdout_leakage_and_handles_cold_start(
    spark, awkward_data
):
    uses_df = read_table(spark, awkward_data, "deal_uses")
    with_holdout_df = customer_value_prediction(uses_df, LATEST_QUARTER)
    without_holdout_df = customer_value_prediction(
        uses_df.where(col("date") < CUTOFF).repartition(3), LATEST_QUARTER
    )
    assert sorted(collect_tuples(with_holdout_df.drop("actual"))) == sorted(
        collect_tuples(without_holdout_df.drop("actual"))
    )

    cold_start_df = make_df(
        spark,
        "deal_uses",
        [{"customer_id": 1, "date": date(2025, 3, 31)}, {"customer_id": 2}],
    )
    assert collect_tuples(customer_value_prediction(cold_start_df, LATEST_QUARTER)) == [
        (1, 0.0, 0.0, 0.0)
    ]


def test_cancellation_risk_meets_auc_and_brier_thresholds_on_holdout(spark, large_data):
    groups = cancellation_prediction(
        read_table(spark, large_data, "appointments"), CUTOFF
    ).collect()
    labels_sql = f"""
        SELECT customer_id, date, service, count(*), count(*) FILTER (lower(trim(cancelled)) = 'ja') FROM appointments
        WHERE date >= '{CUTOFF}' AND lower(trim(cancelled)) IN ('ja', 'nee') GROUP BY 1, 2, 3
    """
    assert_same_rows(
        [group[:5] for group in groups], fetch_sql_rows(labels_sql, large_data)
    )
    bookings_pdf = pd.DataFrame(
        [
            (group.risk, n < group.cancellations)
            for group in groups
            for n in range(group.bookings)
        ]
    )
    assert compute_roc_auc(bookings_pdf[0], bookings_pdf[1]) >= 0.66
    assert compute_relative_brier_score(bookings_pdf[0], bookings_pdf[1]) <= 0.97


def test_identical_anonymous_bookings_are_weighted_by_count(spark):
    def predict_risk(num_cancellations: int) -> float:
        not_cancelled = [{"date": date(2025, 1, 6), "cancelled": "Nee"}] * 20
        cancelled = [{"date": date(2025, 1, 13), "cancelled": "Ja"}] * num_cancellations
        bookings_df = make_df(
            spark,
            "appointments",
            [*not_cancelled, *cancelled, {"date": TODAY, "cancelled": "Nee"}],
        )
        return cancellation_prediction(bookings_df, CUTOFF).first().risk

    assert predict_risk(20) < 0.5 < predict_risk(200) < predict_risk(1000)


def test_cancellation_risk_has_no_holdout_leakage(spark, awkward_data):
    bookings_df = read_table(spark, awkward_data, "appointments")
    is_holdout_negative = (col("date") >= CUTOFF) & (lower("cancelled") == "nee")
    relabeled_df = bookings_df.withColumn(
        "cancelled", when(is_holdout_negative, "Ja").otherwise(col("cancelled"))
    )
    original_risk_df, relabeled_risk_df = (
        cancellation_prediction(df, CUTOFF).drop("cancellations")
        for df in (bookings_df, relabeled_df)
    )
    assert set(collect_tuples(original_risk_df)) == set(
        collect_tuples(relabeled_risk_df)
    )


@pytest.mark.parametrize(
    "days", [[], [date(2025, 3, 1)], [date(2024, 1, 1), date(2024, 1, 1), TODAY]]
)
def test_risks_are_valid_probabilities_with_insufficient_training_data(spark, days):
    uses_df = make_df(
        spark, "deal_uses", [{"customer_id": 1, "date": day} for day in days]
    )
    bookings_df = make_df(
        spark,
        "appointments",
        [{"date": day, "cancelled": "Ja"} for day in [*days, TODAY]],
    )
    dormancy_rows = dormancy_prediction(
        uses_df, make_df(spark, "members", []), LATEST_QUARTER
    ).collect()
    assert len(dormancy_rows) == min(len(days), 1)
    assert all(
        0 < row.risk < 1
        for row in [
            *dormancy_rows,
            cancellation_prediction(bookings_df, CUTOFF).first(),
        ]
    )


def test_clusters_converge_with_low_inertia(spark, large_data):
    customers_pdf = models.customer_clusters(spark, large_data).toPandas()
    features = np.log1p(customers_pdf[list(MEASURES)].clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers_pdf.cluster).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.revenue.is_monotonic_decreasing
    )
    assert (squared_distances.argmin(axis=1) == customers_pdf.cluster).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(customers_pdf)), customers_pdf.cluster].sum()
        <= 0.3 * (features.to_numpy() ** 2).sum()
    )


def test_clusters_return_one_rfm_row_per_customer(spark, awkward_data):
    rfm_sql = f"""
        SELECT customer_id, DATE '{TODAY}' - max(date), count(*), coalesce(sum(revenue), 0)::DOUBLE
        FROM deal_uses WHERE customer_id IS NOT NULL AND date <= '{TODAY}' GROUP BY 1
    """
    assignments = models.customer_clusters(spark, awkward_data).collect()
    assert_same_rows(
        [row[:4] for row in assignments], fetch_sql_rows(rfm_sql, awkward_data)
    )
    assert {row.cluster for row in assignments} <= set(range(5))


@pytest.mark.parametrize("customers", [0, 3])
def test_identical_customers_share_a_cluster(spark, customers):
    uses_df = make_df(
        spark,
        "deal_uses",
        [
            {"customer_id": n, "date": TODAY, "revenue": "-4.00"}
            for n in range(customers)
        ],
    )
    assert [row.cluster for row in customer_clusters(uses_df, TODAY).collect()] == [
        0
    ] * customers


def test_recommendations_beat_popularity_baseline(spark, large_data):
    train_codes, holdout_codes = (
        get_codes_by_customer(large_data, f"date {operator} '{CUTOFF}'")
        for operator in ("<", ">=")
    )
    recommendations = defaultdict(set)
    for customer_id, _, code in models.deal_recommendations(
        spark, large_data
    ).collect():
        recommendations[customer_id].add(code)
    assert recommendations.keys() == train_codes.keys()
    assert all(
        len(recommendations[customer_id] - used_codes) == 5
        for customer_id, used_codes in train_codes.items()
    )

    popular_codes = [
        code
        for code, _ in Counter(
            code for used_codes in train_codes.values() for code in used_codes
        ).most_common()
    ]
    returning_ids = train_codes.keys() & holdout_codes.keys()
    baseline = {
        customer_id: [
            code for code in popular_codes if code not in train_codes[customer_id]
        ][:5]
        for customer_id in returning_ids
    }
    hits, baseline_hits = (
        sum(
            not holdout_codes[customer_id].isdisjoint(offers[customer_id])
            for customer_id in returning_ids
        )
        for offers in (recommendations, baseline)
    )
    assert hits >= 1.4 * baseline_hits


def test_recommendations_match_brute_force_including_customer_with_all_deals(spark):
    rng = random.Random(0)
    codes = [f"deal {number:03}" for number in range(150)]
    baskets = [
        codes[:100],
        *([code] for code in codes),
        *(rng.sample(codes[:90], 4) for _ in range(200)),
    ]
    for extra_baskets in ([], [codes, codes[2:]]):
        all_baskets = list(map(set, baskets + extra_baskets))
        popularity = Counter(code for basket in all_baskets for code in basket)
        cooccurrences = Counter(
            pair for basket in all_baskets for pair in permutations(basket, 2)
        )
        similarities = Counter(
            {
                (a, b): round(
                    n / (popularity[a] + 5) / (popularity[b] + 5) ** 0.3 * 1e9
                )
                for (a, b), n in cooccurrences.items()
            }
        )
        expected = []
        for customer_id, basket in enumerate(all_baskets):
            ranked = sorted(
                (-sum(similarities[a, b] for a in basket), -popularity[b], b)
                for b in codes
                if b not in basket
            )
            expected += [
                (customer_id, rank, code)
                for rank, (*_, code) in enumerate(ranked[:5], start=1)
            ]
        rows = [
            {"customer_id": n, "pricing_code": code}
            for n, basket in enumerate(all_baskets)
            for code in basket
        ]
        uses_df = make_df(spark, "deal_uses", rows).withColumn(
            "date", lit(date(2025, 1, 1))
        )
        assert_same_rows(deal_recommendations(uses_df, CUTOFF), expected)
    assert_same_rows(
        deal_recommendations(uses_df, CUTOFF, entries_per_task=400), expected
    )


def test_recommendations_fall_back_to_popularity_until_candidates_are_exhausted(spark):
    baskets = {1: ["a", "b"], 2: ["a", "a", ""], 3: ["c"], None: ["d"]}
    rows = [
        {"customer_id": c, "pricing_code": code, "date": date(2025, 1, 1)}
        for c in baskets
        for code in baskets[c]
    ]
    recommendations_df = deal_recommendations(make_df(spark, "deal_uses", rows), CUTOFF)
    assert_same_rows(
        recommendations_df,
        [(1, 1, "c"), (2, 1, "b"), (2, 2, "c"), (3, 1, "a"), (3, 2, "b")],
    )


@pytest.mark.parametrize("copies", [0, 75_000])
def test_forecast_beats_trailing_four_week_mean(spark, large_data, copies):
    uses_df = add_duplicate_rows(
        read_table(spark, large_data, "deal_uses"),
        "date = '2024-06-12' AND category <> ''",
        copies,
    )
    forecast_pdf = revenue_forecast(uses_df, LATEST_MONTH).toPandas()
    baseline_sql = """
        SELECT category, sum(revenue)::DOUBLE / 28 FROM deal_uses
        WHERE date BETWEEN '2025-05-04' AND '2025-05-31' GROUP BY 1
    """
    baseline = forecast_pdf.category.map(
        dict(fetch_sql_rows(baseline_sql, large_data))
    ).fillna(0)
    assert (forecast_pdf.forecast - forecast_pdf.actual).abs().mean() <= 0.7 * (
        baseline - forecast_pdf.actual
    ).abs().mean()


def test_forecast_covers_every_day_and_has_no_holdout_leakage(spark, awkward_data):
    uses_df = read_table(spark, awkward_data, "deal_uses")
    forecast_rows = collect_tuples(revenue_forecast(uses_df, LATEST_MONTH))
    actuals_sql = """
        SELECT category, day, (SELECT coalesce(sum(revenue), 0)::DOUBLE FROM deal_uses u
            WHERE u.category = known.category AND u.date = day)
        FROM (
            SELECT DISTINCT category, DATE '2025-06-01' + unnest(range(30))::INT AS day
            FROM deal_uses WHERE category <> '' AND date < '2025-06-01'
        ) known
    """
    assert_same_rows(
        [row[:3] for row in forecast_rows], fetch_sql_rows(actuals_sql, awkward_data)
    )
    assert all(math.isfinite(row[3]) for row in forecast_rows)
    without_holdout_df = revenue_forecast(
        uses_df.where(col("date") < LATEST_MONTH.start), LATEST_MONTH
    ).drop("actual")
    assert set(collect_tuples(without_holdout_df)) == {
        (category, day, forecast) for category, day, _, forecast in forecast_rows
    }


def test_empty_tables_yield_no_recommendations_or_forecast(spark, empty_data):
    assert models.deal_recommendations(spark, empty_data).collect() == []
    assert models.revenue_forecast(spark, empty_data).collect() == []
