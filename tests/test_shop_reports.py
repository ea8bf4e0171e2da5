"""Tests for the deal, coupon, member, newsletter, social and appointment reports, using hand-computed results."""

from datetime import date, timedelta

import pytest

from retail_marts.operators import (
    coupons,
    deals,
    followers,
    followup,
    home,
    members,
    newsletters,
    retention,
    social,
)
from retail_marts.operators.cleaning import stage_newsletters
from retail_marts.periods import Period
from tests.support import assert_same_rows, make_df, collect_tuples

TODAY = date(2025, 6, 30)


def days_ago(days: int) -> date:
    return TODAY - timedelta(days)


def test_deal_reports_handle_signs_and_null_amounts_differently(spark):
    deal_uses_df = make_df(
        spark,
        "deal_uses",
        [
            {"pricing_code": "A", "discount": "-5.00", "revenue": "1.00"},
            {"pricing_code": "A", "discount": "2.00", "revenue": "1.01"},
            {"pricing_code": " ", "discount": "4.00"},
            {"pricing_code": "", "revenue": "100.00"},
        ],
    )
    assert_same_rows(
        deals.deal_performance(deal_uses_df),
        [("A", None, 2, 2.01, 3.0, 1.01), (" ", None, 1, None, 4.0, None)],
    )
    assert_same_rows(
        deals.deal_performance_signed(deal_uses_df),
        [("A", None, 2, 2.01, -3.0, 1.01), (" ", None, 1, 0.0, 4.0, 0.0)],
    )
    assert collect_tuples(deals.deal_totals(deal_uses_df)) == [(3, 2.01, 7.0)]
    assert collect_tuples(deals.revenue_kpis(deal_uses_df)) == [(102.01,)]


def test_home_kpis_compare_single_month_with_itself(spark):
    deal_uses_df = make_df(
        spark, "deal_uses", [{"customer_id": 1, "date": TODAY, "revenue": "1234.50"}]
    )
    kpis_df = home.home_kpi_report(
        deal_uses_df,
        make_df(spark, "newsletters", [{"sent": 0}]),
        make_df(spark, "appointments", []),
    )
    assert_same_rows(
        kpis_df,
        [
            ("revenue", 1234.5, "€ 1.234", "+0%"),
            ("customers", 1.0, "1", None),
            ("open_rate", None, "n.v.t.", None),
            ("appointments", 0.0, "0", None),
        ],
    )


def test_revenue_by_segment_fans_out_on_duplicate_keys_and_counts_unmatched_sales_once(
    spark,
):
    sales_df = make_df(
        spark,
        "till_sales",
        [
            {"customer_id": customer_id, "revenue": "10.00"}
            for customer_id in (1, 2, None)
        ],
    )
    segments_df = make_df(
        spark,
        "customer_segments",
        [{"customer_id": n, "segment": "x"} for n in (1, 1, None)],
    )
    assert_same_rows(
        deals.revenue_by_segment(sales_df, segments_df), [("x", 20.0), (None, 20.0)]
    )


def test_coupon_rates_round_half_up_and_newsletter_rates_round_half_even(spark):
    assert (
        coupons.coupon_kpis(make_df(spark, "coupons", [{"sent": 16, "redeemed": 1}]))
        .first()
        .redemption_pct
        == 6.3
    )
    newsletters_df = make_df(spark, "newsletters", [{"sent": 16, "opens": 1}])
    assert newsletters.newsletter_rates(newsletters_df).first().open_rate == 6.2


def test_coupon_scorecard_handles_non_positive_denominators_and_missing_discount_column(
    spark,
):
    coupons_df = make_df(
        spark,
        "coupons",
        [
            {"coupon_code": "A", "sent": 0, "redeemed": -1},
            {"coupon_code": "B", "sent": 8, "redeemed": 2, "revenue": "5.00"},
        ],
    )
    assert collect_tuples(coupons.coupon_scorecard(coupons_df, "A")) == [
        ("A", 0.0, -1, 0, 0, None, None, None, None)
    ]
    assert collect_tuples(
        coupons.coupon_scorecard(coupons_df.drop("discount"), "B")
    ) == [("B", 5.0, 2, 8, 0, 25.0, 0.0, 2.5, None)]


def test_coupon_monthly_accepts_string_and_date_columns(spark):
    string_dates_df = make_df(spark, "coupons", [{"date": " 7-5-2025", "redeemed": 2}])
    typed_dates_df = string_dates_df.selectExpr(
        "DATE '2025-05-07' AS date", "redeemed", "revenue"
    )
    assert collect_tuples(coupons.coupon_monthly(string_dates_df)) == [
        (date(2025, 5, 1), 2, None)
    ]
    assert collect_tuples(coupons.coupon_monthly(typed_dates_df)) == [
        (date(2025, 5, 1), 2, None)
    ]


def test_member_activity_thresholds_are_inclusive(spark):
    members_df = make_df(
        spark,
        "members",
        [{}, *({"last_purchase": days_ago(days)} for days in (90, 91, 365, 366))],
    )
    assert dict(collect_tuples(members.member_activity(members_df, TODAY))) == {
        "never_active": 1,
        "active": 3,
        "dormant": 1,
    }
    assert dict(collect_tuples(members.member_dormancy(members_df, TODAY))) == {
        "active": 1,
        "dormant": 4,
    }


@pytest.mark.parametrize(
    ("signups", "expected"),
    [
        ((-1, 0, 6, 7, 13, 14), (2, 2, 0.0, "up", "+0%")),
        ((0, 6), (2, 0, 100.0, "up", "+100%")),
        ((0, 7, 8, 9), (1, 3, -66.7, "down", "-66,7%")),
    ],
)
def test_new_members_week_over_week_change(spark, signups, expected):
    members_df = make_df(
        spark, "members", [{"signup_date": days_ago(days)} for days in signups]
    )
    assert collect_tuples(members.new_members_7d(members_df, TODAY)) == [expected]


def test_member_growth_skips_months_without_signups(spark):
    members_df = make_df(
        spark,
        "members",
        [{"signup_date": date(2025, 1, 9)}] * 10
        + [{"signup_date": date(2025, 3, 9)}] * 15,
    )
    expected = [(date(2025, 1, 1), 10, None, 10), (date(2025, 3, 1), 15, 50.0, 25)]
    assert_same_rows(members.member_growth_monthly(members_df), expected)


def test_customer_lapse_is_evaluated_at_month_end(spark):
    # Customer 1 is inactive for 100 days but returns before the end of April; customer 2 returns in May.
    visits = [
        (1, date(2025, 1, 10)),
        (1, date(2025, 4, 20)),
        (2, date(2024, 12, 31)),
        (2, date(2025, 5, 2)),
    ]
    deal_uses_df = make_df(
        spark,
        "deal_uses",
        [{"customer_id": customer_id, "date": day} for customer_id, day in visits],
    )
    assert_same_rows(
        retention.customer_status_history(
            deal_uses_df, Period(date(2025, 3, 1), date(2025, 5, 31))
        ),
        [
            (date(2025, 3, 31), 2, 0, 0, 0, 0),
            (date(2025, 4, 30), 1, 1, 0, 0, 1),
            (date(2025, 5, 31), 2, 0, 0, 1, 0),
        ],
    )


def test_mean_open_rate_is_unweighted_and_overall_rate_is_weighted(spark):
    newsletters_df = make_df(
        spark, "newsletters", [{"sent": 100, "opens": 50}, {"sent": 900, "opens": 90}]
    )
    assert newsletters.newsletter_summary(newsletters_df).first().mean_open_rate == 30.0
    assert newsletters.newsletter_kpis(newsletters_df).first().open_rate == 14.0


def test_newsletter_with_null_rate_is_not_ranked_among_worst(spark):
    rows = [
        {"campaign": str(opens), "sent": 10, "opens": opens, "date": days_ago(opens)}
        for opens in range(5)
    ]
    newsletters_df = make_df(spark, "newsletters", [{"campaign": "unknown"}, *rows])
    assert [
        row.campaign for row in newsletters.worst_newsletters(newsletters_df).collect()
    ] == list("01234")
    assert [
        row.campaign
        for row in newsletters.newsletter_overview(newsletters_df).collect()
    ] == [*"01234", "unknown"]


def test_stage_newsletters_renames_and_casts_source_columns(spark):
    raw_df = spark.sql(
        "SELECT 1 AS unsubscribes, ' 20 ' AS dispatched, 2.5 AS opened, 3.0 AS clicks, 'n/a' AS bounces, "
        "7 AS campaign, '30-6-2025' AS date, 'x' AS note"
    )
    assert (
        stage_newsletters(raw_df).schema.simpleString()
        == make_df(spark, "newsletters", []).schema.simpleString()
    )
    assert collect_tuples(stage_newsletters(raw_df)) == [
        (TODAY, "7", 20, None, 3, None, 1)
    ]


def test_post_with_null_metric_counts_toward_views_but_not_engagement(spark):
    metrics = {"views": 100, "likes": 1, "comments": 1, "shares": 1, "saves": 1}
    posts_df = make_df(
        spark,
        "posts",
        [{"post_id": 1, **metrics}, {"post_id": 2, **metrics, "comments": None}],
    )
    assert collect_tuples(social.social_kpis(posts_df)) == [(200, 4, 2.0, None, None)]


def test_post_detail_selects_by_position_in_descending_date_order(spark):
    posts_df = make_df(
        spark,
        "posts",
        [{"post_id": n, "title": "Kites", "date": date(2025, 5, n)} for n in (6, 7, 8)],
    )
    assert collect_tuples(
        social.post_detail(posts_df, 2).select("post_id", "label")
    ) == [(7, "Kites (07-05-2025)")]
    assert social.post_detail(posts_df, 10**6).isEmpty()


def test_follower_growth_uses_latest_count_and_range_uses_max(spark):
    counts = [
        ("a", 1, 90),
        ("a", 1, 100),
        ("a", 20, 120),
        ("a", 31, 110),
        ("A", 2, 5),
        ("A", 31, 6),
    ]
    snapshots = [
        {
            "seq": seq,
            "platform": platform,
            "date": date(2025, 1, day),
            "followers": count,
        }
        for seq, (platform, day, count) in enumerate(counts)
    ]
    snapshots = make_df(spark, "follower_counts", snapshots)
    assert_same_rows(
        followers.follower_range(snapshots).drop("share_pct"),
        [("a", 120, 30), ("A", 6, 1)],
    )
    assert_same_rows(
        followers.follower_growth(snapshots).select(
            "platform", "followers", "base_followers", "growth_pct"
        ),
        [("a", 110, 100, 10.0), ("A", 6, None, None)],
    )
    assert [row.seq for row in followers.follower_snapshots(snapshots).collect()] == [
        0,
        1,
        4,
        2,
        3,
        5,
    ]


def test_followup_window_covers_days_0_to_30_after_non_cancelled_appointment(spark):
    appointments = [
        {"customer_id": 1, "date": days_ago(40), "cancelled": cancelled}
        for cancelled in ("Nee", None, " JA ")
    ]
    deal_uses = [
        {"customer_id": 1, "date": days_ago(days), "revenue": "1.00"}
        for days in (41, 40, 10, 9)
    ]
    appointments = make_df(spark, "appointments", appointments)
    deal_uses = make_df(spark, "deal_uses", deal_uses)
    assert collect_tuples(followup.appointment_followup(appointments, deal_uses)) == [
        (None, 2, 2, 100.0, 0.0, 4.0)
    ]
