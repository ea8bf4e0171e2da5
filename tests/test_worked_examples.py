"""Report query tests with small inputs, hand-calculated results and rows on both sides of each boundary condition."""

import math
from datetime import date, datetime, timedelta

import pytest

from retail_marts.queries.catalog import all_queries
from tests.support import assert_same_rows, collect_tuples, write_table

JANUARY, FEBRUARY, MARCH, APRIL = (date(2025, month, 1) for month in (1, 2, 3, 4))
NOON = datetime(2025, 6, 10, 12)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that writes input tables to Parquet, runs the named query and collects its rows.

    Each table is a list: a string of space-separated column names, followed by the rows.
    """

    def run_report(query_name: str, **tables: list) -> list[tuple]:
        for table, (header, *rows) in tables.items():
            records = [dict(zip(header.split(), row, strict=True)) for row in rows]
            write_table(tmp_path / f"{table}.parquet", table, records)
        return collect_tuples(all_queries()[query_name](spark, str(tmp_path)))

    return run_report


MEMBERS = [
    "customer_id city first_purchase last_purchase",
    (1, "ash", FEBRUARY, APRIL),
    (1, "Zell", JANUARY, MARCH),
    (2, "", None, date(2025, 3, 31)),
    (3, None, None, None),
    (4, "Zell", None, None),
    (None, "Nowhere", JANUARY, APRIL),
]
DEAL_USES = [
    "customer_id revenue",
    (1, "2.01"),
    (1, "2.01"),
    (2, None),
    (9, "50.00"),
    (None, "50.00"),
]


def test_customer_360_deduplicates_members_without_join_fanout(report):
    expected = [
        (1, "Zell", JANUARY, APRIL, 2, 4.02),
        (2, "", None, date(2025, 3, 31), 1, 0.0),
    ]
    expected += [(3, None, None, None, 0, 0.0), (4, "Zell", None, None, 0, 0.0)]
    assert_same_rows(
        report("customer_360", members=MEMBERS, deal_uses=DEAL_USES), expected
    )


def test_member_kpis_include_day_90_and_round_half_up(report):
    assert report("member_kpis", members=MEMBERS, deal_uses=DEAL_USES) == [
        (4, 1, 2, 1, 1.01, 0.75)
    ]


def test_member_reconciliation_flags_one_day_discrepancies(report):
    members = [
        "customer_id first_purchase last_purchase",
        (1, FEBRUARY, FEBRUARY),
        (2, date(2025, 2, 2), MARCH),
    ]
    members += [
        (3, JANUARY, date(2025, 1, 31)),
        (4, None, None),
        (5, None, MARCH),
        (5, JANUARY, None),
        (6, None, None),
    ]
    uses = [
        "customer_id date",
        *((n, FEBRUARY) for n in (1, 2, 3, 4, 5, None)),
        (6, None),
        (7, None),
        (7, None),
    ]
    expected = [
        (2, "first_purchase_late", 1, 1),
        (3, "last_purchase_stale", 1, 1),
        (4, "first_purchase_late", 1, 1),
    ]
    expected += [
        (4, "last_purchase_stale", 1, 1),
        (5, "repeated_member", 2, 1),
        (7, "not_a_member", 0, 2),
    ]
    assert_same_rows(
        report("member_reconciliation", members=members, deal_uses=uses), expected
    )


def test_cohorts_count_calendar_months_from_earliest_signup(report):
    members = [
        "customer_id signup_date",
        (1, date(2025, 1, 31)),
        (1, MARCH),
        (2, JANUARY),
        (3, None),
    ]
    uses = [
        "customer_id date revenue",
        (1, date(2024, 12, 31), "9.00"),
        (1, JANUARY, None),
        (3, JANUARY, "9.00"),
    ]
    uses += [(1, FEBRUARY, "2.00")] * 2
    expected = [(JANUARY, 0, 2, 1, 50.0, 0.0), (JANUARY, 1, 2, 1, 50.0, 4.0)]
    assert_same_rows(
        report("cohort_retention_matrix", members=members, deal_uses=uses), expected
    )


def test_baskets_group_uses_by_customer_date_and_amount(report):
    uses = [
        "customer_id date revenue",
        *[(1, JANUARY, "10.00")] * 3,
        (1, JANUARY, "10.01"),
        (1, JANUARY, None),
    ]
    uses += [
        (1, date(2025, 1, 2), "10.00"),
        *[(None, JANUARY, "5.00")] * 2,
        *[(2, JANUARY, "-1.00")] * 2,
    ]
    assert_same_rows(
        report("basket_revenue_monthly", deal_uses=uses),
        [(JANUARY, 9, 6, 2, 58.01, 39.01, 19.0)],
    )


def test_newsletter_lift_post_send_window_starts_on_send_date(report):
    offsets = [
        (1, -8, "100"),
        (1, -7, "1"),
        (1, -1, "3"),
        (1, 0, "2"),
        (2, 6, "3"),
        (None, 6, "1"),
        (3, 7, "100"),
    ]
    uses = [
        "customer_id date revenue",
        *((n, MARCH + timedelta(days), amount) for n, days, amount in offsets),
    ]
    newsletters = [
        "date campaign",
        (MARCH, "spring"),
        (MARCH, "spring"),
        (JANUARY, None),
        (None, "undated"),
    ]
    expected = [
        (MARCH, "spring", 4.0, 6.0, 1, 2, 50.0),
        (JANUARY, None, 0.0, 0.0, 0, 0, None),
    ]
    assert_same_rows(
        report("newsletter_revenue_lift", newsletters=newsletters, deal_uses=uses),
        expected,
    )


def test_post_reach_uses_latest_follower_count_as_of_post_date(report):
    counts = [
        "seq date platform followers",
        (1, JANUARY, "kite", 0),
        (3, MARCH, "kite ", 200),
        (2, MARCH, "kite", 1),
    ]
    counts += [(4, MARCH, "kite", None), (5, date(2025, 3, 2), "kite", 999)]
    posts = [
        "post_id date platform views",
        (1, MARCH, " Kite", 50),
        (2, date(2025, 2, 28), "Kite", 50),
    ]
    posts += [(3, date(2024, 12, 31), "Kite", 50)]
    expected = [(1, MARCH, 200, 25.0), (2, JANUARY, 0, None), (3, None, None, None)]
    assert_same_rows(
        report("post_reach", posts=posts, follower_counts=counts), expected
    )


def test_purchase_attribution_uses_inclusive_720_hour_lookback(report):
    window_start = NOON - timedelta(hours=720)
    microsecond = timedelta(microseconds=1)
    events = [
        "event_id user_id ts event_name source",
        *((n, n, NOON, "purchase", "own") for n in (1, 2, 3)),
    ]
    events += [
        (10, 1, window_start, None, "mail"),
        (11, 1, NOON - microsecond, "scroll", "(not set)"),
    ]
    events += [
        (20, 2, window_start - microsecond, "scroll", "mail"),
        (21, 2, NOON + microsecond, "scroll", "mail"),
    ]
    events += [(31, 3, NOON, "scroll", "ad"), (30, 3, NOON, "scroll", "mail")]
    expected = [(1, 1, "mail", 10), (2, 2, "(direct)", None), (3, 3, "ad", 31)]
    assert_same_rows(report("purchase_attribution", web_events=events), expected)


def test_pilot_significance_splits_sessions_at_period_boundary(report):
    launch = datetime(2025, 5, 28)
    minute = timedelta(minutes=1)
    events = [
        "event_id user_id ts event_name device",
        (1, 1, launch - minute, "page_view", "mobile"),
    ]
    events += [
        (2, 1, launch, "purchase", "Mobile"),
        (3, 2, datetime(2025, 4, 28), "page_view", None),
    ]
    events += [(4, 3, datetime(2025, 6, 29) - minute, "purchase", None)]
    events += [(5, 4, datetime(2025, 6, 29), "purchase", None)]
    rows = [
        row
        for row in report("pilot_significance", web_events=events)
        if row[1] == "purchase"
    ]
    z_score = (1 - 0) / math.sqrt(0.5 * 0.5 * (1 / 2 + 1 / 2))
    assert_same_rows(
        rows,
        [
            ("all", "purchase", 2, 0, 2, 2, z_score),
            ("mobile", "purchase", 1, 0, 0, 0, None),
        ],
    )


def test_schema_drift_skips_empty_exports_and_infers_leading_zeros_as_text(report):
    headers = [
        ("old", JANUARY, "code;n;gone"),
        ("empty", FEBRUARY, "other"),
        ("new", MARCH, "n;code;day;"),
    ]
    files = ["export_name received header target_table load_mode sep date_columns"]
    files += [(*export, "things", "replace", ";", ["day"]) for export in headers]
    lines = [
        "line_id export_name line",
        (1, "old", "7;1;x"),
        (2, "empty", " "),
        (3, "new", " 0,5 ;07;;note"),
    ]
    expected = [
        ("code", "retyped", "number", "text"),
        ("gone", "removed", "text", None),
    ]
    expected += [("day", "added", None, "date")]
    drift = report("export_schema_drift", export_files=files, export_lines=lines)
    assert_same_rows(
        drift, [("new", column, "old", *change) for column, *change in expected]
    )


def test_spelling_variants_normalize_case_whitespace_and_unicode_but_not_accents(
    report,
):
    empty_tables = (
        "deal_uses",
        "coupons",
        "posts",
        "follower_counts",
        "appointments",
        "customer_segments",
        "web_events",
    )
    cities = ["Café"] * 3 + ["CAFÉ "] * 2 + ["Café", "Cafe", "", " "]
    variants = report(
        "spelling_variants",
        members=["city", *zip(cities)],
        **dict.fromkeys(empty_tables, [""]),
    )
    expected = [("CAFÉ ", 2), ("Café", 1)]
    assert_same_rows(
        variants, [("members", "city", *variant, "Café", 3) for variant in expected]
    )


def test_coupon_ledger_audit_counts_duplicates_and_nets_discrepancies(report):
    coupons = [
        "campaign date sent redeemed expired revenue",
        *[("c", "1-2-2025", 10, 6, 4, "2.50")] * 3,
    ]
    coupons += [
        ("c", "29-2-2025", 10, 6, None, "9.00"),
        ("c", "01-02-2025", 10, 6, 5, "2.50"),
    ]
    assert report("coupon_ledger_audit", coupons=coupons) == [("c", 5, 2, 1, 2, 3, 5.0)]


def test_landing_pages_use_first_event_and_keep_session_at_exact_30_minute_gap(report):
    gap = timedelta(minutes=30)
    events = [
        "event_id user_id ts event_name page_path",
        (2, 1, NOON, "page_view", "/a"),
        (1, 1, NOON, "scroll", "/b"),
    ]
    events += [
        (3, 1, NOON + gap, "add_to_cart", "/c"),
        (4, 1, NOON + 2 * gap + timedelta(seconds=1), "purchase", "/b"),
    ]
    assert report("landing_pages", web_events=events) == [("/b", 2, 50.0, 0.0, 50.0)]


def test_web_followup_window_covers_visit_date_through_day_7(report):
    events = [
        "event_id customer_id ts source",
        *((n, n, NOON, "mail") for n in (1, 2, 3, 4)),
        (5, 1, NOON, "ad"),
    ]
    offsets = [(1, 0, "1"), (1, 7, "2"), (2, 7, "4"), (3, 8, "100"), (4, -1, "100")]
    uses = [
        "customer_id date revenue",
        *((n, NOON.date() + timedelta(days), amount) for n, days, amount in offsets),
    ]
    assert report("web_followup", web_events=events, deal_uses=uses) == [
        ("mail", 4, 2, 50.0, 3.5, 7.0)
    ]


def test_revenue_bridge_includes_months_without_activity(report):
    uses = [
        "customer_id date revenue",
        (1, JANUARY, "10"),
        (2, JANUARY, "20"),
        (3, JANUARY, "5"),
        (None, JANUARY, "7"),
    ]
    uses += [
        (1, FEBRUARY, "14"),
        (2, FEBRUARY, None),
        (3, APRIL, "8"),
        (4, APRIL, "-1"),
        (5, None, "100"),
    ]
    expected = [
        (JANUARY, 0.0, 35.0, 0.0, 0.0, 0.0, 0.0, 7.0, 42.0),
        (FEBRUARY, 42.0, 0.0, 0.0, -5.0, 4.0, -20.0, -7.0, 14.0),
        (MARCH, 14.0, 0.0, 0.0, -14.0, 0.0, 0.0, 0.0, 0.0),
        (APRIL, 0.0, -1.0, 8.0, 0.0, 0.0, 0.0, 0.0, 7.0),
    ]
    assert_same_rows(report("revenue_bridge", deal_uses=uses), expected)


def test_repeat_purchase_curve_right_censors_customers_at_as_of_date(report):
    days = {1: (1, 1, 3, 4), 2: (28, 28), 3: (1, 11), 4: (10,)}
    uses = [
        "customer_id date",
        *((n, date(2025, 6, day)) for n in days for day in days[n]),
        (2, date(2025, 7, 1)),
    ]
    segments = ["customer_id segment", (1, None), (1, None)]
    curve = report("repeat_purchase_curve", deal_uses=uses, customer_segments=segments)
    assert_same_rows(
        curve,
        [
            (None, 2, 4, 1, 1, 0.75),
            (None, 10, 2, 1, 0, 0.375),
            (None, 20, 1, 0, 1, 0.375),
        ],
    )


def make_inbox_tables(
    header: str, date_columns: list[str], *lines: str
) -> dict[str, list]:
    return {
        "export_files": [
            "export_name sep header date_columns",
            ("e", ";", header, date_columns),
        ],
        "export_lines": [
            "line_id export_name line",
            *((n, "e", line) for n, line in enumerate(lines)),
        ],
    }


def test_date_parse_audit_accepts_only_valid_dates_with_four_digit_years(report):
    days = [
        " 29-2-2024 ",
        "07-05-2025",
        "29-2-2025",
        "7-5-25",
        "2025-05-07",
        "7-5-2025 10:00",
        " ",
    ]
    audit = report(
        "date_parse_audit",
        **make_inbox_tables(
            "day;n", ["day", "Day", "day"], *(f"{day};1" for day in days)
        ),
    )
    expected = [
        ("day", True, 6, 4, date(2024, 2, 29), date(2025, 5, 7)),
        ("Day", False, 0, 0, None, None),
    ]
    assert_same_rows(audit, [("e", *row) for row in expected])


def test_column_with_leading_zero_or_thousands_separator_is_not_numeric(report):
    inbox = make_inbox_tables(
        "amount;code;grouped;blank;day",
        ["day"],
        "0,5;7;1;;1",
        " -2. ;07;1.234,5; ;2",
        "-01;0;+4;;3",
    )
    expected = [
        ("amount", 3, 0, 0, True, -2.5),
        ("code", 3, 1, 0, False, None),
        ("grouped", 3, 0, 2, False, None),
    ]
    expected += [("blank", 0, 0, 0, False, None)]
    assert_same_rows(
        report("numeric_column_profile", **inbox), [("e", *row) for row in expected]
    )


def test_coupon_codes_keep_empty_string_and_sort_uppercase_first(report):
    codes = ["b", None, "B", "", "b", "a"]
    assert report("coupon_codes", coupons=["coupon_code", *zip(codes)]) == [
        ("",),
        ("B",),
        ("a",),
        ("b",),
    ]


def test_members_by_city_counts_all_rows_with_non_null_city(report):
    assert_same_rows(
        report("members_by_city", members=MEMBERS),
        [("ash", 1), ("Zell", 2), ("", 1), ("Nowhere", 1)],
    )


def test_post_with_null_metric_adds_views_but_no_engagement(report):
    posts = [
        "date platform views likes comments shares saves",
        (date(2025, 1, 31), "kite", 700, 1, 0, 0, 0),
    ]
    posts += [
        (JANUARY, "kite", 100, 9, 9, 9, None),
        (FEBRUARY, "Kite", 0, 1, 1, 1, 1),
        (None, None, 5, None, 1, 1, 1),
    ]
    assert_same_rows(
        report("social_monthly", posts=posts),
        [(JANUARY, 800, 1), (FEBRUARY, 0, 4), (None, 5, None)],
    )
    expected_by_platform = [
        ("kite", 2, 800, 1, 0.13),
        ("Kite", 1, 0, 4, None),
        (None, 1, 5, None, None),
    ]
    assert_same_rows(report("social_by_platform"), expected_by_platform)


def test_appointment_reports_include_cancelled_and_undated_rows_and_break_ties_nulls_last(
    report,
):
    bookings = [
        "service date cancelled",
        *[(None, date(2025, 1, 31), "Nee")] * 6,
        *[("wash", FEBRUARY, "Ja")] * 6,
    ]
    bookings += [*[("", None, None)] * 3, ("Wash", date(2030, 2, 9), None)]
    expected_ranking = [
        ("wash", 6, 37.5, 1),
        (None, 6, 37.5, 2),
        ("", 3, 18.8, 3),
        ("Wash", 1, 6.2, 4),
    ]
    assert_same_rows(
        report("appointments_by_service", appointments=bookings), expected_ranking
    )
    assert_same_rows(
        report("appointments_monthly"),
        [(JANUARY, 6), (FEBRUARY, 6), (None, 3), (date(2030, 2, 1), 1)],
    )
    assert report("appointment_kpis") == [(16, 3, 4.0, "wash", 6)]


def test_top_10_breaks_ties_alphabetically(report):
    names = "kjihgfedcba"
    top = report("top_services", appointments=["service", *zip(names + "k")])
    assert top == [
        (1, "k", 2),
        *((rank, name, 1) for rank, name in enumerate("abcdefghi", start=2)),
    ]

    members = ["customer_id city", *enumerate(names)]
    uses = ["customer_id revenue", (0, "0.01"), (10, "-0.01")]
    top = report("top_cities", members=members, deal_uses=uses)
    assert [row[:2] for row in top] == list(enumerate("kbcdefghij", 1))
    assert sorted((row[-1], row[0]) for row in report("revenue_by_city")) == list(
        enumerate("kbcdefghija", 1)
    )


def test_duplicate_use_marks_customer_as_returning_and_latest_month_can_be_in_future(
    report,
):
    uses = ["customer_id", *zip([*range(16), 0, None, None])]
    assert_same_rows(
        report("customer_types", deal_uses=uses),
        [("one_time", 15, 16), ("returning", 1, 16)],
    )
    members = [
        "signup_date",
        *zip([None, None, None, date(2025, 2, 28), MARCH, date(2025, 3, 31)]),
    ]
    bookings = ["date", *zip([JANUARY, JANUARY, None, date(2030, 2, 9)])]
    kpis = report("retention_report", members=members, appointments=bookings)
    assert kpis == [(16, 1, 6.2, MARCH, 2, date(2030, 2, 1), 1)]


def test_session_source_comes_from_first_event_within_period(report):
    start = datetime(2025, 5, 31)
    minute = timedelta(minutes=1)
    events = [
        "event_id user_id ts source",
        (1, 1, start - minute, "early"),
        (3, 1, start, "ad"),
        (2, 1, start, None),
    ]
    events += [
        (4, 1, start + 30 * minute, "ad"),
        (5, 1, start + 61 * minute, "mail"),
        (6, None, NOON, "ad"),
    ]
    assert report("web_sources", web_events=events) == [(1, "mail", 1), (2, None, 1)]


def test_pilot_reports_split_at_launch_and_count_sessions_once_per_device(report):
    launch = datetime(2025, 5, 28)
    minute = timedelta(minutes=1)
    events = [
        "event_id user_id ts event_name device",
        *[(1, 1, launch - minute, "page_view", "mobile")] * 2,
    ]
    events += [
        (2, 1, launch, "page_view", "mobile"),
        (3, 1, launch + minute, "scroll", None),
    ]
    events += [
        (4, 2, launch, "purchase", "mobile"),
        (5, 3, launch, "Purchase", "mobile"),
    ]
    events += [
        (6, None, launch, "page_view", "tablet"),
        (7, 4, datetime(2025, 4, 28) - minute, "page_view", "tablet"),
    ]
    expected_kpis = [("before", 30, 1, 1, 1, 0.0), ("after", 32, 3, 3, 2, 2 / 3)]
    assert_same_rows(report("pilot_kpis", web_events=events), expected_kpis)
    expected_funnel = [
        ("before", "page_view", 1),
        ("after", "page_view", 2),
        ("after", "purchase", 1),
    ]
    assert_same_rows(report("pilot_funnel"), expected_funnel)
    expected_devices = [
        ("before", "mobile", 1, 100.0),
        ("after", "mobile", 3, 75.0),
        ("after", None, 1, 25.0),
    ]
    assert_same_rows(report("pilot_devices"), expected_devices)


def test_channel_daily_mart_forward_fills_only_follower_counts(report):
    first = date(2023, 7, 1)
    second = date(2023, 7, 2)
    last = date(2025, 6, 30)
    counts = [
        "seq date platform followers",
        (1, date(2020, 1, 1), "kite", 10),
        (3, second, " Kite", 7),
    ]
    counts += [
        (2, second, "kite", 99),
        (4, second, "kite", None),
        (5, last, "reel", 5),
        (6, first, None, 1000),
    ]
    late_evening = datetime(2025, 6, 30, 23, 59)
    rows = report(
        "channel_daily_mart",
        deal_uses=[
            "customer_id date revenue",
            *[(1, first, "2.50")] * 2,
            (None, first, "1"),
            (2, None, "9"),
        ],
        coupons=[
            "date revenue",
            (" 1-7-2023 ", "3"),
            ("2023-07-01", "9"),
            ("30-6-2023", "9"),
        ],
        members=["signup_date", (first,), (first,), (date(2025, 7, 1),)],
        newsletters=["date sent", (second, 40), (second, None)],
        posts=["date views", (second, 8)],
        appointments=["date cancelled", (last, "Ja")],
        web_events=[
            "event_id user_id ts event_name",
            *((n, None, late_evening, "purchase") for n in (1, 1, 2)),
        ],
        follower_counts=counts,
    )
    metrics_by_day = {day: metrics for day, *metrics in rows}
    assert len(rows) == 731 and metrics_by_day[MARCH] == [0, 0, 0, 0, 0, 0, 0, 0, 0, 7]
    assert metrics_by_day[first] == [6, 1, 3, 2, 0, 0, 0, 0, 0, 10]
    assert metrics_by_day[second] == [0, 0, 0, 0, 40, 8, 0, 0, 0, 7]
    assert metrics_by_day[last] == [0, 0, 0, 0, 0, 0, 1, 0, 2, 12]


def test_display_lists_break_ties_by_label_detail_and_value_with_nulls_last(report):
    deals = [
        ("b", "x", "9"),
        ("B", None, "5"),
        ("a", "y", "5"),
        ("a", None, "5"),
        ("c", "x", "-1"),
        ("A", "x", None),
    ]
    newsletters = [
        (MARCH, "z", 1),
        (JANUARY, "a", 1),
        (JANUARY, "a", 2),
        (JANUARY, "a", None),
        (JANUARY, None, 0),
    ]
    newsletters += [(None, "a", 0)]
    counts = [
        (9, JANUARY, "b", 1),
        (1, MARCH, "z", 2),
        (2, MARCH, "a", 3),
        (0, None, "a", 4),
    ]
    coupons = [
        ("a", "9-1-2025", "1"),
        ("a", "10-1-2025", "2"),
        ("a", "soon", "3"),
        (None, "1-1-2020", "4"),
    ]
    rows = report(
        "publish_display_lists",
        deal_uses=["pricing_code category revenue", *reversed(deals)],
        newsletters=["date campaign sent", *reversed(newsletters)],
        follower_counts=["seq date platform followers", *reversed(counts)],
        coupons=["coupon_code date revenue", *reversed(coupons)],
        posts=[""],
    )

    def get_display_rows(list_name: str) -> list[tuple]:
        return [row[2:] for row in sorted(row for row in rows if row[0] == list_name)]

    assert [row[:2] for row in get_display_rows("deal_performance")] == [
        deal[:2] for deal in deals
    ]
    assert [
        (day, label, value) for label, _, day, value in get_display_rows("newsletters")
    ] == newsletters
    assert (
        [row[-1] for row in get_display_rows("follower_counts")]
        == [row[-1] for row in get_display_rows("coupons")]
        == [1, 2, 3, 4]
    )


def test_daily_anomalies_use_same_weekday_median_of_previous_eight_weeks(report):
    mondays = [date(2025, 5, 5) + timedelta(weeks=week) for week in range(9)]
    history = ["100", "1", "2", "3", "4", "5", "6", "7"]
    series = {None: [*history, "14.88"], "a": [*history, "14.87"]}
    uses = [
        (category, *point)
        for category, amounts in series.items()
        for point in zip(mondays, amounts, strict=True)
    ]
    uses += [
        ("a", date(2023, 6, 30), "1"),
        ("too young", mondays[0] + timedelta(1), "1"),
    ]
    events = [
        (n, datetime.combine(mondays[week], NOON.time()), "scroll")
        for n, week in [(1, 0), (2, 8), (2, 8)]
    ]
    rows = report(
        "daily_anomalies",
        deal_uses=["category date revenue", *uses],
        appointments=["date", *zip(mondays[:8])],
        web_events=["event_id ts event_name", *events],
    )
    expected = [
        ("deal_revenue", None, mondays[8], 14.88, 4.5, 2.0, 10.38 / 2.9652, True),
        ("deal_revenue", "a", mondays[8], 14.87, 4.5, 2.0, 10.37 / 2.9652, False),
        ("bookings", None, mondays[8], 0.0, 1.0, 0.0, None, False),
        ("web_events", "scroll", mondays[8], 1.0, 0.0, 0.0, None, False),
    ]
    assert_same_rows(rows, expected)
