"""Tests for sessionization and the web reports, using hand-computed results and Python reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise, takewhile

import numpy as np
import pytest

from retail_marts.operators import journeys, pilot, web
from retail_marts.operators.sessions import FUNNEL_STEPS, Traffic, sessionize
from retail_marts.periods import Period, Pilot
from tests import awkward_tables
from tests.support import assert_same_rows, make_df, collect_tuples

NOON = datetime(2025, 6, 10, 12)
JUNE = Period(date(2025, 6, 1), date(2025, 6, 30))


def events(spark, rows):
    return make_df(
        spark,
        "web_events",
        [
            {"event_id": n, "ts": NOON, "user_id": 1, **row}
            for n, row in enumerate(rows)
        ],
    )


def reference_sessions(
    rows: list[dict], gap: timedelta = timedelta(minutes=30)
) -> dict[int, list[list[dict]]]:
    """Return each user's sessions, built by iterating over the deduplicated events in time order."""
    events_by_id = {
        row["event_id"]: row
        for row in rows
        if row["user_id"] is not None and row["ts"] is not None
    }
    sessions_by_user = defaultdict(list)
    for event in sorted(
        events_by_id.values(), key=lambda row: (row["ts"], row["event_id"])
    ):
        sessions = sessions_by_user[event["user_id"]]
        if not sessions or event["ts"] - sessions[-1][-1]["ts"] > gap:
            sessions.append([])
        sessions[-1].append(event)
    return sessions_by_user


def success_chances(paths: list[list]) -> dict:
    """Return each state's probability of ending in True rather than False, solving the Markov chain as a dense system."""
    state_index = {
        state: n
        for n, state in enumerate({state for path in paths for state in path[:-1]})
    }
    coefficients = np.zeros((len(state_index), len(state_index)))
    successes = np.zeros(len(state_index))
    for origin, target in (
        transition for path in paths for transition in pairwise(path)
    ):
        coefficients[state_index[origin], state_index[origin]] += 1
        if isinstance(target, bool):
            successes[state_index[origin]] += target
        else:
            coefficients[state_index[origin], state_index[target]] -= 1
    return dict(
        zip(
            state_index,
            map(float, np.linalg.solve(coefficients, successes)),
            strict=True,
        )
    )


def test_gap_of_exactly_30_minutes_continues_session(spark):
    timestamps = [
        NOON,
        NOON + timedelta(minutes=30),
        NOON + timedelta(hours=1, microseconds=1),
    ]
    sessionized_df = sessionize(events(spark, [{"ts": ts} for ts in timestamps]))
    assert_same_rows(
        sessionized_df, [(0, 1, 1, NOON), (1, 1, 1, NOON), (2, 1, 2, timestamps[2])]
    )


@pytest.mark.parametrize("gap", [timedelta(minutes=7), timedelta(hours=24)])
def test_sessionize_supports_custom_gap(spark, gap):
    rows = awkward_tables.web_events(random.Random(5))
    expected = [
        (event["event_id"], user_id, session_number, session[0]["ts"])
        for user_id, sessions in reference_sessions(rows, gap).items()
        for session_number, session in enumerate(sessions, start=1)
        for event in session
    ]
    assert_same_rows(sessionize(make_df(spark, "web_events", rows), gap), expected)


def test_duplicate_event_does_not_mark_session_engaged(spark):
    events_df = events(
        spark,
        [{"event_id": 1, "event_name": "page_view"}] * 2
        + [{"user_id": 2, "event_name": "purchase"}],
    )
    assert collect_tuples(web.web_kpis(Traffic.during(events_df, JUNE))) == [
        (2, 2, 1, 0.5)
    ]


def test_checkout_funnel_rates_use_event_counts_and_can_exceed_100_percent(spark):
    rows = [
        {"event_name": step}
        for step, n in zip(FUNNEL_STEPS, [200, 50, 0, 10, 20], strict=True)
        for _ in range(n)
    ]
    assert_same_rows(
        web.checkout_funnel(Traffic.during(events(spark, rows), JUNE)).drop(
            "event_name"
        ),
        [
            (1, 200, 25.0, 75.0, 100),
            (2, 50, 0.0, 100.0, 35),
            (3, 0, 0.0, 100.0, 35),
            (4, 10, 200.0, -100.0, 35),
            (5, 20, None, None, 35),
        ],
    )


def test_placeholder_search_terms_are_filtered_after_top_10_limit(spark):
    events_df = events(
        spark,
        [{"search_term": term} for term in ["(not set)", "(not set)", *"abcdefghij"]],
    )
    assert_same_rows(
        web.web_search_terms(Traffic.during(events_df, JUNE)),
        [(term, 1) for term in "abcdefghi"],
    )


def test_pilot_uplift_measures_differ_on_zero_baseline(spark):
    periods = Pilot(Period(date(2025, 4, 1), date(2025, 4, 30)), JUNE)
    event_between_periods = {"event_name": "purchase", "ts": datetime(2025, 5, 15)}
    events_df = events(
        spark,
        [{"event_name": "purchase", "device": "mobile"}] * 3 + [event_between_periods],
    )
    uplift = {
        metric: values
        for metric, *values in collect_tuples(
            pilot.pilot_uplift(Traffic.around(events_df, periods))
        )
    }
    assert uplift["purchase"] == [0, 3, 0.0, 300.0]
    assert uplift["mobile_sessions"] == [0, 1, None, 100.0]


def test_ordered_funnel_handles_sessions_spanning_time_buckets(spark):
    rng = random.Random(2)
    steps_by_user = {
        user_id: rng.choices(range(5), k=rng.randint(1, 25)) for user_id in range(300)
    }
    rows = [
        {
            "user_id": user_id,
            "ts": NOON + timedelta(minutes=n * (1 + user_id % 12)),
            "event_name": FUNNEL_STEPS[step],
        }
        for user_id, steps in steps_by_user.items()
        for n, step in enumerate(steps)
    ]
    expected_counts = Counter()
    for steps in steps_by_user.values():
        remaining_steps = iter(steps)
        expected_counts.update(step + 1 for step in range(5) if step in remaining_steps)
    assert (
        dict(
            collect_tuples(
                journeys.ordered_session_funnel(events(spark, rows)).select(
                    "step", "sessions"
                )
            )
        )
        == expected_counts
    )


def test_page_purchase_values_match_reference_solution(spark):
    rows = awkward_tables.web_events(random.Random(3))
    paths = []
    for session in (
        session
        for sessions in reference_sessions(rows).values()
        for session in sessions
    ):
        pre_purchase_events = list(
            takewhile(lambda event: event["event_name"] != "purchase", session)
        )
        page_views = [
            event["page_path"]
            for event in pre_purchase_events
            if event["event_name"] == "page_view"
        ]
        paths.append(
            [
                *(page for page in page_views if page is not None),
                len(pre_purchase_events) < len(session),
            ]
        )
    page_views = Counter(page for path in paths for page in path[:-1])
    expected = [
        (page, page_views[page], probability)
        for page, probability in success_chances(paths).items()
    ]
    assert_same_rows(
        journeys.page_purchase_value(make_df(spark, "web_events", rows)), expected
    )


def test_removal_effects_match_markov_chain_solved_without_each_source(spark):
    rows = awkward_tables.web_events(random.Random(4))
    start_state = ("start",)
    transitions = []
    for sessions in reference_sessions(rows).values():
        state = start_state
        for session in sessions:
            source = (
                "(not set)" if session[0]["source"] is None else session[0]["source"]
            )
            converted = any(event["event_name"] == "purchase" for event in session)
            transitions += (
                [[state, source], [source, True]] if converted else [[state, source]]
            )
            state = start_state if converted else source
        if state != start_state:
            transitions.append([state, False])

    def compute_conversion_probability(removed_source: str | None) -> float:
        return success_chances(
            [
                [origin, False if target == removed_source else target]
                for origin, target in transitions
            ]
        )[start_state]

    visits = Counter(origin for origin, _ in transitions if origin != start_state)
    expected = [
        (
            source,
            n,
            1
            - compute_conversion_probability(source)
            / compute_conversion_probability(None),
        )
        for source, n in visits.items()
    ]
    assert_same_rows(
        journeys.source_removal_effect(make_df(spark, "web_events", rows)), expected
    )


def test_no_purchases_yields_zero_page_value_and_null_removal_effect(spark):
    events_df = events(spark, [{"event_name": "page_view", "page_path": "/"}] * 2)
    assert collect_tuples(journeys.page_purchase_value(events_df)) == [("/", 2, 0.0)]
    assert collect_tuples(journeys.source_removal_effect(events_df)) == [
        ("(not set)", 1, None)
    ]
    assert journeys.page_purchase_value(events(spark, [])).isEmpty()
    assert journeys.source_removal_effect(events(spark, [])).isEmpty()
