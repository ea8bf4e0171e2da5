"""Sessionization and the two web event aggregates that the web reports are built on.

A session is a sequence of one browser's events that ends after more than 30 minutes of inactivity.
Browser IDs can be heavily skewed (the in-store kiosks share one), so raw events are never sorted
per browser. They are pre-aggregated into *slots*, tumbling windows as long as the session gap. A slot
cannot contain a session boundary, so its first and last timestamps are enough to identify every
session, and even the busiest browser has only 48 slots a day.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from copy import copy
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    shiftright,
    struct,
    when,
    window,
)

from retail_marts.functions.columns import interval, not_null
from retail_marts.periods import Period, Pilot
from retail_marts.sources.paths import SharedPath

SESSION_GAP = timedelta(minutes=30)
SECONDS_PER_DAY = 24 * 60 * 60

# The events of the checkout funnel, in order.
FUNNEL_STEPS = ("page_view", "view_item", "add_to_cart", "begin_checkout", "purchase")
GOALS = FUNNEL_STEPS[2:]


def is_event(name: str) -> Column:
    """Return a null-safe check that `event_name` equals `name`; a null event name yields false."""
    return col("event_name").eqNullSafe(name)


def with_slot(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Add each event's `slot` start, dropping null timestamps. Slots divide a day evenly and are at most `gap` long."""
    if gap < timedelta(seconds=1):
        raise ValueError(
            f"the gap between sessions must be at least a second, not {gap}"
        )
    slot_seconds = next(
        length
        for length in range(int(gap.total_seconds()), 0, -1)
        if SECONDS_PER_DAY % length == 0
    )
    return events.withColumn("slot", window("ts", f"{slot_seconds} seconds")["start"])


def tracked_events(web_events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Filter to events that can be sessionized (non-null `user_id` and `ts`) and add their slot."""
    return with_slot(web_events.filter(not_null("user_id", "ts")), gap)


def time_span_aggregates() -> list[Column]:
    """Return the `first_ts` and `last_ts` aggregates required by `number_sessions`."""
    return [F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")]


def number_sessions(
    spans: DataFrame, gap: timedelta = SESSION_GAP, owner: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Add `session_no` and `session_start` to activity spans (`first_ts`, `last_ts`), which may overlap."""
    owner_window = Window.partitionBy(*owner).orderBy("first_ts")
    previous_end_ts = F.max("last_ts").over(
        owner_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(
        col("first_ts") > previous_end_ts + interval(gap), lit(True)
    )
    return (
        spans.withColumn("opened", when(is_new_session, col("first_ts")))
        .withColumns(
            {
                "session_no": count("opened").over(owner_window),
                "session_start": F.max("opened").over(owner_window),
            }
        )
        .drop("opened")
    )


def session_slots(
    events: DataFrame, *aggregates: Column, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Aggregate `tracked_events` into one row per browser and slot, with its session and the given aggregates."""
    return number_sessions(
        events.groupBy("user_id", "slot").agg(*time_span_aggregates(), *aggregates), gap
    )


def first_event(column: str) -> Column:
    """Return a struct aggregate holding the earliest event's `column`. It can be re-aggregated with `min`."""
    return F.min(struct("ts", "event_id", column)).alias("first_event")


def sessionize(web_events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return deduplicated tracked events with their session number and session start time."""
    events = tracked_events(web_events, gap)
    return (
        events.select("event_id", "user_id", "slot")
        .distinct()
        .join(session_slots(events, gap=gap), ["user_id", "slot"])
        .select("event_id", "user_id", "session_no", "session_start")
    )


def event_id_bucket() -> Column:
    """Return the bucket number of an event ID. Each bucket covers 64 consecutive IDs."""
    return shiftright("event_id", 6)


def event_id_bitmask() -> Column:
    """Return the single-bit mask for an event ID within its `event_id_bucket`."""
    return expr("shiftleft(1L, CAST(event_id & 63 AS INT))")


def count_distinct_events(events: DataFrame, *keys: str) -> DataFrame:
    """Return the exact number of distinct `events` per key; redelivered events count once.

    IDs increase in arrival order, so adjacent IDs are read by the same task. Aggregating them into
    one bitmask per 64 IDs shuffles a fraction of the data that `count_distinct` would.
    """
    return (
        events.groupBy(*keys, event_id_bucket())
        .agg(bit_or(event_id_bitmask()).alias("seen"))
        .groupBy(*keys)
        .agg(F.sum(bit_count("seen")).alias("events"))
    )


class Traffic:
    """Web events for one or more named periods, sessionized separately within each period.

    Most reports need only `visits` and `event_counts`; Spark prunes whatever a report does not use.
    """

    def __init__(
        self,
        web_events: DataFrame,
        periods: Mapping[str, Period],
        gap: timedelta = SESSION_GAP,
    ):
        self.spark = web_events.sparkSession
        self.periods = dict(periods)
        self.gap = gap
        in_range = (
            col("ts")
            .cast("date")
            .between(
                min(period.start for period in periods.values()),
                max(period.end for period in periods.values()),
            )
        )
        self._events_in_range = web_events.filter(in_range)

    @classmethod
    def during(
        cls, web_events: DataFrame, period: Period, gap: timedelta = SESSION_GAP
    ) -> Traffic:
        return cls(web_events, {"all": period}, gap)

    @classmethod
    def around(
        cls, web_events: DataFrame, pilot: Pilot, gap: timedelta = SESSION_GAP
    ) -> Traffic:
        return cls(web_events, {"before": pilot.before, "after": pilot.after}, gap)

    def stored(self, output_dir: SharedPath) -> Traffic:
        """Return a copy with `visits` and `event_counts` materialised in a new directory for reuse across reports."""
        traffic = copy(self)
        traffic.visits = (output_dir / "visits").hold(self.visits)
        traffic.event_counts = (output_dir / "event_counts").hold(self.event_counts)
        return traffic

    @cached_property
    def events(self) -> DataFrame:
        """Raw events, each labelled with its `period`."""
        return self._with_period(self._events_in_range, col("ts").cast("date"))

    @cached_property
    def event_counts(self) -> DataFrame:
        """Distinct event counts per period and event name, including events with a null `user_id`."""
        return count_distinct_events(self.events, "period", "event_name")

    @cached_property
    def visits(self) -> DataFrame:
        """One row per browser, slot and device, with its session and one flag per goal.

        Rows with a null `user_id` only indicate that there was traffic; they are not sessions. The
        aggregates are unaffected by redelivered events, so no deduplication is needed.
        """
        slots = (
            with_slot(self._events_in_range, self.gap)
            .groupBy("user_id", "slot", "device")
            .agg(
                *time_span_aggregates(),
                first_event("source"),
                F.min("event_id").alias("lowest_id"),
                F.max("event_id").alias("highest_id"),
                *(bool_or(is_event(goal)).alias(goal) for goal in GOALS),
            )
            .withColumn("date", col("first_ts").cast("date"))
        )
        return number_sessions(
            self._with_period(slots, col("date")), self.gap, owner=("user_id", "period")
        )

    @cached_property
    def sessions(self) -> DataFrame:
        """One row per session. A session is `engaged` if it has two or more distinct events or a purchase."""
        return (
            self.visits.filter(not_null("user_id"))
            .groupBy("user_id", "period", "session_no")
            .agg(
                F.min("first_event")["source"].alias("source"),
                (
                    (F.min("lowest_id") < F.max("highest_id")) | bool_or("purchase")
                ).alias("engaged"),
                bool_or(col("device").eqNullSafe("mobile")).alias("on_mobile"),
                *(bool_or(goal).alias(goal) for goal in GOALS),
            )
        )

    def _with_period(self, df: DataFrame, event_date: Column) -> DataFrame:
        labels = (
            when(event_date.between(period.start, period.end), name)
            for name, period in self.periods.items()
        )
        return df.withColumn("period", coalesce(*labels)).filter(not_null("period"))
