"""Visitor journey analysis: ordered funnels, attribution, and the value of pages and traffic sources.

Ordering is done in two stages so that no task sorts the full history of a high-volume browser. Events
are sorted only within their time slot (see `sessions`), and per-slot aggregates carry state across
slot boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from retail_marts.functions.columns import interval, not_null
from retail_marts.functions.ratios import percent
from retail_marts.graphs.markov import AbsorbingChain
from retail_marts.operators.sessions import (
    FUNNEL_STEPS,
    GOALS,
    first_event,
    is_event,
    number_sessions,
    session_slots,
    time_span_aggregates,
    tracked_events,
    with_slot,
)
from retail_marts.operators.web import NOT_SET

# Traffic source of visits with no referrer.
DIRECT_SOURCE = "(direct)"

SLOT_KEYS = ["user_id", "slot"]
SESSION_KEYS = ["user_id", "session_no"]


def ordered_session_funnel(
    web_events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """Count sessions that complete steps 1 to k in order, with conversion rates, by the session's first device.

    Other events may occur between steps, and steps with identical timestamps count as in order.
    """

    def advance_funnel(reached: Column, slot: Column) -> Column:
        reachable_steps = transform(
            slot["chain_starts"],
            lambda start, index: when(start <= reached + 1, index + 1),
        )
        return greatest(reached, array_max(reachable_steps))

    # The array is bounded at 48 entries per day of a session, regardless of its event count.
    sorted_slots = sort_array(collect_list(struct("slot", "chain_starts")))
    events = tracked_events(web_events)
    slots = events.groupBy(*SLOT_KEYS).agg(
        *time_span_aggregates(), first_event("device")
    )
    sessions = (
        number_sessions(slots.join(_step_chains(events, steps), SLOT_KEYS, "left"))
        .groupBy(*SESSION_KEYS)
        .agg(
            F.min("first_event")["device"].alias("device"),
            aggregate(sorted_slots, lit(0), advance_funnel).alias("reached"),
        )
    )
    return (
        sessions.groupBy("device", "reached")
        .agg(count("*").alias("sessions"))
        .select("*", posexplode(lit(list(steps))).alias("index", "event_name"))
        .groupBy("device", (col("index") + 1).alias("step"), "event_name")
        .agg(
            F.sum(
                when(col("reached") > col("index"), col("sessions")).otherwise(0)
            ).alias("sessions")
        )
        .withColumn(
            "previous",
            lag("sessions").over(Window.partitionBy("device").orderBy("step")),
        )
        .withColumn("conversion_pct", percent("sessions", "previous"))
        .drop("previous")
    )


def landing_pages(web_events: DataFrame) -> DataFrame:
    """Compute the session count and each goal's conversion rate per landing page."""
    goal_flags = [bool_or(is_event(goal)).alias(goal) for goal in GOALS]
    return (
        session_slots(tracked_events(web_events), first_event("page_path"), *goal_flags)
        .groupBy(*SESSION_KEYS)
        .agg(
            F.min("first_event")["page_path"].alias("page_path"),
            *(bool_or(goal).alias(goal) for goal in GOALS),
        )
        .groupBy("page_path")
        .agg(
            count("*").alias("sessions"),
            *(
                percent(f"count_if({goal})", "count(*)").alias(f"{goal}_pct")
                for goal in GOALS
            ),
        )
    )


def purchase_attribution(
    web_events: DataFrame, lookback: timedelta = timedelta(days=30)
) -> DataFrame:
    """Attribute each purchase to its browser's last touch from a known, non-direct source within `lookback`."""
    is_touch = ~is_event("purchase") & ~col("source").isin("", DIRECT_SOURCE, NOT_SET)
    events = (
        tracked_events(web_events)
        .filter(is_touch | is_event("purchase"))
        .select(
            *SLOT_KEYS, "ts", "event_id", when(is_touch, col("source")).alias("source")
        )
    )
    is_purchase = isnull("source")
    touch = when(~is_purchase, struct("ts", "event_id", "source"))

    prior_slots_window = (
        Window.partitionBy("user_id")
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    purchase_slots = (
        events.groupBy(*SLOT_KEYS)
        .agg(
            F.max(touch).alias("last_touch"), bool_or(is_purchase).alias("has_purchase")
        )
        .withColumn("earlier_touch", F.max("last_touch").over(prior_slots_window))
        .filter("has_purchase")
        .select(*SLOT_KEYS, "earlier_touch")
    )
    last_touch_in_slot = F.max(touch).over(Window.partitionBy(*SLOT_KEYS).orderBy("ts"))
    credited_touch = when(
        col("touch.ts") >= col("ts") - interval(lookback), col("touch")
    )
    # Dropping the slot forces a separate shuffle for deduplication, so Spark can split the preceding join if skewed.
    purchase_slot_events = (
        events.join(purchase_slots, SLOT_KEYS).drop("slot").distinct()
    )
    return (
        with_slot(purchase_slot_events)
        .withColumn("touch", coalesce(last_touch_in_slot, "earlier_touch"))
        .filter(is_purchase)
        .select(
            "event_id",
            "user_id",
            coalesce(credited_touch["source"], lit(DIRECT_SOURCE)).alias(
                "credited_source"
            ),
            credited_touch["event_id"].alias("touch_event_id"),
        )
    )


def page_moves(web_events: DataFrame) -> DataFrame:
    """Count transitions from each page to the next page, a purchase or the end of the session.

    Only views before a session's first purchase count. The result has the input schema of `AbsorbingChain`.
    """
    is_view = is_event("page_view") & not_null("page_path")
    # The `stop` column holds a path event: a page view, or a purchase when `page` is null.
    path_event = struct("ts", "event_id", when(is_view, col("page_path")).alias("page"))
    events = tracked_events(web_events).withColumn(
        "stop", when(is_view | is_event("purchase"), path_event)
    )

    session_window = Window.partitionBy(*SESSION_KEYS)
    prior_slots_window = session_window.orderBy("slot").rowsBetween(
        Window.unboundedPreceding, -1
    )
    eligible_slots = (
        session_slots(
            events,
            F.min("stop").alias("first_stop"),
            bool_or(is_event("purchase")).alias("bought"),
        )
        .filter(not_null("first_stop"))
        .select(
            *SLOT_KEYS,
            count_if("bought").over(prior_slots_window).alias("earlier_purchases"),
            lead("first_stop")
            .over(session_window.orderBy("slot"))
            .alias("stop_after_slot"),
        )
        .filter(col("earlier_purchases") == 0)
    )
    slot_window = Window.partitionBy(*SLOT_KEYS).orderBy("stop")
    return (
        events.filter(not_null("stop"))
        .select(*SLOT_KEYS, "stop")
        .distinct()
        .join(eligible_slots, SLOT_KEYS)
        .select(
            col("stop.page").alias("state"),
            coalesce(lead("stop").over(slot_window), "stop_after_slot").alias(
                "next_stop"
            ),
            count_if(isnull("stop.page")).over(slot_window).alias("purchases_so_far"),
        )
        .filter(col("purchases_so_far") == 0)
        .groupBy(
            "state",
            col("next_stop.page").alias("next_state"),
            (not_null("next_stop") & isnull("next_stop.page")).alias("success"),
        )
        .agg(count("*").alias("moves"))
    )


def page_purchase_value(web_events: DataFrame) -> DataFrame:
    """Compute the probability of an eventual purchase from each page, using a Markov chain over `page_moves`."""
    states = AbsorbingChain(page_moves(web_events)).success_chances()
    return states.selectExpr(
        "state AS page_path",
        "visits AS views",
        "success_chance AS purchase_probability",
    )


def source_moves(web_events: DataFrame) -> DataFrame:
    """Count transitions from each session's source to a purchase, the next session's source or the journey's end.

    The result has the input schema of `AbsorbingChain`.
    """
    events = tracked_events(web_events)
    next_source = lead("state").over(
        Window.partitionBy("user_id").orderBy("session_no")
    )
    return (
        session_slots(
            events,
            first_event("source"),
            bool_or(is_event("purchase")).alias("success"),
        )
        .groupBy(*SESSION_KEYS)
        .agg(
            coalesce(F.min("first_event")["source"], lit(NOT_SET)).alias("state"),
            bool_or("success").alias("success"),
        )
        .withColumn("next_state", when(~col("success"), next_source))
        .groupBy("state", "next_state", "success")
        .agg(count("*").alias("moves"))
    )


def source_removal_effect(web_events: DataFrame) -> DataFrame:
    """Compute each source's removal effect: the share of conversions lost if all journeys reaching it end there."""
    effects = AbsorbingChain(source_moves(web_events)).removal_effects()
    return effects.selectExpr("state AS source", "visits AS sessions", "removal_effect")


def _step_chains(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Compute `chain_starts` per slot: for each step k, the lowest step that starts an in-order sequence up to k.

    A session reaches step k if it has completed at least the step before that start when it enters the slot.
    """
    step = col("step")
    # Only intermediate steps need every timestamp. Keep the earliest for the first step and the latest for the last.
    step_events = (
        events.withColumn(
            "step", array_position(lit(list(steps)), col("event_name")).cast("int")
        )
        .filter(step > 0)
        .groupBy(*SLOT_KEYS, step, when(step.between(2, len(steps) - 1), col("ts")))
        .agg(when(step == 1, F.min("ts")).otherwise(F.max("ts")).alias("ts"))
        .withColumn("start_1", when(step == 1, 1))
    )
    running_window = (
        Window.partitionBy(*SLOT_KEYS)
        .orderBy("ts", step)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    for k in range(2, len(steps) + 1):
        start_step = coalesce(F.min(f"start_{k - 1}").over(running_window), lit(k))
        step_events = step_events.withColumn(f"start_{k}", when(step == k, start_step))

    chain_starts = array(*(F.min(f"start_{k}") for k in range(1, len(steps) + 1)))
    return step_events.groupBy(*SLOT_KEYS).agg(chain_starts.alias("chain_starts"))
