"""Streaming jobs over web shop events: hourly funnel, sessions and abandoned carts."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    lit,
    when,
    window,
)

from retail_marts.functions.columns import interval, not_null, sums
from retail_marts.functions.frames import persisted, union_by_name
from retail_marts.operators.sessions import (
    FUNNEL_STEPS,
    count_distinct_events,
    event_id_bitmask,
    event_id_bucket,
    is_event,
    number_sessions,
    time_span_aggregates,
    with_slot,
)
from retail_marts.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from retail_marts.streaming.job import UpsertJob

SESSION_COUNTS = ("events", "page_views", "purchases")
ONE_DAY = timedelta(days=1)
IS_LONG_SESSION = "session_end > session_start + INTERVAL 23 HOURS"


class DeduplicatedEventJob(UpsertJob):
    """A job that counts each web event exactly once, including late and redelivered events.

    `dropDuplicates` would need either a watermark, which drops late events, or a state entry for
    every ID ever seen. Instead, a second table stores a bitmap of IDs, partitioned by event date.
    Each batch reads only the partitions for its dates, filtered to its ID range.
    """

    source_table = "web_events"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen_ids = KeyedTable(
            self.folder / "seen_ids",
            "day date, block long, bits long",
            keys=[],
            day="day",
        )

    @abstractmethod
    def count_in(self, events: DataFrame, batch_id: int, days: list[date]) -> None:
        """Update the table with events not seen in earlier batches. `events` may still contain duplicates.

        Every event date is in `days`.
        """

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        min_bucket, max_bucket, days = batch_df.agg(
            F.min(event_id_bucket()),
            F.max(event_id_bucket()),
            collect_set(_event_day()),
        ).first()
        seen_bitmaps = self.seen_ids.read(days).filter(
            col("block").between(lit(min_bucket), lit(max_bucket))
        )
        is_duplicate = (event_id_bucket() == col("block")) & (
            event_id_bitmask().bitwiseAND(col("bits")) != 0
        )
        self.count_in(
            batch_df.join(seen_bitmaps, is_duplicate, "left_anti"), batch_id, days
        )

        # Record the IDs last so that a retry treats the same events as new.
        by_bucket = batch_df.groupBy(
            _event_day().alias("day"), event_id_bucket().alias("block")
        )
        self.seen_ids.upsert(
            batch_id, by_bucket.agg(bit_or(event_id_bitmask()).alias("bits"))
        )

    def is_stored(self, batch_id: int) -> bool:
        return batch_id <= self.seen_ids.last_batch()


class HourlyFunnel(DeduplicatedEventJob):
    """Count funnel events per hour, device and step. Late events count toward their event-time hour."""

    columns = "hour_start timestamp_ntz, device string, event_name string, events long"
    keys = ("hour_start", "device", "event_name")
    day = "date(hour_start)"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        funnel_events = stream_df.filter(
            not_null("ts") & col("event_name").isin(*FUNNEL_STEPS)
        )
        return funnel_events.select("event_id", "ts", "device", "event_name")

    def count_in(self, events: DataFrame, batch_id: int, days: list[date]) -> None:
        counts = count_distinct_events(
            events.withColumn("hour_start", window("ts", "1 hour")["start"]), *self.keys
        )
        self.table.accumulate(batch_id, counts, *sums("events"), days=days)


class WebSessions(DeduplicatedEventJob):
    """Maintain the sessions table, including open sessions.

    `session_window` cannot retract a session that a late event merges into another, and it sorts all
    events of a browser in one task. Instead, each batch is pre-aggregated into time slots, as in the batch
    reports, and merged with the stored sessions of its browsers. Sessions are partitioned by start date,
    so an event can only affect its own partition and the two adjacent ones. The rare sessions that are
    too long for this, such as kiosk sessions, go in the null partition, which is always read.
    """

    columns = (
        "user_id long, session_start timestamp_ntz, session_end timestamp_ntz, "
        "events long, page_views long, purchases long, engaged boolean"
    )
    keys = ("user_id", "session_start")
    day = f"if({IS_LONG_SESSION}, NULL, date(session_start))"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(not_null("user_id", "ts")).select(
            "event_id", "user_id", "ts", "event_name"
        )

    def count_in(self, events: DataFrame, batch_id: int, days: list[date]) -> None:
        slots = (
            with_slot(events.distinct())
            .groupBy("user_id", "slot")
            .agg(
                *time_span_aggregates(),
                count("*").alias("events"),
                count_if(is_event("page_view")).alias("page_views"),
                count_if(is_event("purchase")).alias("purchases"),
            )
        )
        stored_sessions = self.table.read([None, *_shift_days(days, -1, 0, 1)])
        candidate_sessions = stored_sessions.join(
            events.select("user_id").distinct(), "user_id"
        )
        self.table.upsert(
            batch_id,
            _add_long_session_tombstones(
                _compute_session_changes(slots, candidate_sessions)
            ),
        )


class AbandonedCarts(UpsertJob):
    """Track cart additions with no purchase from the same browser in the following 24 hours.

    The table holds every addition without such a purchase, and marks it `abandoned` once the
    maximum event time passes its 24-hour deadline. A stream-stream join would have to finalize each
    result, whereas here a purchase that arrives weeks late still deletes the additions it matches.
    Updates to both tables are idempotent, so event IDs do not need to be tracked for deduplication.
    """

    source_table = "web_events"
    columns = "event_id long, user_id long, ts timestamp_ntz, page_path string, customer_id long, abandoned boolean"
    keys = ("event_id",)
    day = "date(ts)"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        # First and last purchase per browser and day. The null-key row holds the time range of all other events.
        self.purchase_days = KeyedTable(
            self.folder / "purchase_days",
            "user_id long, day date, first_ts timestamp_ntz, last_ts timestamp_ntz",
            ["user_id", "day"],
            day="day",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_events = stream_df.filter(not_null("user_id", "ts"))
        return valid_events.select(
            "event_id", "user_id", "ts", "page_path", "customer_id", "event_name"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        days = batch_df.agg(collect_set(_event_day())).first()[0]
        is_purchase = is_event("purchase")
        updates = batch_df.select(
            when(is_purchase, col("user_id")).alias("user_id"),
            when(is_purchase, _event_day()).alias("day"),
            col("ts").alias("first_ts"),
            col("ts").alias("last_ts"),
        )
        time_span_aggs = F.min("first_ts").alias("first_ts"), F.max("last_ts").alias(
            "last_ts"
        )
        self.purchase_days.accumulate(
            batch_id, updates, *time_span_aggs, days=[None, *days]
        )

        # Pending additions are within 24 hours of the latest event, so on the last stored date or the day before.
        affected_days = _shift_days([*days, *self.table.days()[-1:]], -1, 0)
        purchases = self.purchase_days.read(
            [None, *_shift_days(affected_days, 0, 1), *self.purchase_days.days()[-1:]]
        )
        with persisted(purchases):
            self.table.upsert(
                batch_id,
                _compute_cart_addition_changes(
                    batch_df, self.table.read(affected_days), purchases
                ),
            )

    def result(self) -> DataFrame:
        return self.table.read().filter("abandoned").drop("abandoned")


def _event_day() -> Column:
    return col("ts").cast("date")


def _shift_days(days: Iterable[date], *offsets: int) -> set[date]:
    """Shift each date by each offset in days, dropping results outside the supported date range."""
    ordinals = {day.toordinal() + offset for day in days for offset in offsets}
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def _add_long_session_tombstones(changes: DataFrame) -> DataFrame:
    """Add a tombstone for each long session in the date partition that held it while it was still short."""
    tombstone_flags = expr(
        f"explode(if({IS_LONG_SESSION} AND NOT {TOMBSTONE_COLUMN}, array(false, true), array(false)))"
    )
    return changes.withColumn("left_behind", tombstone_flags).withColumns(
        {
            TOMBSTONE_COLUMN: expr(f"{TOMBSTONE_COLUMN} OR left_behind"),
            "session_end": expr("if(left_behind, NULL, session_end)"),
        }
    )


def _compute_session_changes(slots: DataFrame, stored_sessions: DataFrame) -> DataFrame:
    """Return new and extended sessions, plus a tombstone for each stored session that now starts earlier."""
    stored_spans = stored_sessions.selectExpr(
        "user_id",
        "session_start AS first_ts",
        "session_end AS last_ts",
        *SESSION_COUNTS,
    )
    is_new = not_null("slot")
    previous_start = when(is_new, col("session_start")).otherwise(col("first_ts"))
    return (
        number_sessions(union_by_name(slots, stored_spans))
        .withColumn(
            "key", explode(array_distinct(array("session_start", previous_start)))
        )
        .groupBy("user_id", "key")
        .agg(
            F.max("last_ts").alias("session_end"),
            *sums(*SESSION_COUNTS),
            bool_or(is_new).alias("changed"),
            bool_or(col("key") != col("session_start")).alias(TOMBSTONE_COLUMN),
        )
        .filter(col("changed") | col(TOMBSTONE_COLUMN))
        .withColumnRenamed("key", "session_start")
        .withColumn("engaged", (col("events") > 1) | (col("purchases") > 0))
    )


def _compute_cart_addition_changes(
    batch_df: DataFrame, stored_additions: DataFrame, purchase_days: DataFrame
) -> DataFrame:
    """Return new additions with no matching purchase, and stored additions that are newly converted or abandoned."""
    additions = (
        union_by_name(batch_df.filter(is_event("add_to_cart")), stored_additions)
        .groupBy("event_id", "user_id", "ts", "page_path", "customer_id")
        .agg(F.max("abandoned").alias("stored_as"))
        .withColumn("day", _event_day())
    )
    same_day_purchases = purchase_days.select("user_id", "day", "last_ts")
    next_day_purchases = purchase_days.select(
        "user_id", date_sub("day", 1).alias("day"), "first_ts"
    )
    deadline = col("ts") + interval(ONE_DAY)
    is_converted = (col("last_ts") >= col("ts")) | (col("first_ts") <= deadline)
    max_event_ts = purchase_days.agg(F.max("last_ts")).scalar()
    return (
        additions.join(same_day_purchases, ["user_id", "day"], "left")
        .join(next_day_purchases, ["user_id", "day"], "left")
        .withColumn(TOMBSTONE_COLUMN, is_converted.eqNullSafe(True))
        .withColumn("abandoned", when(~col(TOMBSTONE_COLUMN), deadline < max_event_ts))
        .filter(~col("abandoned").eqNullSafe(col("stored_as")))
    )
