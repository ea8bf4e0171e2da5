"""Tests for late data handling, restarts and crash recovery in the streaming jobs."""

from datetime import date, datetime, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from retail_marts.concurrency import run_for_each
from retail_marts.queries import streams
from retail_marts.sources.keyed_table import KeyedTable
from retail_marts.sources.tables import read_table
from retail_marts.sources.warehouse import Warehouse
from retail_marts.streaming.deal_exports import (
    LOADED_LINES,
    QUARANTINED_LINES,
    DealExportIngest,
)
from retail_marts.streaming.feeds import replay_table, watch_folder
from retail_marts.streaming.followers import CurrentFollowers
from retail_marts.streaming.revenue import CityRevenue
from retail_marts.streaming.web import AbandonedCarts, HourlyFunnel, WebSessions
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    stop,
    collect_tuples,
    write_table,
)

NOON = datetime(2025, 6, 10, 12)


def minutes_after_noon(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def make_event(
    event_id: int, minutes: float, event_name: str = "page_view", user: int = 1
) -> dict:
    return {
        "event_id": event_id,
        "ts": minutes_after_noon(minutes),
        "event_name": event_name,
        "user_id": user,
    }


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to a new landing file and runs a fresh job instance, simulating a restart."""
    file_ids = count()

    def write_and_process(job_type, rows: list[dict], *job_args) -> list[tuple]:
        write_table(
            tmp_path / "landing" / f"{next(file_ids)}.parquet",
            job_type.source_table,
            rows,
        )
        job = job_type(spark, str(tmp_path / "job"), *job_args)
        return collect_tuples(
            job.catch_up(
                watch_folder(spark, str(tmp_path / "landing"), job.source_table)
            )
        )

    return write_and_process


def test_late_event_merges_sessions_without_leaving_stale_rows(deliver):
    initial_sessions = deliver(
        WebSessions,
        [make_event(1, 0), make_event(2, 60, "purchase"), make_event(3, 500)],
    )
    unaffected_session = (
        1,
        minutes_after_noon(500),
        minutes_after_noon(500),
        1,
        1,
        0,
        False,
    )
    assert_same_rows(
        initial_sessions,
        [
            (1, minutes_after_noon(0), minutes_after_noon(0), 1, 1, 0, False),
            (1, minutes_after_noon(60), minutes_after_noon(60), 1, 0, 1, True),
            unaffected_session,
        ],
    )
    assert_same_rows(deliver(WebSessions, [make_event(1, 0)]), initial_sessions)
    merged_sessions = deliver(WebSessions, [make_event(4, 30), make_event(5, -30)])
    assert_same_rows(
        merged_sessions,
        [
            (1, minutes_after_noon(-30), minutes_after_noon(60), 4, 3, 1, True),
            unaffected_session,
        ],
    )


def test_cart_is_abandoned_after_one_day_and_cleared_by_late_purchase(deliver):
    def ingest_and_get_user_ids(*events: dict) -> list[int]:
        return sorted(row[0] for row in deliver(AbandonedCarts, list(events)))

    cart_events = [
        make_event(1, 0, "add_to_cart"),
        make_event(2, 0, "add_to_cart", user=2),
    ]
    assert ingest_and_get_user_ids(*cart_events, make_event(3, 24 * 60, user=9)) == []
    assert ingest_and_get_user_ids(make_event(4, 30 * 24 * 60, user=9)) == [1, 2]
    assert ingest_and_get_user_ids(
        make_event(5, 24 * 60, "purchase"), make_event(6, -1, "purchase", user=2)
    ) == [2]
    assert ingest_and_get_user_ids(*cart_events) == [2]


def test_hourly_funnel_counts_late_events_and_drops_duplicates(deliver):
    three_weeks_minutes = 21 * 24 * 60
    deliver(HourlyFunnel, [make_event(63, 0), make_event(64, three_weeks_minutes)])
    deliver(HourlyFunnel, [make_event(65, 0, "scroll")])
    counts = deliver(
        HourlyFunnel,
        [
            make_event(63, 0),
            make_event(64, three_weeks_minutes),
            make_event(127, 59),
            make_event(127, 59),
        ],
    )
    assert_same_rows(
        counts,
        [
            (NOON, None, "page_view", 2),
            (minutes_after_noon(three_weeks_minutes), None, "page_view", 1),
        ],
    )


@pytest.mark.parametrize("failing_table", ["table", "seen_ids"])
def test_events_are_counted_exactly_once_after_failure_between_table_writes(
    deliver, monkeypatch, failing_table
):
    deliver(HourlyFunnel, [make_event(1, 0)])
    original_upsert = KeyedTable.upsert

    def upsert_or_fail(self, batch_id, df):
        (stop if self.folder.name == failing_table else original_upsert)(
            self, batch_id, df
        )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated stop"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_or_fail)
        deliver(HourlyFunnel, [make_event(2, 0)])
    assert deliver(HourlyFunnel, [make_event(2, 0), make_event(3, 0)]) == [
        (NOON, None, "page_view", 3)
    ]


def test_merges_sessions_longer_than_one_day(deliver):
    first_batch, second_batch = (
        [make_event(n, 20 * n) for n in range(start, start + 60)] for start in (0, 60)
    )
    deliver(WebSessions, first_batch)
    deliver(
        WebSessions, [*second_batch, *(make_event(n, 20 * n) for n in range(121, 300))]
    )
    assert deliver(WebSessions, [make_event(120, 2400), make_event(300, 6000)]) == [
        (1, minutes_after_noon(0), minutes_after_noon(6000), 301, 301, 0, True)
    ]


@pytest.mark.parametrize("job_type", [HourlyFunnel, WebSessions, AbandonedCarts])
def test_unaffected_day_partitions_are_not_read_or_rewritten(spark, tmp_path, job_type):
    job = job_type(spark, str(tmp_path / "job"))
    landing_dir = tmp_path / "web_events.parquet"
    minutes_per_day = 24 * 60
    for table in vars(job).values():
        if isinstance(table, KeyedTable):
            table.full_copy_every = 2

    def ingest_batch(first_id: int, *day_offsets: int) -> None:
        events = [
            make_event(
                first_id + n,
                minutes_per_day * day_offsets[n],
                "add_to_cart",
                user=first_id,
            )
            for n in range(len(day_offsets))
        ]
        write_table(landing_dir / f"{first_id}.parquet", "web_events", events)
        job.catch_up(watch_folder(spark, str(landing_dir), "web_events"))

    ingest_batch(10, -20, -10, 0)
    unaffected_files = {
        file: file.read_bytes()
        for file in tmp_path.glob("job/*/*/*/*=2025-05-31/*.parquet")
    }
    # Corrupt the middle day's partition so that any read of it fails while late and new events are ingested.
    for file in unaffected_files:
        file.write_bytes(b"not parquet")
    ingest_batch(20, -20, 0)
    ingest_batch(30, -20, 0, 2)
    assert unaffected_files and list(tmp_path.glob("job/table/*/copies/*=2025-05-21"))
    assert set(tmp_path.glob("job/*/*/*/*=2025-05-31/*.parquet")) == set(
        unaffected_files
    )

    for file, content in unaffected_files.items():
        file.write_bytes(content)
    sql_by_job_type = {
        HourlyFunnel: streams.STREAM_FUNNEL_HOURLY_SQL,
        WebSessions: streams.STREAM_WEB_SESSIONS_SQL,
    }
    assert_matches_sql(
        job.result(),
        sql_by_job_type.get(job_type, streams.STREAM_ABANDONED_CARTS_SQL),
        tmp_path,
    )


def test_ingest_jobs_with_same_folder_name_can_share_warehouse(
    spark, warehouse, tmp_path
):
    export_file = {
        "export_name": "e",
        "target_table": "deal_uses",
        "sep": ",",
        "header": "deal",
    }
    export_files_df = make_df(spark, "export_files", [export_file])
    for line_id, parent_dir in enumerate("aab"):
        line = {"line_id": line_id, "export_name": "e", "line": parent_dir}
        write_table(
            tmp_path / parent_dir / "landing" / "lines.parquet", "export_lines", [line]
        )
        stream = watch_folder(
            spark, str(tmp_path / parent_dir / "landing"), "export_lines"
        )
        DealExportIngest(
            spark, str(tmp_path / parent_dir / "job"), warehouse, export_files_df
        ).catch_up(stream)
    assert_same_rows(warehouse.table(LOADED_LINES).select("deal"), [("a",), ("b",)])


def test_late_follower_snapshot_updates_aggregates_but_not_current_count(deliver):
    def make_snapshot_rows(seq: int, day: int, followers: int) -> list[dict]:
        return [
            {
                "seq": seq,
                "date": date(2025, 6, day),
                "platform": "kite",
                "followers": followers,
            }
        ]

    deliver(CurrentFollowers, make_snapshot_rows(1, 20, 100))
    current = deliver(CurrentFollowers, make_snapshot_rows(2, 1, 500))
    assert current == [("kite", date(2025, 6, 20), 100, 500, 2)]


def test_invalid_deal_lines_are_quarantined_with_raw_text(spark, warehouse, deliver):
    export_file = {
        "export_name": "e",
        "target_table": "deal_uses",
        "sep": ",",
        "header": "revenue,deal",
    }
    lines = [
        {"line_id": n, "export_name": "e", "line": text}
        for n, text in enumerate(['1.5,"a,""b"""', "n/a,c", ","])
    ]
    deliver(
        DealExportIngest,
        lines,
        warehouse,
        make_df(spark, "export_files", [export_file]),
    )
    assert collect_tuples(warehouse.table(LOADED_LINES).select("revenue", "deal")) == [
        (1.5, 'a,"b"')
    ]
    assert collect_tuples(
        warehouse.table(QUARANTINED_LINES).select("revenue", "deal", "line")
    ) == [(None, "c", "n/a,c")]


def test_all_jobs_recover_from_crash_between_batch_write_and_commit(
    spark, tmp_path, awkward_data
):
    ingest_args = Warehouse(spark, str(tmp_path / "warehouse")), read_table(
        spark, awkward_data, "export_files"
    )
    jobs = [
        (DealExportIngest, ingest_args, streams.STREAM_EXPORT_INGEST_SQL),
        (
            CityRevenue,
            [read_table(spark, awkward_data, "members")],
            streams.STREAM_REVENUE_MONTHLY_SQL,
        ),
        (CurrentFollowers, [], streams.STREAM_CURRENT_FOLLOWERS_SQL),
        (HourlyFunnel, [], streams.STREAM_FUNNEL_HOURLY_SQL),
        (WebSessions, [], streams.STREAM_WEB_SESSIONS_SQL),
        (AbandonedCarts, [], streams.STREAM_ABANDONED_CARTS_SQL),
    ]

    def crash_and_resume(job_type, job_args, reference_sql):
        class CrashingJob(job_type):
            def store(self, batch_df, batch_id):
                super().store(batch_df, batch_id)
                if batch_id == 1:
                    stop()

        job_dir = tmp_path / job_type.__name__
        stream = replay_table(
            spark, awkward_data, job_type.source_table, str(job_dir / "feed"), batches=3
        )
        with pytest.raises(StreamingQueryException, match="simulated stop"):
            CrashingJob(spark, str(job_dir), *job_args).catch_up(stream)
        assert_matches_sql(
            job_type(spark, str(job_dir), *job_args).catch_up(stream),
            reference_sql,
            awkward_data,
        )

    run_for_each(spark, lambda job: crash_and_resume(*job), jobs)


def test_multi_file_table_is_replayed_without_copying(spark, tmp_path, awkward_data):
    job = CurrentFollowers(spark, str(tmp_path / "job"))
    stream = replay_table(
        spark, awkward_data, "follower_counts", str(tmp_path / "feed"), batches=2
    )
    assert_matches_sql(
        job.catch_up(stream), streams.STREAM_CURRENT_FOLLOWERS_SQL, awkward_data
    )
    assert job.table.last_batch() == 1 and not (tmp_path / "feed").exists()
