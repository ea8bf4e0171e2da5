"""Generators for small random tables dense in edge cases. All values, including malformed ones, are synthetic.

Values are sampled from small pools, so ties, duplicates, nulls, zero divisors, rounding midpoints and
period boundaries all occur within a few hundred rows.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from retail_marts.sources.tables import SCHEMAS
from tests.support import write_table

# Strings differing only in case, whitespace or Unicode normalization, and two characters whose order flips in UTF-16.
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "caf\u00e9",
    "cafe\u0301",
    "\uff5e",
    "\U0001f6b2",
    'say "hi"; ok, bye',
    "a\\",
]
CUSTOMERS = [None, None, -1, 0, 7, 7, 7, 7, *range(1, 40)]
COUNTS = [None, 0, 0, 1, 1, 3, 8, 16, 80, 200, 2000, -16]
AMOUNTS = [None, "0.00", "0.01", "-0.01", "1.00", "2.01", "-5.00", "12.50", "1234.50"]
EDGE_DAYS = [
    date(2025, 6, 30) - timedelta(days)
    for days in (-20, -1, 0, 6, 7, 13, 14, 29, 30, 31, 90, 91, 365, 366)
]
MEMBER_DATES = ["signup_date", "first_purchase", "last_purchase"]

DATE_FIELDS = [
    "7-5-2025",
    " 07-05-2025 ",
    "30-6-2025",
    "1-1-2024",
    "29-02-2024",
    "29-02-2025",
    "2025-05-07",
]
DATE_FIELDS += ["7-5-25", "7-5-2025 10:00", "007-5-2025", "1-1-0000", "", " "]
CLEAN_COUNT_FIELDS = ["0", "7", "7", " 12 ", "-3", "39", "500", ""]
COUNT_FIELDS = [
    *CLEAN_COUNT_FIELDS,
    "007",
    "1.000",
    "2,5",
    "+4",
    "1e3",
    "\u0663",
    "9" * 20,
    "many",
]
CLEAN_AMOUNT_FIELDS = ["0", "12,5", "-0.25", " 3 ", "4,", ""]
AMOUNT_FIELDS = [*CLEAN_AMOUNT_FIELDS, "1.234", "1.234,56", ",5", "NaN", "n/a"]
TEXT_FIELDS = [
    *(text or "" for text in TEXTS),
    '"',
    '""',
    '"a"',
    "#1",
    "null",
    "\\N",
    "x\ty",
]


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    rng = random.Random(seed)
    export_files, export_lines = _generate_inbox(rng)
    tables = {
        **_generate_shop_tables(rng),
        "web_events": web_events(rng),
        "export_files": export_files,
        "export_lines": export_lines,
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(2):
            write_table(
                output_dir / f"{name}.parquet" / f"{part}.parquet", name, rows[part::2]
            )


def write_empty_tables(output_dir: Path) -> None:
    """Write every table with no rows, except `export_files`, which still lists the inbox exports."""
    export_files, _ = _generate_inbox(random.Random(0))
    for name in SCHEMAS:
        write_table(
            output_dir / f"{name}.parquet",
            name,
            export_files if name == "export_files" else [],
        )


def web_events(rng: random.Random) -> list[dict]:
    """Generate visits starting near report period boundaries or a DST transition, with gaps near the thresholds."""
    start_times = [
        datetime(2025, month, day, 23, 20)
        for month, day in [(4, 27), (5, 27), (5, 30), (6, 28), (6, 30)]
    ]
    start_times += [
        datetime(2025, 3, 30, 1, 40),
        datetime(2025, 5, 10, 12),
        datetime(2025, 6, 10, 12),
    ]
    thresholds = [
        timedelta(minutes=30),
        timedelta(minutes=30),
        timedelta(hours=24),
        timedelta(days=30),
    ]
    gaps = [timedelta(minutes=minutes) for minutes in (0, 0, 1, 5, 10, 20)] * 8
    gaps += [
        threshold + timedelta(microseconds=offset)
        for threshold in thresholds
        for offset in (0, 1)
    ]
    funnel_steps = [
        "page_view",
        "view_item",
        "add_to_cart",
        "begin_checkout",
        "purchase",
    ]
    event_names = [
        None,
        "Purchase",
        "search",
        "search",
        "page_view",
        "page_view",
        *funnel_steps,
    ]

    events = []
    for _ in range(160):
        user_id = rng.choice([None, 1, 1, 1, 1, -2, *range(2, 60)])
        ts = rng.choice(start_times)
        remaining_steps = iter(funnel_steps * 4)
        for _ in range(rng.choice([1, 1, 2, 5, 9, 16])):
            events.append(
                {
                    "ts": ts if rng.random() < 0.98 else None,
                    "user_id": user_id,
                    "event_name": (
                        next(remaining_steps)
                        if rng.random() < 0.55
                        else rng.choice(event_names)
                    ),
                    "page_path": rng.choice(
                        [*TEXTS, *(f"/p/{page_id}" for page_id in range(14))]
                    ),
                    "source": rng.choice(
                        [*TEXTS, *["(direct)", "(not set)"] * 12, *"bcdefghijkl"]
                    ),
                    "device": rng.choice(
                        [None, "mobile", "mobile", "Mobile", "desktop"]
                    ),
                    "search_term": rng.choice(
                        [*TEXTS, "\t", " \r\n", "(not set)", "(Not Set)", "\ta\n"]
                    ),
                    "customer_id": rng.randrange(60) if rng.random() < 0.05 else None,
                }
            )
            ts += rng.choice(gaps)
    event_ids = rng.sample(
        [-(2**63), 2**63 - 1, *range(-200, len(events))], len(events)
    )
    events = [
        {"event_id": event_id, **event}
        for event_id, event in zip(event_ids, events, strict=True)
    ]
    return events + rng.choices(events, k=150)


def _generate_shop_tables(rng: random.Random) -> dict[str, list[dict]]:
    def sample_date() -> date | None:
        random_date = date(2023, 1, 1) + timedelta(rng.randrange(910))
        return rng.choice([None, *EDGE_DAYS, *[random_date] * 15])

    def generate_rows(count: int, **pools: list) -> list[dict]:
        rows = [
            {
                name: rng.choice(pool) if pool else sample_date()
                for name, pool in pools.items()
            }
            for _ in range(count)
        ]
        return rows + rng.choices(rows, k=count // 5)

    def add_ids(id_column: str, rows: list[dict]) -> list[dict]:
        return [{id_column: 3 * index - 50, **row} for index, row in enumerate(rows)]

    dates = []
    platforms = [None, "", "kite", "Kite", " kite", "reel", "caf\u00e9"]
    labels = TEXTS[:4]
    coupon_counts = dict.fromkeys(
        ["sent", "redeemed", "expired", "outstanding"], COUNTS
    )
    newsletter_counts = dict.fromkeys(
        ["sent", "opens", "clicks", "bounces", "unsubscribers"], COUNTS
    )
    post_values = dict.fromkeys(
        ["likes", "views", "comments", "shares", "saves"], COUNTS
    )
    post_values |= {
        "title": TEXTS,
        "watch_time": [None, 1.5, 7.0],
        "skip_rate": [None, 20.0, float("nan")],
    }
    amounts = {"discount": AMOUNTS, "revenue": AMOUNTS}
    codes = [*TEXTS, "HELLO-05"]
    cancelled_values = [None, "", "Ja", " JA ", "Nee", "nee", "misschien"]
    return {
        "deal_uses": generate_rows(
            250,
            customer_id=CUSTOMERS,
            date=dates,
            pricing_code=TEXTS,
            category=labels,
            **amounts,
        ),
        "members": generate_rows(
            45, customer_id=CUSTOMERS, city=TEXTS, **dict.fromkeys(MEMBER_DATES, dates)
        ),
        "coupons": generate_rows(
            80,
            date=DATE_FIELDS,
            coupon_code=codes,
            campaign=labels,
            **coupon_counts,
            **amounts,
        ),
        "newsletters": generate_rows(
            80, date=dates, campaign=TEXTS, **newsletter_counts
        ),
        "posts": add_ids(
            "post_id",
            generate_rows(
                150, date=dates, platform=platforms, post_type=TEXTS, **post_values
            ),
        ),
        "follower_counts": add_ids(
            "seq", generate_rows(70, date=dates, platform=platforms, followers=COUNTS)
        ),
        "appointments": generate_rows(
            130,
            customer_id=CUSTOMERS,
            date=dates,
            service=TEXTS,
            cancelled=cancelled_values,
            category=labels,
        ),
        "till_sales": generate_rows(90, customer_id=CUSTOMERS, revenue=AMOUNTS),
        "customer_segments": generate_rows(30, customer_id=CUSTOMERS, segment=labels),
    }


def _generate_inbox(rng: random.Random) -> tuple[list[dict], list[dict]]:
    deals = {
        "customer_id": COUNT_FIELDS,
        "date": DATE_FIELDS,
        "pricing_code": TEXT_FIELDS,
        "deal": TEXT_FIELDS,
    }
    deals |= {
        "discount": CLEAN_AMOUNT_FIELDS,
        "revenue": AMOUNT_FIELDS,
        "category": TEXT_FIELDS,
    }
    newsletters = {
        "date": DATE_FIELDS,
        "campaign": ["1", " 2 ", ""],
        "dispatched": COUNT_FIELDS,
    }
    newsletters |= dict.fromkeys(
        ["opened", "clicks", "bounces", "unsubscribes"], CLEAN_COUNT_FIELDS
    )
    posts = {
        "date": DATE_FIELDS,
        **dict.fromkeys(["platform", "post_type", "title", "category"], TEXT_FIELDS),
    }
    posts |= {"likes": ["1", "2,5", "1.000"], "views": COUNT_FIELDS}
    posts |= dict.fromkeys(["comments", "shares", "saves"], CLEAN_COUNT_FIELDS)
    posts |= {"watch_time": AMOUNT_FIELDS, "skip_rate": [""]}
    members = {
        "customer_id": COUNT_FIELDS,
        "city": TEXT_FIELDS,
        **dict.fromkeys(MEMBER_DATES, DATE_FIELDS),
    }
    appointments = {
        "customer_id": ["", "7", "x"],
        "date": ["30-6-2025", ""],
        "service": ["a", " "],
    }
    appointments |= {"cancelled": ["Ja", ""], "category": ["a", ""]}
    coupons = {"date": DATE_FIELDS, "coupon_code": TEXT_FIELDS, "campaign": ["a", ""]}
    coupons |= dict.fromkeys(
        ["sent", "redeemed", "expired", "outstanding"], [*CLEAN_COUNT_FIELDS, "007"]
    )
    coupons |= dict.fromkeys(["discount", "revenue"], CLEAN_AMOUNT_FIELDS)

    def drop_column(columns: dict, name: str) -> dict:
        return {column: pool for column, pool in columns.items() if column != name}

    exports = [
        (
            "deals_v1",
            "deal_uses",
            "replace",
            {**drop_column(deals, "customer_id"), "no. of `items`": ["1", "2"]},
            ["date"],
        ),
        (
            "deals_blank",
            "deal_uses",
            "replace",
            dict.fromkeys(deals, ["", " "]),
            ["date"],
        ),
        ("deals_full", "deal_uses", "replace", deals, ["date", "date", "booked_on"]),
        ("deals_late", "deal_uses", "append", deals, ["date"]),
        (
            "followers_blank",
            "follower_counts",
            "replace",
            {"date": [""], "followers": [""]},
            ["date"],
        ),
        ("newsletters_full", "newsletters", "replace", newsletters, ["date"]),
        (
            "posts_v1",
            "posts",
            "replace",
            {**drop_column(posts, "saves"), "shares": TEXT_FIELDS},
            ["date"],
        ),
        ("posts_full", "posts", "replace", posts, ["date"]),
        (
            "members_delta",
            "members",
            "merge",
            {**members, "postcode": ["0123", "4567"]},
            MEMBER_DATES,
        ),
        ("appointments_recent", "appointments", "merge", appointments, ["date"]),
        ("coupons: week 1/2", "coupons", "append", coupons, []),
        ("coupons_second", "coupons", "append", coupons, []),
        (
            "coupons_swapped",
            "coupons",
            "append",
            {"revenue": coupons["revenue"], **coupons},
            [],
        ),
        (
            "coupons_mistyped",
            "coupons",
            "append",
            {**coupons, "sent": COUNT_FIELDS},
            [],
        ),
    ]
    files, lines = [], [("unlisted", "1;2;3")]
    for index, (name, table, mode, columns, date_columns) in enumerate(exports):
        sep, layout = rng.choice(";,"), list(columns.items())
        for blank_header in rng.choice([[], [""], ["", "", " ", " "]]):
            layout.insert(
                rng.randint(0, len(layout)), (blank_header, ["", "", "a note"])
            )
        files.append(
            {
                "export_name": name,
                "target_table": table,
                "load_mode": mode,
                "received": date(2025, 7, 1 + index // 2),
                "sep": sep,
                "header": rng.choice(["", "\ufeff"])
                + format_csv_line([column for column, _ in layout], sep),
                "date_columns": date_columns,
            }
        )
        csv_lines = [
            "",
            "  ",
            sep * (len(layout) - 1),
            sep * len(layout) + "beyond the header",
        ]
        for _ in range(40):
            fields = [*(rng.choice(pool) for _, pool in layout), "surplus"]
            num_fields = len(layout) + rng.choice([0, 0, 0, 0, -1, -2, 1])
            csv_lines.append(
                format_csv_line(fields[:num_fields], sep, quote_all=rng.random() < 0.2)
            )
        lines += [(name, text) for text in csv_lines + rng.choices(csv_lines, k=6)]
    rng.shuffle(lines)
    return files, [
        {"line_id": n * n - 90, "export_name": name, "line": text}
        for n, (name, text) in enumerate(lines)
    ]


def format_csv_line(fields: list[str], sep: str, quote_all: bool = False) -> str:
    buffer = io.StringIO()
    csv.writer(
        buffer, delimiter=sep, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")
