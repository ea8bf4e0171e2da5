"""DuckDB SQL fragments shared by the `<NAME>_SQL` constants."""

from __future__ import annotations


def rounded(
    numerator: str, denominator: str, scale: int, *, half_even: bool = False
) -> str:
    """Return SQL that divides counts or amounts, using integer arithmetic to round the quotient exactly."""
    dividend = (
        f"(CAST(100 * CAST({numerator} AS DECIMAL(34, 2)) AS HUGEINT) * {10**scale})"
    )
    divisor = f"CAST(100 * CAST(nullif({denominator}, 0) AS DECIMAL(34, 2)) AS HUGEINT)"
    quotient = f"(abs({dividend}) // abs({divisor}))"
    excess = f"(2 * (abs({dividend}) % abs({divisor})) - abs({divisor}))"
    round_up = (
        f"{excess} > 0 OR ({excess} = 0 AND {quotient} % 2 = 1)"
        if half_even
        else f"{excess} >= 0"
    )
    return f"(CAST(sign({dividend}) * sign({divisor}) * ({quotient} + CAST({round_up} AS INT)) AS DOUBLE) / {10**scale})"


def percent_half_even(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded half to even at one decimal place."""
    return rounded(f"100 * ({numerator})", denominator, 1, half_even=True)


def month(date_expr: str) -> str:
    return f"CAST(date_trunc('month', {date_expr}) AS DATE)"


def percent_label(percentage: str) -> str:
    return f"translate(regexp_replace(format('{{:,.1f}}', {percentage}), '[.]0$', ''), ',.', '.,') || '%'"


def change_label(change: str) -> str:
    return f"if({change} >= 0, '+', '') || {percent_label(change)}"


def trend_direction(change: str) -> str:
    return f"CASE WHEN {change} >= 0 THEN 'up' WHEN {change} < 0 THEN 'down' END"


def as_date(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, ' *[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}} *')
        AND NOT contains({text}, '-0000') THEN CAST(try_strptime(trim({text}, ' '), '%d-%m-%Y') AS DATE) END"""


def as_whole(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, ' *-?[0-9]+ *') THEN TRY_CAST({text} AS BIGINT) END"


def integer_part(text: str) -> str:
    """Return SQL that extracts the integer part of a number whose fractional part is absent or zero."""
    return f"regexp_extract({text}, '^ *(-?[0-9]+)([.,]0*)? *$', 1)"


def as_number(text: str, data_type: str = "DOUBLE") -> str:
    return f"""CASE WHEN regexp_full_match({text}, ' *-?[0-9]+([.,][0-9]*)? *')
        THEN TRY_CAST(replace(trim({text}, ' '), ',', '.') AS {data_type}) END"""


def with_sessions(events: str, partition_key: str = "user_id") -> str:
    """Return SQL that adds `session_no` to already deduplicated events, dropping those without a user or timestamp."""
    return f"""(
        SELECT * EXCLUDE (opens),
            count(nullif(opens, false)) OVER (
                PARTITION BY {partition_key} ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING
            ) AS session_no
        FROM (
            SELECT *, coalesce(
                ts > lag(ts) OVER (PARTITION BY {partition_key} ORDER BY ts, event_id) + INTERVAL 30 MINUTE, true
            ) AS opens
            FROM {events} WHERE user_id IS NOT NULL AND ts IS NOT NULL
        )
    )"""


EVENTS = "(SELECT DISTINCT * FROM web_events)"
FUNNEL_STEPS = """(
    VALUES (1, 'page_view'), (2, 'view_item'), (3, 'add_to_cart'), (4, 'begin_checkout'), (5, 'purchase')
) AS steps(step, event_name)"""


def _split_csv_fields(line: str) -> str:
    """Return SQL that splits a CSV line on `sep`, unquotes the fields and converts blanks to null."""
    raw = f"""regexp_extract_all({line} || sep, '("(?:[^"]|"")*"|[^' || sep || ']*)[' || sep || ']', 1)"""
    unquoted = f"""[if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f) FOR f IN {raw}]"""
    return f"[CASE WHEN trim(v, ' ') <> '' THEN v END FOR v IN {unquoted}]"


# Inbox CTEs: `layouts` has one row per export, `lines` one per line, and `named` one per named column.
INBOX = f"""
layouts AS (SELECT *, {_split_csv_fields("ltrim(header, chr(65279))")} AS names FROM export_files),
lines AS (
    SELECT *, len([1 FOR i IN range(1, len(names) + 1) IF names[i] || fields[i] IS NOT NULL]) > 0 AS is_record
    FROM (SELECT *, {_split_csv_fields("line")} AS fields FROM export_lines JOIN layouts USING (export_name))
),
named AS (
    SELECT * FROM (SELECT *, unnest(names) AS column_name, unnest(range(1, len(names) + 1)) AS i FROM layouts)
    WHERE column_name IS NOT NULL
)"""


def field(name: str) -> str:
    """Return SQL for the string value of the named column in a row of the `lines` CTE."""
    return f"fields[list_position(names, '{name}')]"


def deal_fields(customer_id: str = field("customer_id")) -> str:
    """Return the select list that parses a deal export line into typed columns."""
    return f"""
        {as_whole(customer_id)} AS customer_id, {as_date(field("date"))} AS date,
        {field("pricing_code")} AS pricing_code, {field("deal")} AS deal, {as_number(field("discount"))} AS discount,
        {as_number(field("revenue"))} AS revenue, {field("category")} AS category"""


# Batch imports also accept IDs such as '12,0', which the streaming job quarantines for review.
DEAL_FIELDS = deal_fields(integer_part(field("customer_id")))
