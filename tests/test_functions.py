import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import compress

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import bround, col, expr, lit, rlike, transform

from retail_marts.functions import csv_lines, display, ratios
from retail_marts.functions.frames import (
    create_local_df,
    persisted,
    run_sql,
    combine_single_rows,
)
from retail_marts.functions.parsing import parse
from retail_marts.functions.ranking import number_rows
from retail_marts.periods import Period, Pilot
from retail_marts.sources.tables import DATE, REAL, WHOLE
from tests.awkward_tables import format_csv_line
from tests.support import collect_tuples


def round_exactly(quotient: Fraction, places: int, half_even: bool) -> float:
    scaled = abs(quotient) * 10**places
    units = round(scaled) if half_even else math.floor(scaled + Fraction(1, 2))
    return (units if quotient > 0 else -units) / 10**places


@pytest.mark.parametrize("half_even", [False, True])
def test_decimal_ratios_match_exact_rounding(spark, half_even):
    pairs = [
        (Decimal(cents) / 100, count)
        for cents in range(-210, 211)
        for count in (-8, 1, 2, 3, 4, 200)
    ]
    pairs += [
        (Decimal("10050000000000000.00") + Decimal(delta) / 100, 10**16)
        for delta in (-1, 0, 1)
    ]
    df = create_local_df(spark, pairs, "amount decimal(28, 2), n long")
    rounded = collect_tuples(
        df.select(ratios.rounded_ratio("amount", "n", 2, half_even=half_even))
    )
    assert rounded == [
        (round_exactly(Fraction(amount) / n, 2, half_even),) for amount, n in pairs
    ]


@pytest.mark.parametrize("half_even", [False, True])
@pytest.mark.parametrize("places", [1, 2])
def test_count_rates_match_exact_rounding(spark, places, half_even):
    pairs = [
        (count, total)
        for count in range(-60, 260)
        for total in (-16, 3, 16, 800, 2000, 20000, 10**7)
    ]
    pairs += [(10**10 + 5 * 10**6 + delta, 10**10) for delta in (-1, 0, 1)]
    rate_sql = ratios.row_rate_sql("part", "whole", places, half_even=half_even)
    rounded = collect_tuples(
        create_local_df(spark, pairs, "part long, whole long").selectExpr(rate_sql)
    )
    expected = [
        (round_exactly(Fraction(100 * count, total), places, half_even),)
        for count, total in pairs
    ]
    assert repr(rounded) == repr(expected)


def test_zero_divisor_or_null_operand_returns_null(spark):
    df = create_local_df(
        spark, [(1, 0), (0, 0), (1, None), (None, 1)], "a long, b long"
    )
    quotients = [
        ratios.ratio("a", "b"),
        ratios.percent_change("a", "b"),
        expr(ratios.row_rate_sql("a", "b", 1)),
    ]
    assert set(collect_tuples(df.select(*quotients))) == {(None, None, None)}


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            DATE,
            {
                "7-5-2030": date(2030, 5, 7),
                " 07-05-2030 ": date(2030, 5, 7),
                "29-2-2024": date(2024, 2, 29),
            },
            [
                "31-02-2030",
                "2030-05-07",
                "7-5-30",
                "7/5/2030",
                "7-5-2030 9:00",
                "7-5-2030\n",
                "1-1-0000",
                "",
            ],
        ),
        (
            WHOLE,
            {"12": 12, " -7 ": -7, "007": 7},
            ["1,5", "1.000", "+4", "1e3", "1 2", "\t1", "9" * 19],
        ),
        (
            REAL,
            {"1,5": 1.5, "-0.25": -0.25, "4,": 4.0, "1.234": 1.234},
            ["1.234,56", ",5", "1e3", "NaN", "-"],
        ),
    ],
)
def test_parse_converts_valid_text_and_returns_null_for_invalid_text(
    spark, data_type, readable, unreadable
):
    df = create_local_df(
        spark, [(text,) for text in [*readable, *unreadable]], "text string"
    )
    assert dict(
        collect_tuples(df.select("text", parse("text", data_type)))
    ) == readable | dict.fromkeys(unreadable)


FIELDS = st.lists(st.text(' a;,"\\|', max_size=4), min_size=1, max_size=5)
LINES = st.tuples(
    FIELDS, st.sampled_from(";,|"), st.booleans(), st.lists(st.booleans(), max_size=5)
)


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=["large_base_example"],
)
@given(st.lists(LINES, min_size=60, max_size=60))
def test_csv_lines_round_trip(spark, cases):
    rows = [
        (format_csv_line(fields, sep, quote_all), sep, field_mask)
        for fields, sep, quote_all, field_mask in cases
    ]
    line, sep = col("line"), col("sep")
    parsed_df = create_local_df(
        spark, rows, "line string, sep string, checked array<boolean>"
    ).select(
        transform(csv_lines.csv_fields(line, sep), csv_lines.undouble_quotes),
        csv_lines.field_count(line, sep),
        rlike(line, csv_lines.blank_line_pattern(col("checked"), sep)),
    )
    assert collect_tuples(parsed_df) == [
        (
            fields,
            len(fields),
            not any(field.strip(" ") for field in compress(fields, field_mask)),
        )
        for fields, _, _, field_mask in cases
    ]


def test_csv_parser_handles_unbalanced_quotes_and_long_fields(spark):
    long_text = 'ab"' * 50_000
    df = create_local_df(
        spark,
        [(format_csv_line([long_text, "x"], ";"),), ('a"b;"c',), ('"',)],
        "line string",
    )
    fields = transform(
        csv_lines.csv_fields(col("line"), lit(";")), csv_lines.undouble_quotes
    )
    assert collect_tuples(df.select(fields)) == [
        ([long_text, "x"],),
        (['a"b', '"c'],),
        (['"'],),
    ]


def test_numbers_use_dutch_locale_formatting(spark):
    df = create_local_df(
        spark, [(1234567.5,), (2.5,), (23.0,), (-5.25,), (-0.04,), (None,)], "n double"
    )
    formatted_df = df.select(
        display.euro_text(col("n")), display.format_percent_change(bround("n", 1))
    )
    assert collect_tuples(formatted_df) == [
        ("€ 1.234.568", "+1.234.567,5%"),
        ("€ 2", "+2,5%"),
        ("€ 23", "+23%"),
        ("€ -5", "-5,2%"),
        ("€ 0", "+0%"),
        (None, None),
    ]


@pytest.mark.parametrize("rows_per_range", [1, 50, 10**6])
def test_numbers_rows_across_ranges_with_skewed_sort_key(spark, rows_per_range):
    rng = random.Random(1)
    rows = [
        (rng.choice([0, 0, None, rng.randrange(500)]), row_id)
        for row_id in range(20_000)
    ]
    repartitioned_df = create_local_df(spark, rows, "score long, id long").repartition(
        5
    )
    numbered_df = number_rows(
        repartitioned_df, "score IS NULL, -score, id", rows_per_range
    ).select("position", "id")
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, -(row[0] or 0), row[1]))
    assert sorted(collect_tuples(numbered_df)) == [
        (position, row[1]) for position, row in enumerate(sorted_rows, start=1)
    ]


def test_combine_single_rows_returns_nulls_for_empty_input(spark):
    assert collect_tuples(
        combine_single_rows(spark.range(5, 6), spark.range(0).toDF("other"))
    ) == [(5, None)]


def test_run_sql_does_not_unpersist_input(spark):
    df = spark.range(3)
    with persisted(df):
        assert collect_tuples(run_sql("SELECT sum(id) FROM {rows}", rows=df)) == [(3,)]
        assert df.storageLevel.useMemory


def test_periods_are_validated():
    june = Period(date(2025, 6, 1), date(2025, 6, 30))
    assert (june.days, Period.looking_back(june.end).days) == (30, 31)
    with pytest.raises(ValueError, match="before it starts"):
        Period(june.end, june.start)
    with pytest.raises(ValueError, match="must start later"):
        Pilot(june, Period(june.end, date(2025, 7, 30)))
