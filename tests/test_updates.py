"""Tests for appends and merges, including reruns. All test data is synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import count

from retail_marts.functions.frames import create_local_df
from retail_marts.operators.coupons import coupon_performance
from retail_marts.operators.merging import repeat_rows
from retail_marts.plans.marts import read_conformed
from tests.support import assert_same_rows, stop, collect_tuples


def test_repeat_rows_expands_large_counts_in_chunks(spark):
    repeated_df = repeat_rows(
        create_local_df(spark, [("a", 1), ("b", 10), ("c", 25)], "name string, n long"),
        "n",
        10,
    )
    assert_same_rows(
        repeated_df.groupBy(*repeated_df.columns).agg(count("*")),
        [("a", 1), ("b", 10), ("c", 25)],
    )
