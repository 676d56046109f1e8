"""Tests for month arithmetic, monetary amount and timestamp helpers."""

from datetime import date, datetime
from decimal import Decimal

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tillcast.functions import amounts, months


def timestamp_literal(text):
    return F.lit(text).cast("timestamp_ntz")


@settings(database=None, deadline=None)
@given(st.dates(date(1100, 1, 1), date(9000, 1, 1)), st.integers(-600, 600))
def test_shift_month_matches_pandas(day, shift):
    assert months.shift_month(f"{day:%Y-%m}", shift) == str(
        pd.Period(f"{day:%Y-%m}", "M") + shift
    )


@pytest.mark.parametrize(
    "text", ["2011-13", "2011-00", "2011-1", "2011-12-01", "2011-12\n", ""]
)
def test_rejects_malformed_months(text):
    with pytest.raises(ValueError, match="yyyy-MM"):
        months.month_number(text)


def test_calendar_columns_ignore_the_session_time_zone(spread_out):
    dst_gap_ts = timestamp_literal("2011-10-16 00:30:00")
    year_end_ts = timestamp_literal("2011-12-31 23:59:59.999999")
    result_df = spread_out.range(1).select(
        months.month_key(year_end_ts),
        months.month_at(months.month_index(year_end_ts)),
        months.month_diff(timestamp_literal("2012-01-01 00:00:00"), year_end_ts),
        months.day_of_next_month(year_end_ts, 8),
        months.elapsed_days(
            timestamp_literal("2011-11-30 10:00:00"), months.month_start("2011-12")
        ),
        months.elapsed_days(dst_gap_ts, timestamp_literal("2011-10-17 00:30:00")),
    )
    assert tuple(result_df.first()) == (
        "2011-12",
        date(2011, 12, 1),
        1,
        datetime(2012, 1, 8),
        0,
        1,
    )


def test_decimal_sum_equal_to_threshold_is_not_flagged(spark):
    total = amounts.net_sum(F.lit(Decimal("0.10")))
    result_df = spark.range(3000).agg(
        total, amounts.threshold_flag(total, 300), amounts.threshold_flag(total, 299.99)
    )
    assert tuple(result_df.first()) == (Decimal("300.00"), 0, 1)


def test_ratio_integer_divide_and_segment_code(spark):
    result_df = spark.range(1).select(
        amounts.ratio(F.lit(1), "id"),
        amounts.integer_divide(F.lit(2**62 + 3), F.lit(2)),
        amounts.segment_code(F.lit(5), F.lit(3), F.lit(1)),
    )
    assert tuple(result_df.first()) == (None, 2**61 + 1, "531")
