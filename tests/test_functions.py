"""Tests comparing column functions with Python's string, datetime and decimal operations."""

import calendar
import itertools
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermart.business import PRICE_BANDS
from ordermart.functions.money import exact, round_money, rounded_mean, multiply_exact
from ordermart.functions.text import fold, title_case
from ordermart.functions.times import (
    elapsed_days,
    hour_start,
    month_name,
    parse_time,
    normalize_timestamp_text,
)
from ordermart.functions.values import Bands, is_null_or_not_in
from tests.support import frame, collect_rows

few_examples = settings(max_examples=10, deadline=None, derandomize=True, database=None)
whole_second_datetimes = st.datetimes().map(
    lambda timestamp: timestamp.replace(microsecond=0)
)


def apply(spark, dtype, values, column_fn):
    return [
        value
        for (value,) in collect_rows(
            frame(spark, f"x {dtype}", zip(values)).select(column_fn("x"))
        )
    ]


@few_examples
@given(st.lists(st.text("abZ éÇ\u0301'-_2\tжЖ中🙂"), min_size=30))
def test_title_case_capitalises_each_run_of_letters(spark, texts):
    def reference_title_case(text):
        return "".join(
            "".join(run).capitalize() for _, run in itertools.groupby(text, str.isalpha)
        )

    assert apply(spark, "string", texts, title_case) == [
        reference_title_case(text) for text in texts
    ]


def test_title_case_preserves_nulls_and_spaces_with_or_without_fast_path(spark):
    texts = ["shipped", " shipped  ", "in_transit", "vila d'água-sul 2b", "", None]
    expected = ["Shipped", " Shipped  ", "In_Transit", "Vila D'Água-Sul 2B", "", None]
    assert apply(spark, "string", texts, title_case) == expected
    assert (
        apply(
            spark,
            "string",
            texts,
            lambda text: title_case(text, usual=["shipped", "in_transit"]),
        )
        == expected
    )


def test_fold_normalizes_case_accents_and_spaces(spark):
    texts = ["  São   PAULO ", "Sa\u0303o Paulo", "Łódź", "", None]
    assert apply(spark, "string", texts, fold) == [
        "sao paulo",
        "sao paulo",
        "łodz",
        "",
        None,
    ]


def test_parse_time_returns_null_for_invalid_timestamps_and_other_formats(spark):
    invalid_timestamps = [
        None,
        "",
        "2017",
        "2017-01-02",
        "2017-01-02 03:04",
        "2017-1-2 3:04:05",
        "2017-01-02T03:04:05",
        "2017-01-02 03:04:05Z",
        "2017-01-02 03:04:05.5",
        " 2017-01-02 03:04:05",
        "2017-01-02 03:04:05\n",
        "2017-02-29 00:00:00",
        "2017-01-02 24:00:00",
        "2016-12-31 23:59:60",
        "0000-01-01 00:00:00",
        "２０１７-01-02 03:04:05",
    ]
    assert apply(spark, "string", invalid_timestamps, parse_time) == [None] * len(
        invalid_timestamps
    )


@few_examples
@given(st.lists(st.tuples(whole_second_datetimes, whole_second_datetimes), min_size=30))
def test_parse_time_and_elapsed_days_support_any_year(spark, pairs):
    df = frame(
        spark, "a string, b string", [(str(start), str(end)) for start, end in pairs]
    )
    result_df = df.select(
        parse_time("a"), elapsed_days(parse_time("a"), parse_time("b"))
    )
    assert collect_rows(result_df) == [
        (start, (end - start).days) for start, end in pairs
    ]


def test_normalize_timestamp_text_rewrites_only_valid_pattern_matches(spark):
    texts = [
        "15/10/2017 00:30",
        "30/02/2017 00:30",
        "2017-01-02 03:04:05",
        'a "b"',
        "",
        None,
    ]
    normalized = apply(
        spark,
        "string",
        texts,
        lambda text: normalize_timestamp_text(text, "dd/MM/yyyy HH:mm"),
    )
    assert normalized == ["2017-10-15 00:30:00", *texts[1:]]


def test_time_functions_ignore_dst_transitions(spark):
    dst_gap_time = datetime(2017, 10, 15, 0, 30)
    assert apply(spark, "timestamp_ntz", [dst_gap_time], hour_start) == [
        datetime(2017, 10, 15)
    ]
    noon = datetime(2017, 10, 14, 12)
    intervals_df = frame(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(noon, noon + timedelta(hours=n)) for n in (24, 23, -1)],
    )
    assert collect_rows(intervals_df.select(elapsed_days("a", "b"))) == [
        (1,),
        (0,),
        (-1,),
    ]


def test_month_name_returns_full_names(spark):
    assert apply(spark, "int", [*range(1, 13), None], month_name) == [
        *calendar.month_name[1:],
        None,
    ]


def test_band_bounds_are_inclusive_and_null_defaults_to_top_band(spark):
    prices = [-1.0, 50.0, 50.01, 200.0, 500.0, 500.01, None]
    labels = [
        "Budget",
        "Budget",
        "Mid-Range",
        "Mid-Range",
        "Premium",
        "Luxury",
        "Luxury",
    ]
    assert apply(spark, "double", prices, PRICE_BANDS.label) == labels
    assert apply(
        spark,
        "double",
        [None, 2.0],
        Bands({"low": 1}, top="high", missing="none").label,
    ) == ["none", "high"]


def test_is_null_or_not_in_flags_null_and_unlisted_values(spark):
    assert apply(
        spark, "string", ["a", "A", None], lambda value: is_null_or_not_in(value, ["a"])
    ) == [False, True, True]


@few_examples
@given(st.lists(st.decimals(-(10**11), 10**11, places=3), min_size=30))
def test_decimal_conversion_preserves_amounts(spark, amounts):
    doubles = [float(amount) for amount in amounts]
    assert apply(spark, "double", doubles, exact) == amounts
    total = float(sum(amounts).quantize(Decimal("0.01"), ROUND_HALF_UP))
    assert apply(
        spark, "double", doubles, lambda amount: round_money(F.sum(exact(amount)))
    ) == [total]


def test_rounded_mean_rounds_half_away_from_zero_without_double_rounding(spark):
    cases = [
        (2.01, 2),
        (-2.01, 2),
        (49999999.99, 10**10),
        (0.0, 3),
        (None, 0),
        (1.0, 0),
    ]
    means_df = frame(spark, "total double, n bigint", cases).select(
        rounded_mean(exact("total"), "n")
    )
    assert collect_rows(means_df) == [
        (1.01,),
        (-1.01,),
        (0.0,),
        (0.0,),
        (None,),
        (None,),
    ]


def test_money_arithmetic_is_exact_across_magnitudes(spark):
    amounts = [0.0049996, -0.004999999999, 0.005, 1.234567890123, 1e17, -1e20]
    cases = list(itertools.product(amounts, [0, 1, 3, 9999]))
    total = multiply_exact(exact("amount"), "n")
    result_df = frame(spark, "amount double, n bigint", cases).select(
        total, round_money(total), rounded_mean(total, F.lit(7))
    )
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        expected_totals = [Decimal(repr(amount)) * count for amount, count in cases]
        assert collect_rows(result_df) == [
            (total, float(round(total, 2)), float(round(total / 7, 2)))
            for total in expected_totals
        ]
