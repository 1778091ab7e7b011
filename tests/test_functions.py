"""Boundary tests for column expressions. The unparseable values are synthetic."""

import hashlib
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from loanlens import Settings
from loanlens.functions import dates, numbers, parsing
from loanlens.functions.columns import surrogate_key
from loanlens.functions.credit import dpd_bucket, expected_loss


@pytest.fixture
def check_mapping(spark):
    """Assert that an expression over the column `x` maps each key to its value."""

    def check(expression, expected):
        df = spark.createDataFrame(pa.table({"x": list(expected)})).select(
            "x", expression
        )
        assert dict(map(tuple, df.collect())) == expected

    return check


@pytest.fixture
def value_of(spark):
    return lambda expression: spark.range(1).select(expression).first()[0]


def make_unparseable_cases(*values):
    return dict.fromkeys([None, "", " ", "n/a", *values])


def test_parse_date_accepts_only_valid_full_iso_dates(check_mapping):
    invalid = make_unparseable_cases(
        "2023-02-29", "2024", "2024-1-5", "2024-01-05T", "\t2024-01-05", "0000-01-01"
    )
    check_mapping(
        parsing.parse_date("x"), {" 2024-02-29  ": date(2024, 2, 29), **invalid}
    )


def test_parse_money_rounds_half_away_from_zero(check_mapping):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        " +7 ": "7",
        "0" * 50 + "1." + "4" * 50: "1.44",
    }
    invalid = make_unparseable_cases(
        "1e3", ".5", "5.", "1,250.00", "$75", "٣", "5\n", "9999999999.995", "NaN"
    )
    check_mapping(
        parsing.parse_money("x"),
        {**{k: Decimal(v) for k, v in valid.items()}, **invalid},
    )


def test_parse_int_rejects_decimals_and_overflow(check_mapping):
    valid = {"-0": 0, " +30": 30, "2147483647": 2**31 - 1}
    check_mapping(
        parsing.parse_int("x"),
        {**valid, **make_unparseable_cases("30+", "1.0", "2147483648")},
    )


def test_parse_flag_is_case_insensitive(check_mapping):
    valid = {"TRUE": True, " y ": True, "1": True, "No": False, "f": False}
    check_mapping(
        parsing.parse_flag("x"), {**valid, **make_unparseable_cases("2", "\ttrue")}
    )


def test_dpd_bucket_upper_bounds_are_inclusive(check_mapping):
    bucket_days = {
        "unknown": [None, -1],
        "current": [0],
        "dpd_1_30": [1, 30],
        "dpd_31_60": [31, 60],
        "dpd_61_90": [61, 90],
        "dpd_91_180": [91, 180],
        "charge_off": [181],
    }
    check_mapping(
        dpd_bucket("x"),
        {dpd: bucket for bucket in bucket_days for dpd in bucket_days[bucket]},
    )


def test_dpd_bucket_keeps_labels_with_custom_thresholds(check_mapping):
    check_mapping(
        dpd_bucket("x", Settings(dpd_90_edge=95)), {95: "dpd_61_90", 96: "dpd_91_180"}
    )


def test_expected_loss_uses_decimal_rounding(check_mapping):
    losses = {
        Decimal("0.10"): Decimal("0.09"),
        Decimal("-0.10"): Decimal("-0.09"),
        None: None,
    }
    check_mapping(expected_loss("x"), losses)


def test_safe_divide_returns_default_only_for_zero_or_null_denominator(check_mapping):
    check_mapping(numbers.safe_divide(lit(3), "x"), {4: 0.75, 0: 0.0, None: 0.0})
    check_mapping(numbers.safe_divide(lit(3), "x", default=None), {0: None})
    check_mapping(numbers.safe_divide("x", lit(4)), {1: 0.25, None: None})


def test_percent_rounds_half_up(check_mapping):
    rate = numbers.percent(lit(201), "x", "decimal(5,2)")
    check_mapping(rate, {20000: Decimal("1.01"), 20001: Decimal("1.00"), 0: None})


def test_floor_divide_rounds_down_and_ceil_divide_rounds_up(check_mapping):
    check_mapping(
        numbers.floor_divide(col("x"), 10), {-1: -1, 19: 1, 2**62: 2**62 // 10}
    )
    check_mapping(numbers.ceil_divide(col("x"), 10), {0: 0, 10: 1, 11: 2})


def test_calendar_months_between_counts_month_boundaries(check_mapping):
    months_since_jan_31 = dates.calendar_months_between(lit(date(2024, 1, 31)), "x")
    check_mapping(
        months_since_jan_31, {date(2024, 2, 1): 1, date(2023, 12, 31): -1, None: None}
    )


def test_month_index_round_trips_to_month_start(check_mapping):
    month_starts = {
        date(2024, 12, 31): date(2024, 12, 1),
        date(2025, 1, 1): date(2025, 1, 1),
    }
    check_mapping(dates.month_from_index(dates.month_index("x")), month_starts)


def test_epoch_micros_ignores_session_time_zone(spark, set_conf):
    set_conf("spark.sql.session.timeZone", "America/Toronto")
    dst_gap_df = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-10 02:30:00.000001' AS x")
    assert dst_gap_df.select(dates.epoch_micros("x")).first()[0] == 1710037800_000001


def test_surrogate_key_hashes_all_parts_and_propagates_nulls(value_of):
    key = surrogate_key(lit("Ä"), lit(date(2024, 1, 1)))
    assert value_of(key) == hashlib.md5("Ä|2024-01-01".encode()).hexdigest()
    assert value_of(surrogate_key(lit("A"), lit(None))) is None
