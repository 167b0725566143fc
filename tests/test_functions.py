"""Tests for the shared column expressions, using hand-computed expected values."""

import datetime as dt
import math

import pytest

from marketlake.functions import geo, numbers, status, text, times
from marketlake.operators.frames import create_local_df
from tests.compare import collect_sorted_rows
from tests.markets import parse_timestamp


@pytest.fixture
def check(spark):
    """Assert that a column function maps each key of `cases` to its value. All inputs share one data type."""

    def assert_cases(func, data_type: str, cases: dict) -> None:
        inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
        column_names = [f"argument_{position}" for position in range(len(inputs[0]))]
        schema = ", ".join(["n int", *(f"{name} {data_type}" for name in column_names)])
        df = create_local_df(
            spark, [(n, *values) for n, values in enumerate(inputs)], schema
        )
        assert dict(collect_sorted_rows(df.select("n", func(*column_names)))) == dict(
            enumerate(cases.values())
        )

    return assert_cases


def test_status_matching_ignores_case_but_not_whitespace(check):
    check(
        status.is_delivered,
        "string",
        {"DELIVERED": True, "delivered ": False, None: None},
    )
    check(
        status.is_standing,
        "string",
        {"shipped": True, "": True, "Cancel_requested": False, None: None},
    )


def test_text_normalization_only_strips_accents_lowercases_and_trims(check):
    check(
        text.folded,
        "string",
        {" SÃO  Zé ": "sao  ze", "São-x": "sao-x", " ́": None, None: None},
    )


def test_tokenization_extracts_unicode_normalized_letter_sequences(check):
    check(
        text.words,
        "string",
        {"Ótimo, 2x não😀é": ["ótimo", "x", "não", "é"], "1 + 1": [], None: None},
    )


def test_zip_prefix_is_zero_padded(check):
    check(
        text.zip_prefix,
        "string",
        {"1037": "01037", "01037": "01037", "123456": None, "7\n": None, "": None},
    )


def test_ratio_returns_null_on_division_by_zero(check):
    check(numbers.ratio, "int", {(1, 4): 0.25, (1, 0): None, (None, 2): None})


def test_time_functions_ignore_daylight_saving(check):
    before = parse_timestamp("2023-03-11 23:30:00")
    after = parse_timestamp("2023-03-12 03:15:00")
    check(
        times.hours_between,
        "timestamp_ntz",
        {(before, after): 3.75, (after, before): -3.75},
    )
    check(
        times.calendar_days, "timestamp_ntz", {(before, after): 1, (before, None): None}
    )
    check(
        times.week_of,
        "timestamp_ntz",
        {
            after: dt.date(2023, 3, 6),
            parse_timestamp("2023-03-13"): dt.date(2023, 3, 13),
        },
    )


def test_great_circle_distance_from_identical_to_antipodal_points(check):
    half_circumference = math.pi * geo.EARTH_RADIUS_KM
    distances = {
        (1.5, 2.5, 1.5, 2.5): 0,
        (0.0, 0.0, 90.0, 7.0): half_circumference / 2,
        (12.0, -94.0, -12.0, 86.0): half_circumference,
    }
    check(
        geo.great_circle_km,
        "double",
        {coords: pytest.approx(km) for coords, km in distances.items()},
    )
