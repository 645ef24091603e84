"""Tests for column functions, covering boundary values and parity with the Python standard library."""

import csv
import io
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from math import nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, lit, struct, transform

from millrace.functions import (
    categories,
    clock,
    delimited,
    genres,
    geo,
    logtext,
    parsing,
)
from tests.building import evaluate

EPOCH = datetime(1970, 1, 1)

few_examples_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def assert_maps_to_expected(
    spark, column_fn, expected: dict, input_type: str = "string"
) -> None:
    assert (
        dict(zip(expected, evaluate(spark, column_fn, expected, input_type)))
        == expected
    )


def to_epoch_seconds(*parts: int) -> int:
    return (datetime(*parts) - EPOCH) // timedelta(seconds=1)


def test_parse_integer_accepts_only_sign_digits_and_surrounding_spaces(spark):
    invalid_cases = dict.fromkeys(
        ["", " ", "5.0", "1e1", "- 6", "\t6", "6\n", "٦", "2147483648", None]
    )
    valid_cases = {" -06 ": -6, "+01": 1, "-2147483648": -(2**31)}
    assert_maps_to_expected(
        spark,
        lambda text: parsing.parse_integer(text, "int"),
        valid_cases | invalid_cases,
    )


def test_number_parsing_accepts_decimal_point_and_exponent(spark):
    invalid_cases = dict.fromkeys(
        ["", ".", "e1", "NaN", "Infinity", "1d", "0x1p3", "$12.50", "1,260", None]
    )
    assert_maps_to_expected(
        spark,
        parsing.number,
        {" 1.5 ": 1.5, "-.5": -0.5, "5.": 5.0, "+1E-2": 0.01} | invalid_cases,
    )


@pytest.mark.parametrize(
    ("read", "python_format"),
    [
        (lambda text: clock.parse_epoch_seconds(text, clock.COMPACT), "%Y%m%d%H%M%S"),
        (
            lambda text: clock.parse_epoch_seconds(text, clock.TWELVE_HOUR),
            "%m/%d/%Y %I:%M:%S %p",
        ),
        (logtext.event_seconds, "%y%m%d %H%M%S"),
    ],
)
@few_examples_settings
@given(
    times=st.lists(
        st.datetimes(datetime(2000, 1, 1), datetime(2099, 12, 31)),
        min_size=40,
        max_size=40,
    )
)
def test_formatted_timestamps_round_trip(spark, read, python_format, times):
    actual = evaluate(spark, read, [time.strftime(python_format) for time in times])
    assert actual == [to_epoch_seconds(*time.timetuple()[:6]) for time in times]


def test_timestamp_parsing_requires_valid_datetime_in_exact_format(spark):
    out_of_range = [
        "20230229120000",
        "20240431120000",
        "20241301120000",
        "20240100120000",
        "20240101240000",
    ]
    malformed = [
        "20240101126000",
        "20240101120060",
        "2024010112000",
        "202401011200000",
        " 20240101120000",
        "",
        None,
    ]
    valid_cases = {
        "20240229235959": to_epoch_seconds(2024, 2, 29, 23, 59, 59),
        "20240310023000": to_epoch_seconds(2024, 3, 10, 2, 30),
    }
    expected = valid_cases | dict.fromkeys(out_of_range + malformed)
    assert_maps_to_expected(
        spark, lambda text: clock.parse_epoch_seconds(text, clock.COMPACT), expected
    )


def test_parses_twelve_hour_timestamps(spark):
    hours = {"12:15:00 AM": 0, "01:00:00 am": 1, "12:15:00 PM": 12, "11:59:59 pM": 23}
    hours |= dict.fromkeys(
        ["00:15:00 AM", "13:00:00 PM", "1:00:00 PM", "01:00:00", "01:00:00 XM"]
    )
    expected = {f"06/15/2024 {time}": hour for time, hour in hours.items()}
    assert_maps_to_expected(
        spark,
        lambda text: clock.hour_of_day(
            clock.parse_epoch_seconds(text, clock.TWELVE_HOUR)
        ),
        expected,
    )


def test_date_parts_use_utc_before_and_after_epoch(spark):
    def extract_date_parts(epoch_seconds):
        return struct(
            *(
                extract(epoch_seconds)
                for extract in (clock.calendar_date, clock.hour_of_day, clock.day_index)
            )
        )

    monday = to_epoch_seconds(2024, 2, 26)
    assert_maps_to_expected(
        spark,
        extract_date_parts,
        {-1: (date(1969, 12, 31), 23, 3), monday: (date(2024, 2, 26), 0, 1)},
        "bigint",
    )
    assert_maps_to_expected(
        spark, clock.clock_text, {-1: "1969-12-31 23:59:59", None: None}, "bigint"
    )


def test_coordinates_round_half_away_from_zero_without_negative_zero(spark):
    raw_coordinates = [
        "-87.65",
        "87.65",
        "-87.64999999999999999",
        "-0.03",
        "-1e-9999",
        " 3.55e1 ",
        "1e50",
        "west",
        None,
    ]
    actual = evaluate(spark, geo.grid_coordinate, raw_coordinates)
    assert list(map(repr, actual)) == [
        "-87.7",
        "87.7",
        "-87.6",
        "0.0",
        "0.0",
        "35.5",
        "1e+50",
        "None",
        "None",
    ]


@few_examples_settings
@given(
    values=st.lists(
        st.decimals(-180, 180, places=2) | st.decimals(-180, 180, places=17),
        min_size=40,
        max_size=40,
    )
)
def test_coordinate_rounding_matches_python_decimal(spark, values):
    expected = [
        float(value.quantize(Decimal("0.1"), ROUND_HALF_UP)) for value in values
    ]
    assert evaluate(spark, geo.grid_coordinate, map(str, values)) == expected


def test_location_labels_have_one_decimal_place(spark):
    expected = {-91.3: "(-91.3, 36.0)", 12345678.9: "(12345678.9, 36.0)", None: None}
    assert_maps_to_expected(
        spark,
        lambda longitude: geo.location_label(longitude, lit(36.0)),
        expected,
        "double",
    )


def test_time_of_day_period_boundaries(spark):
    expected = {4: 4, 5: 1, 11: 1, 12: 2, 16: 2, 17: 3, 21: 3, 22: 4, None: 4}
    assert_maps_to_expected(spark, categories.period_index, expected, "int")


def test_rating_band_boundaries(spark):
    expected_bands = {
        0.5: "Low",
        2.5: "Low",
        3.0: "Medium",
        4.5: "Medium",
        4.75: "High",
        10.0: "High",
    }
    assert_maps_to_expected(
        spark,
        categories.rating_band,
        expected_bands | dict.fromkeys([0.49, 2.75, nan, None], "Unknown"),
        "double",
    )


def test_half_year_and_rater_class_boundaries(spark):
    assert_maps_to_expected(
        spark,
        categories.half_year,
        {6: "Early Year", 7: "Late Year", None: "Late Year"},
        "int",
    )
    assert_maps_to_expected(
        spark,
        categories.rater_class,
        {50: "Infrequent Rater", 51: "Frequent Rater"},
        "int",
    )


def test_bins_include_lower_bound_and_exclude_upper_bound(spark):
    expected = {
        -0.1: None,
        0.0: 0,
        9.999999999999998: 0,
        10.0: 10,
        99.9: 90,
        100.0: None,
        nan: None,
    }
    assert_maps_to_expected(
        spark, lambda miles: categories.bin_start(miles, 10, 100), expected, "double"
    )


def test_genres_must_match_exactly(spark):
    raw_genres = "War|Drama|War|drama| Crime||Large-Format"
    assert_maps_to_expected(
        spark,
        genres.genre_mentions,
        {raw_genres: ["War", "Drama", "War"], "": [], None: None},
    )
    assert_maps_to_expected(
        spark, genres.distinct_genres, {raw_genres: ["War", "Drama"]}
    )


def test_genre_bitmask_uses_distinct_bit_per_genre(spark):
    def build_genre_flags(raw_genres):
        bitmask = genres.encode_genre_bitmask(raw_genres)
        return array(*(genres.has_genre(bitmask, genre) for genre in genres.GENRES))

    assert_maps_to_expected(
        spark,
        build_genre_flags,
        {
            f"{name}|{name}": [name == other for other in genres.GENRES]
            for name in genres.GENRES
        },
    )


def fields(line):
    return transform(delimited.split_fields(line), delimited.field_text)


@few_examples_settings
@given(
    records=st.lists(
        st.lists(st.text('a é,"\\', max_size=5), min_size=2, max_size=4),
        min_size=30,
        max_size=30,
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_fields_round_trip(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    expected = [[value or None for value in record] for record in records]
    assert evaluate(spark, fields, buffer.getvalue().splitlines()) == expected


def test_unclosed_quote_returns_null_regardless_of_line_length(spark):
    long_escaped_field = 'a""' * 50_000
    assert_maps_to_expected(
        spark,
        fields,
        {
            '1,"a': None,
            '"': None,
            f'1,"{long_escaped_field}': None,
            f'1,"{long_escaped_field}"': ["1", 'a"' * 50_000],
        },
    )


def test_log_field_extractors_return_first_match(spark):
    extractor_names = (
        "event_seconds",
        "log_level",
        "component",
        "block_id",
        "source",
        "hostname",
        "block_size",
    )
    # Synthetic log lines; all but the first are deliberately malformed.
    valid_line = "250331 180000 7 WARN a.DataNode$X: blk_-1 blk_2 size 3 size 4 /10.0.0.1:80 /10.0.0.2:80"
    expected = {
        valid_line: (
            to_epoch_seconds(2025, 3, 31, 18),
            "WARN",
            "a.DataNode$X",
            "blk_-1",
            "/10.0.0.1:80",
            "10.0.0.1",
            3,
        ),
        "991231\t2359599": (
            to_epoch_seconds(2099, 12, 31, 23, 59, 59),
            "",
            "",
            "",
            "",
            "",
            None,
        ),
        f" 250331 180000 /10.0.0.1 size {2**63}": (None, "", "", "", "", "", None),
        "": (None, "", "", "", "", "", None),
    }
    assert_maps_to_expected(
        spark,
        lambda line: struct(
            *(getattr(logtext, name)(line) for name in extractor_names)
        ),
        expected,
    )


def test_log_level_is_extracted_after_long_numeric_prefix(spark):
    assert evaluate(spark, logtext.log_level, ["9" * 500_000 + "x1 2 3 WARN"]) == [
        "WARN"
    ]
