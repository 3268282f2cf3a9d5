"""Tests for column expressions on hand-picked values. Malformed inputs are synthetic."""

import datetime

from pyspark.sql.functions import array_size, col, struct

from shoalmark.functions import json_records
from shoalmark.functions.dates import event_period, parse_day
from shoalmark.functions.labels import (
    BasinBox,
    common_name,
    life_stage_label,
    normalized_name,
    ocean_basin,
)
from shoalmark.functions.numbers import parse_number

day = datetime.date.fromisoformat


def assert_maps(spark, column_fn, expected: dict) -> None:
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(input_df.select("text", column_fn("text")).collect()) == expected


def test_parse_day_accepts_only_valid_calendar_dates(spark):
    valid_dates = {
        text: day("2020-01-05") for text in ("2020-01-05", "2020-1-5", "  2020-01-05 ")
    }
    boundary_dates = {
        text: day(text) for text in ("0001-01-01", "1582-10-10", "9999-12-31")
    }
    invalid = [
        "2020-01-05T10:30:00Z",
        "2020-01-05/2020-01-09",
        "2020-01",
        "2021-02-29",
        "0000-01-01",
        "2020-01-05\n",
    ]
    assert_maps(
        spark,
        parse_day,
        {**valid_dates, **boundary_dates, **dict.fromkeys([*invalid, "", None])},
    )


def test_event_period_returns_type_and_date_bounds(spark):
    expected = {
        "2020-1-5": ("day", day("2020-01-05"), day("2020-01-05")),
        "2020-12-31T23:30:00-05:00": (
            "timestamp",
            day("2020-12-31"),
            day("2020-12-31"),
        ),
        "2020-01-05/2020-02-01": ("range", day("2020-01-05"), day("2020-02-01")),
        " 2020-02 ": ("month", day("2020-02-01"), day("2020-02-29")),
        "9999": ("year", day("9999-01-01"), day("9999-12-31")),
        "2020-02-01/2020-01-05": ("invalid", None, None),
        " ": ("missing", None, None),
    }
    assert_maps(spark, event_period, expected)


def test_parse_number_accepts_only_finite_decimals(spark):
    numbers = {"2.5": 2.5, " -2.5 ": -2.5, "1e1": 10.0, "7": 7.0, ".5": 0.5}
    assert_maps(
        spark,
        parse_number,
        {
            **numbers,
            **dict.fromkeys(["deep", "3,5", "NaN", "1e999", "1d", "0x1p3", ""]),
        },
    )


def test_ocean_basin_uses_first_match_on_shared_boundary(spark):
    points_by_basin = {
        "North Pacific": [(-180, 0), (-100, -40)],
        "North Atlantic": [(-99.5, 0), (-60, 10)],
        "South Atlantic": [(-80, -0.5), (-60, -10), (-59.5, 50), (20, 35)],
        "Indian Ocean": [(20.5, 35), (147, 35)],
        "South Pacific": [(147.5, 35), (180, 90)],
        "Other": [(180.5, 0)],
    }
    data = [
        (basin, float(lon), float(lat))
        for basin, points in points_by_basin.items()
        for lon, lat in points
    ]
    points = spark.createDataFrame(
        data, "expected string, longitude double, latitude double"
    )
    assert points.filter(ocean_basin() != col("expected")).collect() == []
    assert (
        points.filter(
            ocean_basin(boxes=[BasinBox("Arctic", -180, 180, min_lat=66)]) == "Arctic"
        ).count()
        == 1
    )


def test_common_name_uses_first_matching_pattern(spark):
    name_variants = [
        "CHELONIA MYDAS",
        "Chelonia mydas agassizii",
        "Caretta caretta x Chelonia mydas",
    ]
    green = dict.fromkeys(name_variants, "Green Turtle")
    assert_maps(
        spark,
        common_name,
        {
            **green,
            "Caretta caretta": "Loggerhead",
            "Cheloniidae": "Other",
            None: "Other",
        },
    )


def test_life_stage_label_replaces_only_nulls(spark):
    assert_maps(spark, life_stage_label, {None: "Unknown", "": "", "Adult ": "Adult "})


def test_names_are_normalized(spark):
    assert_maps(
        spark,
        normalized_name,
        {"\tChelonia \u00a0MYDAS\r\n": "chelonia mydas", None: None},
    )


def test_chunk_must_be_strict_json_array_of_objects(spark):
    invalid = [
        "",
        "{}",
        "null",
        "[{}",
        "[{},]",
        "[{}] x",
        "[{}]]",
        "[{}],[{}]",
        "[{}, null]",
        '[{"a": NaN}]',
        '["{}"]',
    ]
    expected = {" [ ] \n": 0, '[{}, {"a": [1]}]': 2, **dict.fromkeys(invalid)}
    assert_maps(
        spark, lambda text: array_size(json_records.parse_record_array(text)), expected
    )
    assert_maps(
        spark, lambda text: array_size(json_records.split_record_array(text)), expected
    )


def test_page_must_be_json_object(spark):
    objects = {
        '{"results": [1, null, {}]}': 3,
        "{}": 0,
        '{"results": {"a": 1}}': 0,
        '{"x": {"results": [1]}}': 0,
    }
    assert_maps(
        spark,
        json_records.page_length,
        {**objects, **dict.fromkeys([None, "", "[]", "{}}", '{"results": ['])},
    )


def test_page_records_preserves_json_values(spark):
    expected = {
        '{"results": [{"b": 28.0, "a": null,\n "c": "x\\ny"}]}': [
            '{"b":28.0,"a":null,"c":"x\\ny"}'
        ],
        '{"results": [{"a": 1}, "{}"]}': ['{"a":1}', '"{}"'],
        '{"results": ["1", 1, null, "null", [true]]}': [
            '"1"',
            "1",
            "null",
            '"null"',
            "[true]",
        ],
        '{"results": [{"a": 1, "a": 2}, "x"]}': ['{"a":1,"a":2}', '"x"'],
    }
    assert_maps(spark, json_records.page_records, expected)


def test_record_id_and_field_count_use_only_top_level_keys(spark):
    expected = {
        '{"tag":{"id":"inner"},"id":7,"sst":null}': ("7", 3),
        '{"ID":"upper"}': (None, 1),
        '[{"id":"listed"}]': (None, 0),
        '"{\\"id\\":1}"': (None, 0),
    }
    assert_maps(
        spark,
        lambda text: struct(
            json_records.record_id(text), json_records.field_count(text)
        ),
        expected,
    )
