from datetime import UTC, date, datetime

import numpy as np

from basketwatch.functions import numbers, readings, text, times
from tests.compare import collect_sorted_rows


def apply_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {data_type}")
    return [
        result
        for _, result in sorted(
            collect_sorted_rows(df.select("place", function("value")))
        )
    ]


def assert_function_outputs(spark, function, expected, data_type="string"):
    assert (
        dict(zip(expected, apply_column_function(spark, function, expected, data_type)))
        == expected
    )


def test_rounding_matches_numpy(spark):
    values = [
        2.675,
        0.285,
        1.005,
        0.125,
        0.375,
        *(np.random.default_rng(1).integers(0, 10**6, 3000) / 1000).tolist(),
    ]
    assert (
        apply_column_function(
            spark, lambda value: numbers.rounded(value, 2), values, "double"
        )
        == np.round(values, 2).tolist()
    )


def test_rounding_never_returns_negative_zero(spark):
    assert (
        str(
            apply_column_function(
                spark, lambda value: numbers.rounded(value, 1), [-0.04], "double"
            )
        )
        == "[0.0]"
    )


def test_price_position_is_similar_unless_gap_exceeds_threshold(spark):
    expected = {
        2 + 1e-12: "similar",
        -2.0: "similar",
        None: "similar",
        2.001: "more_expensive",
        -2.001: "cheaper",
    }
    assert_function_outputs(spark, numbers.price_position, expected, "double")


def test_read_price_parses_first_number(spark):
    expected = {
        "$129.00": 129,
        "MXN 1,299.50": 1299.5,
        "$ 1 234.5": 1234.5,
        "1\N{NO-BREAK SPACE}234": 1,
        "2x1 $99": 2,
        "$.99": 99,
        "1.234,50": 1.2345,
        "5.": 5,
        "\N{ARABIC-INDIC DIGIT FIVE}": None,
        "MXN$...": None,
        "": None,
        None: None,
    }
    assert_function_outputs(spark, readings.read_price, expected)


def test_read_fee_parses_free_delivery_as_zero(spark):
    assert_function_outputs(
        spark,
        readings.read_fee,
        {
            "Envío GRATIS desde $99": 0,
            "Free ride": 0,
            "$49": 49,
            "$ --": None,
            None: None,
        },
    )


def test_read_minutes_returns_range_midpoint(spark):
    expected = {
        "15-26 min": 20,
        "2.5 km · 20 -\N{NO-BREAK SPACE}30 min": 25,
        "10\N{EN DASH}20 min": 10,
        "1 h 20 min": 1,
        "2147483647-2147483647": 2147483647,
        "7 or 2147483648-1": None,
        "2147483648": None,
        "soon": None,
        None: None,
    }
    assert_function_outputs(spark, readings.read_minutes, expected)


def test_date_parts_use_utc_regardless_of_session_timezone(spark):
    sunday_night = datetime(2025, 9, 7, 23, 59, 59, 999999, UTC)
    before_epoch = datetime(1969, 12, 31, 23, 30, tzinfo=UTC)
    timestamps = [sunday_night, before_epoch]
    assert apply_column_function(spark, times.utc_day, timestamps, "timestamp") == [
        date(2025, 9, 7),
        date(1969, 12, 31),
    ]
    assert apply_column_function(spark, times.utc_week, timestamps, "timestamp") == [
        date(2025, 9, 1),
        date(1969, 12, 29),
    ]
    assert apply_column_function(spark, times.utc_weekday, timestamps, "timestamp") == [
        7,
        3,
    ]
    assert apply_column_function(spark, times.utc_hour, timestamps, "timestamp") == [
        23,
        23,
    ]


def test_normalizes_zone_labels_and_platform_keys(spark):
    assert_function_outputs(
        spark,
        lambda zone: text.zone_label(text.lower_trim(zone)),
        {" Wealthy ": "Alta", "Rural": "rural", None: None},
    )
    assert_function_outputs(
        spark, text.platform_key, {"Ñandrú Va  Ya": "ñandrú_va__ya"}
    )
