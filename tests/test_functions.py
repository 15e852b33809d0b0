"""Unit tests for the column expressions. The malformed JSON samples are synthetic."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import col, lit

from carelake.functions.json_text import parse_object, get_scalar_at_path
from carelake.functions.ratios import rounded_ratio
from carelake.functions.text import read_number, surrogate_key
from carelake.functions.times import truncate_to_hour, read_time
from carelake.operators.staging import stage_encounters
from carelake.settings import shift_months
from tests.support import RUN_SETTINGS, column, make_df


def evaluate_expression(spark, expression, inputs) -> dict:
    df = make_df(spark, "text string", [{"text": text} for text in inputs])
    return column(df.withColumn("value", expression(col("text"))), "text", "value")


def test_timestamp_parsing_keeps_wall_clock_time_and_defaults_missing_parts(spark):
    expected = {
        "2019": datetime(2019, 1, 1),
        "2019-07": datetime(2019, 7, 1),
        "\t2020-02-29 \n": datetime(2020, 2, 29),
        "0001-01-01": datetime(1, 1, 1),
        "2019-01-05T10:00:00+05:00": datetime(2019, 1, 5, 10),
        "2025-03-09 02:30:00Z": datetime(2025, 3, 9, 2, 30),
        "2019-12-31T23:59:59.99999999": datetime(2019, 12, 31, 23, 59, 59, 999999),
    }
    assert evaluate_expression(spark, read_time, expected) == expected


def test_invalid_timestamps_parse_as_null(spark):
    inputs = [
        None,
        "",
        "today",
        "0000",
        "2019-13",
        "2019-02-29",
        "2019-1-5",
        "2019-01-05T10:00",
        "2019-01-05T24:00:00",
        "2019-01-05T10:00:60",
        "2019-01-05Z",
        "2019-05:00",
        "2019-01-05T10:00:00 UTC",
        "2019-01-05T10:00:00.",
        "12019-01-05",
        "10:00:00",
    ]
    assert evaluate_expression(spark, read_time, inputs) == dict.fromkeys(inputs)


def test_hour_calculations_use_wall_clock_time_across_dst_gap(spark):
    expected = {
        "2025-03-09T02:01:00": 1,
        "2025-03-09T01:59:59": 0,
        "2025-03-08": -25,
        None: None,
    }
    encounter = {"status": "finished", "period_start": "2025-03-09T01:59:00"}
    encounters = [
        {**encounter, "encounter_id": end, "period_end": end} for end in expected
    ]
    staged = stage_encounters(
        make_df(spark, "raw_encounters", encounters), RUN_SETTINGS
    )
    assert column(staged, "encounter_id", "encounter_length_hours") == expected
    expected = {"2025-03-09T02:30:00": datetime(2025, 3, 9, 2)}
    assert (
        evaluate_expression(
            spark, lambda text: truncate_to_hour(read_time(text)), expected
        )
        == expected
    )


def test_shift_months_clamps_to_end_of_shorter_month():
    assert shift_months(date(2024, 3, 31), -1) == date(2024, 2, 29)
    assert shift_months(date(2025, 1, 15), -13) == date(2023, 12, 15)


def test_number_parsing_accepts_only_plain_finite_numbers(spark):
    expected = {" 7.40 ": 7.4, "-1e3": -1000.0, "+.5": 0.5}
    expected |= dict.fromkeys(
        ["7,4", "<0.1", "NaN", "Infinity", "1e999", "1d", "0x1p3", ""]
    )
    assert evaluate_expression(spark, read_number, expected) == expected


def test_rounded_ratio_matches_exact_decimal_arithmetic(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(-45, 210, 3)
        for denominator in (1, 7, 8, 40, 200)
    ]
    pairs.append((10**18 + 5 * 10**15, 10**18))
    df = make_df(
        spark, "top bigint, bottom bigint", [{"top": a, "bottom": b} for a, b in pairs]
    )
    for numerator, denominator, actual in df.withColumn(
        "r", rounded_ratio(df.top, df.bottom, 2)
    ).collect():
        assert actual == float(
            (Decimal(numerator) / denominator).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
    assert df.select(rounded_ratio(lit(1), lit(0), 2)).first()[0] is None


def test_surrogate_key_avoids_concatenation_collisions(spark):
    keys = [
        ("a-b", "c"),
        ("a", "b-c"),
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "null"),
    ]
    df = make_df(spark, "x string, y string", [{"x": x, "y": y} for x, y in keys])
    assert df.select(surrogate_key("x", "y")).distinct().count() == len(keys)


def test_parse_object_requires_exactly_one_well_formed_object(spark):
    valid = ["{}", ' \n{"a": [1, {"b": null}], "unused": {}}\n', '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        "null",
        "[]",
        "[{}]",
        '"{}"',
        "7",
        "{} {}",
        "{},{}",
        "{}]",
        "{}]}",
        '{"a": 1}}',
        '{"a": 1} x',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": [tru], "b": 1}',
        '{"unused": [tru], "b": 1}',
        '{"a": "\\x"}',
        '{"a": "cut',
        '{}],"closed":true} junk',
        '{}],"values":[{}',
        "{\"a\": ['b']}",
        '{"a": "\t"}',
        '{"a": [}]}',
        "{}\x0b",
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert (
        evaluate_expression(
            spark, lambda text: parse_object(text).isNotNull(), expected
        )
        == expected
    )


def test_get_scalar_at_path_extracts_only_scalars(spark):
    expected = {
        '{"a": "[x]"}': "[x]",
        '{"a": ""}': "",
        '{"a": 12}': "12",
        '{"a": 1.50}': "1.50",
        '{"a": "first", "b": {"a": 1}, "\\u0061": "\\"last\\"\\n"}': '"last"\n',
        '{"b": %s, "a": "null"}' % ("[" * 150 + '"]"' + "]" * 150): "null",
        '{%s"a": true}' % ('"k": "%s", ' % ("\\\\" * 20) * 20_000): "true",
        '{"a": ["x"]}': None,
        '{"a": {"b": 1}}': None,
        '{"a": null}': None,
        "[1]": None,
    }
    assert (
        evaluate_expression(
            spark, lambda text: get_scalar_at_path(parse_object(text), "$.a"), expected
        )
        == expected
    )
