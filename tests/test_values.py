"""Tests for parsing typed values and JSON. The malformed inputs are synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from halfhourly.functions import documents, values
from halfhourly.operators.frames import literal_table
from halfhourly.session import scoped_setting
from tests.samples import at, column


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(request, spark):
    with scoped_setting(spark, "spark.sql.ansi.enabled", request.param):
        yield


def evaluate_on_texts(spark, texts, expression) -> dict:
    df = literal_table(spark, [(text,) for text in texts], "text string")
    return dict(
        zip(texts, column(df.withColumn("value", expression), "value"), strict=True)
    )


def check_json_validity(spark, texts) -> dict:
    df = literal_table(spark, [(text,) for text in texts], "text string")
    parsed_df = documents.with_parsed_document(df, "text")
    return dict(
        parsed_df.select("text", F.isnotnull(documents.DOCUMENT_COLUMN)).collect()
    )


def test_parses_only_iso_timestamps_with_utc_offset(spark, any_zone):
    expected = {
        "2025-07-01T00:30Z": at("2025-07-01T00:30Z"),
        "2025-07-01T00:30+01:00": at("2025-06-30T23:30Z"),
        "2025-07-01T00:30:15-03:30": at("2025-07-01T04:00:15Z"),
        "2024-02-29T23:59:59.000001Z": at("2024-02-29T23:59:59.000001Z"),
    }
    expected |= dict.fromkeys(
        [
            "2025-07-01T00:30",
            "2025-07-01T00:30:00",
            "2025-07-01 00:30:00Z",
            "2025-07-01",
            "2025-02-30T00:30Z",
            "2025-07-01T24:00Z",
            "2025-07-01T00:30:60Z",
            "2025-07-01T00:30.5Z",
            "2025-07-01T00:30:00.1234567Z",
            "2025-07-01T00:30+0100",
            "2025-07-01T00:30+99:00",
            " 2025-07-01T00:30Z",
            "2025-07-01T00:30Z\n",
            "",
            None,
        ]
    )
    assert (
        evaluate_on_texts(spark, expected, values.read_instant(F.col("text")))
        == expected
    )


def test_parses_iso_and_portal_dates(spark, any_zone, any_ansi_mode):
    invalid_dates = dict.fromkeys(
        ["2025-02-30", "2025-3-30", "30/03/2025", "31-FEB-2025", "", None]
    )
    expected_date = date(2025, 3, 30)
    portal_only = ["2025-03-30T00:00:00", "30-MAR-2025"]
    expected_iso = (
        {"2025-03-30": expected_date} | invalid_dates | dict.fromkeys(portal_only)
    )
    expected_portal = expected_iso | dict.fromkeys(portal_only, expected_date)
    assert (
        evaluate_on_texts(spark, expected_iso, values.parse_iso_date(F.col("text")))
        == expected_iso
    )
    assert (
        evaluate_on_texts(
            spark, expected_portal, values.read_portal_date(F.col("text"))
        )
        == expected_portal
    )


def test_numbers_preserve_precision_and_round_half_away_from_zero(spark, any_ansi_mode):
    unquoted_numbers = {
        "12": "12",
        "-0.0000005": "-0.000001",
        "0.00000049": "0",
        "123456789012.345678": "123456789012.345678",
        "1.5E2": "150",
        "1e-999999999": "0",
        "0e99": "0",
    }
    expected = {text: Decimal(number) for text, number in unquoted_numbers.items()}
    expected |= dict.fromkeys(
        ["999999999999.9999995", "1e12", "1e999999999", "true", "null"]
    )
    expected |= {f'"{text}"': number for text, number in expected.items()}
    invalid_numbers = ["", " 1", "+1", "01", ".5", "5.", "12,5", "NaN", [1]]
    expected |= dict.fromkeys(map(json.dumps, invalid_numbers))
    assert (
        evaluate_on_texts(spark, expected, values.read_number(F.parse_json("text")))
        == expected
    )


def test_parses_only_32_bit_integer_literals(spark, any_ansi_mode):
    expected = {"12": 12, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(["2147483648", "12.0", "1.5", "1e2", "true", "null"])
    expected |= {f'"{text}"': number for text, number in expected.items()}
    assert (
        evaluate_on_texts(spark, expected, values.read_integer(F.parse_json("text")))
        == expected
    )


def test_json_validation_requires_exactly_one_standard_value(spark):
    valid_json = ["{}", " [1, 2]\n", "null", "5", '"é"']
    invalid_json = [
        None,
        "",
        " ",
        "{",
        "{} x",
        "{}}",
        "{}]",
        "{},{}",
        "1,0]",
        "[1,]",
        "{'a': 1}",
        "NaN",
    ]
    expected = dict.fromkeys(valid_json, True) | dict.fromkeys(invalid_json, False)
    assert check_json_validity(spark, expected) == expected


def test_json_validation_matches_python_for_every_substring(spark):
    def is_json(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    document = '{"data": [{"a": -1.5e3, "b": "x]\\"y"}, null, [true]], "n": 12}'
    substrings = {
        document[start:end]
        for start in range(len(document))
        for end in range(len(document) + 1)
    }
    expected = {text: is_json(text) for text in substrings}
    assert check_json_validity(spark, expected) == expected
