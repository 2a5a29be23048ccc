from datetime import datetime

import pytest
from pyspark.sql.functions import concat

from crashline.functions.blanks import filled_text
from crashline.functions.parsing import (
    to_epoch_micros,
    parse_form_date,
    iso_date,
    format_iso_timestamp,
    parse_digits,
    readable_number,
    truncated_number,
)
from tests.samples import make_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def read(spark, set_option, request):
    set_option("spark.sql.ansi.enabled", request.param)

    def apply_parser(parser, texts):
        return dict(
            make_df(spark, [(text,) for text in texts], "text string")
            .select("text", parser)
            .collect()
        )

    return apply_parser


def test_parses_numeric_strings(read):
    valid = {
        "7": 7,
        " -7.5 ": -7.5,
        "+.5": 0.5,
        "5.": 5,
        "1E3": 1000,
        "007": 7,
        "1e-999": 0,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "NaN",
        "inf",
        "1d",
        "1f",
        "38,4",
        "1e999",
        "0x10",
        "7\n",
        "\t7",
        "1 2",
        "٣",
        "1_0",
    ]
    assert read(readable_number("text"), [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_truncated_numbers_fit_32_bits(read):
    valid = {
        "7.9": 7,
        "-1.9": -1,
        "-0.5": 0,
        "2147483647.9": 2**31 - 1,
        "-2147483648.9": -(2**31),
    }
    invalid = ["2147483648", "-2147483649", "1e999", "n/a"]
    assert read(truncated_number("text"), [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_parses_digit_only_strings(read):
    expected = {
        "007": 7,
        "999": 999,
        "1000": None,
        "+1": None,
        " 1": None,
        "1\n": None,
        "": None,
    }
    assert read(parse_digits("text", 3), expected) == expected


def test_parses_iso_dates(read):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-03-10 02:30:00.000001": datetime(2024, 3, 10, 2, 30, 0, 1),
        "1582-10-10T00:00:00": datetime(1582, 10, 10),
    }
    invalid = [
        None,
        "",
        "2023-02-29",
        "2024",
        "2024-3-10",
        "0000-01-01",
        " 2024-03-10",
        "2024-03-10\n",
    ]
    invalid += [
        f"2024-03-10T{time}"
        for time in ("02:30", "24:00:00", "02:30:60", "02:30:00Z", "02:30:00.1234567")
    ]
    assert read(iso_date("text"), [*valid, *invalid]) == valid | dict.fromkeys(invalid)


def test_parses_form_dates(read):
    valid = {
        "01/01/2024 12:00:00 AM": datetime(2024, 1, 1),
        "12/12/2024 12:12:12 PM": datetime(2024, 12, 12, 12, 12, 12),
        "2/9/2024 5:3:7 pm": datetime(2024, 2, 9, 17, 3, 7),
        "03/10/2024 02:30:00 Am": datetime(2024, 3, 10, 2, 30),
        "03/10/2024 02:30:00 PM": datetime(2024, 3, 10, 14, 30),
    }
    invalid = [
        None,
        "",
        "02/30/2024 01:00:00 AM",
        "13/01/2024 01:00:00 AM",
        "1/1/24 1:00:00 AM",
        "1/1/0000 1:00:00 AM",
    ]
    invalid += [
        f"1/1/2024 {time}"
        for time in ("0:00:00 AM", "13:00:00 PM", "1:60:00 AM", "1:00:60 AM", "1:00:00")
    ]
    assert read(parse_form_date("text"), [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_timestamp_arithmetic_ignores_time_zone(read):
    dst_gap = "2024-03-10T02:30:00"
    assert read(format_iso_timestamp(iso_date("text")), [f"{dst_gap}.5"]) == {
        f"{dst_gap}.5": dst_gap
    }
    micros = read(
        to_epoch_micros(iso_date("text")),
        ["1969-12-31T23:59:59.5", "2024-03-10T01:30:00", dst_gap],
    )
    assert micros["1969-12-31T23:59:59.5"] == -500_000
    assert micros[dst_gap] - micros["2024-03-10T01:30:00"] == 3_600_000_000


def test_fills_only_null_and_empty_strings(read):
    expected = {None: "No Data", "": "No Data", " ": " ", "rain ": "rain "}
    assert read(concat(filled_text("text")), expected) == expected
