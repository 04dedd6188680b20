"""Tests for column cleaning and parsing functions, covering supported feed formats and inputs that must be rejected."""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from haulhouse.functions import addresses, numbers, text, times
from haulhouse.model.vocabulary import VEHICLE_STATUS
from tests.helpers import table


def apply_column_function(spark, column_fn, values) -> dict:
    df = table(spark, "cell string", [(value,) for value in values])
    return dict(df.select("cell", column_fn(F.col("cell"))).collect())


CASES = {
    "trimming keeps tabs": (
        text.clean_text,
        {" a b ": "a b", "\ta\xa0": "\ta\xa0", "  ": "", None: None},
    ),
    "identifier": (text.clean_identifier, {" vh-é1 ": "VH-É1", " ": ""}),
    "e-mail": (text.clean_email, {" Ann@X.Example ": "ann@x.example", "NONE": "none"}),
    "title case": (
        text.title_case,
        {" port ash-VALE": "Port Ash-vale", "ÉLAN  o'HARE": "Élan  O'hare"},
    ),
    "standardizing does not trim": (
        lambda col: text.standardize(col, VEHICLE_STATUS),
        {
            "UNDERMAINTAINENCE": "UnderMaintenance",
            "active": "Active",
            " active": " active",
            "Sold": "Sold",
            None: None,
        },
    ),
    "decoding minds case": (
        lambda col: text.decode(col, {"C": "Completed"}),
        {"C": "Completed", "c": "c"},
    ),
    "default": (lambda col: text.fill_null(col, "-"), {None: "-", "": ""}),
    "integer": (
        numbers.read_integer,
        {
            "01118": 1118,
            "12.0": 12,
            "-12.7": -12,
            "1.25e3": 1250,
            " 7\t": 7,
            "2147483647.9": 2**31 - 1,
        },
    ),
    "long fraction": (
        numbers.read_integer,
        {"12." + "9" * 29: 12, "-0." + "9" * 40: 0, "12" + "9" * 30 + "e-30": 12},
    ),
    "tiny flag": (numbers.read_flag, {"1e-400": True, "-0.0e5": False}),
    "unreadable integer": (
        numbers.read_integer,
        dict.fromkeys(["2147483648", "x", "", "01118-0417", "１２", None]),
    ),
    "id": (
        lambda col: numbers.read_integer(col, "bigint"),
        {
            "9223372036854775807": 2**63 - 1,
            "-9223372036854775808": -(2**63),
            "9007199254740993.0": 2**53 + 1,
        },
    ),
    "decimal": (
        numbers.read_decimal,
        {
            "1.005": Decimal("1.01"),
            "-1.005": Decimal("-1.01"),
            "0.004": 0,
            "0e400": 0,
            "1e-999999999": 0,
        },
    ),
    "unreadable decimal": (
        numbers.read_decimal,
        dict.fromkeys(
            [
                "1e8",
                "99999999.995",
                "1e400",
                "1,250.00",
                "$480",
                "NaN",
                "12d",
                "12..5",
                "1\xa0",
                "1\x85",
            ]
        ),
    ),
    "flag": (
        numbers.read_flag,
        {
            "yes": True,
            " T\n": True,
            "2": True,
            "0": False,
            "-0.0": False,
            "N": False,
            "maybe": None,
            "NaN": None,
        },
    ),
    "negative": (
        numbers.is_negative,
        {"-0.004": True, "-1e-400": True, "-0.0": False, "-0e5": False, "-x": False},
    ),
    "not positive": (
        numbers.is_not_positive,
        {"0": True, "+0.0e7": True, "-3": True, "1e-400": False, "": False},
    ),
    "timestamp": (
        times.read_timestamp,
        {
            "2026-03-07": datetime(2026, 3, 7),
            "\t2026-03-07 10:05 \n": datetime(2026, 3, 7, 10, 5),
            "2026-03-07T22:00:00.25-05:00 ": datetime(2026, 3, 8, 3, 0, 0, 250000),
        },
    ),
    "unreadable timestamp": (
        times.read_timestamp,
        dict.fromkeys(
            [
                "2026-02-30",
                "2026-3-7",
                "2026",
                "2026-03-07 24:00",
                "3/7/2026",
                "now",
                "0000-01-01",
            ]
        ),
    ),
    "further formats": (
        lambda col: times.read_timestamp(col, "dd.MM.yyyy"),
        {
            "07.03.2026": datetime(2026, 3, 7),
            "2026-03-07": datetime(2026, 3, 7),
            "30.02.2026": None,
        },
    ),
    "month first": (
        times.read_us_timestamp,
        {
            "3/7/2026 9:30": datetime(2026, 3, 7, 9, 30),
            " 02/07/2026": datetime(2026, 2, 7),
            "2/30/2026": None,
        },
    ),
    "written day": (
        times.read_date,
        {"1999-12-31T23:00:00-05:00": date(1999, 12, 31), "2026-03-07 25:00": None},
    ),
    "date key": (
        lambda col: times.date_key(times.read_date(col)),
        {"2026-03-07": 20260307, None: None},
    ),
    "key back to day": (
        lambda col: times.iso_date(times.date_from_key(col.cast("int"))),
        {"20261231": "2026-12-31"},
    ),
    "address parts": (
        lambda col: struct(*addresses.parse_address(col).values()),
        {
            "Dock 1, 2 Elm Rd, Port Ash, AB 01234-5678": (
                "Port Ash",
                "AB",
                "01234-5678",
            ),
            "2 Elm Rd, Ash, AB 01234\n": (None, None, None),
            "Ash, AB 01234": (None, None, None),
        },
    ),
    "plain address": (
        addresses.plain_address,
        {" 12 Émile Road,O'Ash.\t": "12 emile rd , oash"},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_column_function_returns_expected_values(spark, case):
    column_fn, expected = CASES[case]
    assert apply_column_function(spark, column_fn, expected) == expected


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.from_regex(r"[+-]?[0-9]{0,9}\.?[0-9]{0,4}(e[+-]?[0-9])?", fullmatch=True),
        min_size=50,
        max_size=99,
    )
)
def test_read_decimal_matches_python_decimal(spark, values):
    def parse_decimal(value: str) -> Decimal | None:
        if not re.match(r"[+-]?\.?[0-9]", value):
            return None
        rounded = Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return rounded if abs(rounded) < 10**8 else None

    assert apply_column_function(spark, numbers.read_decimal, values) == {
        value: parse_decimal(value) for value in values
    }
