"""Tests for record parsing, time windows and settings validation."""

from datetime import date

import numpy as np
import pytest

from reelpulse import AlertRule, Mode
from reelpulse.functions.days import start_of_day, utc_day, window_end, window_start
from reelpulse.operators.records import decode_records, parse_lines
from reelpulse.session import session_settings
from tests.builders import lines, table, collect_tuples, utc

DAY = utc("2024-01-01")

# Synthetic lines, most deliberately malformed, mapped to their expected parsed fields.
PARSE_CASES = {
    "2024-01-01,1,u1,5": (DAY, 1, "u1", 5),
    "2024-01-01,1,u1,5,extra,more": (DAY, 1, "u1", 5),
    "2024-01-01,1,u1": (DAY, 1, "u1", None),
    "2024-01-01,1,,": (DAY, 1, "", None),
    "2024-01-01, +01 , u1 ,\t-9 ": (DAY, 1, " u1 ", -9),
    "2024-01-01,1,u1,4.0": (DAY, 1, "u1", None),
    "2024-01-01,4294967296,u1,4294967296": (DAY, 2**32, "u1", None),
    "2024-01-01,x,u1,\x005": (DAY, None, "u1", None),
    "2024-02-30,1,u1,5": (None, 1, "u1", 5),
    "2024-1-5,1,u1,5": (None, 1, "u1", 5),
    "2024-01-01\n,1,u1,5": (None, 1, "u1", 5),
    '"2024-01-01","1","u,1","5"': (None, None, '"u', None),
    "date,movie,user,rating": (None, None, "user", None),
    "": (None, None, None, None),
    None: (None, None, None, None),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_malformed_fields_parse_as_null(spark, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed_rows = collect_tuples(parse_lines(lines(spark, *PARSE_CASES)))
    assert {line: tuple(fields) for line, *fields in parsed_rows} == PARSE_CASES


def test_invalid_utf8_bytes_are_replaced(spark):
    records_df = table(
        spark, "record_key binary, record_value binary", [(None, b"a\xffb")]
    )
    assert collect_tuples(decode_records(records_df)) == [
        (None, "a\N{REPLACEMENT CHARACTER}b")
    ]


def test_days_and_windows_are_utc_and_half_open(spark):
    timestamps = ["2024-01-17T23:59:59.999999", "2024-01-18", "1969-12-31T23:59:59.5"]
    df = table(spark, "t timestamp", [(utc(timestamp),) for timestamp in timestamps])
    bounds_df = df.select(
        utc_day("t"), start_of_day(utc_day("t")), window_start("t"), window_end("t")
    )
    assert collect_tuples(bounds_df) == [
        (date(2024, 1, 17), utc("2024-01-17"), 1_702_944_000, utc("2024-01-18")),
        (date(2024, 1, 18), utc("2024-01-18"), 1_705_536_000, utc("2024-02-17")),
        (date(1969, 12, 31), utc("1969-12-31"), -2_592_000, utc("1970-01-01")),
    ]


def test_parses_mode_by_name_or_letter():
    assert [Mode.parse(name) for name in ("A", "C", "expiring")] == list(Mode)
    with pytest.raises(ValueError, match="unknown mode"):
        Mode.parse("B")


@pytest.mark.parametrize(
    "settings",
    [(0, 2, 2), (1.5, 2, 2), (1, -1, 2), (1, 2), (1, 2, float("nan")), (1, 2, 4, 3)],
)
def test_invalid_alert_rules_are_rejected(settings):
    with pytest.raises(ValueError):
        AlertRule(*settings)
