"""Hand-written cases for typing, decoding and validation of single values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventmart.functions.fields import decode_policy_type, parse_event_timestamp, parse_number
from eventmart.functions.rules import validation_issues

DECODE_CASES = [
    ("{'brand': 'Fjordvakt', 'type': 'travel'}", ("travel", "Fjordvakt")),
    ("{'brand': 'Fjordvakt'}", (None, "Fjordvakt")),
    ('{"type": null, "brand": "Two  Blanks"}', (None, "Two  Blanks")),
    ('{"discount": 0.5, "type": "pet"}', ("pet", None)),
    ("   ", (None, None)),
    ("travel", (None, None)),
    (None, (None, None)),
    ("{'type': None, 'brand': \"O'Neil\"}", (None, "O'Neil")),
    ("{'type': 'None', 'brand': 'null'}", (None, None)),
    ("{'type': 'auto', 'brand': 'None Such',}", ("auto", "None Such")),
    ("  {'type': 'Auto', 'brand': 'X', 'telematics': False}  ", ("Auto", "X")),
    ("{'type': True, 'brand': 7}", (None, "7")),
    ('{"type": "auto", "brand": "Br\\u00e9vanne"}', ("auto", "Brévanne")),
    ("{'type': 'home'", (None, None)),
    ("{type: auto}", (None, None)),
    ("[]", (None, None)),
    ("None", (None, None)),
    ("{'type': 'a', 'brand': 'b'} junk", (None, None)),
    ("{'type': 'a', 'notes': 'x: None, y', 'brand': 'b'}", ("a", "b")),
    ("{'type': {'nested': 1}, 'brand': 'b'}", (None, None)),
    ("{'type': None, 'brand': None}", (None, None)),
    (r"{'type': 'home', 'brand': 'Z\xfcr\xeec'}", ("home", "Zürîc")),
    (r"{'type': 'home', 'brand': 'a\\x41'}", ("home", r"a\x41")),
]


@pytest.mark.parametrize("text,expected", DECODE_CASES)
def test_decode(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(decode_policy_type(F.col("t")).alias("d")).first()["d"]
    assert (row.product_type, row.brand) == expected


TS_CASES = [
    ("2024-06-01T10:00:00.000Z", dt.datetime(2024, 6, 1, 10)),
    ("2024-06-01T10:00:00Z", dt.datetime(2024, 6, 1, 10)),
    ("2024-12-31T23:30:00-02:00", dt.datetime(2025, 1, 1, 1, 30)),
    ("2024-06-01 10:00:00", dt.datetime(2024, 6, 1, 10)),
    ("2024-06-01", dt.datetime(2024, 6, 1)),
    ("2024-01-01T00:00:00.123456789Z", dt.datetime(2024, 1, 1, 0, 0, 0, 123456)),
    ("2024-02-30T10:00:00Z", None),
    ("not-a-date", None),
    ("10:00:00", None),
    ("2024", None),
    ("31/01/2024 10:00", None),
    ("", None),
    (None, None),
    (" 2024-06-01", None),
    ("2024-06-01\n", None),
]


@pytest.mark.parametrize("text,expected", TS_CASES)
def test_timestamp(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(parse_event_timestamp(F.col("t")).alias("v")).first()["v"]
    assert got == expected


NUM_CASES = [
    ("100", 100.0), ("-5", -5.0), ("1e3", 1000.0), ("40.5", 40.5), ("-2147483649", -2147483649.0),
    ("n/a", None), ("NaN", None), ("Infinity", None), ("1,234.50", None), ("12d", None),
    ("1d", None), ("0x1p3", None), ("", None), (None, None), (" 5", None), ("1e999", None),
]


@pytest.mark.parametrize("text,expected", NUM_CASES)
def test_number(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_number(F.col("t")).alias("v")).first()["v"] == expected


def test_issue_order(spark):
    rows = [
        (None, "C", "purchase", None, None),
        ("P", "C", "", dt.datetime(2024, 1, 1), None),
        ("P", "C", "Renewal", dt.datetime(2024, 1, 1), -1e9),
        ("P", "C", None, dt.datetime(2024, 1, 1), -999999999.0),
        ("P", " ", "claim", dt.datetime(2024, 1, 1), None),
    ]
    df = spark.createDataFrame(rows, "p string, c string, e string, ts timestamp, cov double")
    got = [r["i"] for r in df.select(
        validation_issues(F.col("p"), F.col("c"), F.col("e"), F.col("ts"), F.col("cov")).alias("i")
    ).collect()]
    assert got == [
        ["missing_policy_id", "missing_event_timestamp", "invalid_event_timestamp"],
        ["missing_event_type", "invalid_event_type"],
        ["invalid_event_type", "invalid_coverage_amount"],
        ["missing_event_type"],
        [],
    ]
