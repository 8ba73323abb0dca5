"""Typing of text cells from the CSV export."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from mixlens.functions.parsing import clean_text, parse_decimal, parse_timestamp


def _utc(*a):
    return datetime(*a, tzinfo=timezone.utc)


@pytest.mark.parametrize(
    "cell, expected",
    [
        ("2018-04-01T10:22:33.123456Z", _utc(2018, 4, 1, 10, 22, 33, 123456)),
        ("2018-04-01 10:22:33.123456", _utc(2018, 4, 1, 10, 22, 33, 123456)),
        ("2018-04-01", _utc(2018, 4, 1)),
        ("2018-04-01T12:22:33.123456+02:00", _utc(2018, 4, 1, 10, 22, 33, 123456)),
        ("2018-01-01T00:30:00+01:00", _utc(2017, 12, 31, 23, 30)),
        ("20180401T102233.123456", _utc(2018, 4, 1, 10, 22, 33, 123456)),
        ("20180401T102233", _utc(2018, 4, 1, 10, 22, 33)),
        ("  2018-04-01 ", _utc(2018, 4, 1)),
        ("2018-04-01T10:22:33", _utc(2018, 4, 1, 10, 22, 33)),
        ("01.04.2018", None),
        ("2019-13-45", None),
        ("2019-02-30", None),
        ("2018", None),
        ("NA", None),
        ("  NA ", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_timestamp(spark, cell, expected):
    df = spark.createDataFrame([(cell,)], "c string")
    got = df.select(parse_timestamp("c").alias("t")).collect()[0].t
    if expected is None:
        assert got is None
    else:
        assert got.replace(tzinfo=timezone.utc) == expected


@pytest.mark.parametrize(
    "cell, expected",
    [("264275", 264275.0), ("  99999.99 ", 99999.99), ("-12.5", -12.5), ("1e3", 1000.0), ("+7", 7.0),
     ("12.345,50", None), ("n/a", None), ("EUR 5000", None), ("1,5 Mio", None), ("-", None), ("NA", None)],
)
def test_parse_decimal(spark, cell, expected):
    df = spark.createDataFrame([(cell,)], "c string")
    assert df.select(parse_decimal("c").alias("x")).collect()[0].x == expected


def test_clean_text_keeps_inner_spaces_and_case(spark):
    df = spark.createDataFrame([("  Campaign as  Contact ",), ("na",), ("NA",)], "c string")
    got = [r.x for r in df.select(clean_text("c").alias("x")).collect()]
    assert got == ["Campaign as  Contact", "na", None]
