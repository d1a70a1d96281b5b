"""Money and time parsing edge cases."""

import pytest
from pyspark.sql import functions as F

from parcelscope.functions import columns as C


@pytest.mark.parametrize("text,cents", [
    ("0", 0), ("19.99", 1999), ("19.9", 1990), ("1.500", 150), ("57.020", 5702), ("1e2", 10000),
    (" 19.9 ", 1990), ("-0", 0), ("120.00", 12000),
    ("", None), (None, None), ("-1", None), ("1.005", None), ("NaN", None), ("abc", None), ("Infinity", None),
    ("1.00000000000000001", None), ("1e-30", None), ("1.5e1", 1500), ("125e-2", 125), ("125e-3", None), (".5", 50), ("5.", 500),
    ("0e-9", 0), ("1e99999999999", None), ("99999999999999999999", None), (".", None), ("1,5", None),
])
def test_to_cents(spark, text, cents):
    got = spark.createDataFrame([(text,)], "t string").select(C.to_cents(C.blank_to_null("t")).alias("c")).first().c
    assert got == cents


@pytest.mark.parametrize("text,valid", [
    ("2021-01-04 10:00:00", True), ("2021-01-04 10:00", True), ("2021-01-04T10:00:01.25", True),
    ("2021-01-04", True), ("2021-01-04 10:00:00\n", False), ("2021-1-4 10:00:00", False), ("2021/01/04 10:00", False), ("2021-02-30 10:00:00", False),
    ("2021-01-04 25:00:00", False), ("unknown", False), ("", False), (None, False), ("2021-01-04 10:00:00+02:00", False),
])
def test_parse_time(spark, text, valid):
    got = spark.createDataFrame([(text,)], "t string").select(C.valid_time("t").alias("v")).first().v
    assert got is valid


def test_pct_and_ratio_are_null_on_zero(spark):
    r = spark.range(1).select(C.pct(F.lit(3), F.lit(0)).alias("p"), C.ratio(F.lit(1.0), F.lit(0)).alias("r"),
                              C.pct(F.lit(1), F.lit(4)).alias("q")).first()
    assert r.p is None and r.r is None and r.q == 25.0


def test_elapsed_time_ignores_session_time_zone(spark):
    # 02:30 on 2021-03-14 does not exist in New York; zone-less times must not care.
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("2021-03-14 02:30:00", "2021-03-15 02:30:00.5")], "p string, d string")
        r = df.select(C.delivery_days(F.lit(1), C.parse_time("p"), C.parse_time("d")).alias("days")).first()
        assert r.days == 1.0 + 0.5 / 86400
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
