"""Column functions on hand-made odd values."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from ledgerline.functions import clean_status, day_prefix, is_calendar_date, lenient_long, month_prefix, utc_hour, year_prefix


def _one_column(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def test_clean_status(spark):
    df = _one_column(spark, [" complete ", "CLOSED", "", "   ", None, "pending_payment\t"])
    got = [r[0] for r in df.select(clean_status("v")).collect()]
    assert got == ["COMPLETE", "CLOSED", None, None, None, "PENDING_PAYMENT\t"]


def test_lenient_long(spark):
    df = _one_column(spark, ["42", "-7", " 42", "42 ", "x42", "4.2", "", None, "99999999999999999999", "0012"])
    got = [r[0] for r in df.select(lenient_long("v")).collect()]
    assert got == [42, -7, None, None, None, None, None, None, None, 12]


def test_is_calendar_date(spark):
    df = _one_column(spark, ["2022-03-05", "2021-02-29", "2024-02-29", "2022-3-5", "2022-03-05 ", "not a date", None])
    got = [r[0] for r in df.select(is_calendar_date("v")).collect()]
    assert got == [True, False, True, False, False, False, False]


def test_date_prefixes(spark):
    df = _one_column(spark, ["2022-03-05 14:02:11", "2022-03-05T14:02:11", "2022", None])
    rows = df.select(year_prefix("v"), month_prefix("v"), day_prefix("v")).collect()
    assert [tuple(r) for r in rows] == [
        ("2022", "2022-03", "2022-03-05"),
        ("2022", "2022-03", "2022-03-05"),
        ("2022", "2022", "2022"),
        (None, None, None),
    ]


def test_utc_hour_ignores_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    df = spark.createDataFrame([(1_641_000_000_123,)], "ms bigint").select(F.timestamp_millis("ms").alias("ts"))
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        seconds = df.select(F.unix_seconds(utc_hour("ts"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert seconds == 1_641_000_000 // 3600 * 3600
    assert datetime.datetime.fromtimestamp(seconds, datetime.timezone.utc).minute == 0
