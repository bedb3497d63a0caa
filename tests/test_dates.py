"""Dates and hours at their edges."""

from __future__ import annotations

import datetime as dt

from jobsift.functions.dates import parse_iso_date, utc_hour


def test_iso_date_ends_with_its_last_digit(spark):
    rows = spark.createDataFrame([("2024-07-03",), ("2024-07-03\n",)], "d string")
    assert [r[0] for r in rows.select(parse_iso_date("d")).collect()] == [dt.date(2024, 7, 3), None]


def test_utc_hour_in_a_zone_that_skips_one(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Toronto")
    try:
        seconds = int(dt.datetime(2026, 3, 8, 2, 30, tzinfo=dt.timezone.utc).timestamp())
        found = spark.sql(f"SELECT timestamp_seconds({seconds}) AS t").select(
            utc_hour("t").cast("long")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == seconds - 1800
