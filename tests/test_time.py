"""Time arithmetic on zone-less timestamps does not depend on the session time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lampwire.functions.time import from_micros, micros, utc_day, utc_hour

# wall-clock times around daylight-saving changes in a zone that has them
TIMES = ["2024-03-10 01:30:00.123456", "2024-03-10 02:30:00.5", "2024-03-10 03:30:00",
         "2024-11-03 01:30:00", "1969-12-31 23:59:59.5"]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_micros_and_truncation_ignore_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t in TIMES], "x string").select(
            F.to_timestamp_ntz("x").alias("ts"))
        rows = df.select("ts", micros("ts").alias("m"), from_micros(micros("ts")).alias("back"),
                         utc_hour("ts").alias("h"), utc_day("ts").alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    epoch = dt.datetime(1970, 1, 1)
    for r in rows:
        delta = r.ts - epoch
        assert r.m == (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
        assert r.back == r.ts
        assert r.h == r.ts.replace(minute=0, second=0, microsecond=0)
        assert r.d == r.ts.date()
