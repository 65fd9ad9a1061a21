import datetime

from pyspark.sql import functions as F

from linkstats.functions import (
    datetime_label, parse_instant, round_half_even, second_label, utc_day, utc_hour,
)
from linkstats.functions.times import ISO_LOCAL, utc_text


def test_labels_are_utc_whatever_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 05:30:00.25 UTC on 2026-11-01 falls in New York's repeated hour.
        df = spark.range(1).select(F.timestamp_micros(F.lit(1793511000250000)).alias("ts"))
        r = df.select(second_label("ts").alias("a"), datetime_label("ts").alias("b"),
                      utc_text("ts", ISO_LOCAL).alias("c"), utc_day("ts").alias("d"),
                      F.unix_micros(utc_hour("ts")).alias("h")).first()
        assert (r.a, r.b, r.c) == ("2026-11-01_05-30-00", "2026-11-01 05:30:00",
                                   "2026-11-01T05:30:00.250000")
        assert r.d == datetime.date(2026, 11, 1) and r.h == 1793509200000000
        parsed = spark.range(1).select(
            F.unix_micros(parse_instant(F.lit("2026-11-01 05:30:00"))).alias("p"),
            F.unix_micros(parse_instant(F.lit("2026-11-01T15:30:00+10:00"))).alias("q")).first()
        assert parsed.p == parsed.q == 1793511000000000
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_round_half_even_on_scaled_value(spark):
    r = spark.range(1).select(round_half_even(F.lit(0.125), 2).alias("a"),
                              round_half_even(F.lit(0.375), 2).alias("b")).first()
    assert (r.a, r.b) == (0.12, 0.38)
