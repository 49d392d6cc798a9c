"""Scalar column helpers."""

import datetime as dt

from pyspark.sql import functions as F

from tickforge.functions import (composite_key, date_spine, epoch_ms_to_timestamp, hour_floor,
                                 is_integer_text, iso_date, pair_symbol, parse_number,
                                 safe_divide, timestamp_literal, timestamp_to_epoch_ms)


def test_pair_symbol_and_composite_key(spark):
    df = spark.createDataFrame([("btc", dt.datetime(2025, 1, 1, 5)), (None, dt.datetime(2025, 1, 1, 5)),
                                ("Eth", None)], "t string, ts timestamp_ntz")
    out = df.select(pair_symbol("t").alias("p"), composite_key(F.upper("t"), "ts").alias("k")).collect()
    assert [r["p"] for r in out] == ["BTCUSDT", None, "ETHUSDT"]
    assert [r["k"] for r in out] == ["BTC-2025-01-01 05:00:00", None, None]


def test_epoch_round_trip_in_a_daylight_saving_gap(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ms = [1735689600000, 1741487400000, 1741505400123]
        df = spark.createDataFrame([(m,) for m in ms], "ms long").withColumn("ts", epoch_ms_to_timestamp("ms"))
        out = df.select("ts", timestamp_to_epoch_ms("ts").alias("back"), hour_floor("ts").alias("h"),
                        timestamp_literal(dt.datetime(2025, 3, 9, 2, 30)).alias("lit")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r["back"] for r in out] == ms
    assert out[1]["ts"] == dt.datetime(2025, 3, 9, 2, 30)
    assert out[1]["h"] == dt.datetime(2025, 3, 9, 2, 0)
    assert out[2]["h"] == dt.datetime(2025, 3, 9, 7, 0)
    assert out[0]["lit"] == dt.datetime(2025, 3, 9, 2, 30)


def test_date_spine_and_iso_date(spark):
    d = dt.date(2025, 1, 30)
    days = [r["date"] for r in date_spine(spark, d, dt.date(2025, 2, 2)).orderBy("date").collect()]
    assert days == [dt.date(2025, 1, 30), dt.date(2025, 1, 31), dt.date(2025, 2, 1)]
    assert date_spine(spark, d, d).count() == 0
    assert date_spine(spark, d, dt.date(2025, 1, 1)).count() == 0
    assert spark.createDataFrame([(d,)], "d date").select(iso_date("d")).first()[0] == "2025-01-30"


def test_number_parsing_and_division(spark):
    texts = ["12", "-0.5", "3.", ".25", "+7", "x", "", "1.2.3", "--", "1,5", "1e5", "NaN", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r["v"] for r in df.select(parse_number("s").alias("v")).collect()]
    assert got == [12.0, -0.5, 3.0, 0.25, 7.0, None, None, None, None, None, None, None, None]
    ints = [r["i"] for r in df.select(is_integer_text("s").alias("i")).collect()]
    assert ints == [True] + [False] * 12
    div = spark.createDataFrame([(1.0, 0.0), (1.0, None), (3.0, 2.0)], "a double, b double")
    assert [r[0] for r in div.select(safe_divide(F.col("a"), F.col("b"))).collect()] == [None, None, 1.5]
