"""Keyed upserts and the declared data checks."""

import datetime as dt

from tickforge.operators import audits
from tickforge.operators.quality import Check, check_not_null, check_unique, run_checks
from tickforge.sources.schemas import RAW_KLINES
from tickforge.sources.store import KeyedTable
from tickforge.sources.tables import upsert

T = dt.datetime(2025, 1, 1)


def _k(sym, h, close, close_time_min=59):
    return (sym, T + dt.timedelta(hours=h), 1.0, 2.0, 0.5, close, 3.0,
            T + dt.timedelta(hours=h, minutes=close_time_min))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_replaces_keys_and_keeps_repeats(spark):
    target = spark.createDataFrame([_k("A", 0, 1.0), _k("A", 0, 1.0), _k("A", 1, 1.0), _k("B", 0, 1.0)], RAW_KLINES)
    batch = spark.createDataFrame([_k("A", 1, 9.0), _k("C", 0, 9.0)], RAW_KLINES)
    once = upsert(target, batch, ["symbol", "open_time"])
    assert _rows(once) == sorted([_k("A", 0, 1.0), _k("A", 0, 1.0), _k("B", 0, 1.0), _k("A", 1, 9.0), _k("C", 0, 9.0)])
    assert _rows(upsert(once, batch, ["symbol", "open_time"])) == _rows(once)
    lower = spark.createDataFrame([_k("a", 0, 5.0)], RAW_KLINES)
    assert len(_rows(upsert(target, lower, ["symbol", "open_time"]))) == 5


def test_keyed_table_batches_are_idempotent_and_ordered(spark, scratch):
    base = spark.createDataFrame([_k("A", 0, 1.0), _k("A", 1, 1.0)], RAW_KLINES)
    table = KeyedTable(spark, f"{scratch}/t", RAW_KLINES, ["symbol", "open_time"], base=base)
    b1 = spark.createDataFrame([_k("A", 1, 2.0)], RAW_KLINES)
    b2 = spark.createDataFrame([_k("A", 1, 3.0), _k("B", 0, 3.0)], RAW_KLINES)
    assert table.write_batch(b1) == 0
    assert table.write_batch(b2) == 1
    expected = sorted([_k("A", 0, 1.0), _k("A", 1, 3.0), _k("B", 0, 3.0)])
    assert _rows(table.read()) == expected
    table.write_batch(b2, 1)
    assert _rows(table.read()) == expected
    table.write_batch(b2)
    assert _rows(table.read()) == expected
    # split ingestion equals one combined batch
    one = KeyedTable(spark, f"{scratch}/u", RAW_KLINES, ["symbol", "open_time"], base=base)
    one.write_batch(upsert(b1, b2, ["symbol", "open_time"]))
    assert _rows(one.read()) == expected
    assert _rows(table.compact(f"{scratch}/compacted")) == expected


def test_not_null_and_unique_checks(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,)], "k string")
    assert check_not_null(df, "k").count() == 2
    dup = check_unique(df, "k").collect()
    assert [(r["k"], r["n_records"]) for r in dup] == [("a", 2)]
    report = {(r["check_name"]): (r["n_failures"], r["passed"]) for r in
              run_checks(df, [Check("m", "not_null", ("k",)), Check("m", "unique", ("k",))]).collect()}
    assert report == {"not_null": (2, False), "unique": (1, False)}


def test_duplicate_keys_and_gaps(spark):
    rows = [_k("A", 0, 1.0), _k("A", 0, 1.0), _k("A", 0, 2.0, 30), _k("A", 1, None), _k("A", 1, None),
            _k("A", 4, 1.0), _k("B", 0, 1.0)]
    df = spark.createDataFrame(rows, RAW_KLINES)
    dup = {(r["symbol"], r["open_time"]): (r["n_records"], r["n_versions"], r["n_close_times"])
           for r in audits.duplicate_candle_keys(df).collect()}
    assert dup == {("A", T): (3, 2, 2), ("A", T + dt.timedelta(hours=1)): (2, 1, 1)}
    gaps = [(r["symbol"], r["gap_start"], r["gap_end"], r["missing_hours"]) for r in audits.hourly_gaps(df).collect()]
    assert gaps == [("A", T + dt.timedelta(hours=2), T + dt.timedelta(hours=3), 2)]


def test_month_partitioned_keyed_table(spark, scratch):
    from pyspark.sql import functions as F
    month = ("open_month", lambda: F.trunc(F.to_date(F.col("open_time")), "month"))
    feb = T + dt.timedelta(days=40)
    base_rows = [_k("A", 0, 1.0), _k("A", 0, 1.0), _k("A", 1, 1.0), ("A", feb, 1.0, 2.0, 0.5, 1.0, 3.0, feb)]
    base = spark.createDataFrame(base_rows, RAW_KLINES)
    table = KeyedTable(spark, f"{scratch}/t", RAW_KLINES, ["symbol", "open_time"], base=base, partition=month)
    table.write_batch(spark.createDataFrame([_k("A", 1, 9.0)], RAW_KLINES))
    expected = sorted([_k("A", 0, 1.0), _k("A", 0, 1.0), _k("A", 1, 9.0), base_rows[3]])
    assert _rows(table.read()) == expected
    compacted = table.compact(f"{scratch}/c")
    assert sorted(tuple(r)[:8] for r in compacted.select(*RAW_KLINES.fieldNames()).collect()) == expected
    again = KeyedTable(spark, f"{scratch}/t2", RAW_KLINES, ["symbol", "open_time"],
                       base=compacted, partition=month)
    again.write_batch(spark.createDataFrame([_k("A", 0, 5.0)], RAW_KLINES))
    plan = again.read()
    assert sorted(_rows(plan)) == sorted([_k("A", 0, 5.0), _k("A", 1, 9.0), base_rows[3]])


def test_latest_candle_version_wins(spark):
    from tickforge.plans.models import stg_crypto_prices
    early, late = T + dt.timedelta(minutes=30), T + dt.timedelta(minutes=59, seconds=59)
    rows = [("A", T, 1.0, 2.0, 0.5, 1.5, 3.0, early),
            ("A", T, 1.0, 2.0, 0.5, 1.7, 3.0, late),
            ("A", T, 1.0, 2.0, 0.5, 1.7, 3.0, late),
            ("B", T, 1.0, 2.0, 0.5, None, 3.0, late),
            ("B", T, 1.0, 2.0, 0.5, 1.2, 3.0, late),
            ("B", T, 1.0, 2.0, 0.5, 1.1, 3.0, late),
            ("C", T, 1.0, 2.0, 0.5, None, 3.0, late)]
    got = {r["symbol"]: (r["price_usd"], r["close_time"])
           for r in stg_crypto_prices(spark.createDataFrame(rows, RAW_KLINES)).collect()}
    assert got == {"A": (1.7, late), "B": (1.2, late), "C": (None, late)}


def test_csv_snapshot_round_trip(spark, scratch):
    from tickforge.plans.marts import DIM_COINS_SCHEMA, FCT_FX_RATES_SCHEMA
    from tickforge.sources.tables import read_csv_snapshot, write_csv_snapshot
    # made-up coins and rates, with awkward text on purpose
    coins = spark.createDataFrame([
        ("AAAUSDT", "Alpha ", 1, None, True),
        ("ŁIQUSDT", "Łiqu", None, "", False),
        ("CCCUSDT", 'Gamma, "the third"', 15, "https://img.example/c.png?1", False)], DIM_COINS_SCHEMA)
    rates = spark.createDataFrame([
        (dt.date(2025, 1, 1), 1500.123456789, None),
        (dt.date(2025, 1, 3), 1e-7, -1500.123456689),
        (dt.date(2025, 1, 4), 0.0, -1e-7)], FCT_FX_RATES_SCHEMA)
    for name, df, schema in (("dim_coins", coins, DIM_COINS_SCHEMA), ("fct_fx_rates", rates, FCT_FX_RATES_SCHEMA)):
        path = f"{scratch}/{name}.csv"
        write_csv_snapshot(df, path)
        back = read_csv_snapshot(spark, path, schema)
        assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
        header = spark.read.text(path).first()["value"]
        assert header == ",".join(schema.fieldNames())
    text = "\n".join(r["value"] for r in spark.read.text(f"{scratch}/dim_coins.csv").collect())
    assert "true" in text and "false" in text and "Alpha ," in text


def test_keyed_checks_equal_separate_checks(spark):
    from tickforge.operators.quality import run_keyed_checks
    # made-up rows with NULL keys, NULL values and repeated keys
    rows = [("a", 1, 1.0), ("a", 1, None), ("a", 2, 3.0), (None, 1, 1.0), (None, 1, 2.0),
            ("b", None, None), ("b", None, 1.0), ("c", 3, 1.0)]
    df = spark.createDataFrame(rows, "k string, t int, v double")
    checks = [Check("m", "not_null", ("k",)), Check("m", "not_null", ("t",)),
              Check("m", "not_null", ("v",)), Check("m", "unique", ("k", "t"))]
    fused = sorted(map(tuple, run_keyed_checks(df, checks, ["k", "t"]).collect()))
    separate = sorted(map(tuple, run_checks(df, checks).collect()))
    assert fused == separate
    assert ("m", "k, t", "unique", 1, False) in fused
