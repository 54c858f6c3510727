import datetime as dt

from pyspark.sql import functions as F

from cardstar.functions.parse import (
    parse_decimal, parse_flag, parse_int, parse_long, parse_money, parse_month_year, parse_timestamp)


def _apply(spark, fn, values, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"s {type_}")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_int_rule(spark):
    got = _apply(spark, parse_int, ["007", "0002", " 12 ", "+5", "-3", "12.0", "abc", "3000000000", "", None, "1e3"])
    assert got == [7, 2, 12, 5, -3, None, None, None, None, None, None]


def test_long_rule(spark):
    got = _apply(spark, parse_long, ["4123456789012345", "3000000000", "x"])
    assert got == [4123456789012345, 3000000000, None]


def test_money_rule(spark):
    got = _apply(spark, parse_money, ["$1,204.50", "$-77.00", "(5.00)", "", None, "58000", "$58,000"])
    assert got == [1204.5, -77.0, None, None, None, 58000.0, 58000.0]
    assert _apply(spark, lambda c: parse_money(c, "$,%"), ["15%", "$24,290"]) == [15.0, 24290.0]


def test_decimal_rule(spark):
    assert _apply(spark, parse_decimal, ["05663", "05663.0", "1e3", "$5", "NaN"]) == [5663.0, 5663.0, 1000.0, None, None]


def test_flags(spark):
    got = _apply(spark, parse_flag, ["YES", "No", " true ", "T", "y", "1", "0", "maybe", None, "FALSE"])
    assert got == [True, False, True, True, True, True, False, None, None, False]


def test_month_year(spark):
    got = _apply(spark, parse_month_year, ["12/2022", "3/2022", "12/22", "12/99", "13/2022", "2022", "12-2026", "",
                                           None, "01/68", "1/69"])
    assert got == [dt.date(2022, 12, 1), dt.date(2022, 3, 1), dt.date(2022, 12, 1), dt.date(1999, 12, 1),
                   None, None, None, None, None, dt.date(2068, 1, 1), dt.date(1969, 1, 1)]


def test_timestamp_rule(spark):
    got = _apply(spark, parse_timestamp, ["2024-03-05 09:15:00", "2024-03-05T09:15", "2024-03-05",
                                          "03/05/2024 09:15", "2024-02-30 10:00:00", " 2024-03-05 09:15:00.5 ",
                                          None, "2024-3-5"])
    assert got[0] == dt.datetime(2024, 3, 5, 9, 15)
    assert got[1] == dt.datetime(2024, 3, 5, 9, 15)
    assert got[2] == dt.datetime(2024, 3, 5)
    assert got[3] is None and got[4] is None and got[6] is None and got[7] is None
    assert got[5] == dt.datetime(2024, 3, 5, 9, 15, 0, 500000)


def test_timestamp_rule_ignores_session_zone_and_bad_clock(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _apply(spark, lambda c: F.unix_micros(parse_timestamp(c)),
                     ["2024-03-05 09:15:00", "2024-03-05 09:15:60", "2024-03-05 24:00"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[0] == int(dt.datetime(2024, 3, 5, 9, 15, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert got[1] is None and got[2] is None
