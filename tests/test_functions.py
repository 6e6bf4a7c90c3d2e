import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lodgeflow.functions import date_key, month_start, rounded_mean_2dp, rounded_ratio, title_case


def test_rounded_ratio_rounds_halves_away_from_zero(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (-2, 3), (1, 200), (5, 0), (3, 8)],
                               "n long, d long")
    got = [r.r for r in df.select(rounded_ratio(F.col("n"), F.col("d")).alias("r")).collect()]
    assert got == [Decimal("0.33"), Decimal("0.67"), Decimal("-0.67"), Decimal("0.01"), None,
                   Decimal("0.38")]


def test_rounded_mean_is_exact_where_avg_rounds_twice(spark):
    # 0.00499975 would round up after avg's six-place rounding; the exact mean rounds down.
    values = [(Decimal("0.01"),)] * 9999 + [(Decimal("0.00"),)] * 10001
    df = spark.createDataFrame(values, "v decimal(10,2)")
    assert df.agg(rounded_mean_2dp(F.col("v"))).first()[0] == Decimal("0.00")
    # 16.665 (mean of 0.00 and 33.33) rounds up.
    two = spark.createDataFrame([(Decimal("0.00"),), (Decimal("33.33"),)], "v decimal(5,2)")
    assert two.agg(rounded_mean_2dp(F.col("v"))).first()[0] == Decimal("16.67")
    empty = spark.createDataFrame([(None,)], "v decimal(5,2)")
    assert empty.agg(rounded_mean_2dp(F.col("v"))).first()[0] is None


def test_title_case_starts_words_after_any_non_alphanumeric(spark):
    df = spark.createDataFrame([("WI-FI",), ("private bath",), ("x__y9a",), ("",), (None,),
                                ("élan vital",)], "s string")
    got = [r.t for r in df.select(title_case(F.col("s")).alias("t")).collect()]
    assert got == ["Wi-Fi", "Private Bath", "X__Y9a", "", None, "Élan Vital"]


def test_calendar_keys(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29),)], "d date")
    row = df.select(date_key(F.col("d")).alias("k"), month_start(F.col("d")).alias("m")).first()
    assert row.k == 20240229 and row.m == dt.date(2024, 2, 1)
