"""Price operators on small hand-built series, including odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barrelwise.operators import prices as ops
from barrelwise.sources.schemas import PRICE_LANDING
from tests.series import ramp

DAILY = "commodity_code string, price_date date, price_value double"
TS = dt.datetime(2027, 1, 1, 12, 0, tzinfo=dt.timezone.utc)


def daily(spark, rows):
    return spark.createDataFrame(rows, DAILY).withColumn("source", F.lit("EIA"))


def newest(df, column):
    return df.orderBy(F.col("price_date").desc()).first()[column]


def test_return_over_thirty_rows_of_a_ramp(spark):
    assert newest(ops.return_pct(daily(spark, ramp("WTI", 35)), 30), "return_pct") == -17.65
    assert newest(ops.return_pct(daily(spark, ramp("WTI", 10)), 30), "return_pct") is None


def test_volatility_of_a_ramp(spark):
    assert newest(ops.annualized_volatility(daily(spark, ramp("WTI", 30)), 20),
                  "volatility_pct") == 0.41


def test_moving_average_needs_a_full_window(spark):
    assert newest(ops.moving_average(daily(spark, ramp("WTI", 25)), 20), "moving_avg") == 74.75
    assert newest(ops.moving_average(daily(spark, ramp("WTI", 10)), 20), "moving_avg") is None


def test_non_positive_base_gives_no_return_and_skips_volatility_slot(spark):
    rows = ramp("X", 25)
    rows[5] = ("X", rows[5][1], 0.0)  # a zero price inside the 20-row frame
    df = daily(spark, rows)
    metrics = {r["price_date"]: r for r in ops.price_metrics(df).collect()}
    after_zero = rows[4][1]
    assert metrics[after_zero]["volatility_20_pct"] > 0
    r1 = ops.return_pct(daily(spark, [("X", dt.date(2026, 1, 1), -1.0),
                                      ("X", dt.date(2026, 1, 2), 5.0)]), 1).collect()
    assert [r["return_pct"] for r in sorted(r1, key=lambda r: r["price_date"])] == [None, None]


def test_one_usable_return_gives_zero_volatility(spark):
    rows = [("X", dt.date(2026, 1, d), p) for d, p in ((1, 0.0), (2, 0.0), (3, 1.0), (4, 2.0))]
    vol = ops.annualized_volatility(daily(spark, rows), 2).orderBy("price_date").collect()
    assert [r["volatility_pct"] for r in vol] == [0.0, 0.0, 0.0, 0.0]


def test_load_keeps_newest_delivery_and_rejects_bad_rows(spark):
    t0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    rows = [
        (" WTI", "WTI crude", "2026-01-02", 70.0, "EIA", t0),
        ("WTI", "WTI crude", "2026-01-02", 71.0, " EIA", t0 + dt.timedelta(days=3)),  # revision
        ("WTI", "WTI crude", "2026-01-02", 71.0, "EIA", t0 + dt.timedelta(days=3)),   # repeat
        ("WTI", "WTI crude", "2026/01/03", 72.0, "EIA", t0),
        ("WTI", "WTI crude", "2026-02-30", 72.0, "EIA", t0),
        ("WTI", "WTI crude", "", 72.0, "EIA", t0),
        ("WTI", "WTI crude", "2026-01-04", None, "EIA", t0),
        ("WTI", "WTI crude", "2026-01-05", float("nan"), "EIA", t0),
        ("wti", "WTI crude", "2026-01-05", -3.0, "EIA", t0),
    ]
    landing = spark.createDataFrame(rows, PRICE_LANDING)
    series = ops.load_price_series(landing).collect()
    assert sorted((r["commodity_code"], r["price_value"]) for r in series) == \
        [("WTI", 71.0), ("wti", -3.0)]
    reasons = sorted(r["reject_reason"] for r in ops.rejected_prices(landing).collect())
    assert reasons == ["bad date", "bad date", "bad date", "non-finite value", "null value"]


def test_daily_price_prefers_newest_then_smallest_source(spark):
    t0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    rows = [("HH", "gas", "2026-01-02", 3.0, "FRED", t0),
            ("HH", "gas", "2026-01-02", 2.0, "EIA", t0),
            ("HH", "gas", "2026-01-02", 9.0, "EIA", t0 - dt.timedelta(hours=1))]
    got = ops.daily_prices(spark.createDataFrame(rows, PRICE_LANDING)).first()
    assert (got["source"], got["price_value"]) == ("EIA", 2.0)


def test_stats_of_a_single_row_and_a_stale_series(spark):
    rows = [("A", dt.date(2026, 12, 31), 10.0), ("A", dt.date(2026, 12, 30), 12.0),
            ("B", dt.date(2026, 12, 20), 5.0)]
    df = daily(spark, rows)
    stats = {r["commodity_code"]: r for r in ops.latest_day_returns(df).collect()}
    assert stats["B"]["std_dev_30d"] is None
    assert stats["B"]["coefficient_of_variation_pct"] == 0.0
    assert stats["B"]["daily_return_pct"] is None
    assert stats["A"]["daily_return_pct"] == -16.67
    stale = ops.stale_series(df).collect()
    assert [(r["commodity_code"], r["days_behind"]) for r in stale] == [("B", 11)]


def test_zero_mean_gives_null_variation(spark):
    rows = [("Z", dt.date(2026, 12, 30), -1.0), ("Z", dt.date(2026, 12, 31), 1.0)]
    assert ops.price_stats(daily(spark, rows)).first()["coefficient_of_variation_pct"] is None


def test_series_summary_lists_codes_without_prices(spark):
    df = daily(spark, [("WTI", dt.date(2026, 12, 31), 75.0)])
    codes = spark.createDataFrame([("WTI",), ("URANIUM",)], "commodity_code string")
    got = {r["commodity_code"]: r for r in ops.series_summary(df, codes).collect()}
    assert got["WTI"]["latest_price"] == 75.0 and got["WTI"]["points"] == 1
    assert got["URANIUM"]["latest_price"] is None and got["URANIUM"]["points"] == 0


def test_anchored_return_and_market_features_for_missing_codes(spark):
    rows = [("WTI", dt.date(2026, 11, 20), 50.0), ("WTI", dt.date(2026, 11, 26), 60.0),
            ("WTI", dt.date(2026, 12, 31), 66.0)]
    codes = spark.createDataFrame([("WTI",), ("HO",)], "commodity_code string")
    got = {r["commodity_code"]: r for r in ops.market_features(daily(spark, rows), codes).collect()}
    assert got["WTI"]["return_30d_pct"] == 10.0  # base is the 2026-11-26 price
    assert got["HO"]["latest_price"] is None
    assert got["HO"]["return_30d_pct"] == 0.0 and got["HO"]["annualized_volatility_pct"] == 0.0


def test_half_cent_means_round_up(spark):
    rows = [("M", dt.date(2026, 12, 30), 1.00), ("M", dt.date(2026, 12, 31), 1.01)]
    assert ops.price_stats(daily(spark, rows)).first()["avg_price_30d"] == 1.01


@pytest.mark.parametrize("price,base,expected", [(39.17, 40.0, -2.08), (4.343, 4.0, 8.58)])
def test_returns_ending_on_a_half_round_away_from_zero(spark, price, base, expected):
    rows = [("R", dt.date(2026, 12, 30), base), ("R", dt.date(2026, 12, 31), price)]
    assert newest(ops.return_pct(daily(spark, rows), 1), "return_pct") == expected


def test_gap_report_counts_weekdays(spark):
    rows = [("G", dt.date(2026, 12, 4), 1.0),   # Friday
            ("G", dt.date(2026, 12, 5), 1.0),   # Saturday price counts as a point
            ("G", dt.date(2026, 12, 10), 1.0)]  # Thursday
    r = ops.price_gap_report(daily(spark, rows)).first()
    assert (r["points"], r["expected_weekdays"], r["missing_weekdays"], r["longest_gap_days"]) == \
        (3, 5, 3, 5)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from barrelwise.sources.tables import Tables
    landing = Tables(spark, sf001).price_landing
    a = ops.price_metrics(ops.daily_prices(landing)).collect()
    shuffled = landing.repartition(13).sortWithinPartitions(F.rand(7))
    b = ops.price_metrics(ops.daily_prices(shuffled)).collect()
    assert sorted(a) == sorted(b)


def test_snapshot_ranks_newest_first_and_skips_unscored_codes(spark):
    rows = [("WTI", dt.date(2026, 12, 31) - dt.timedelta(days=i), 100.0 - i) for i in range(5)]
    rows += [("XX", dt.date(2026, 12, 31), 1.0)]
    names = spark.createDataFrame([("WTI", "West Texas Intermediate")],
                                  "commodity_code string, commodity_name string")
    got = ops.price_snapshot(daily(spark, rows), names, ("WTI", "XX", "HO"), days=3).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["commodity_name"], r["latest_price"], r["price_n_days_ago"]) == \
        ("West Texas Intermediate", 100.0, 98.0)
    assert r["daily_return_pct"] == 1.01 and r["avg_price"] == 98.5
    assert r["analysis_date"] == dt.date(2026, 12, 31)


def test_price_series_as_of_ignores_later_deliveries(spark):
    t0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    rows = [("WTI", "WTI crude", "2026-01-02", 70.0, "EIA", t0),
            ("WTI", "WTI crude", "2026-01-02", 71.0, "EIA", t0 + dt.timedelta(days=3)),
            ("WTI", "WTI crude", "2026-01-03", 72.0, "EIA", t0 + dt.timedelta(days=3))]
    landing = spark.createDataFrame(rows, PRICE_LANDING)
    early = ops.price_series_as_of(landing, t0 + dt.timedelta(days=1)).collect()
    assert [(r["price_date"], r["price_value"]) for r in early] == [(dt.date(2026, 1, 2), 70.0)]
    late = ops.price_series_as_of(landing, t0 + dt.timedelta(days=30)).collect()
    assert sorted(late) == sorted(ops.load_price_series(landing).collect())
