"""Replays, forecasts and model requests see only what was known on their day."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from barrelwise.jobs import signals
from barrelwise.operators import forecasts
from barrelwise.operators.prices import SCORED_CODES, daily_prices
from barrelwise.plans import signal_history as history
from barrelwise.plans import signal_run
from barrelwise.sources.schemas import SIGNAL_CANDIDATES, SUPPLY_DEMAND_BALANCE
from barrelwise.sources.tables import Tables

START = dt.date(2024, 1, 1)
FEATURES = ("utilization_pct", "inventory_days", "return_30d", "volatility")
SCORES = ("supply_demand_score", "price_momentum_score", "geopolitical_score", "seasonal_score",
          "composite_score", "signal_rating")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backtest_rows_equal_runs_on_their_day(spark, data_root, folder):
    t = Tables(spark, os.path.join(data_root, folder))
    replay = signals.signal_backtest(spark, os.path.join(data_root, folder)).cache()
    daily = daily_prices(t.price_landing, codes=SCORED_CODES).cache()
    for day in (dt.date(2020, 1, 20), dt.date(2022, 3, 15), dt.date(2025, 10, 1), dt.date(2026, 12, 31)):
        features = signal_run.derive_signal_features(
            daily.filter(F.col("price_date") <= F.lit(day)), t.supply_demand_balance,
            signal_run.codes_frame(spark), day)
        columns = ["commodity_code", *FEATURES, *SCORES]
        run = {r["commodity_code"]: r for r in signal_run.score_features(features).select(*columns).collect()}
        rows = replay.filter(F.col("as_of") == F.lit(day)).select(*columns).collect()
        assert [r for r in rows if r != run[r["commodity_code"]]] == []
        priced = {r[0] for r in daily.filter(F.col("price_date") == F.lit(day)).select("commodity_code").collect()}
        assert {r["commodity_code"] for r in rows} == priced


def test_backtest_without_later_rows_differs_only_in_what_followed(spark, sf001):
    t = Tables(spark, sf001)
    day = dt.date(2025, 6, 30)
    daily = daily_prices(t.price_landing, codes=SCORED_CODES)
    whole = history.signal_backtest(daily, t.supply_demand_balance).filter(F.col("as_of") <= F.lit(day))
    cut = history.signal_backtest(daily.filter(F.col("price_date") <= F.lit(day)),
                                  t.supply_demand_balance.filter(F.col("date") <= F.lit(day)))
    known = [c for c in whole.columns if c != "forward_return_pct"]
    assert sorted(whole.select(*known).collect(), key=str) == sorted(cut.select(*known).collect(), key=str)


def test_return_that_followed(spark):
    rows = [("WTI", START + dt.timedelta(i), p) for i, p in enumerate([10.0, 0.0, -5.0, 12.5])]
    daily = spark.createDataFrame(rows, "commodity_code string, price_date date, price_value double")
    none = spark.createDataFrame([], SUPPLY_DEMAND_BALANCE)
    found = history.signal_backtest(daily, none, horizon=3).orderBy("as_of").collect()
    assert [r["forward_return_pct"] for r in found] == [25.0, None, None, None]
    assert [r["forward_return_pct"] for r in history.signal_backtest(daily, none, 1).orderBy("as_of").collect()] == [
        -100.0, None, None, None]


def walk(spark, seed, n, back=0.0):
    """Made-up daily prices: random steps, pulled back to 50 by a share of their distance."""
    pick, price, rows = random.Random(seed), 50.0, []
    for i in range(n):
        price += pick.gauss(0, 1) + back * (50 - price)
        rows.append((f"C{seed}", START + dt.timedelta(i), price))
    return spark.createDataFrame(rows, "commodity_code string, price_date date, price_value double")


def test_forecasts_return_to_the_mean_only_where_prices_did(spark):
    first = dt.date(2026, 1, 1)
    free = forecasts.price_forecasts(walk(spark, 1, 1000), first).collect()
    assert all(r["forecast_price"] == r["last_price"] for r in free)
    bound = forecasts.price_forecasts(walk(spark, 2, 1000, 0.2), first).collect()
    assert all(abs(r["forecast_price"] - 50) < 0.6 * abs(r["last_price"] - 50) + 1 for r in bound)


def test_forecasts_use_no_later_price(spark):
    daily, first = walk(spark, 3, 700), dt.date(2024, 9, 1)
    whole = {r["forecast_date"]: r for r in forecasts.price_forecasts(daily, first).collect()}
    assert min(whole) == dt.date(2024, 9, 30) and len(whole) == 15
    end = dt.date(2025, 3, 31)
    cut = forecasts.price_forecasts(daily.filter(F.col("price_date") <= F.lit(end)), first).collect()
    assert [r for r in cut if r[:6] != whole[r["forecast_date"]][:6]] == []
    assert [r["actual_price"] for r in cut if r["forecast_date"] == end] == [None]


@pytest.mark.parametrize("price", [0.0, -3.0, 7.0])
def test_forecast_of_a_price_that_never_moves(spark, price):
    rows = [("C", START + dt.timedelta(i), price) for i in range(260)]
    daily = spark.createDataFrame(rows, "commodity_code string, price_date date, price_value double")
    found = forecasts.price_forecasts(daily, START).collect()
    assert [r[2:] for r in found] == [(price, price, price, price, None)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecasts_are_close_and_ranges_hold_what_they_say(spark, data_root, folder):
    daily = daily_prices(Tables(spark, os.path.join(data_root, folder)).price_landing)
    found = forecasts.price_forecasts(daily, dt.date(2025, 1, 1)).toPandas()
    assert ((found.low_price <= found.forecast_price) & (found.forecast_price <= found.high_price)).all()
    known = found[found.actual_price.notna() & (found.last_price > 0)]
    miss = ((known.forecast_price - known.actual_price).abs() / known.last_price).median()
    stay = ((known.last_price - known.actual_price).abs() / known.last_price).median()
    assert miss <= 1.05 * stay
    assert 0.72 <= known.actual_price.between(known.low_price, known.high_price).mean() <= 0.88


def candidate(**values):
    row = {"candidate_id": 1, "commodity_code": "WTI", "status": "submitted",
           "generated_at": dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc), **values}
    return tuple(row.get(c) for c in SIGNAL_CANDIDATES.fieldNames())


def test_requests_hold_the_context_of_their_day(spark):
    rows = [("WTI", START + dt.timedelta(i), 100.0 + i) for i in range(90)]
    daily = spark.createDataFrame(rows, "commodity_code string, price_date date, price_value double")
    values = {"commodity_code": "WTI", "period": "2024-W08", "date": dt.date(2024, 2, 23), "inventory_mmbl": 90.0,
              "consumption_mbd": 3.0, "utilization_pct": 91.5}
    balances = spark.createDataFrame([tuple(values.get(c) for c in SUPPLY_DEMAND_BALANCE.fieldNames())],
                                     SUPPLY_DEMAND_BALANCE)
    candidates = spark.createDataFrame([
        candidate(composite_score=61.25, signal_rating="Buy", supply_demand_score=62.5, seasonal_score=63.5),
        candidate(candidate_id=2, commodity_code="new code"), candidate(candidate_id=3, status="analyzed")],
        SIGNAL_CANDIDATES)
    known, unknown = history.narrative_requests(candidates, daily, balances).orderBy("candidate_id").collect()
    assert known["as_of"] == dt.date(2024, 3, 1) and (known["max_tokens"], known["temperature"]) == (800, 0.3)
    assert known["latest_price"] == 160.0 and known["return_30d"] == 23.08 and known["inventory_days"] == 30.0

    def prompt(row):
        [message] = row["messages"]
        assert message["role"] == "user" and len(message["content"]) == len(row["system"]) == 1
        return message["content"][0]["text"]

    def context(row):
        [line] = [x for x in prompt(row).splitlines() if x.startswith("{")]
        return json.loads(line)

    assert context(known) == {c: known[c] for c in history.CONTEXT_COLUMNS}
    assert context(unknown) == dict.fromkeys(history.CONTEXT_COLUMNS)
    for part in ("WTI", "61.25", "Buy", "62 of 100", "64 of 100", "momentum: 50 of 100"):
        assert part in prompt(known)
    for part in ("new code", "N/A", "Hold"):
        assert part in prompt(unknown)
