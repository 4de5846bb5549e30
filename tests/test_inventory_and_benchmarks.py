"""Inventory warnings and ranges, margins and reconciled prices, on small series and whole tables."""

from __future__ import annotations

import datetime as dt
import os
import random
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from barrelwise.jobs import balances as balance_jobs
from barrelwise.jobs import prices as price_jobs
from barrelwise.operators import benchmarks, infrastructure, inventory
from barrelwise.operators import prices as price_ops
from barrelwise.sources.tables import Tables

FRIDAY = dt.date(2020, 1, 3)
WEEKS = "commodity_code string, date date, inventory_mmbl double, consumption_mbd double"
QUOTES = "commodity_code string, price_date date, source string, price_value double"


def weeks(code, inventories, start=FRIDAY):
    """One balance a week that consumes a million barrels a day, so inventory equals days of coverage."""
    return [(code, start + dt.timedelta(weeks=i), float(v), 1.0) for i, v in enumerate(inventories)]


def test_warning_uses_only_outcomes_that_had_shown(spark):
    rnd = random.Random(5)
    rows = [r for code in "ABC" for r in weeks(code, [rnd.choice([10, 25, 60, 60]) for _ in range(90)])]
    found = {(r.commodity_code, r.date): r for r in
             inventory.drawdown_warnings(spark.createDataFrame(rows, WEEKS)).collect()}
    assert len(found) == 3 * (90 - 52)
    until = FRIDAY + dt.timedelta(weeks=70)
    early = inventory.drawdown_warnings(spark.createDataFrame([r for r in rows if r[1] <= until], WEEKS)).collect()
    assert len(early) == 3 * (71 - 52)
    for r in early:
        assert r.risk == pytest.approx(found[r.commodity_code, r.date].risk, abs=1e-12)
        assert (r.became_critical is None) == (r.date > until - dt.timedelta(weeks=4))


def test_warning_of_one_week_by_hand(spark):
    # Alternates between 4 critical weeks and 8 comfortable ones; nothing else shares its classes.
    series = [10 if i % 12 < 4 else 60 for i in range(60)]
    found = inventory.drawdown_warnings(spark.createDataFrame(weeks("A", series), WEEKS)).orderBy("date").collect()
    place = 55
    known = [i for i in range(place - 3) if series[i] == series[place]]
    hits = sum(10 in series[i + 1:i + 5] for i in known)
    shared = (hits + 1) / (len(known) + 2)
    row = found[place - 52]
    assert row.date == FRIDAY + dt.timedelta(weeks=place)
    assert row.risk == pytest.approx((hits + 52 * shared) / (len(known) + 52))
    assert row.is_critical is False and row.became_critical is False


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_warnings_beat_plain_forecasts(spark, data_root, folder):
    rows = balance_jobs.drawdown_warnings(spark, os.path.join(data_root, folder)).collect()
    assert all(0 <= r.risk <= 1 for r in rows)
    known = [r for r in rows if r.became_critical is not None]
    share = mean(r.became_critical for r in known)
    plain = min(mean((share - r.became_critical) ** 2 for r in known),
                mean((r.is_critical - r.became_critical) ** 2 for r in known))
    assert len(known) >= 500
    assert mean((r.risk - r.became_critical) ** 2 for r in known) <= 0.01 + 1.1 * plain


def test_lasting_shortage_is_recognised(spark):
    rnd, rows = random.Random(2), []
    for code in range(6):
        level = 60
        series = [level := (70 - level if rnd.random() < 0.02 else level) for _ in range(300)]
        rows += weeks(str(code), series)
    found = [r for r in inventory.drawdown_warnings(spark.createDataFrame(rows, WEEKS)).collect()
             if r.became_critical is not None]
    assert min(r.risk for r in found if r.is_critical) > 0.7 > 0.4 > max(r.risk for r in found if not r.is_critical)


def test_seasonal_range_joins_week_53_to_52_and_skips_the_own_year(spark):
    rows = [("A", dt.date(2019, 12, 27), 10.0, 1.0),   # week 52 of 2019
            ("A", dt.date(2020, 12, 25), 30.0, 1.0),   # weeks 52 and 53 of 2020
            ("A", dt.date(2021, 1, 1), 20.0, 1.0), ("A", dt.date(2021, 1, 1), 5.0, 9.0),
            ("A", dt.date(2021, 12, 31), 50.0, 1.0), ("A", dt.date(2021, 12, 24), float("nan"), 1.0)]
    found = {r.date: r for r in inventory.seasonal_range(spark.createDataFrame(rows, WEEKS)).collect()}
    assert len(found) == 4
    assert (found[rows[0][1]].years, found[rows[0][1]].position) == (0, None)
    new_year, last = found[dt.date(2021, 1, 1)], found[dt.date(2021, 12, 31)]
    assert (new_year.inventory_mmbl, new_year.years, new_year.mean_mmbl, new_year.position) == (20.0, 1, 10.0, "above")
    assert (last.years, last.low_mmbl, last.high_mmbl, last.mean_mmbl) == (2, 10.0, 30.0, 20.0)
    assert last.difference_pct == pytest.approx(150.0)


def reconciled(spark, quotes):
    """Quotes by day number: reconciled price by day number."""
    rows = [("A", FRIDAY + dt.timedelta(d), f"s{i}", float(v)) for d, values in quotes.items()
            for i, v in enumerate(values)]
    return {(r.price_date - FRIDAY).days: r.reconciled_price
            for r in benchmarks.reconciled_prices(spark.createDataFrame(rows, QUOTES)).collect()}


def test_a_faulty_source_does_not_move_the_price(spark):
    found = reconciled(spark, {0: [100, 100.5, 180], 1: [100, 900], 2: [99], 3: [101, 0], 4: [0], 9: [104, 96],
                               40: [50, 80], 60: [-5, -5.1, 70]})
    assert found == {0: 100.5, 1: 100.0, 2: 99.0, 3: 101.0, 9: 100.0, 40: 65.0, 60: -5.0}


def near(a, b, share):
    return abs(a - b) <= share * max(abs(a), abs(b))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reconciled_prices_of_whole_tables(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    series = price_ops.load_price_series(Tables(spark, folder).price_landing).filter("price_value != 0")
    quotes = {}
    for r in series.collect():
        quotes.setdefault(r.commodity_code, {}).setdefault(r.price_date, []).append(r.price_value)
    found = price_jobs.reconciled_prices(spark, folder).collect()
    assert len(found) == sum(map(len, quotes.values()))
    for r in found:
        day = sorted(quotes[r.commodity_code][r.price_date])
        assert r.sources == len(day) and day[0] <= r.reconciled_price <= day[-1]
        if len(day) > 2 and not near(day[0], day[-1], 0.01):
            rests = [rest for rest in (day[1:], day[:-1]) if near(rest[0], rest[-1], 0.01)]
            assert not rests or any(a[0] <= r.reconciled_price <= a[-1] for a in rests)
        if len(day) == 2 and not near(*day, 0.1):
            others = [v for n in range(-7, 8) if n
                      for v in quotes[r.commodity_code].get(r.price_date + dt.timedelta(n), [])]
            fits = [v for v in day if others and near(v, median(others), 0.1)]
            assert len(fits) != 1 or near(r.reconciled_price, fits[0], 0.01)


def test_margins_need_all_their_prices_and_rank_within_a_year(spark):
    def prices(day, **values):
        return [(code, FRIDAY + dt.timedelta(day), float(v)) for code, v in values.items()]

    rows = (prices(0, WTI=40, RBOB=1, HO=1) + prices(1, WTI=0, BRENT=50) + prices(2, WTI=0)
            + prices(365, WTI=41, RBOB=1, HO=1, BRENT=44) + prices(366, WTI=40.5, RBOB=1, HO=1))
    daily = spark.createDataFrame(rows, "commodity_code string, price_date date, price_value double")
    found = [tuple(r)[1:] for r in benchmarks.refining_margins(daily).orderBy("price_date").collect()]
    assert found == [(None, 2.0, 2.0, 2.0, None), (None, None, None, None, None), (3.0, 1.0, 1.0, 1.0, 0.0),
                     (None, 1.5, 1.5, 1.5, 100.0)]


def test_countries_from_both_notations(spark):
    texts = ['["Canada", " Canada ", "Perú"]', "Canada, Perú,,", "", "[]", None, '["Canada"']
    rows = [("p", f"P{i}", "Crude Oil", "A", "B", 100.0, 40.0, "Reduced Flow", 1.0, t) for i, t in enumerate(texts)]
    pipes = spark.createDataFrame(rows, "pipeline_id string, name string, commodity string, origin string, "
                                  "destination string, capacity_bpd double, current_flow_bpd double, status string, "
                                  "length_miles double, countries_crossed string")
    refineries = spark.createDataFrame(
        [("r", "R", "Andes", "Perú ", 80.0, 50.0, "Maintenance", "Heavy", None), ("s", "S", "", None, 9.0, 9.0, None, "", 0.0)],
        "refinery_id string, name string, region string, country string, capacity_bpd double, "
        "utilization_pct double, status string, crude_type string, throughput_bpd double")
    found = infrastructure.country_supply_risk(
        infrastructure.conform_pipes(pipes, keep=("countries_crossed",))[0],
        infrastructure.conform_refineries(refineries)[0]).filter(F.col("country").isin("Canada", "Perú"))
    assert sorted(map(tuple, found.collect())) == [
        ("Canada", 2, 200.0, 120.0, 0, 0.0, 0.0, 60.0),
        ("Perú", 2, 200.0, 120.0, 1, 80.0, 40.0, pytest.approx(160 / 280 * 100))]
