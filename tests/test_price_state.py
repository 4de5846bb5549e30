"""Streams that keep figures as state: any split, restart, replay or late revision gives the batch result."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from barrelwise.operators import prices as ops
from barrelwise.operators.alerts import unusual_moves
from barrelwise.sources.schemas import PRICE_LANDING
from barrelwise.streaming import price_state

START = dt.date(2025, 1, 1)


def landed(spark, pick, days, batch, codes=("WTI", "HH", "NEW")):
    """Made-up deliveries of some days, in random order, with repeats and rejected rows."""
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=batch)
    rows = [(code, "", (START + dt.timedelta(d)).isoformat(), round(pick.gauss(50, 2), 2) * pick.choice([1, 1, 1, 1.5]),
             pick.choice(["EIA", "FRED"]), at) for code in codes for d in days for _ in range(pick.choice([1, 2]))]
    rows += [(codes[0], "", "not a date", 1.0, "EIA", at), rows[0]]
    pick.shuffle(rows)
    return spark.createDataFrame(rows, PRICE_LANDING)


@pytest.fixture(scope="module")
def deliveries(spark):
    pick = random.Random(4)
    return [landed(spark, pick, range(0, 90), 0), landed(spark, pick, range(90, 95), 1),
            landed(spark, pick, range(80, 96), 2, ["WTI"]),   # within the state
            landed(spark, pick, [3, 40, 97], 3, ["HH"]),      # reaches behind it
            landed(spark, pick, range(10, 30), 4, ["LATE"]), landed(spark, pick, range(0, 12), 5, ["LATE", "WTI"])]


@pytest.mark.parametrize("run,figures", [
    (price_state.stream_price_metrics, ops.price_metrics),
    (price_state.price_alerts, lambda d: unusual_moves(d).filter("unusual").drop("unusual"))])
def test_stream_equals_batch_after_every_delivery(spark, deliveries, tmp_path, run, figures):
    source, work, all_rows = str(tmp_path / "landed"), str(tmp_path / "work"), None
    for step, rows in enumerate(deliveries):
        rows.coalesce(1).write.mode("append").parquet(source)
        all_rows = rows if all_rows is None else all_rows.union(rows)
        if step in (0, 2, 3, 5):  # every run is a restart; some find two new files
            found = run(spark, source, work, files_per_batch=1).collect()
            expected = figures(ops.daily_prices(all_rows)).collect()
            assert sorted(found) == sorted(expected) and len(found) > 0


def test_a_revision_withdraws_an_alert(spark, tmp_path):
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    prices = [100.0 + i % 2 for i in range(30)]
    rows = [("WTI", "", (START + dt.timedelta(i)).isoformat(), p, "EIA", at) for i, p in enumerate(prices)]
    wrong = ("WTI", "", rows[25][2], 190.0, "EIA", at + dt.timedelta(hours=1))
    right = (*wrong[:3], 101.0, "EIA", at + dt.timedelta(hours=2))
    source, work, found = str(tmp_path / "landed"), str(tmp_path / "work"), []
    for part in (rows, [wrong], [right]):
        spark.createDataFrame(part, PRICE_LANDING).coalesce(1).write.mode("append").parquet(source)
        found.append([r["price_date"].isoformat() for r in price_state.price_alerts(spark, source, work).collect()])
    assert [sorted(f) for f in found] == [[], [rows[25][2], rows[26][2]], []]


def test_one_exchange_finds_the_newest_deliveries_and_daily_prices(spark, capsys):
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    times = [None, at, at + dt.timedelta(days=1)]
    pick = random.Random(7)
    rows = [(pick.choice(["WTI", None]), pick.choice(["", "b", None]), f"2025-01-0{pick.randrange(1, 5)}",
             float(pick.randrange(3)), pick.choice(["EIA", "FRED", None]), pick.choice(times)) for _ in range(200)]
    accepted = ops.accepted_prices(spark.createDataFrame(rows, PRICE_LANDING))
    found = price_state.rows_in_force(accepted)
    found.explain()
    assert len(re.findall(r"Exchange hashpartitioning", capsys.readouterr().out)) == 1
    expected = ops.newest_delivery(accepted)
    assert set(found.filter("newest").select(*expected.columns).collect()) == set(expected.collect())
    daily = price_state.newest_daily(accepted)
    assert set(found.filter("day").select(*daily.columns).collect()) == set(daily.collect())
    assert found.filter("newest").count() == expected.count() and found.filter("day").count() == daily.count()
