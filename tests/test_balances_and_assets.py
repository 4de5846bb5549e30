"""Balance and infrastructure operators at and around every threshold."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barrelwise.operators import balances as bal
from barrelwise.operators import infrastructure as infra
from barrelwise.sources.schemas import PIPELINES, REFINERIES, SUPPLY_DEMAND_BALANCE

D = dt.date(2026, 1, 2)


def balance(spark, rows):
    full = [(r + (None,) * 11)[:11] for r in rows]
    return spark.createDataFrame(full, SUPPLY_DEMAND_BALANCE)


def one(spark, row):
    df = balance(spark, [row])
    return df.select(bal.implied_balance().alias("b"), bal.inventory_coverage().alias("c"),
                     bal.drawdown_risk().alias("r"), bal.view_drawdown_risk().alias("v")).first()


def test_balance_coverage_and_risk(spark):
    r = one(spark, ("WTI", "2026-W01", D, 80.0, 100.0, 8.0, 3.0, 4200.0))
    assert (r["b"], r["c"], r["r"]) == (-15.0, 42.0, "Adequate")
    assert one(spark, ("WTI", "p", D, 0.0, 100.0, 0.0, 0.0, 1500.0))["r"] == "Critical"
    assert one(spark, ("WTI", "p", D, 100.0, 95.0, 0.0, 0.0, 1.0))["b"] == 5.0


def test_zero_consumption_is_critical_in_jobs_and_comfortable_in_the_view(spark):
    r = one(spark, ("WTI", "p", D, 1.0, 0.0, 0.0, 0.0, 1000.0))
    assert (r["c"], r["r"], r["v"]) == (0.0, "Critical", "Comfortable")
    null_inventory = one(spark, ("WTI", "p", D, 1.0, 10.0, 0.0, 0.0, None))
    assert null_inventory["c"] is None and null_inventory["r"] == "Comfortable"


@pytest.mark.parametrize("days,label", [(19.99, "Critical"), (20.0, "Low"), (29.99, "Low"),
                                        (30.0, "Adequate"), (50.0, "Comfortable")])
def test_risk_boundaries(spark, days, label):
    assert one(spark, ("X", "p", D, 0.0, 1.0, 0.0, 0.0, days))["r"] == label


def test_four_week_trend_window_edges(spark):
    rows = [("A", "w", D - dt.timedelta(days=29), 100.0, 0.0, 0.0, 0.0),  # outside the range
            ("A", "w", D - dt.timedelta(days=28), 10.0, 0.0, 0.0, 0.0),   # first day inside
            ("A", "w", D - dt.timedelta(days=1), 20.0, 0.0, 0.0, 0.0),
            ("A", "w", D, 16.0, 0.0, 0.0, 0.0),
            ("B", "w", D, None, 0.0, 0.0, 0.0)]
    got = {(r["commodity_code"], r["date"]): r["balance_vs_4w_avg_mbd"]
           for r in bal.with_trend(balance(spark, rows)).collect()}
    assert got[("A", D)] == 1.0
    assert got[("A", D - dt.timedelta(days=29))] == 100.0  # first row: empty range counts 0
    assert got[("B", D)] is None


def test_conform_quarantines_conflicting_restatements(spark):
    rows = [(" A", "2026-W01", D, 1.0, 2.0), ("A", "2026-W01", D, 1.0, 2.0),
            ("B", "2026-W01", D, 1.0, 2.0), ("B", "2026-W01", D, 1.0, 3.0),
            ("_C", "2026-W01", D, None, 2.0)]
    conformed, quarantine = bal.conform_balances(balance(spark, rows))
    got = {r["commodity_code"]: r for r in conformed.collect()}
    assert set(got) == {"A", "_C"}
    assert got["A"]["balance_id"] == "SD_A_2026-W01_2026-01-02"
    assert got["_C"]["production_mbd"] == 0.0
    assert quarantine.count() == 2


def test_latest_periods_keeps_k_newest_distinct_rows(spark):
    rows = [("A", "w", D - dt.timedelta(days=7 * i), float(i)) for i in range(5)]
    rows += [rows[0], ("A", "w", D, 9.0)]
    got = bal.latest_periods(balance(spark, rows), 3).orderBy("rank_in_code").collect()
    assert [(r["date"], r["production_mbd"]) for r in got] == \
        [(D, 9.0), (D, 0.0), (D - dt.timedelta(days=7), 1.0)]


def pipes(spark, rows):
    full = [(f"P{i}", f"pipe {i}", "Crude Oil", "o", "d", cap, flow, status, 1.0, "[]")
            for i, (cap, flow, status) in enumerate(rows)]
    return spark.createDataFrame(full, PIPELINES)


def test_pipeline_utilisation_and_disruption(spark):
    df = pipes(spark, [(590000.0, 500000.0, "Operational"), (100.0, 40.0, "Reduced Flow"),
                       (100.0, 0.0, "Force Majeure"), (100.0, 0.0, "Shutdown"),
                       (100.0, 0.0, "Planned Maintenance"), (0.0, 5.0, None),
                       (100.0, 10.0, "shutdown")])
    got = df.select(infra.pipe_utilization().alias("u"), infra.pipe_is_disrupted().alias("d"),
                    infra.pipe_offline().alias("o")).collect()
    assert [(r["u"], r["d"], r["o"]) for r in got] == [
        (84.7, False, 0.0), (40.0, True, 60.0), (0.0, True, 100.0), (0.0, True, 100.0),
        (0.0, False, 0.0), (None, False, 0.0), (10.0, False, 0.0)]


def refineries(spark, rows):
    full = [(f"R{i}", f"ref {i}", "Gulf", "US", cap, util, status, "Light", 0.0)
            for i, (cap, util, status) in enumerate(rows)]
    return spark.createDataFrame(full, REFINERIES)


def test_refinery_throughput_and_disruption(spark):
    df = refineries(spark, [(600000.0, 90.0, "Operating"), (200000.0, 0.0, "Shutdown"),
                            (100000.0, 50.0, "Maintenance"), (100000.0, 10.0, "Idle"),
                            (None, 10.0, "Shutdown")])
    got = df.select(infra.refinery_throughput().alias("t"), infra.refinery_offline().alias("o"),
                    infra.refinery_is_disrupted().alias("d"),
                    infra.refinery_estimated_offline().alias("e")).collect()
    assert [(r["t"], r["o"], r["d"], r["e"]) for r in got] == [
        (540000.0, 60000.0, False, 0.0), (0.0, 200000.0, True, 200000.0),
        (50000.0, 50000.0, True, 50000.0), (10000.0, 90000.0, False, 0.0),
        (None, None, True, None)]


def test_summary_counts_each_repeat_and_nulls_when_nothing_is_offline(spark):
    p = pipes(spark, [(1.0, 1.0, "Shutdown"), (1.0, 1.0, "Shutdown"), (1.0, 1.0, "Operational")])
    r = refineries(spark, [(100.0, 50.0, "Operating")])
    row = infra.infrastructure_summary(p, r, "Crude Oil",
                                       dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)).first()
    assert (row["disrupted_pipelines"], row["operational_pipelines"],
            row["total_refinery_offline_bpd"], row["operating_refineries"]) == (2, 1, None, 1)


def test_conformed_ids_and_countries(spark):
    df = spark.createDataFrame([
        ("", "New Line 1", "NGL", "a", "b", None, 1.0, None, 2.0, '["X", "Y"]'),
        ("", "_Edge Line_", "NGL", "a", "b", 1.0, 1.0, "Operational", 2.0, "X, Y"),
        ("P9", "Odd", "NGL", "a", "b", 1.0, 1.0, "Turnaround", 2.0, ""),
    ], PIPELINES)
    accepted, quarantine = infra.conform_pipes(df)
    got = {r["pipeline_id"]: r for r in accepted.collect()}
    assert got["PIPE_New_Line_1"]["countries"] == ["X", "Y"]
    assert got["PIPE_New_Line_1"]["capacity_bpd"] == 0.0
    assert got["PIPE__Edge_Line"]["countries"] == []
    assert quarantine.count() == 1
    ids = infra.derive_ids(df, refineries(spark, [])).select("asset_id", "derived").collect()
    assert ("PIPE_New_Line_1", True) in [(r[0], r[1]) for r in ids]


def test_asset_records_carry_derived_fields(spark):
    import json
    p, _ = infra.conform_pipes(pipes(spark, [(0.0, 5.0, "Operational"), (200.0, 50.0, "Shutdown")]))
    r, _ = infra.conform_refineries(refineries(spark, [(1000.0, 90.0, "Operating")]))
    recs = {row["asset_id"]: json.loads(row["record"]) for row in infra.asset_records(p, r).collect()}
    assert recs["P0"]["utilization_pct"] == 0.0 and recs["P0"]["countries_crossed"] == []
    assert recs["P1"]["utilization_pct"] == 25.0 and recs["P1"]["is_disrupted"] is True
    assert (recs["R0"]["throughput_bpd"], recs["R0"]["offline_bpd"]) == (900.0, 100.0)


def test_pipe_metrics_filters_by_commodity_unless_all(spark):
    df = spark.createDataFrame([
        ("A", "a", "Crude Oil", "o", "d", 100.0, 50.0, "Operational", 1.0, "[]"),
        ("B", "b", "crude oil", "o", "d", 100.0, 90.0, "Shutdown", 1.0, "[]"),
        ("C", "c", "NGL", "o", "d", 0.0, 10.0, "Reduced Flow", 1.0, "[]")], PIPELINES)
    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    crude = infra.pipe_metrics(df, "Crude Oil", t).collect()
    assert [r["pipeline_id"] for r in crude] == ["A"]
    everything = infra.pipe_metrics(df, "All", t).collect()
    assert [r["pipeline_id"] for r in everything] == ["B", "C", "A"]
    assert everything[1]["utilization_pct"] is None and everything[1]["estimated_offline_bpd"] == -10.0
