"""Detours, names as of a delivery, reports of assets, and what reports look like when read back."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from barrelwise.operators import balances, commodities, detours, infrastructure
from barrelwise.sources import sinks
from barrelwise.sources.schemas import ENERGY_COMMODITIES, PIPELINES, REFINERIES, SUPPLY_DEMAND_BALANCE

NOW = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def table(spark, schema, rows):
    """Rows from dicts; missing columns are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def smallest_cut(spare, start, end):
    """Largest flow by its bound: the least capacity that leaves a set of places with the start."""
    places = sorted({start, end, *spare, *(b for ends in spare.values() for b in ends)} - {start, end})
    return min(sum(c for a, ends in spare.items() for b, c in ends.items()
                   if (a == start or a in inside) and not (b == start or b in inside))
               for n in range(len(places) + 1) for inside in map(set, itertools.combinations(places, n)))


@pytest.mark.parametrize("seed", range(40))
def test_largest_flow_equals_the_smallest_cut(seed):
    pick = random.Random(seed)
    spare = {}
    for _ in range(pick.randrange(14)):
        a, b = pick.sample("abcdef", 2)
        spare.setdefault(a, {})[b] = float(pick.randrange(10))
    flow = smallest_cut(spare, "a", "f")
    assert detours.largest_flow(spare, "a", "f", 1e9) == flow
    assert detours.largest_flow(spare, "a", "f", 4.5) == min(flow, 4.5)


def test_detours_use_only_what_is_open_and_of_the_same_commodity(spark):
    def pipe(name, origin, destination, capacity, flow=0.0, status="Operational", commodity="Crude Oil"):
        return {"pipeline_id": name, "name": name, "commodity": commodity, "origin": origin, "status": status,
                "destination": destination, "capacity_bpd": capacity, "current_flow_bpd": flow}

    rows = [pipe("out", "A", "C", 100.0, 0.0, "Shutdown"), pipe("ab", "A", "B", 50.0, 20.0), pipe("bc", "B", "C", 90.0),
            pipe("back", "C", "A", 500.0), pipe("gas", "A", "C", 900.0, commodity="Natural Gas"),
            pipe("ac", "A", "C", 10.0), pipe("ac", "A", "C", 10.0), pipe("full", "A", "C", 10.0, 30.0),
            pipe("loop", "D", "D", 40.0, 10.0, "Reduced Flow"), pipe("lone", "X", "Y", 7.0, 0.0, "Force Majeure")]
    pipes, _ = infrastructure.conform_pipes(table(spark, PIPELINES, rows))
    found = {r["name"]: (r["offline_bpd"], r["detour_bpd"], r["cut_off_bpd"])
             for r in detours.outage_detours(pipes).collect()}
    assert found == {"out": (100.0, 40.0, 60.0), "loop": (30.0, 30.0, 0.0), "lone": (7.0, 0.0, 7.0)}


def test_names_are_those_in_force_at_the_delivery(spark):
    pick = random.Random(5)
    records = [{"code": pick.choice(["A", " B", "C"]), "name": pick.choice(["", "one", "two", "three"]), "unit": "t",
                "energy_type": "Coal", "updated_at": NOW + dt.timedelta(days=pick.randrange(9))} for _ in range(30)]
    rows = [(pick.choice("ABCX"), NOW + dt.timedelta(hours=pick.randrange(-30, 260))) for _ in range(200)]

    def plain(code, at):
        known = [r for r in records if r["code"].strip() == code and r["updated_at"] <= at]
        return min(known, key=lambda r: (-r["updated_at"].timestamp(), r["name"]))["name"] if known else ""

    prices = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                                   "id long, commodity_code string, ingested_at timestamp")
    found = commodities.enrich_as_of(prices, table(spark, ENERGY_COMMODITIES, records)).collect()
    assert len(found) == len(rows)
    assert {r["id"]: r["commodity_name"] for r in found} == {
        i: plain(code, at) or code for i, (code, at) in enumerate(rows)}


def test_conformed_commodities_by_hand(spark):
    rows = [{"code": " WTI", "name": "old", "energy_type": "Crude Oil", "updated_at": NOW, "commodity_id": ""},
            {"code": "WTI", "name": "new", "energy_type": "Crude Oil", "updated_at": NOW + dt.timedelta(1),
             "commodity_id": "", "eia_series_id": "x"},
            {"code": "H2", "name": "gas", "energy_type": "Hydrogen", "updated_at": NOW, "commodity_id": "n"}]
    found, rejected = commodities.conform_commodities(table(spark, ENERGY_COMMODITIES, rows))
    by_code = {r["code"]: r for r in found.collect()}
    assert sorted(by_code) == ["BRENT", "HH", "HO", "RBOB", "URANIUM", "WTI"]
    wti = by_code["WTI"]
    assert (wti["name"], wti["commodity_id"], wti["current_price"], wti["unit"]) == ("new", "NRG_WTI", 0.0, "USD/barrel")
    assert by_code["HH"]["updated_at"] is None
    assert [r["code"] for r in rejected.collect()] == ["H2"]


def test_asset_reports_by_hand(spark):
    pipes = table(spark, PIPELINES, [{"pipeline_id": "P", "name": "p", "commodity": "NGL", "capacity_bpd": 10.0,
                                      "current_flow_bpd": 4.0, "status": "Reduced Flow"}])
    refineries = table(spark, REFINERIES, [
        {"refinery_id": "R", "name": "r", "capacity_bpd": 200.0, "utilization_pct": 33.335, "status": "Maintenance"},
        {"refinery_id": "S", "name": "s", "capacity_bpd": 50.0, "utilization_pct": 90.0, "status": "Operating"}])
    union = {r["asset_id"]: r for r in infrastructure.asset_union(pipes, refineries).collect()}
    assert {k: r["asset_type"] for k, r in union.items()} == {"P": "Pipeline", "R": "Refinery", "S": "Refinery"}
    report = {r["refinery_id"]: r for r in infrastructure.refinery_metrics(refineries, NOW).collect()}
    assert report["R"]["estimated_offline_bpd"] == 100.0 and report["S"]["estimated_offline_bpd"] == 0.0


def test_newest_balances_by_hand(spark):
    week = {"commodity_code": "WTI", "production_mbd": 10.0, "consumption_mbd": 4.0, "imports_mbd": 1.0,
            "exports_mbd": 2.0, "inventory_mmbl": 90.0}
    rows = [{**week, "period": f"w{i}", "date": dt.date(2025, 1, 3) + dt.timedelta(weeks=i)} for i in range(54)]
    found = balances.supply_demand_metrics(table(spark, SUPPLY_DEMAND_BALANCE, rows), ["WTI"], NOW).collect()
    assert len(found) == 52 and min(r["period"] for r in found if len(r["period"]) == 2) == "w2"
    assert {r["drawdown_risk"] for r in found} == {"Low"}


def test_csv_reports_return_what_was_written(spark, tmp_path):
    names = [" lead trail ", "two\nlines", 'quo"ted, "x"', "back\\slash", "\\", "tab\t", "plain", None, "", "é\n\"\n"]
    rows = [(n, i / 3, dt.date(2026, 1, 2)) for i, n in enumerate(names)]
    report = spark.createDataFrame(rows, "name string, value double, day date")
    found = sinks.write_csv_report(report, str(tmp_path / "report")).collect()
    assert sorted(found, key=lambda r: r["value"]) == [tuple(r) for r in rows]


def test_a_run_replaces_the_rows_of_its_codes_only(spark, tmp_path):
    path = str(tmp_path / "signals")

    def write(rows, codes):
        frame = spark.createDataFrame(rows, "commodity_code string, value int")
        sinks.persist_runs(frame, path, {c: f"run-{c}" for c in codes}, "commodity_code")
        return {(r["commodity_code"], r["value"]) for r in spark.read.parquet(path).collect()}

    assert write([("A", 1), ("B", 1)], "AB") == {("A", 1), ("B", 1)}
    assert write([("B", 2)], "BC") == {("A", 1), ("B", 2)}
    assert write([], "A") == {("B", 2)}
