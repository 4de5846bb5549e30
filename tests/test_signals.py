"""Scoring ladders, composite, rating, gates and quick scoring."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from barrelwise.operators import scoring
from barrelwise.sources.schemas import SCORE_REQUESTS, SIGNAL_CANDIDATES, SIGNAL_FEATURES

AS_OF = dt.date(2026, 6, 1)
NAN, INF = float("nan"), float("inf")


def features(spark, rows):
    """rows: dicts of feature values; missing keys are NULL."""
    names = SIGNAL_FEATURES.fieldNames()
    data = []
    for i, r in enumerate(rows):
        base = {"feature_id": i, "commodity_code": "WTI", "as_of": AS_OF, **r}
        data.append(tuple(base.get(n) for n in names))
    return spark.createDataFrame(data, SIGNAL_FEATURES)


def scored(spark, rows):
    return [r.asDict() for r in scoring.generate_signals(features(spark, rows))
            .orderBy("feature_id").collect()]


@pytest.mark.parametrize("u,d,expected", [(95, 20, 90), (97, 20, 100), (70, 70, 25),
                                          (95.01, 40, 80), (90, 40, 60), (85.5, 40, 60),
                                          (75, 40, 50), (74.9, 24.9, 55), (80, 35, 50),
                                          (80, 60, 50), (80, 60.5, 40)])
def test_supply_demand_ladder(spark, u, d, expected):
    got = scored(spark, [{"utilization_pct": float(u), "inventory_days": float(d)}])[0]
    assert got["supply_demand_score"] == expected


@pytest.mark.parametrize("r,v,expected", [(15, 15, 70), (20, 15, 80), (-20, 60, 15),
                                          (0, 30, 50), (0.1, 20, 55), (-5, 50, 50),
                                          (-5.1, 50.1, 25), (-15, 30, 35)])
def test_momentum_ladder(spark, r, v, expected):
    got = scored(spark, [{"return_30d": float(r), "volatility": float(v)}])[0]
    assert got["price_momentum_score"] == expected


def test_geopolitical_and_seasonal_scores(spark):
    got = scored(spark, [{"geopolitical_risk": 80.0, "opec_compliance": 60.0},
                         {"month": 6, "is_driving_season": True},
                         {"month": 13, "is_driving_season": True, "is_heating_season": True},
                         {"month": 10, "is_driving_season": True, "is_heating_season": True}])
    assert got[0]["geopolitical_score"] == 10
    assert [g["seasonal_score"] for g in got[1:]] == [70, 90, 95]


def test_composite_and_rating_examples(spark):
    rows = [{"supply_demand_override": 80.0, "price_momentum_override": 70.0,
             "geopolitical_override": 60.0, "seasonal_override": 55.0},
            {"utilization_pct": 95.0, "inventory_days": 25.0, "return_30d": 12.0},
            {}]
    got = scored(spark, rows)
    assert (got[0]["composite_score"], got[0]["signal_rating"]) == (67.5, "Buy")
    assert (got[1]["composite_score"], got[1]["signal_rating"]) == (62.75, "Hold")
    assert (got[2]["composite_score"], got[2]["signal_rating"]) == (59.0, "Hold")
    assert got[1]["signal_id"] == "WTI_20260601_1"


def test_overrides_are_not_clamped_and_non_finite_inputs_give_null(spark):
    got = scored(spark, [{"supply_demand_override": 20.0, "price_momentum_override": 20.0,
                          "geopolitical_override": 20.0, "seasonal_override": 20.0},
                         {"supply_demand_override": -500.0, "price_momentum_override": 0.0,
                          "geopolitical_override": 0.0, "seasonal_override": 0.0},
                         {"utilization_pct": NAN}])
    assert got[0]["signal_rating"] == "Sell"
    assert (got[1]["supply_demand_score"], got[1]["signal_rating"]) == (-500.0, "Strong Sell")
    assert got[2]["supply_demand_score"] is None and got[2]["signal_rating"] is None


def test_export_records_write_non_finite_as_null(spark):
    df = scoring.generate_signals(features(spark, [{"seasonal_override": INF}]))
    record = json.loads(scoring.signal_records(df).first()["record"])
    assert record["seasonal_score"] is None and record["as_of"] == "2026-06-01"


def test_score_input_validation_order(spark):
    rows = [{"commodity_code": "XX", "utilization_pct": NAN},
            {"utilization_pct": None, "inventory_days": 10.0},
            {"utilization_pct": INF, "inventory_days": 10.0},
            {"utilization_pct": 100.5, "inventory_days": 10.0},
            {"utilization_pct": 100.0, "inventory_days": 366.0},
            {"utilization_pct": 0.0, "inventory_days": 0.0}]
    got = scoring.validate_score_inputs(features(spark, rows)).orderBy("feature_id").collect()
    assert [r["reject_reason"] for r in got] == [
        "commodity_code: bad code", "utilization_pct: not numeric", "utilization_pct: not finite",
        "utilization_pct: out of range", "inventory_days: out of range", None]
    assert [r["accepted"] for r in got] == [False] * 5 + [True]


def test_quick_signals(spark):
    t = dt.datetime(2026, 1, 1, 7, tzinfo=dt.timezone.utc)
    rows = [(1, t, None, None, None), (2, t, ["WTI", "WTI", "XX"], "96", " 24 "),
            (3, t, ["HH"], "abc", "10"), (4, t, ["HH"], "1e400", "10"),
            (5, t, ["HH"], "50", "400"), (6, t, [], "50", "10")]
    got = scoring.quick_signals(spark.createDataFrame(rows, SCORE_REQUESTS)).collect()
    by = {(r["request_id"], r["commodity_code"]): r for r in got}
    assert len([k for k in by if k[0] == 1]) == 5
    default = by[(1, "WTI")]
    assert (default["supply_demand_score"], default["composite_score"], default["signal_rating"],
            default["status"]) == (70.0, 56.0, "Hold", "submitted")
    assert by[(2, "WTI")]["supply_demand_score"] == 100.0
    assert by[(2, "WTI")]["composite_score"] == 65.0 and by[(2, "WTI")]["signal_rating"] == "Buy"
    assert by[(2, "XX")]["reject_reason"] == "bad code"
    assert by[(3, "HH")]["reject_reason"] == "not numeric"
    assert by[(4, "HH")]["reject_reason"] == "not finite"
    assert by[(5, "HH")]["reject_reason"] == "out of range"
    assert by[(5, "HH")]["supply_demand_score"] is None and by[(5, "HH")]["status"] == "error"
    assert not [k for k in by if k[0] == 6]


def candidates(spark, rows):
    names = SIGNAL_CANDIDATES.fieldNames()
    t = dt.datetime(2026, 3, 7, 7, 8, 11, tzinfo=dt.timezone.utc)
    data = []
    for i, r in enumerate(rows):
        base = {"candidate_id": i, "commodity_code": "HH", "generated_at": t, "status": "analyzed",
                **r}
        data.append(tuple(base.get(n) for n in names))
    return spark.createDataFrame(data, SIGNAL_CANDIDATES)


def test_write_gate(spark):
    rows = [{}, {"status": "Analyzed"}, {"commodity_code": "X'Y"}, {"signal_rating": "buy"},
            {"composite_score": NAN}, {"seasonal_score": 1000.5}, {"confidence_score": 1.5},
            {"ai_analysis": "é" * 4100, "data_sources": ["EIA", "FRED"]}]
    got = scoring.validate_signals(candidates(spark, rows)).orderBy("candidate_id").collect()
    assert [r["candidate_id"] for r in got] == [0, 2, 3, 4, 5, 6, 7]
    assert [r["reject_reason"] for r in got] == [
        None, "bad code", "bad rating", "composite_score: not finite",
        "seasonal_score: out of range", "confidence_score: out of range", None]
    assert (got[0]["signal_rating"], got[0]["supply_demand_score"], got[0]["confidence_score"]) == \
        ("Hold", 50.0, 0.5)
    rows_out = scoring.signal_rows(scoring.validate_signals(candidates(spark, rows))
                                   .filter("accepted")).orderBy("ai_analysis").collect()
    assert rows_out[0]["signal_id"] == "HH_20260307_070811"
    assert rows_out[0]["ai_analysis"] == "" and rows_out[0]["data_sources"] == "[]"
    assert len(rows_out[1]["ai_analysis"]) == 4000
    assert json.loads(rows_out[1]["data_sources"]) == ["EIA", "FRED"]
