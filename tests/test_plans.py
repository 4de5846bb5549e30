"""Physical plan properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from barrelwise.jobs import balances, infrastructure, payloads, prices, quality, signals

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas")
WINDOW_LINE = re.compile(r"Window \[.*\], \[([^\[\]]*)\], \[[^\[\]]*\]\s*$")

# Jobs that only read and transform (no writes, no model calls).
PURE_JOBS = {
    "price_metrics": prices.price_metrics, "return_pct": prices.return_pct,
    "annualized_volatility": prices.annualized_volatility,
    "moving_average": prices.moving_average, "lagged_returns": prices.lagged_returns,
    "price_stats": prices.price_stats, "latest_day_returns": prices.latest_day_returns,
    "price_dashboard": prices.price_dashboard, "market_features": prices.market_features,
    "series_summary": prices.series_summary, "stale_series": prices.stale_series,
    "price_gap_report": prices.price_gap_report, "price_revisions": prices.price_revisions,
    "source_spread": prices.source_spread, "enrich_commodity": prices.enrich_commodity,
    "price_series_history": prices.price_series_history,
    "landing_quality_report": quality.landing_quality_report,
    "unknown_codes": quality.unknown_codes, "balance_vs_4w_avg": balances.balance_vs_4w_avg,
    "latest_periods": balances.latest_periods,
    "supply_demand_fundamentals": balances.supply_demand_fundamentals,
    "infrastructure_disruption": infrastructure.infrastructure_disruption,
    "eia_price_rows": payloads.eia_price_rows,
    "generate_signals": signals.generate_signals, "quick_signals": signals.quick_signals,
    "analysis_prompts": signals.analysis_prompts,
    "derive_signal_features": signals.derive_signal_features,
    "conversation_requests": signals.conversation_requests,
}

WINDOWED_PRICE_JOBS = ("price_dashboard", "price_stats", "lagged_returns", "latest_day_returns")


def physical_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.fixture(scope="module")
def plans(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    return {name: physical_plan(job(spark, folder)) for name, job in PURE_JOBS.items()}


@pytest.mark.parametrize("name", sorted(PURE_JOBS))
def test_no_python_on_executors(plans, name):
    assert not PYTHON_NODES.search(plans[name])


@pytest.mark.parametrize("name", sorted(PURE_JOBS))
def test_every_window_is_partitioned(plans, name):
    for line in plans[name].splitlines():
        m = WINDOW_LINE.search(line)
        if m:
            assert m.group(1).strip(), line


@pytest.mark.parametrize("name", WINDOWED_PRICE_JOBS)
def test_date_window_reaches_the_scan(plans, name):
    assert "GreaterThanOrEqual(price_date," in plans[name]
    assert "LessThanOrEqual(price_date," in plans[name]


def test_window_regex_sees_windows(plans):
    assert any(WINDOW_LINE.search(line) for line in plans["price_metrics"].splitlines())


def test_ingest_cutoff_reaches_the_scan(plans):
    assert "LessThanOrEqual(ingested_at," in plans["price_series_history"]


def test_quality_report_deals_rows_out_before_comparing_them(plans):
    plan = plans["landing_quality_report"]
    assert "HashAggregate" not in plan[plan.rindex("Exchange "):]


def test_forecasts_compute_daily_prices_once(spark, data_root):
    plan = physical_plan(prices.price_forecasts(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("FileScan") == 1
