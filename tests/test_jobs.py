"""Jobs that write: idempotent reruns, read-back equality, run outputs."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F

from barrelwise.jobs import infrastructure, payloads, prices, signals
from barrelwise.jobs.common import DEFAULT_RUN_AT
from barrelwise.operators import prices as price_ops
from barrelwise.sources.tables import Tables


def folder_of(data_root, name="sf0.01"):
    return os.path.join(data_root, name)


def test_landing_rerun_changes_nothing(spark, data_root):
    folder = folder_of(data_root, "sf0.001")
    first = sorted(payloads.land_eia_prices(spark, folder).collect())
    root = payloads.landing_root(spark, folder)
    files_first = sorted(p for p, _, fs in os.walk(root) for f in fs if f.endswith(".json"))
    second = sorted(payloads.land_eia_prices(spark, folder).collect())
    assert first == second and sum(r["records_written"] for r in first) > 0
    landed = spark.read.json(root)
    assert landed.count() == payloads.eia_price_rows(spark, folder).count()
    files_second = sorted(p for p, _, fs in os.walk(root) for f in fs if f.endswith(".json"))
    assert files_first == files_second
    assert all("/year=" in p and "/month=" in p and "/day=" in p for p in files_second)
    record = json.loads(open(next(os.path.join(p, f) for p, _, fs in os.walk(root)
                                  for f in fs if f.endswith(".json"))).readline())
    assert set(record) == {"commodity_code", "commodity_name", "price_date", "price_value",
                           "source", "ingested_at"}
    assert record["ingested_at"].endswith("Z")


def test_csv_report_reads_back_as_the_dashboard(spark, data_root):
    folder = folder_of(data_root)
    back = prices.export_price_report(spark, folder).collect()
    direct = prices.price_dashboard(spark, folder).collect()
    assert back == direct
    again = prices.export_price_report(spark, folder).collect()
    assert again == direct


def test_signals_append_once_per_run(spark, data_root):
    folder = folder_of(data_root)
    first = signals.append_signals(spark, folder, run_id="r1").count()
    signals.append_signals(spark, folder, run_id="r1")
    signals.append_signals(spark, folder, run_id="r2")
    from barrelwise.jobs.common import table_dir
    stored = spark.read.parquet(table_dir(spark, folder, "signals"))
    counts = {r["run_id"]: r["count"] for r in stored.groupBy("run_id").count().collect()}
    assert counts["r1"] == first and counts["r2"] == first


def test_summary_history_keeps_one_row_per_run(spark, data_root):
    folder = folder_of(data_root)
    t1 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)
    for t in (t1, t1, t2):
        row = infrastructure.infrastructure_summary(spark, folder, "All", t).collect()
        assert len(row) == 1 and row[0]["commodity"] == "All"
    from barrelwise.session import job_dir
    history = spark.read.parquet(job_dir(spark, folder, "tables", "infrastructure_summary"))
    assert history.filter(F.col("commodity") == "All").count() == 2


def test_signal_run_scores_the_five_codes_and_appends_analysed_rows(spark, data_root):
    folder = folder_of(data_root)
    rows = {r["commodity_code"]: r for r in signals.signal_run(spark, folder).collect()}
    assert sorted(rows) == ["BRENT", "HH", "HO", "RBOB", "WTI"]
    for r in rows.values():
        assert r["status"] == "analyzed" and r["confidence_score"] == 0.5
        assert r["signal_id"] == f"{r['commodity_code']}_20261231_000000"
        assert r["generated_at"].replace(tzinfo=None) == DEFAULT_RUN_AT.replace(tzinfo=None) \
            or r["generated_at"].astimezone(dt.timezone.utc) == DEFAULT_RUN_AT
        assert json.loads(r["data_sources"])
        assert len(r["ai_analysis"]) <= 4000


class FailingNarrator:
    def complete(self, prompt, max_tokens, temperature):
        raise RuntimeError("model offline")


# The stub client travels to the Python workers with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_failed_narratives_are_not_appended(spark, data_root):
    folder = folder_of(data_root, "sf0.001")
    run_at = dt.datetime(2026, 12, 31, 7, tzinfo=dt.timezone.utc)
    rows = signals.signal_run(spark, folder, run_at=run_at, client_factory=FailingNarrator).collect()
    assert all(r["status"] == "error" and r["ai_analysis"].startswith("Analysis unavailable: ")
               for r in rows)
    from barrelwise.jobs.common import table_dir
    from barrelwise.streaming.incremental import SIGNAL_HISTORY_SCHEMA
    stored = spark.read.schema(SIGNAL_HISTORY_SCHEMA).parquet(table_dir(spark, folder, "signals"))
    assert stored.filter(F.col("run_id") == "run_20261231T070000").count() == 0


def brute_force_features(landing: pd.DataFrame, balances: pd.DataFrame, as_of: dt.date):
    """Plain pandas restatement of the feature rules, row by row."""
    out = {}
    for code in ("WTI", "BRENT", "HH", "RBOB", "HO"):
        s = landing[(landing.commodity_code == code) & (landing.price_date <= as_of)] \
            .sort_values("price_date")
        ret = vol = None
        p = s.price_value.tolist()
        if p:
            i = len(p) - 1
            if i >= 30 and p[i - 30] > 0:
                ret = round((p[i] - p[i - 30]) / p[i - 30] * 100, 2)
            if len(p) >= 21:
                rets = [(p[j] - p[j - 1]) / p[j - 1] for j in range(i - 19, i + 1) if p[j - 1] > 0]
                if rets:
                    m = sum(rets) / len(rets)
                    vol = round(math.sqrt(sum((x - m) ** 2 for x in rets) / len(rets))
                                * math.sqrt(252) * 100, 2)
                else:
                    vol = 0.0
        b = balances[(balances.commodity_code == code) & (balances.date <= as_of)].drop_duplicates()
        util = days = None
        if len(b):
            newest = b[b.date == b.date.max()]
            row = newest.sort_values("inventory_mmbl", ascending=False, na_position="last").iloc[0]
            util = row.utilization_pct
            c = row.consumption_mbd
            days = row.inventory_mmbl / c if (c is not None and not pd.isna(c) and c > 0) else 0.0
        out[code] = (ret, vol, util, days)
    return out


def close(a, b, tol):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and abs(a - b) <= tol


def test_signal_features_match_a_brute_force_restatement(spark, data_root):
    folder = folder_of(data_root)
    t = Tables(spark, folder)
    daily = price_ops.daily_prices(t.price_landing).toPandas()
    balances = t.supply_demand_balance.toPandas()
    as_of = dt.date(2026, 12, 31)
    expected = brute_force_features(daily, balances, as_of)
    got = {r["commodity_code"]: r for r in signals.derive_signal_features(spark, folder).collect()}
    for code, (ret, vol, util, days) in expected.items():
        r = got[code]
        assert close(ret, r["return_30d"], 0.011), code
        assert close(vol, r["volatility"], 0.011), code
        assert close(util, r["utilization_pct"], 1e-9), code
        assert close(days, r["inventory_days"], 1e-9), code
        assert r["month"] == 12


def test_signal_outcomes_match_a_brute_force_lookup(spark, data_root):
    folder = folder_of(data_root)
    t = Tables(spark, folder)
    daily = price_ops.daily_prices(t.price_landing).toPandas()
    got = {r["feature_id"]: r for r in signals.signal_outcomes(spark, folder).collect()}
    features = t.signal_features.select("feature_id", "commodity_code", "as_of").toPandas()
    by_code = {c: g.sort_values("price_date").reset_index(drop=True)
               for c, g in daily.groupby("commodity_code")}
    checked = 0
    for f in features.itertuples(index=False):
        r = got[f.feature_id]
        series = by_code.get(f.commodity_code)
        before = None if series is None else series[series.price_date <= f.as_of]
        if before is None or before.empty:
            assert r["base_price"] is None and r["forward_return_pct"] is None
            continue
        i = before.index[-1]
        assert r["base_date"] == series.price_date[i] and r["base_price"] == series.price_value[i]
        if i + 20 < len(series):
            base, out = series.price_value[i], series.price_value[i + 20]
            assert r["outcome_price"] == out
            expected = round((out - base) / base * 100, 2) if base > 0 else None
            assert close(expected, r["forward_return_pct"], 0.011)
            checked += 1
        else:
            assert r["outcome_price"] is None
    assert checked > 0
    perf = {r["signal_rating"]: r for r in signals.rating_performance(spark, folder).collect()}
    assert sum(r["signals"] for r in perf.values()) == len(features)


def brute_force_conform_pipes(rows):
    """Plain Python restatement of the pipeline conformance rules."""
    statuses = {"Operational", "Reduced Flow", "Shutdown", "Planned Maintenance", "Force Majeure"}
    out = []
    for r in set(rows):
        pid, name, commodity, origin, dest, cap, flow, status, length, countries = r
        pid, name, commodity, origin, dest = (v if v is not None else ""
                                              for v in (pid, name, commodity, origin, dest))
        cap, flow, length = (v if v is not None else 0.0 for v in (cap, flow, length))
        status = status if status is not None else "Operational"
        if status not in statuses:
            continue
        if pid == "":
            pid = ("PIPE_" + name.replace(" ", "_")).strip("_")
        try:
            parsed = json.loads(countries) if countries is not None else None
        except ValueError:
            parsed = None
        if not (isinstance(parsed, list) and all(isinstance(x, str) for x in parsed)):
            parsed = []
        out.append((pid, name, commodity, origin, dest, cap, flow, status, length, tuple(parsed)))
    return sorted(out, key=str)


def test_conform_pipes_matches_a_brute_force_restatement(spark, data_root):
    from barrelwise.operators import infrastructure as infra_ops
    t = Tables(spark, folder_of(data_root, "odd"))
    raw = [tuple(r) for r in t.pipelines.collect()]
    accepted, _ = infra_ops.conform_pipes(t.pipelines)
    got = sorted(((*tuple(r)[:-1], tuple(r["countries"])) for r in accepted.collect()), key=str)
    assert got == brute_force_conform_pipes(raw)


def brute_force_quick(request_id, codes, util_text, days_text):
    """Plain Python restatement of the quick scorer for one request."""
    five = ("WTI", "BRENT", "HH", "RBOB", "HO")

    def number(text, default, lo, hi):
        if text is None:
            return default, None
        try:
            value = float(text.strip())
        except ValueError:
            return None, "not numeric"
        if math.isnan(value) or math.isinf(value):
            return value, "not finite"
        return value, None if lo <= value <= hi else "out of range"

    u, u_bad = number(util_text, 92.0, 0, 100)
    d, d_bad = number(days_text, 28.0, 0, 365)
    out = {}
    for code in dict.fromkeys(codes if codes is not None else five):
        reason = u_bad or d_bad or (None if code in five else "bad code")
        if reason:
            out[(request_id, code)] = ("error", reason, None, None)
            continue
        sd = 50 + (30 if u > 95 else 20 if u > 90 else -15 if u < 75 else 0) \
            + (20 if d < 25 else -10 if d > 60 else 0)
        sd = min(max(sd, 0), 100)
        out[(request_id, code)] = ("submitted", None, float(sd), round(0.3 * sd + 35, 2))
    return out


def test_quick_signals_match_a_brute_force_restatement(spark, data_root):
    for name in ("odd", "sf0.01"):
        t = Tables(spark, folder_of(data_root, name))
        expected = {}
        for r in t.score_requests.collect():
            expected.update(brute_force_quick(r["request_id"], r["commodity_codes"],
                                              r["utilization_pct"], r["inventory_days"]))
        got = {(r["request_id"], r["commodity_code"]):
               (r["status"], r["reject_reason"], r["supply_demand_score"], r["composite_score"])
               for r in signals.quick_signals(spark, folder_of(data_root, name)).collect()}
        assert got == expected


def test_conversation_requests_match_a_brute_force_grouping(spark, data_root):
    t = Tables(spark, folder_of(data_root, "odd"))
    groups: dict[int, list] = {}
    for r in t.conversations.collect():
        groups.setdefault(r["conv_id"], []).append(
            (r["turn"] is None, r["turn"] or 0, r["role"] is not None, r["role"] or "",
             r["text"] if r["text"] is not None else ""))
    expected = {cid: (len(rows), [(role if has_role else None, text)
                                  for _, _, has_role, role, text in sorted(rows)])
                for cid, rows in groups.items()}
    got = {r["conv_id"]: (r["turns"], [(m["role"], m["content"][0]["text"]) for m in r["messages"]])
           for r in signals.conversation_requests(spark, folder_of(data_root, "odd")).collect()}
    assert got == expected


def test_balance_records_round_trip_the_conformed_rows(spark, data_root):
    from decimal import ROUND_HALF_UP, Decimal

    from barrelwise.jobs import balances as balance_jobs

    folder = folder_of(data_root, "odd")
    conformed = {(r["commodity_code"], r["date"]): r
                 for r in balance_jobs.conform_balances(spark, folder).collect()}
    records = balance_jobs.export_balance_records(spark, folder).collect()
    assert len(records) == len(conformed)
    for rec in records:
        row = conformed[(rec["commodity_code"], rec["date"])]
        data = json.loads(rec["record"])
        assert data["date"] == row["date"].isoformat() and data["period"] == row["period"]
        implied = sum(Decimal(repr(row[c])) * s for c, s in (
            ("production_mbd", 1), ("consumption_mbd", -1), ("imports_mbd", 1), ("exports_mbd", -1)))
        assert data["implied_balance_mbd"] == float(implied.quantize(Decimal("0.01"), ROUND_HALF_UP))
        c = row["consumption_mbd"]
        cover = row["inventory_mmbl"] / c if c > 0 else 0.0
        if c > 0:
            exact = Decimal(repr(row["inventory_mmbl"])) / Decimal(repr(c))
            rounded = exact.quantize(Decimal("0.1"), ROUND_HALF_UP)
            assert data["inventory_coverage_days"] == float(rounded)
        else:
            assert data["inventory_coverage_days"] == 0.0
        risk = "Critical" if cover < 20 else "Low" if cover < 30 else "Adequate" if cover < 50 \
            else "Comfortable"
        assert data["drawdown_risk"] == risk
        assert all(data[m] == row[m] for m in ("production_mbd", "utilization_pct"))


def test_as_of_lookup_handles_requests_outside_the_price_history(spark):
    from barrelwise.plans.signal_run import price_as_of
    prices_df = spark.createDataFrame(
        [("WTI", dt.date(2026, 1, 5), 70.0), ("WTI", dt.date(2026, 1, 8), 72.0),
         ("HH", dt.date(2026, 1, 6), 3.0)],
        "commodity_code string, price_date date, price_value double")
    requests = spark.createDataFrame(
        [(1, "WTI", dt.date(2026, 1, 4)), (2, "WTI", dt.date(2026, 1, 5)),
         (3, "WTI", dt.date(2026, 1, 7)), (4, "WTI", dt.date(2026, 1, 8)),
         (5, "WTI", dt.date(9999, 12, 31)), (6, "HH", dt.date(2026, 1, 6)), (7, "XX", dt.date(2026, 1, 6))],
        "id int, commodity_code string, as_of date")
    got = {r["id"]: r["context_price"] for r in price_as_of(prices_df, requests).collect()}
    assert got == {1: None, 2: 70.0, 3: 70.0, 4: 72.0, 5: 72.0, 6: 3.0, 7: None}
