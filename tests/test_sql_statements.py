"""Each job with a DuckDB statement beside it must return the same rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd
import pytest

from barrelwise.jobs import (balances, commodities, infrastructure, payloads, prices, quality,
                             signals, streams)
from barrelwise.jobs.sql_statements import sql_statements

JOB_MODULES = (prices, balances, infrastructure, payloads, quality, signals, commodities, streams)
STATEMENTS = sql_statements()


def job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con.execute(sql).df()


def canonical(v):
    """One comparable form per value: dates and instants as naive-UTC ISO text."""
    if v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime().isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "item"):
        return v.item()
    return v


def normalise(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(canonical(v) for v in rec) for rec in df.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_its_sql_statement(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    expected = duck(folder, STATEMENTS[name])
    got = job(name)(spark, folder).toPandas()
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    assert normalise(got) == normalise(expected)


def _desc(value):
    return (value is None, -(value or 0))


ORDERED_REPORTS = {
    "price_dashboard": lambda r: (*_desc(r["latest_price"]), r["commodity_code"]),
    "export_price_report": lambda r: (*_desc(r["latest_price"]), r["commodity_code"]),
    "supply_demand_fundamentals": lambda r: (r["commodity_code"], -r["date"].toordinal()),
    "infrastructure_disruption": lambda r: (not r["is_disrupted"], *_desc(r["estimated_offline_bpd"]),
                                            r["asset_type"], r["asset_id"]),
    "pipe_metrics": lambda r: (not r["is_disrupted"], *_desc(r["utilization_pct"]), r["pipeline_id"]),
    "refinery_metrics": lambda r: (*_desc(r["estimated_offline_bpd"]), r["refinery_id"]),
}


@pytest.mark.parametrize("name", sorted(ORDERED_REPORTS))
def test_report_rows_come_in_report_order(spark, data_root, name):
    rows = job(name)(spark, os.path.join(data_root, "odd")).collect()
    keys = [ORDERED_REPORTS[name](r) for r in rows]
    assert len(rows) > 1
    assert keys == sorted(keys)
