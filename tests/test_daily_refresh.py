"""The daily run from raw payloads to signals."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from barrelwise.jobs import signals
from barrelwise.jobs.common import quarantine_dir, table_dir
from barrelwise.operators.prices import SCORED_CODES
from barrelwise.session import job_dir
from barrelwise.sources import payloads
from barrelwise.sources.tables import Tables


def content(spark, path):
    return sorted(map(str, spark.read.parquet(path).collect()))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_refresh_prices_and_retry(spark, data_root, name):
    folder = os.path.join(data_root, name)
    rows = {r.commodity_code: r for r in signals.daily_signal_refresh(spark, folder).collect()}
    assert sorted(rows) == sorted(SCORED_CODES)
    t = Tables(spark, folder)
    quotes = payloads.eia_price_rows(t.eia_payloads, t.energy_commodities)[0].select(
        F.trim("commodity_code").alias("code"), "price_date", "price_value", "source", "ingested_at").collect()
    for p in t.fred_payloads.collect():
        code = dict(payloads.FRED_SERIES_CODES).get(p.series_id)
        for o in (p.observations or []) if code else []:
            try:
                quotes.append((code, dt.date.fromisoformat(o.date).isoformat(), float(o.value), "FRED", p.fetched_at))
            except (TypeError, ValueError):
                pass
    for code, row in rows.items():
        own = [q for q in quotes if q[0] == code and q[1] <= "2026-12-31" and len(q[1]) == 10]
        if own:
            day = max(q[1] for q in own)
            last = max(q[4] for q in own if q[1] == day)
            best = min((q[3], -q[2]) for q in own if q[1] == day and q[4] == last)
            assert (row.price_date.isoformat(), row.price_source, row.latest_price) == (day, best[0], -best[1])
        else:
            assert row.latest_price is None and row.price_date is None
        assert row.signal_id == f"{code}_20261231_070000"
    written = [table_dir(spark, folder, "payload_price_series"), table_dir(spark, folder, "signals"),
               quarantine_dir(spark, folder, "payload_elements"), quarantine_dir(spark, folder, "payload_prices")]
    landed = job_dir(spark, folder, "landing", "payload_prices")
    before = [content(spark, p) for p in written], sorted(spark.read.text(landed).collect())
    assert {r.commodity_code: r for r in signals.daily_signal_refresh(spark, folder).collect()} == rows
    assert ([content(spark, p) for p in written], sorted(spark.read.text(landed).collect())) == before
    appended = {r.signal_id for r in spark.read.parquet(written[1]).collect()}
    assert {r.signal_id for r in rows.values() if r.status == "analyzed"} <= appended
