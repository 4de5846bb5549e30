"""Properties that hold for any input: score ranges and partitioning independence."""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barrelwise.operators import balances as bal
from barrelwise.operators import quality, scoring
from barrelwise.sources.schemas import SIGNAL_FEATURES
from barrelwise.sources.tables import Tables

NUMBER = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64),
                   st.floats(min_value=-50, max_value=400))
FEATURE_ROW = st.tuples(NUMBER, NUMBER, NUMBER, NUMBER, NUMBER, NUMBER,
                        st.one_of(st.none(), st.integers(-5, 20)),
                        st.one_of(st.none(), st.booleans()), st.one_of(st.none(), st.booleans()))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(FEATURE_ROW, min_size=1, max_size=60))
def test_scores_stay_in_their_ranges_without_overrides(spark, rows):
    data = [(i, "WTI", dt.date(2026, 1, 1), *r, None, None, None, None) for i, r in enumerate(rows)]
    out = scoring.with_signal(spark.createDataFrame(data, SIGNAL_FEATURES)).collect()
    for r in out:
        for c, lo, hi in (("supply_demand_score", 25, 100), ("price_momentum_score", 15, 80),
                          ("geopolitical_score", 10, 65), ("seasonal_score", 50, 95)):
            assert r[c] is None or lo <= r[c] <= hi, (c, r[c])
        assert r["composite_score"] is None or 23.75 <= r["composite_score"] <= 85.25
        assert (r["signal_rating"] is None) == (r["composite_score"] is None)
        assert r["signal_rating"] != "Strong Sell"


def rows(df):
    """Rows in a canonical order that tolerates NULLs."""
    return sorted(df.collect(), key=lambda r: tuple((v is None, str(v)) for v in r))


def shuffled(df, n=11, seed=3):
    return df.repartition(n).sortWithinPartitions(F.rand(seed))


def test_balance_trend_ignores_partitioning(spark, data_root):
    b = Tables(spark, os.path.join(data_root, "odd")).supply_demand_balance
    assert rows(bal.with_trend(b)) == rows(bal.with_trend(shuffled(b)))


def test_quality_report_ignores_partitioning(spark, data_root):
    landing = Tables(spark, os.path.join(data_root, "odd")).price_landing
    assert rows(quality.landing_quality_report(landing)) == \
        rows(quality.landing_quality_report(shuffled(landing)))


def test_latest_periods_ignore_partitioning(spark, data_root):
    b = Tables(spark, os.path.join(data_root, "odd")).supply_demand_balance
    assert rows(bal.latest_periods(b)) == rows(bal.latest_periods(shuffled(b)))


def test_results_do_not_depend_on_the_session_time_zone(spark, data_root):
    from barrelwise.jobs import commodities, quality as quality_jobs, signals

    folder = os.path.join(data_root, "odd")
    jobs = (quality_jobs.landing_quality_report, quality_jobs.late_arrivals,
            signals.model_usage_report, commodities.export_commodity_records,
            signals.generate_signals)

    def run():
        return [rows(job(spark, folder)) for job in jobs]

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = run()
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        far_east = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == far_east
