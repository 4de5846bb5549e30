"""Price jobs: each takes a session and the folder holding the landed tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelwise.functions.columns import trimmed
from barrelwise.jobs.common import (
    DEFAULT_RUN_AT, quarantine_dir, report_dir, run_name, table_dir)
from barrelwise.operators import benchmarks
from barrelwise.operators import commodities as dim_ops
from barrelwise.operators import forecasts
from barrelwise.operators import prices as ops
from barrelwise.plans import price_reports
from barrelwise.sources import sinks
from barrelwise.sources.price_store import read_price_series, write_price_series
from barrelwise.sources.tables import Tables

AS_OF = ops.DEFAULT_AS_OF


def _daily(spark: SparkSession, folder: str, as_of: dt.date | str | None = None,
           days: int | None = None, codes: Sequence[str] | None = None) -> DataFrame:
    """Daily prices; with ``as_of`` (and ``days``) the scan reads only that window."""
    end = ops.as_date(as_of) if as_of is not None else None
    start = end - dt.timedelta(days=days) if end is not None and days is not None else None
    return ops.daily_prices(Tables(spark, folder).price_landing, start, end, codes)


def _dimension(spark: SparkSession, folder: str) -> DataFrame:
    return dim_ops.current_dimension(Tables(spark, folder).energy_commodities)


def _series(spark: SparkSession, folder: str) -> DataFrame:
    return ops.load_price_series(Tables(spark, folder).price_landing)


def price_series_dir(spark: SparkSession, folder: str) -> str:
    """Folder of the persisted price_series table."""
    return table_dir(spark, folder, "price_series")


def load_price_series(spark: SparkSession, folder: str) -> DataFrame:
    """Load landed rows into the typed price_series table, partitioned by month.

    Rejected rows go to the quarantine with their reason.  The load replaces the
    whole table, so a rerun over the same input changes nothing.
    """
    landing = Tables(spark, folder).price_landing
    sinks.write_table(ops.rejected_prices(landing), quarantine_dir(spark, folder, "price_landing"))
    path = price_series_dir(spark, folder)
    write_price_series(ops.load_price_series(landing), path)
    return read_price_series(spark, path)


def price_series_history(spark: SparkSession, folder: str,
                         cutoff: dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    """price_series as it stood at an ingest cut-off, to audit what a report showed then."""
    return ops.price_series_as_of(Tables(spark, folder).price_landing, cutoff)


def select_prices(spark: SparkSession, folder: str,
                  commodities: Sequence[str] = ops.SCORED_CODES, days: int = 30,
                  as_of: dt.date | str = AS_OF) -> DataFrame:
    """Daily prices of the requested codes over the last ``days`` days to ``as_of``."""
    return ops.select_prices(_daily(spark, folder, as_of, days), commodities, days, as_of) \
        .select("commodity_code", "price_date", "price_value", "source")


def return_pct(spark: SparkSession, folder: str, n: int = 30) -> DataFrame:
    """Return against the price n observations earlier, at every daily price."""
    return ops.return_pct(_daily(spark, folder), n)


def annualized_volatility(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Annualised volatility of the last n daily returns, at every daily price."""
    return ops.annualized_volatility(_daily(spark, folder), n)


def moving_average(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Mean of the last n daily prices, at every daily price."""
    return ops.moving_average(_daily(spark, folder), n)


def price_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """30-row return, 20-row volatility and 20-row moving average at every daily price."""
    return ops.price_metrics(_daily(spark, folder))


def lagged_returns(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """1-row and 20-row returns computed inside the last 30 days only."""
    return ops.lagged_returns(_daily(spark, folder, as_of, 30), as_of)


def price_stats(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """30-day statistics per commodity."""
    return ops.price_stats(_daily(spark, folder, as_of, 30), as_of)


def latest_day_returns(spark: SparkSession, folder: str,
                       as_of: dt.date | str = AS_OF) -> DataFrame:
    """30-day statistics with returns on the globally newest date."""
    return ops.latest_day_returns(_daily(spark, folder, as_of, 30), as_of)


def level_volatility(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Annualised deviation of price levels over the last 25 days per commodity."""
    return ops.level_volatility(_daily(spark, folder, as_of, 25), as_of)


def anchored_return(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Return from the first price on/after as_of - 35 days to the latest price."""
    return ops.anchored_return(_daily(spark, folder, as_of), as_of)


def series_summary(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Points and newest price per commodity, including dimension codes without prices."""
    codes = Tables(spark, folder).energy_commodities.select(
        trimmed("code").alias("commodity_code"))
    return ops.series_summary(_daily(spark, folder, as_of), codes, as_of)


def stale_series(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Commodities whose newest price lags the globally newest price date."""
    return ops.stale_series(_daily(spark, folder, as_of), as_of)


def price_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Weekdays missing between each commodity's first and last daily price."""
    return ops.price_gap_report(_daily(spark, folder))


def source_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Spread between sources quoting a commodity on the same day."""
    return ops.source_spread(_series(spark, folder))


def price_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Price points delivered with differing values, with first and final value."""
    return ops.price_revisions(ops.accepted_prices(Tables(spark, folder).price_landing))


def market_features(spark: SparkSession, folder: str,
                    codes: Sequence[str] = ops.SCORED_CODES,
                    as_of: dt.date | str = AS_OF) -> DataFrame:
    """Latest price, anchored return and level volatility for every requested code."""
    requested = spark.createDataFrame([(c,) for c in dict.fromkeys(codes)], "commodity_code string")
    return ops.market_features(_daily(spark, folder, as_of, codes=codes), requested, as_of)


def export_series_records(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF,
                          created_at: dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    """Every price series as a JSON record, written as JSON Lines and read back."""
    records = ops.series_records(series_summary(spark, folder, as_of), created_at)
    return sinks.write_json_report(
        records, report_dir(spark, folder, "series_records", run_name(as_of)))


def enrich_commodity(spark: SparkSession, folder: str) -> DataFrame:
    """price_series rows with commodity name, type and unit (with fallbacks)."""
    series = _series(spark, folder).select(
        "commodity_code", "price_date", "source", "price_value")
    return dim_ops.enrich_commodity(series, _dimension(spark, folder))


def price_dashboard(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """The price dashboard, also registered as the SQL view ``price_dashboard``."""
    report = price_reports.price_dashboard(_daily(spark, folder, as_of, 30),
                                           _dimension(spark, folder), as_of)
    return price_reports.register_view(report, "price_dashboard")


def price_snapshot(spark: SparkSession, folder: str,
                   commodities: Sequence[str] = ops.SCORED_CODES, days: int = 30,
                   as_of: dt.date | str = AS_OF) -> DataFrame:
    """Snapshot per requested code, persisted under the report's output prefix."""
    names = dim_ops.names_with_fallback(_dimension(spark, folder))
    report = ops.price_snapshot(_daily(spark, folder, as_of, days), names, commodities, days,
                                as_of)
    path = report_dir(spark, folder, "price_snapshot",
                      run_name("-".join(commodities), days, ops.as_date(as_of).isoformat()))
    return sinks.persist(report, path)


def export_price_report(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF,
                        run: str | None = None) -> DataFrame:
    """Write the price dashboard as CSV with a header under a per-report prefix.

    The rows are read back from the written files; a rerun with the same run
    name replaces them.
    """
    report = price_reports.price_dashboard(_daily(spark, folder, as_of, 30),
                                           _dimension(spark, folder), as_of)
    name = run or run_name("as_of", ops.as_date(as_of).isoformat())
    path = report_dir(spark, folder, "price_dashboard_csv", name)
    back = sinks.write_csv_report(report, path)
    return back.orderBy(F.col("latest_price").desc_nulls_last(), F.col("commodity_code"))


def price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly open, high, low and close of every commodity's daily prices."""
    return ops.price_bars(_daily(spark, folder))


def price_forecasts(spark: SparkSession, folder: str,
                    first_month: dt.date | str = dt.date(2025, 1, 1)) -> DataFrame:
    """Forecasts from every month's newest price with their range, and the price that came."""
    return forecasts.price_forecasts(_daily(spark, folder), ops.as_date(first_month))


def commodity_at_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """price_series rows with the commodity's name, type and unit as they were when the price was delivered."""
    series = _series(spark, folder).select(
        "commodity_code", "price_date", "source", "price_value", "ingested_at")
    return dim_ops.enrich_as_of(series, Tables(spark, folder).energy_commodities)


def refining_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Daily refining margins and Brent's premium over WTI, with the margin's rank within a year."""
    return benchmarks.refining_margins(_daily(spark, folder, codes=benchmarks.MARGIN_CODES))


def reconciled_prices(spark: SparkSession, folder: str) -> DataFrame:
    """One daily price per commodity that a single faulty source can't distort."""
    return benchmarks.reconciled_prices(_series(spark, folder))
