"""Incremental jobs that treat a folder's landed files as a stream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barrelwise.operators.prices import DEFAULT_AS_OF
from barrelwise.session import job_dir
from barrelwise.sources.tables import Tables, landed_files
from barrelwise.streaming import incremental, price_state


def incremental_prices(spark: SparkSession, folder: str) -> DataFrame:
    """price_series kept current from the folder's landed price files."""
    work = job_dir(spark, folder, "streams", "incremental_prices")
    source, names = landed_files(spark, folder, "price_landing")
    return incremental.incremental_prices(spark, source, f"{work}/price_series", work, glob=names)


def stream_payload_rows(spark: SparkSession, folder: str) -> DataFrame:
    """EIA payloads flattened as a stream, exactly once across restarts."""
    out = job_dir(spark, folder, "streams", "stream_payload_rows")
    commodities = Tables(spark, folder).energy_commodities
    source, names = landed_files(spark, folder, "eia_payloads")
    return incremental.stream_payload_rows(spark, source, commodities, out, glob=names)


def incremental_signals(spark: SparkSession, folder: str,
                        as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Signals re-scored for the codes each landed price batch touched."""
    work = job_dir(spark, folder, "streams", "incremental_signals")
    balances = Tables(spark, folder).supply_demand_balance
    source, names = landed_files(spark, folder, "price_landing")
    return incremental.incremental_signals(spark, source, balances, work, as_of, glob=names)


def stream_price_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return, volatility and moving average at every daily price, kept current as prices land."""
    source, names = landed_files(spark, folder, "price_landing")
    return price_state.stream_price_metrics(
        spark, source, job_dir(spark, folder, "streams", "price_metrics"), glob=names)


def price_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Unusual daily price moves, kept current and corrected as prices land."""
    source, names = landed_files(spark, folder, "price_landing")
    return price_state.price_alerts(spark, source, job_dir(spark, folder, "streams", "price_alerts"), glob=names)
