"""Price reports composed from the price and dimension operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelwise.operators.commodities import enrich_commodity
from barrelwise.operators.prices import DEFAULT_AS_OF, window_report

PRICE_DASHBOARD_COLUMNS = (
    "commodity_code", "commodity_name", "energy_type", "latest_price", "unit", "avg_price_30d",
    "std_dev_30d", "coefficient_of_variation_pct", "daily_return_pct", "return_20d_pct",
    "latest_date")


def price_dashboard(daily: DataFrame, dimension: DataFrame,
                    as_of: dt.date | str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per commodity: latest price, 30-day statistics, latest-day returns, name, type, unit.

    Commodities with no price in the window are absent.  Ordered by latest price
    descending (NULLs last), then code.
    """
    rows = enrich_commodity(window_report(daily, as_of, days), dimension)
    return (rows.select(*PRICE_DASHBOARD_COLUMNS)
            .orderBy(F.col("latest_price").desc_nulls_last(), F.col("commodity_code")))


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a report to SQL users as a temporary view and return it."""
    df.createOrReplaceTempView(name)
    return df
