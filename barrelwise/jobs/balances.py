"""Supply/demand balance jobs over a folder of landed tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelwise.jobs.common import (
    DEFAULT_RUN_AT, quarantine_dir, report_dir, run_name, table_dir)
from barrelwise.operators import balances as ops
from barrelwise.operators import inventory
from barrelwise.operators.commodities import current_dimension
from barrelwise.plans.price_reports import register_view
from barrelwise.sources import sinks
from barrelwise.sources.tables import Tables

ROW_KEYS = ("commodity_code", "period", "date")


def _balances(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).supply_demand_balance


def implied_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Implied balance (production - consumption + imports - exports) of every balance row."""
    return _balances(spark, folder).select(
        *ROW_KEYS, ops.implied_balance().alias("implied_balance_mbd"))


def inventory_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Days of consumption covered by inventory for every balance row."""
    return _balances(spark, folder).select(
        *ROW_KEYS, ops.inventory_coverage().alias("inventory_coverage_days"))


def drawdown_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage and drawdown risk class of every balance row."""
    return _balances(spark, folder).select(
        *ROW_KEYS, ops.inventory_coverage().alias("inventory_coverage_days"),
        ops.drawdown_risk().alias("drawdown_risk"))


def balance_vs_4w_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Each week's implied balance against its commodity's mean over the previous 28 days."""
    return ops.with_trend(_balances(spark, folder)).select(
        *ROW_KEYS, "implied_balance_mbd", "balance_vs_4w_avg_mbd")


def latest_periods(spark: SparkSession, folder: str, k: int = 52) -> DataFrame:
    """The newest k distinct balance rows per commodity, ranked newest first."""
    return ops.latest_periods(_balances(spark, folder), k)


def supply_demand_metrics(spark: SparkSession, folder: str,
                          commodity_codes: Sequence[str] = ("WTI", "BRENT"),
                          computed_at: dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    """Newest 52 periods per requested code, persisted under the report's prefix."""
    report = ops.supply_demand_metrics(_balances(spark, folder), commodity_codes, computed_at)
    path = report_dir(spark, folder, "supply_demand_metrics",
                      run_name("-".join(commodity_codes), computed_at.strftime("%Y%m%dT%H%M%S")))
    return sinks.persist(report, path, [F.col("commodity_code"), F.col("date").desc()])


def supply_demand_fundamentals(spark: SparkSession, folder: str) -> DataFrame:
    """The fundamentals view, also registered as ``supply_demand_fundamentals``."""
    names = current_dimension(Tables(spark, folder).energy_commodities).select(
        F.col("code").alias("commodity_code"), F.col("name").alias("commodity_name"))
    return register_view(ops.supply_demand_fundamentals(_balances(spark, folder), names),
                         "supply_demand_fundamentals")


def conform_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Write the conformed balance table and its quarantine; return the table."""
    conformed, quarantine = ops.conform_balances(_balances(spark, folder))
    sinks.write_table(quarantine, quarantine_dir(spark, folder, "supply_demand_balance"))
    return sinks.persist(conformed, table_dir(spark, folder, "supply_demand_balance"))


def export_balance_records(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed balances as JSON records with their derived fields."""
    conformed, _ = ops.conform_balances(_balances(spark, folder))
    return ops.balance_records(conformed)


def balance_anomalies(spark: SparkSession, folder: str, days: int = 28, k: float = 3.0) -> DataFrame:
    """Weekly balances far from their commodity's trailing mean."""
    return ops.balance_anomalies(Tables(spark, folder).supply_demand_balance, days, k)


def inventory_seasonal_range(spark: SparkSession, folder: str) -> DataFrame:
    """Every weekly inventory against the commodity's range for that week in the five years before."""
    return inventory.seasonal_range(_balances(spark, folder))


def drawdown_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Every week's chance that inventory is critical within the next four weekly balances."""
    return inventory.drawdown_warnings(_balances(spark, folder))
