"""Weekly supply/demand balance operators.

Windows partition by commodity over the weekly grain, so a partition holds at
most one row per week and restatement -- bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelwise.functions.columns import is_finite, ratio, round_clean, strip_underscores, trimmed
from barrelwise.sources.schemas import BALANCE_MEASURES

BALANCE_COLUMNS = ("commodity_code", "period", "date", *BALANCE_MEASURES)

# Drawdown risk classes by days of coverage, checked in order with strict "<".
RISK_LADDER = ((20.0, "Critical"), (30.0, "Low"), (50.0, "Adequate"))
RISK_OTHERWISE = "Comfortable"
# Coverage the fundamentals view assigns when consumption is not positive.
NO_CONSUMPTION_COVERAGE = 999.0
# Days before a week that feed its trailing four-week mean.
TREND_LOOKBACK_DAYS = 28
# Million barrels a day below which two balances are the same.
SAME_BALANCE = 1e-6


def implied_balance() -> Column:
    """production - consumption + imports - exports (NULL if any is NULL)."""
    return (F.col("production_mbd") - F.col("consumption_mbd")
            + F.col("imports_mbd") - F.col("exports_mbd"))


def inventory_coverage() -> Column:
    """Days of consumption held in inventory; 0 when consumption is not positive."""
    return F.when(F.col("consumption_mbd") > 0,
                  F.col("inventory_mmbl") / F.col("consumption_mbd")).otherwise(F.lit(0.0))


def risk_class(coverage: Column) -> Column:
    """Risk label from coverage; a NULL coverage falls through to 'Comfortable'."""
    expr = None
    for limit, label in RISK_LADDER:
        expr = (F.when(coverage < limit, F.lit(label)) if expr is None
                else expr.when(coverage < limit, F.lit(label)))
    return expr.otherwise(F.lit(RISK_OTHERWISE))


def drawdown_risk() -> Column:
    """Risk from unrounded coverage; no consumption means coverage 0, so Critical."""
    return risk_class(inventory_coverage())


def view_drawdown_risk() -> Column:
    """Risk as the fundamentals view reports it: no consumption counts as 999 days."""
    cov = F.when(F.col("consumption_mbd") > 0,
                 F.col("inventory_mmbl") / F.col("consumption_mbd")) \
        .otherwise(F.lit(NO_CONSUMPTION_COVERAGE))
    return risk_class(cov)


def balance_trend(balances: DataFrame) -> DataFrame:
    """Mean implied balance of the 28 days before each (``code``, ``day``) with a balance.

    Rows are summed per commodity and date first, so a commodity with very many
    restatements sends one row for each date to the window.
    """
    daily = balances.groupBy(F.col("commodity_code").alias("code"), F.col("date").alias("day")).agg(
        F.sum(implied_balance()).alias("total"), F.count(implied_balance()).alias("n"))
    w = Window.partitionBy("code").orderBy(F.unix_date("day")).rangeBetween(-TREND_LOOKBACK_DAYS, -1)
    mean = F.try_divide(F.sum("total").over(w), F.sum("n").over(w))
    return daily.select("code", "day", F.coalesce(mean, F.lit(0.0)).alias("mean_before"))


def with_trend(balances: DataFrame) -> DataFrame:
    """Add implied balance and its difference to the previous four weeks' mean."""
    trend = balance_trend(balances)
    return (balances.join(trend, F.col("commodity_code").eqNullSafe(F.col("code"))
                          & F.col("date").eqNullSafe(F.col("day")), "left")
            .withColumn("implied_balance_mbd", implied_balance())
            .withColumn("balance_vs_4w_avg_mbd",
                        round_clean(F.col("implied_balance_mbd") - F.col("mean_before"), 2))
            .drop("code", "day", "mean_before"))


def balance_anomalies(balances: DataFrame, days: int = 28, k: float = 3.0) -> DataFrame:
    """Balance rows more than ``k`` deviations from their commodity's trailing mean.

    Mean and sample deviation cover the balances of the ``days`` days before, of which there
    must be two.  Each date is reduced to its count, mean and squared deviations before the
    window, so restatements of a week do not pile up in one task.  Differences below
    ``SAME_BALANCE`` count as none; with no deviation any real change is reported.
    """
    rows = (balances.select(*BALANCE_COLUMNS).distinct()
            .withColumn("implied_balance_mbd", implied_balance())
            .filter(is_finite("implied_balance_mbd")))
    x = F.col("implied_balance_mbd")
    daily = rows.groupBy(F.col("commodity_code").alias("code"), F.col("date").alias("day")).agg(
        F.struct(F.count(x).cast("double").alias("n"), F.avg(x).alias("mean"),
                 (F.var_pop(x) * F.count(x)).alias("spread")).alias("part"))
    w = Window.partitionBy("code").orderBy(F.unix_date("day")).rangeBetween(-days, -1)

    def total(value) -> Column:
        return F.aggregate("parts", F.lit(0.0), lambda done, part: done + value(part))

    before = (daily.withColumn("parts", F.collect_list("part").over(w))
              .withColumn("n", total(lambda p: p["n"])).filter("n >= 2")
              .withColumn("mean", total(lambda p: p["n"] * p["mean"]) / F.col("n"))
              .withColumn("deviation", F.sqrt(total(
                  lambda p: p["spread"] + p["n"] * (p["mean"] - F.col("mean")) ** 2)
                  / (F.col("n") - 1)))
              .select("code", "day", "mean",
                      F.when(F.col("deviation") >= SAME_BALANCE, F.col("deviation")).otherwise(0.0)
                      .alias("deviation")))
    off = x - F.col("mean")
    return (rows.join(before, F.col("commodity_code").eqNullSafe(F.col("code"))
                      & (F.col("date") == F.col("day")))
            .filter((F.abs(off) >= SAME_BALANCE) & (F.abs(off) > k * F.col("deviation")))
            .select("commodity_code", "period", "date", "implied_balance_mbd",
                    F.col("mean").alias("trailing_mean_mbd"),
                    F.col("deviation").alias("trailing_deviation_mbd"),
                    F.try_divide(off, F.col("deviation")).alias("deviations")))


def latest_periods(balances: DataFrame, k: int = 52) -> DataFrame:
    """Newest k distinct rows per commodity, ranked newest first.

    Rows tied on date are ordered by the eight measures, each descending with
    NULLs last.  Spark plans the rank filter as a per-partition group limit
    before the window, so only k rows per code survive the sort.
    """
    order = [F.col("date").desc()] + [F.col(m).desc_nulls_last() for m in BALANCE_MEASURES]
    w = Window.partitionBy("commodity_code").orderBy(*order)
    return (balances.select(*BALANCE_COLUMNS).distinct()
            .withColumn("rank_in_code", F.row_number().over(w))
            .filter(F.col("rank_in_code") <= k))


def supply_demand_metrics(balances: DataFrame, commodity_codes: Sequence[str],
                          computed_at: dt.datetime) -> DataFrame:
    """Newest 52 periods of the requested codes with balance, coverage and risk."""
    rows = latest_periods(balances.filter(F.col("commodity_code").isin(list(commodity_codes))), 52)
    return rows.select(
        *BALANCE_COLUMNS, implied_balance().alias("implied_balance_mbd"),
        inventory_coverage().alias("inventory_coverage_days"),
        drawdown_risk().alias("drawdown_risk"),
        F.lit(computed_at).cast("timestamp").alias("computed_at"))


FUNDAMENTALS_COLUMNS = (
    "commodity_code", "commodity_name", "period", "date", "production_mbd", "consumption_mbd",
    "imports_mbd", "exports_mbd", "implied_balance_mbd", "inventory_mmbl",
    "inventory_change_mmbl", "inventory_coverage_days", "drawdown_risk", "spare_capacity_mbd",
    "utilization_pct", "balance_vs_4w_avg_mbd")


def supply_demand_fundamentals(balances: DataFrame, names: DataFrame) -> DataFrame:
    """Balances with name, implied balance, rounded coverage, risk and 4-week trend.

    ``names`` holds one ``commodity_code, commodity_name`` row per code.
    """
    rounded_cov = F.when(F.col("consumption_mbd") > 0,
                         ratio(F.col("inventory_mmbl"), F.col("consumption_mbd"), 1)) \
        .otherwise(F.lit(0.0))
    rows = (with_trend(balances)
            .withColumn("inventory_coverage_days", rounded_cov)
            .withColumn("drawdown_risk", view_drawdown_risk())
            .join(names.withColumnRenamed("commodity_name", "__name"), "commodity_code", "left")
            .withColumn("commodity_name", F.coalesce("__name", "commodity_code")))
    return (rows.select(*FUNDAMENTALS_COLUMNS)
            .orderBy(F.col("commodity_code"), F.col("date").desc()))


def fill_measures(balances: DataFrame) -> DataFrame:
    """Trim codes and replace NULL measures with 0.0."""
    return balances.select(
        trimmed("commodity_code").alias("commodity_code"), "period", "date",
        *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in BALANCE_MEASURES])


def conform_balances(balances: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per (code, date) when all its rows agree; conflicting groups quarantined.

    One aggregation per key compares the smallest and largest full row: they are
    equal exactly when every row of the group is equal.
    """
    filled = fill_measures(balances)
    row = F.struct("period", *BALANCE_MEASURES)
    groups = filled.groupBy("commodity_code", "date").agg(
        F.min(row).alias("lo"), F.max(row).alias("hi"))
    agree = F.col("lo") == F.col("hi")
    conformed = groups.filter(agree).select(
        "commodity_code", F.col("lo.period").alias("period"), "date",
        *[F.col(f"lo.{m}").alias(m) for m in BALANCE_MEASURES])
    balance_id = strip_underscores(F.concat_ws(
        "_", F.lit("SD"), F.col("commodity_code"), F.col("period"),
        F.date_format("date", "yyyy-MM-dd")))
    conformed = conformed.select(balance_id.alias("balance_id"), *BALANCE_COLUMNS)
    bad_keys = groups.filter(~agree).select("commodity_code", "date")
    quarantine = (filled.join(bad_keys, ["commodity_code", "date"], "left_semi")
                  .withColumn("reject_reason", F.lit("conflicting restatement")))
    return conformed, quarantine


def balance_records(conformed: DataFrame) -> DataFrame:
    """Conformed balances as JSON records with their derived fields."""
    cov = F.when(F.col("consumption_mbd") > 0,
                 ratio(F.col("inventory_mmbl"), F.col("consumption_mbd"), 1)) \
        .otherwise(F.lit(0.0))
    record = F.to_json(F.struct(
        "commodity_code", "period", F.date_format("date", "yyyy-MM-dd").alias("date"),
        *BALANCE_MEASURES,
        round_clean(implied_balance(), 2).alias("implied_balance_mbd"),
        cov.alias("inventory_coverage_days"),
        drawdown_risk().alias("drawdown_risk")))
    return conformed.select("commodity_code", "date", record.alias("record"))
