"""Price operators: load landed rows, reduce to one daily price, and derive metrics.

Scale notes.  Landed rows are reduced with hash aggregates (partial aggregation
runs before the shuffle), so a commodity that carries a third of all deliveries
only sends its per-partition survivors across the network.  Every window runs on
the daily grain -- one row per commodity and date -- whose size per commodity is
bounded by the calendar, not by the number of deliveries or feeds.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelwise.functions.columns import (
    is_finite, pct_change, round_clean, round_half_up, strict_iso_date, trimmed)

# Commodities the scheduled jobs price and score by default.
SCORED_CODES = ("WTI", "BRENT", "HH", "RBOB", "HO")
DEFAULT_AS_OF = dt.date(2026, 12, 31)
ANNUALISE = math.sqrt(252.0) * 100.0

PRICE_SERIES_COLUMNS = ("commodity_code", "commodity_name", "price_date", "price_value",
                        "source", "ingested_at")


def as_date(value: dt.date | str) -> dt.date:
    """A date from a date or ISO text."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def by_code(order: str | Column = "price_date") -> Window:
    """Window over each commodity's rows in date order."""
    return Window.partitionBy("commodity_code").orderBy(order)


# ---------------------------------------------------------------------------
# Landed rows -> price_series
# ---------------------------------------------------------------------------

def classify_landed_prices(landing: DataFrame) -> DataFrame:
    """Trim codes and sources, parse dates and tag each landed row.

    Adds ``parsed_date`` and ``reject_reason`` (NULL for an accepted row).  A date
    not written exactly yyyy-MM-dd, and a NULL, NaN or infinite value, reject the
    row; zero and negative prices are kept.
    """
    parsed = strict_iso_date("price_date")
    return (landing
            .withColumn("commodity_code", trimmed("commodity_code"))
            .withColumn("source", trimmed("source"))
            .withColumn("parsed_date", parsed)
            .withColumn("reject_reason",
                        F.when(parsed.isNull(), F.lit("bad date"))
                        .when(F.col("price_value").isNull(), F.lit("null value"))
                        .when(~is_finite("price_value"), F.lit("non-finite value"))))


def accepted_prices(landing: DataFrame) -> DataFrame:
    """Accepted landed rows with a typed ``price_date``."""
    return (classify_landed_prices(landing)
            .filter(F.col("reject_reason").isNull())
            .select("commodity_code", "commodity_name",
                    F.col("parsed_date").alias("price_date"), "price_value", "source",
                    "ingested_at"))


def rejected_prices(landing: DataFrame) -> DataFrame:
    """Landed rows that cannot enter price_series, with the reason."""
    return (classify_landed_prices(landing)
            .filter(F.col("reject_reason").isNotNull())
            .drop("parsed_date"))


def newest_delivery(accepted: DataFrame) -> DataFrame:
    """One row per (commodity_code, price_date, source): the newest delivery.

    Ties on ``ingested_at`` go to the larger price, then the larger name, so the
    result does not depend on input order and exact repeats collapse.
    """
    best = F.max(F.struct("ingested_at", "price_value", "commodity_name")).alias("best")
    return (accepted.groupBy("commodity_code", "price_date", "source").agg(best)
            .select("commodity_code", F.col("best.commodity_name").alias("commodity_name"),
                    "price_date", F.col("best.price_value").alias("price_value"), "source",
                    F.col("best.ingested_at").alias("ingested_at")))


def load_price_series(landing: DataFrame) -> DataFrame:
    """Landed rows -> typed price_series, newest delivery winning per key."""
    return newest_delivery(accepted_prices(landing))


def price_series_as_of(landing: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """price_series as it stood at ``cutoff``: only deliveries ingested by then count.

    The cut-off is a plain comparison on ``ingested_at``, which Parquet can use to
    skip row groups of a table landed in ingestion order.
    """
    delivered = landing.filter(F.col("ingested_at") <= F.lit(cutoff).cast("timestamp"))
    return load_price_series(delivered)


# ---------------------------------------------------------------------------
# price_series -> daily prices
# ---------------------------------------------------------------------------

def daily_from_accepted(accepted: DataFrame) -> DataFrame:
    """One price per (commodity_code, price_date) from accepted landed rows.

    The winner is the newest delivery; ties go to the smallest source, then the
    larger price.  Picking from the accepted rows directly gives the same row as
    picking from price_series (the newest delivery of the winning source is the
    row chosen here), and it needs one aggregation instead of two.
    """
    key = F.struct((-F.unix_micros("ingested_at")).alias("neg_ts"), F.col("source"),
                   (-F.col("price_value")).alias("neg_price"), F.col("price_value"))
    return (accepted.groupBy("commodity_code", "price_date").agg(F.min(key).alias("w"))
            .select("commodity_code", "price_date",
                    F.col("w.price_value").alias("price_value"),
                    F.col("w.source").alias("source")))


def landed_in_range(landing: DataFrame, start: dt.date | None = None,
                    end: dt.date | None = None) -> DataFrame:
    """Keep landed rows whose date text can fall in [start, end].

    A valid date is fixed-width yyyy-MM-dd text, so it orders as a string the
    way it orders as a date; this plain string range therefore drops no row the
    exact date filter keeps, and Parquet can use it to skip row groups.
    """
    cond = None
    if start is not None:
        cond = F.col("price_date") >= F.lit(start.isoformat())
    if end is not None:
        upper = F.col("price_date") <= F.lit(end.isoformat())
        cond = upper if cond is None else cond & upper
    return landing if cond is None else landing.filter(cond)


def daily_prices(landing: DataFrame, start: dt.date | None = None, end: dt.date | None = None,
                 codes: Sequence[str] | None = None) -> DataFrame:
    """Landed rows -> one daily price per commodity and date.

    ``start`` and ``end`` only narrow the scan; callers still apply their exact
    date window to the result.  ``codes`` drops other commodities before anything is
    aggregated.
    """
    accepted = accepted_prices(landed_in_range(landing, start, end))
    if codes is not None:
        accepted = accepted.filter(F.col("commodity_code").isin(list(codes)))
    return daily_from_accepted(accepted)


def daily_from_series(series: DataFrame) -> DataFrame:
    """Daily prices from an already loaded price_series table."""
    return daily_from_accepted(series)


def select_prices(daily: DataFrame, commodities: Sequence[str] | None = SCORED_CODES,
                  days: int = 30, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Daily prices of the codes (exact match) dated in [as_of - days, as_of].

    ``commodities=None`` keeps every code.
    """
    as_of = as_date(as_of)
    start = as_of - dt.timedelta(days=days)
    cond = F.col("price_date").between(F.lit(start), F.lit(as_of))
    if commodities is not None:
        cond = cond & F.col("commodity_code").isin(list(commodities))
    return daily.filter(cond)


def up_to(daily: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """Daily prices dated on or before ``as_of`` (all when it is None)."""
    if as_of is None:
        return daily
    return daily.filter(F.col("price_date") <= F.lit(as_date(as_of)))


# ---------------------------------------------------------------------------
# Per-observation window metrics (offsets count rows, not calendar days)
# ---------------------------------------------------------------------------

def _pct_change(price: Column, base: Column) -> Column:
    return F.when(base > 0, pct_change(price, base, 2))


def return_pct_column(n: int = 30) -> Column:
    """Return against the price n observations earlier, NULL without a positive base."""
    return _pct_change(F.col("price_value"), F.lag("price_value", n).over(by_code()))


def with_volatility(daily: DataFrame, n: int = 20, name: str = "volatility_pct") -> DataFrame:
    """Add the population deviation of the last n simple returns, annualised, in percent.

    A return whose base is <= 0 is skipped but keeps its slot; 0.0 while fewer
    than n earlier rows exist or when no return in the frame is usable.
    """
    w = by_code()
    prev = F.lag("price_value", 1).over(w)
    frame = w.rowsBetween(-(n - 1), 0)
    tmp = f"__ret_{name}"
    out = daily.withColumn(tmp, F.when(prev > 0, (F.col("price_value") - prev) / prev))
    sd = F.stddev_pop(tmp).over(frame)
    usable = F.count(tmp).over(frame)
    enough = F.row_number().over(by_code()) > n
    vol = F.when(enough & (usable > 0), round_half_up(sd * ANNUALISE, 2)).otherwise(F.lit(0.0))
    return out.withColumn(name, vol).drop(tmp)


def moving_average_column(n: int = 20) -> Column:
    """Mean of the last n prices NULL with fewer than n rows."""
    frame = by_code().rowsBetween(-(n - 1), 0)
    mean = F.avg(F.col("price_value")).over(frame)
    return F.when(F.count("price_value").over(frame) == n, round_clean(mean, 2))


def return_pct(daily: DataFrame, n: int = 30) -> DataFrame:
    """Return against the price n observations earlier, at every daily price."""
    return daily.select("commodity_code", "price_date", "price_value",
                        return_pct_column(n).alias("return_pct"))


def annualized_volatility(daily: DataFrame, n: int = 20) -> DataFrame:
    """Annualised volatility of the last n returns, at every daily price."""
    return (with_volatility(daily.select("commodity_code", "price_date", "price_value"), n)
            .select("commodity_code", "price_date", "volatility_pct"))


def moving_average(daily: DataFrame, n: int = 20) -> DataFrame:
    """Mean of the last n prices, at every daily price."""
    return daily.select("commodity_code", "price_date", moving_average_column(n).alias("moving_avg"))


def price_metrics(daily: DataFrame) -> DataFrame:
    """30-row return, 20-row volatility and 20-row moving average in one window pass."""
    base = daily.select("commodity_code", "price_date", "price_value")
    return (with_volatility(base, 20, "volatility_20_pct")
            .select("commodity_code", "price_date", "price_value",
                    return_pct_column(30).alias("return_30_pct"), "volatility_20_pct",
                    moving_average_column(20).alias("moving_avg_20")))


def lagged_returns(daily: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                   days: int = 30) -> DataFrame:
    """1-row and 20-row returns computed inside the [as_of - days, as_of] window only."""
    window = select_prices(daily, None, days, as_of)
    w = by_code()
    return window.select(
        "commodity_code", "price_date", "price_value",
        _pct_change(F.col("price_value"), F.lag("price_value", 1).over(w)).alias("daily_return_pct"),
        _pct_change(F.col("price_value"), F.lag("price_value", 20).over(w)).alias("return_20d_pct"))


# ---------------------------------------------------------------------------
# Per-commodity aggregates
# ---------------------------------------------------------------------------

def _window_summary(daily: DataFrame, as_of: dt.date | str, days: int) -> DataFrame:
    """Per code over [as_of - days, as_of]: statistics plus its last row with returns.

    One shuffle by code feeds both the lag window and the aggregate; the global
    newest date is a one-row aggregate broadcast onto the per-code rows.
    """
    window = select_prices(daily, None, days, as_of)
    w = by_code()
    lagged = window.select(
        "commodity_code", "price_date", "price_value",
        _pct_change(F.col("price_value"), F.lag("price_value", 1).over(w)).alias("r1"),
        _pct_change(F.col("price_value"), F.lag("price_value", 20).over(w)).alias("r20"))
    agg = lagged.groupBy("commodity_code").agg(
        F.min("price_date").alias("first_date"), F.max("price_date").alias("last_date"),
        F.avg("price_value").alias("mean"),
        F.stddev_samp("price_value").alias("sd"),
        F.max(F.struct("price_date", "price_value", "r1", "r20")).alias("last"))
    return agg.crossJoin(F.broadcast(global_latest_date(window)))


def _stats_columns() -> list[Column]:
    cv = (F.when(~(F.coalesce(F.col("sd"), F.lit(0.0)) > 0), F.lit(0.0))
          # A mean that is noise beside the deviation stands for zero.
          .when(F.abs("mean") < F.col("sd") * 1e-12, F.lit(None).cast("double"))
          .otherwise(round_half_up(F.col("sd") / F.col("mean") * 100.0, 2)))
    return ["commodity_code", "first_date", "last_date",
            round_clean("mean", 2)
            .alias("avg_price_30d"),
            round_half_up("sd", 2).alias("std_dev_30d"),
            cv.alias("coefficient_of_variation_pct")]


def _returns_on_global_date() -> list[Column]:
    """A code has a row on the global newest date exactly when it is its last row."""
    on_g = F.col("last.price_date") == F.col("global_latest_date")
    return [F.when(on_g, F.col("last.r1")).alias("daily_return_pct"),
            F.when(on_g, F.col("last.r20")).alias("return_20d_pct")]


def price_stats(daily: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """First/last date, mean, sample deviation and coefficient of variation per code."""
    window = select_prices(daily, None, days, as_of)
    agg = window.groupBy("commodity_code").agg(
        F.min("price_date").alias("first_date"), F.max("price_date").alias("last_date"),
        F.avg("price_value").alias("mean"),
        F.stddev_samp("price_value").alias("sd"))
    return agg.select(*_stats_columns())


def global_latest_date(daily: DataFrame) -> DataFrame:
    """One-row frame holding the newest price_date over all commodities."""
    return daily.agg(F.max("price_date").alias("global_latest_date"))


def latest_day_returns(daily: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                       days: int = 30) -> DataFrame:
    """price_stats plus the returns of each code's row on the globally newest date.

    A stale series (no row on that date) gets NULL returns.
    """
    return _window_summary(daily, as_of, days).select(*_stats_columns(),
                                                      *_returns_on_global_date())


def window_report(daily: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                  days: int = 30) -> DataFrame:
    """latest_day_returns plus each code's latest price and date in the window."""
    return _window_summary(daily, as_of, days).select(
        *_stats_columns(), *_returns_on_global_date(),
        F.col("last.price_value").alias("latest_price"),
        F.col("last.price_date").alias("latest_date"))


def level_volatility(daily: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                     days: int = 25) -> DataFrame:
    """Sample deviation of price levels over the last ``days`` days, annualised."""
    window = select_prices(daily, None, days, as_of)
    sd = F.coalesce(F.stddev_samp("price_value"), F.lit(0.0))
    return window.groupBy("commodity_code").agg(
        round_half_up(sd * ANNUALISE, 2).alias("annualized_volatility_pct"))


def anchored_return(daily: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                    lookback_days: int = 35) -> DataFrame:
    """Return from the first price on/after as_of - lookback to the latest price."""
    as_of = as_date(as_of)
    anchor = as_of - dt.timedelta(days=lookback_days)
    rows = up_to(daily, as_of)
    in_range = F.col("price_date") >= F.lit(anchor)
    agg = rows.groupBy("commodity_code").agg(
        F.max(F.struct("price_date", "price_value")).alias("latest"),
        F.min(F.when(in_range, F.struct("price_date", "price_value"))).alias("base"))
    latest = F.col("latest.price_value")
    base = F.col("base.price_value")
    ret = F.when((latest > 0) & (base > 0), pct_change(latest, base, 2)) \
        .otherwise(F.lit(0.0))
    return agg.select("commodity_code", latest.alias("latest_price"), base.alias("base_price"),
                      ret.alias("return_30d_pct"))


def series_summary(daily: DataFrame, dimension_codes: DataFrame,
                   as_of: dt.date | str | None = DEFAULT_AS_OF) -> DataFrame:
    """Points and newest price per code, including dimension codes without prices.

    A full outer join of the per-code aggregate with the distinct dimension
    codes keeps both sides to one scan each.
    """
    rows = up_to(daily, as_of)
    per_code = rows.groupBy("commodity_code").agg(
        F.count(F.lit(1)).alias("points"),
        F.max(F.struct("price_date", "price_value", "source")).alias("l"))
    codes = dimension_codes.select("commodity_code").distinct()
    return (per_code.join(codes, "commodity_code", "full")
            .select("commodity_code", F.lit("daily").alias("frequency"),
                    F.coalesce("points", F.lit(0)).cast("bigint").alias("points"),
                    F.col("l.price_date").alias("latest_date"),
                    F.col("l.price_value").alias("latest_price"),
                    F.col("l.source").alias("latest_source")))


def series_records(summary: DataFrame, created_at: dt.datetime) -> DataFrame:
    """Rows of ``series_summary`` as exported: series id, source, points and latest price."""
    code = F.col("commodity_code")
    return summary.select(
        F.when(code == "", F.lit("")).otherwise(F.concat(F.lit("PS_"), code)).alias("series_id"),
        "commodity_code", F.coalesce("latest_source", F.lit("EIA")).alias("source"), "frequency",
        F.col("points").alias("point_count"), "latest_price",
        F.lit(created_at).cast("timestamp").alias("created_at"))


def stale_series(daily: DataFrame, as_of: dt.date | str | None = DEFAULT_AS_OF) -> DataFrame:
    """Codes whose newest price is older than the newest price of any code."""
    rows = up_to(daily, as_of)
    latest = (rows.groupBy("commodity_code")
              .agg(F.max(F.struct("price_date", "price_value")).alias("l"))
              .select("commodity_code", F.col("l.price_date").alias("latest_date"),
                      F.col("l.price_value").alias("latest_price")))
    g = global_latest_date(rows)
    return (latest.crossJoin(F.broadcast(g))
            .filter(F.col("latest_date") < F.col("global_latest_date"))
            .select("commodity_code", "latest_date", "latest_price",
                    F.datediff("global_latest_date", "latest_date").alias("days_behind")))


def _weekdays_through(day: Column) -> Column:
    """Number of Monday-Friday dates from 1969-12-29 (a Monday) through ``day``."""
    k = F.unix_date(day) + 3
    weeks = F.floor(k / 7)
    rem = k - weeks * 7
    return weeks * 5 + F.least(rem + 1, F.lit(5))


def price_gap_report(daily: DataFrame) -> DataFrame:
    """Weekdays without a price between each code's first and last daily price."""
    w = by_code()
    gaps = daily.select("commodity_code", "price_date",
                        F.datediff("price_date", F.lag("price_date", 1).over(w)).alias("gap"),
                        (F.dayofweek("price_date").between(2, 6)).alias("is_weekday"))
    agg = gaps.groupBy("commodity_code").agg(
        F.min("price_date").alias("first_date"), F.max("price_date").alias("last_date"),
        F.count(F.lit(1)).alias("points"),
        F.count_if("is_weekday").alias("weekday_points"),
        F.max("gap").alias("longest_gap"))
    expected = (_weekdays_through(F.col("last_date"))
                - _weekdays_through(F.date_sub("first_date", 1))).cast("bigint")
    return agg.select(
        "commodity_code", "first_date", "last_date", F.col("points").cast("bigint").alias("points"),
        expected.alias("expected_weekdays"),
        (expected - F.col("weekday_points")).cast("bigint").alias("missing_weekdays"),
        F.coalesce("longest_gap", F.lit(0)).cast("int").alias("longest_gap_days"))


def source_spread(series: DataFrame) -> DataFrame:
    """Spread between the sources quoting a commodity on the same day."""
    agg = series.groupBy("commodity_code", "price_date").agg(
        F.count(F.lit(1)).alias("sources"), F.min("price_value").alias("min_price"),
        F.max("price_value").alias("max_price"), F.avg("price_value").alias("mean_price"))
    spread = F.col("max_price") - F.col("min_price")
    return (agg.filter(F.col("sources") >= 2)
            .select("commodity_code", "price_date", F.col("sources").cast("bigint"),
                    "min_price", "max_price", "mean_price", spread.alias("spread"),
                    F.when(F.col("mean_price") != 0,
                           spread / F.abs("mean_price") * 100.0).alias("spread_pct")))


def price_revisions(accepted: DataFrame) -> DataFrame:
    """Keys delivered with at least two distinct values: first and final value.

    Two-level aggregation: repeats of a value collapse map-side first, then each
    key sees one row per distinct value.
    """
    keys = ["commodity_code", "price_date", "source"]
    per_value = accepted.groupBy(*keys, "price_value").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ingested_at").alias("first_ts"),
        F.max(F.struct("ingested_at", "commodity_name")).alias("last"))
    agg = per_value.groupBy(*keys).agg(
        F.sum("n").alias("deliveries"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min(F.struct("first_ts", "price_value")).alias("first"),
        F.max(F.struct(F.col("last.ingested_at").alias("ts"), F.col("price_value"),
                       F.col("last.commodity_name").alias("name"))).alias("final"))
    return (agg.filter(F.col("distinct_values") >= 2)
            .select(*keys, F.col("deliveries").cast("bigint"),
                    F.col("distinct_values").cast("bigint"),
                    F.col("first.price_value").alias("first_value"),
                    F.col("final.price_value").alias("final_value"),
                    F.col("first.first_ts").alias("first_ingested_at"),
                    F.col("final.ts").alias("final_ingested_at")))


def price_snapshot(daily: DataFrame, names: DataFrame,
                   commodities: Sequence[str] = SCORED_CODES, days: int = 30,
                   as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Latest price, price at the ``days``-th newest row, mean, deviation, daily return.

    ``names`` maps ``commodity_code`` to ``commodity_name`` (already with fallbacks).
    """
    as_of = as_date(as_of)
    wanted = [c for c in commodities if c in SCORED_CODES]
    rows = select_prices(daily, wanted, days, as_of)
    ranked = rows.withColumn(
        "rk", F.row_number().over(by_code(F.col("price_date").desc())))
    agg = ranked.groupBy("commodity_code").agg(
        F.max(F.when(F.col("rk") == 1, F.col("price_value"))).alias("p1"),
        F.max(F.when(F.col("rk") == 2, F.col("price_value"))).alias("p2"),
        F.max(F.when(F.col("rk") == days, F.col("price_value"))).alias("pn"),
        F.avg("price_value").alias("mean"),
        F.stddev_samp("price_value").alias("sd"))
    out = agg.join(names, "commodity_code", "left")
    return out.select(
        "commodity_code",
        F.coalesce(F.col("commodity_name"), F.col("commodity_code")).alias("commodity_name"),
        F.lit(as_of).alias("analysis_date"),
        F.col("p1").alias("latest_price"), F.col("pn").alias("price_n_days_ago"),
        round_clean("mean", 2).alias("avg_price"),
        round_half_up("sd", 2).alias("std_dev"),
        _pct_change(F.col("p1"), F.col("p2")).alias("daily_return_pct"))


def market_features(daily: DataFrame, codes: DataFrame,
                    as_of: dt.date | str = DEFAULT_AS_OF, lookback_days: int = 35,
                    volatility_days: int = 25) -> DataFrame:
    """Latest price, anchored return and level volatility for every requested code.

    Both figures come out of one aggregate per code, so prices are read once.
    """
    as_of = as_date(as_of)
    anchor = F.lit(as_of - dt.timedelta(days=lookback_days))
    vol_start = F.lit(as_of - dt.timedelta(days=volatility_days))
    rows = up_to(daily, as_of).join(codes, "commodity_code", "left_semi")
    agg = rows.groupBy("commodity_code").agg(
        F.max(F.struct("price_date", "price_value")).alias("latest"),
        F.min(F.when(F.col("price_date") >= anchor, F.struct("price_date", "price_value")))
        .alias("base"),
        F.stddev_samp(F.when(F.col("price_date") >= vol_start, F.col("price_value"))).alias("sd"))
    latest = F.col("latest.price_value")
    base = F.col("base.price_value")
    ret = F.when((latest > 0) & (base > 0), pct_change(latest, base, 2))
    return (codes.join(agg, "commodity_code", "left")
            .select("commodity_code", latest.alias("latest_price"),
                    F.coalesce(ret, F.lit(0.0)).alias("return_30d_pct"),
                    round_half_up(F.coalesce(F.col("sd"), F.lit(0.0)) * ANNUALISE, 2)
                    .alias("annualized_volatility_pct")))


def price_bars(daily: DataFrame) -> DataFrame:
    """Open, high, low, close, mean and number of the daily prices of each commodity and month."""
    dated = F.struct("price_date", "price_value")
    return (daily.groupBy("commodity_code", F.trunc("price_date", "month").alias("month"))
            .agg(F.min(dated)["price_value"].alias("open_price"), F.max("price_value").alias("high_price"),
                 F.min("price_value").alias("low_price"), F.max(dated)["price_value"].alias("close_price"),
                 F.avg("price_value").alias("mean"), F.count("*").alias("points"))
            # The sum of equal prices may round, which must not carry their mean outside the bar.
            .select("commodity_code", "month", "open_price", "high_price", "low_price", "close_price",
                    F.greatest("low_price", F.least("high_price", "mean")).alias("avg_price"), "points"))
