"""Signal runs: features from prices and balances, scores, narratives and the gate.

The plan is lazy up to the narrative step; the jobs persist the narrated rows
once, so model calls are never repeated by a second action or a retried stage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelwise.functions.columns import pct_change, utc_compact_stamp
from barrelwise.operators import balances as bal
from barrelwise.operators import narrative, scoring
from barrelwise.operators.prices import (
    SCORED_CODES, as_date, by_code, return_pct_column, up_to, with_volatility)

MIN_VOLATILITY_POINTS = 21
FEATURE_COLUMNS = ("commodity_code", "utilization_pct", "inventory_days", "return_30d",
                   "volatility", "month")
DEFAULT_CONFIDENCE = 0.5


def codes_frame(spark: SparkSession, codes: Sequence[str] = SCORED_CODES) -> DataFrame:
    """One row per distinct requested commodity code."""
    return spark.createDataFrame([(c,) for c in dict.fromkeys(codes)], "commodity_code string")


def latest_price_features(daily: DataFrame, as_of: dt.date) -> DataFrame:
    """30-row return and 20-row volatility at each code's newest price on/before as_of."""
    metrics = (with_volatility(up_to(daily, as_of).select("commodity_code", "price_date",
                                                          "price_value"), 20, "vol")
               .withColumn("ret", return_pct_column(30))
               .withColumn("points", F.row_number().over(by_code())))
    latest = metrics.groupBy("commodity_code").agg(
        F.max(F.struct("price_date", "ret", "vol", "points", "price_value")).alias("l"))
    return latest.select(
        "commodity_code", F.col("l.ret").alias("return_30d"),
        F.when(F.col("l.points") >= MIN_VOLATILITY_POINTS, F.col("l.vol")).alias("volatility"),
        F.col("l.price_value").alias("latest_price"))


def chosen_balance() -> Column:
    """Aggregate: the newest balance row; of several on that date, the one with the larger inventory."""
    return F.max(F.struct(
        "date", "inventory_mmbl", "consumption_mbd", "utilization_pct", "period",
        "production_mbd", "imports_mbd", "exports_mbd", "inventory_change_mmbl",
        "spare_capacity_mbd"))


def latest_balance_features(balances: DataFrame, as_of: dt.date) -> DataFrame:
    """Utilisation and coverage from each code's newest balance row on/before as_of.

    Among differing rows on that date the larger inventory wins (then the
    larger row, so the pick is deterministic).
    """
    rows = balances.filter(F.col("date") <= F.lit(as_of)).select(*bal.BALANCE_COLUMNS).distinct()
    best = rows.groupBy("commodity_code").agg(chosen_balance().alias("b"))
    return best.select(
        "commodity_code", F.col("b.utilization_pct").alias("utilization_pct"),
        F.when(F.col("b.consumption_mbd") > 0,
               F.col("b.inventory_mmbl") / F.col("b.consumption_mbd"))
        .otherwise(F.lit(0.0)).alias("inventory_days"), F.lit(True).alias("balance_found"))


def derive_signal_features(daily: DataFrame, balances: DataFrame, codes: DataFrame,
                           as_of: dt.date | str) -> DataFrame:
    """One feature row per requested code; NULL where history is missing."""
    as_of = as_date(as_of)
    prices = latest_price_features(daily.join(codes, "commodity_code", "left_semi"), as_of)
    bals = latest_balance_features(balances.join(codes, "commodity_code", "left_semi"), as_of)
    return (codes.join(prices, "commodity_code", "left").join(bals, "commodity_code", "left")
            .select(*FEATURE_COLUMNS[:5], F.lit(as_of.month).alias("month"), "latest_price",
                    F.col("latest_price").isNotNull().alias("has_prices"),
                    F.coalesce("balance_found", F.lit(False)).alias("has_balance")))


def score_features(features: DataFrame) -> DataFrame:
    """Components (scorer defaults for NULL features), composite and rating."""
    filled = features
    for c, dtype in (("geopolitical_risk", "double"), ("opec_compliance", "double"),
                     ("is_driving_season", "boolean"), ("is_heating_season", "boolean")):
        if c not in filled.columns:
            filled = filled.withColumn(c, F.lit(None).cast(dtype))
    return scoring.with_signal(filled, use_overrides=False)


def with_prompts(signals: DataFrame, price: Column, ret: Column, vol: Column) -> DataFrame:
    """Add a narrative prompt per signal row."""
    return signals.withColumn("prompt", narrative.prompt_column(price, ret, vol))


def data_sources_json() -> Column:
    """JSON array text of the inputs a signal used."""
    used = F.array_compact(F.array(
        F.when(F.col("has_prices"), F.lit("price_landing")),
        F.when(F.col("has_balance"), F.lit("supply_demand_balance"))))
    return F.to_json(used)


def narrated_run(daily: DataFrame, balances: DataFrame, codes: DataFrame,
                 as_of: dt.date | str, run_at: dt.datetime,
                 client_factory: Callable[[], object] = narrative.RuleNarrator,
                 base_delay: float = 1.0, keep: Sequence[str] = ()) -> DataFrame:
    """Signal rows of one run with narrative and status (lazy; persist before reuse).

    ``keep`` names features to carry along.
    """
    scored = score_features(derive_signal_features(daily, balances, codes, as_of))
    prompted = with_prompts(scored, F.col("latest_price"), F.col("return_30d"),
                            F.col("volatility"))
    answered = narrative.enrich_narratives(prompted, client_factory, base_delay=base_delay)
    run_ts = F.lit(run_at).cast("timestamp")
    return answered.select(
        F.concat(F.col("commodity_code"), F.lit("_"), utc_compact_stamp(run_ts)).alias("signal_id"),
        "commodity_code", run_ts.alias("generated_at"), *scoring.COMPONENTS, "composite_score",
        "signal_rating",
        F.substring("ai_analysis", 1, scoring.NARRATIVE_LIMIT).alias("ai_analysis"),
        F.lit(DEFAULT_CONFIDENCE).alias("confidence_score"),
        data_sources_json().alias("data_sources"), "status", *keep)


def newest_price(daily: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Each commodity's newest daily price on or before ``as_of``, with its date and source."""
    newest = F.max(F.struct("price_date", F.col("price_value").alias("latest_price"),
                            F.col("source").alias("price_source"))).alias("newest")
    return up_to(daily, as_of).groupBy("commodity_code").agg(newest).select("commodity_code", "newest.*")


SIGNAL_RUN_COLUMNS = ("signal_id", "commodity_code", "generated_at", *scoring.COMPONENTS,
                      "composite_score", "signal_rating", "ai_analysis", "confidence_score",
                      "data_sources", "status")


def gate(rows: DataFrame) -> DataFrame:
    """Apply the signal write gate to run rows; adds ``accepted`` and ``reject_reason``."""
    checked = scoring.validate_signals(rows.withColumn("candidate_id", F.lit(None).cast("bigint")))
    return checked.drop("candidate_id")


def appendable(rows: DataFrame) -> DataFrame:
    """Analysed rows that pass the gate, in the shape of the signals table."""
    return (gate(rows).filter(F.col("accepted"))
            .select(*SIGNAL_RUN_COLUMNS[:-1]))


def as_of_lookup(rows: DataFrame, requests: DataFrame, values: Sequence[str]) -> DataFrame:
    """Attach to each request the ``values`` of its commodity's latest row on/before ``as_of``.

    The distinct requested (commodity, day) pairs are merged with the dated rows, and one
    window per commodity carries the last row forward; the result joins the requests by
    equality.  The window holds at most two rows for each date in use, however far apart
    the dates are.  Requests before the first row get NULLs.
    """
    dated = rows.select(F.col("commodity_code").alias("__code"), F.col("price_date").alias("__day"),
                        F.struct(*values).alias("__row"))
    asked = requests.select(F.col("commodity_code").alias("__code"), F.col("as_of").alias("__day")) \
        .distinct().withColumn("__row", F.lit(None).cast(dated.schema["__row"].dataType))
    w = (Window.partitionBy("__code").orderBy("__day", F.col("__row").isNull())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (dated.unionByName(asked).withColumn("__last", F.last("__row", ignorenulls=True).over(w))
             .filter(F.col("__row").isNull()).select("__code", "__day", "__last"))
    joined = requests.join(found, (F.col("commodity_code") == F.col("__code"))
                           & (F.col("as_of") == F.col("__day")), "left")
    return joined.withColumns({v: F.col(f"__last.{v}") for v in values}).drop(
        "__code", "__day", "__last")


def price_as_of(daily: DataFrame, requests: DataFrame) -> DataFrame:
    """Latest daily price on or before each request's ``as_of``, as ``context_price``."""
    prices = daily.select("commodity_code", "price_date",
                          F.col("price_value").alias("context_price"))
    return as_of_lookup(prices, requests, ["context_price"])


OUTCOME_HORIZON = 20


def price_path(daily: DataFrame, horizon: int = OUTCOME_HORIZON) -> DataFrame:
    """Each daily price with the price ``horizon`` observations later (NULL at the end)."""
    w = Window.partitionBy("commodity_code").orderBy("price_date")
    return daily.select("commodity_code", "price_date", "price_value",
                        F.lead("price_date", horizon).over(w).alias("outcome_date"),
                        F.lead("price_value", horizon).over(w).alias("outcome_price"))


def signal_outcomes(daily: DataFrame, signals: DataFrame,
                    horizon: int = OUTCOME_HORIZON) -> DataFrame:
    """Each signal with the price in force on its as_of date and ``horizon`` rows later.

    The base is the commodity's latest price on or before ``as_of``; the outcome
    is the price ``horizon`` observations after the base.
    """
    path = price_path(daily, horizon).select(
        "commodity_code", "price_date", F.col("price_date").alias("base_date"),
        F.col("price_value").alias("base_price"), "outcome_date", "outcome_price")
    joined = as_of_lookup(path, signals,
                          ["base_date", "base_price", "outcome_date", "outcome_price"])
    ret = F.when(F.col("base_price") > 0,
                 pct_change(F.col("outcome_price"), F.col("base_price"), 2))
    return joined.withColumn("forward_return_pct", ret)


def rating_performance(outcomes: DataFrame) -> DataFrame:
    """Per rating: signals, signals with an outcome, mean forward return, share that rose."""
    has = F.col("forward_return_pct").isNotNull()
    return outcomes.groupBy("signal_rating").agg(
        F.count(F.lit(1)).cast("bigint").alias("signals"),
        F.count_if(has).cast("bigint").alias("with_outcome"),
        F.round(F.avg("forward_return_pct"), 2).alias("mean_forward_return_pct"),
        F.round(F.count_if(F.col("forward_return_pct") > 0) * 100.0
                / F.nullif(F.count_if(has), F.lit(0)), 2).alias("rose_pct"))
