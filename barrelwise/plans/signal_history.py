"""Features as they were known on any past day, and what is built from them.

Every value dated ``as_of`` uses only prices and balances dated up to that day, so a replay
over the whole history sees what a run on that day would have seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelwise.functions.columns import pct_change, utc_date
from barrelwise.operators import balances as bal
from barrelwise.operators import narrative, scoring
from barrelwise.operators.prices import by_code, return_pct_column, with_volatility
from barrelwise.plans.signal_run import (
    MIN_VOLATILITY_POINTS, OUTCOME_HORIZON, as_of_lookup, chosen_balance, score_features)

PRICE_FEATURES = ("latest_price", "return_30d", "volatility")
BALANCE_FEATURES = ("utilization_pct", "inventory_days")
CONTEXT_COLUMNS = (*PRICE_FEATURES, *BALANCE_FEATURES)


def price_feature_history(daily: DataFrame) -> DataFrame:
    """Price, 30-row return and 20-row volatility at every daily price."""
    rows = with_volatility(daily.select("commodity_code", "price_date", "price_value"), 20, "spread")
    known = F.row_number().over(by_code()) >= MIN_VOLATILITY_POINTS
    return rows.select("commodity_code", "price_date", F.col("price_value").alias("latest_price"),
                       return_pct_column(30).alias("return_30d"),
                       F.when(known, F.col("spread")).alias("volatility"))


def balance_feature_history(balances: DataFrame) -> DataFrame:
    """Utilisation and inventory coverage at every date with a balance; restatements count once."""
    chosen = balances.groupBy("commodity_code", "date").agg(chosen_balance().alias("b")).select(
        "commodity_code", F.col("date").alias("price_date"), "b.utilization_pct",
        "b.inventory_mmbl", "b.consumption_mbd")
    return chosen.select("commodity_code", "price_date", "utilization_pct",
                         bal.inventory_coverage().alias("inventory_days"))


def with_balance_features(requests: DataFrame, balances: DataFrame) -> DataFrame:
    """Add to (``commodity_code``, ``as_of``) rows the features of the newest balance by then."""
    return as_of_lookup(balance_feature_history(balances), requests, BALANCE_FEATURES)


def signal_backtest(daily: DataFrame, balances: DataFrame, horizon: int = OUTCOME_HORIZON) -> DataFrame:
    """The signal of every commodity on every day with a price, and the price move that followed.

    ``forward_return_pct`` is the return over the next ``horizon`` prices: NULL where there are fewer
    or the price is not positive.  Nothing else looks ahead.
    """
    later = F.lead("latest_price", horizon).over(by_code())
    rows = price_feature_history(daily).withColumn("later_price", later).withColumnRenamed(
        "price_date", "as_of")
    scored = score_features(with_balance_features(rows, balances).withColumn("month", F.month("as_of")))
    price = F.col("latest_price")
    return scored.select(
        "commodity_code", "as_of", price.alias("price_value"), *BALANCE_FEATURES, "return_30d",
        "volatility", *scoring.COMPONENTS, "composite_score", "signal_rating",
        F.when(price > 0, pct_change(F.col("later_price"), price)).alias("forward_return_pct"))


def narrative_requests(candidates: DataFrame, daily: DataFrame, balances: DataFrame) -> DataFrame:
    """The complete model request of every candidate that awaits its narrative.

    Each has its own ``as_of``, the UTC date it was generated on, and the market context known by then;
    context without data is NULL, also in the prompt.
    """
    waiting = candidates.filter(F.col("status") == "submitted").withColumn("as_of", utc_date("generated_at"))
    priced = as_of_lookup(price_feature_history(daily), waiting, PRICE_FEATURES)
    known = with_balance_features(priced, balances)
    return known.select("candidate_id", "commodity_code", "as_of", *CONTEXT_COLUMNS,
                        *narrative.request_columns(CONTEXT_COLUMNS))
