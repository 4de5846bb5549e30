"""Signal scoring, gate, run and narrative jobs over a folder of landed tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelwise.jobs.common import (
    DEFAULT_RUN_AT, quarantine_dir, run_name, table_dir)
from barrelwise.jobs.payloads import land_payload_prices
from barrelwise.operators import narrative, scoring
from barrelwise.operators.prices import (
    DEFAULT_AS_OF, SCORED_CODES, as_date, daily_from_series, daily_prices, load_price_series, rejected_prices)
from barrelwise.plans import signal_history as history
from barrelwise.plans import signal_run as plan
from barrelwise.session import job_dir
from barrelwise.sources import sinks
from barrelwise.sources.price_store import read_price_series, write_price_series
from barrelwise.sources.tables import Tables


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).signal_features


def supply_demand_score(spark: SparkSession, folder: str) -> DataFrame:
    """Supply/demand component score per feature row."""
    return _features(spark, folder).select(
        "feature_id", "commodity_code", scoring.supply_demand_score().alias("supply_demand_score"))


def price_momentum_score(spark: SparkSession, folder: str) -> DataFrame:
    """Price momentum component score per feature row."""
    return _features(spark, folder).select(
        "feature_id", "commodity_code",
        scoring.price_momentum_score().alias("price_momentum_score"))


def geopolitical_score(spark: SparkSession, folder: str) -> DataFrame:
    """Geopolitical component score per feature row."""
    return _features(spark, folder).select(
        "feature_id", "commodity_code", scoring.geopolitical_score().alias("geopolitical_score"))


def seasonal_score(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal component score per feature row."""
    return _features(spark, folder).select(
        "feature_id", "commodity_code", scoring.seasonal_score().alias("seasonal_score"))


def composite_score(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted composite of the four components (overrides applied) per feature row."""
    return scoring.with_signal(_features(spark, folder)).select(
        "feature_id", "commodity_code", "composite_score")


def signal_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Rating label of each feature row's composite score."""
    return scoring.with_signal(_features(spark, folder)).select(
        "feature_id", "commodity_code", "composite_score", "signal_rating")


def generate_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Full signal per feature row: components, composite, rating and id."""
    return scoring.generate_signals(_features(spark, folder))


def export_signal_records(spark: SparkSession, folder: str) -> DataFrame:
    """Generated signals as JSON records, non-finite numbers as null."""
    return scoring.signal_records(scoring.generate_signals(_features(spark, folder)))


def validate_score_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """First rejection reason of each feature row's scoring inputs."""
    return scoring.validate_score_inputs(_features(spark, folder))


def quick_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled quick scores per request and requested code."""
    return scoring.quick_signals(Tables(spark, folder).score_requests)


def validate_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Gate results per analysed candidate; rejected candidates are quarantined."""
    checked = scoring.validate_signals(Tables(spark, folder).signal_candidates)
    out = sinks.persist(checked, job_dir(spark, folder, "gate", "signal_candidates"))
    sinks.write_table(out.filter(~F.col("accepted")),
                      quarantine_dir(spark, folder, "signal_candidates"))
    return out.select(*scoring.GATE_COLUMNS)


def append_signals(spark: SparkSession, folder: str, run_id: str = "candidates") -> DataFrame:
    """Append accepted candidates to the signals table in one write; return them.

    The run owns one partition of the signals table, so re-running the same run
    replaces its rows instead of adding a second copy.  Rejected candidates go
    to the quarantine only.
    """
    checked = sinks.persist(scoring.validate_signals(Tables(spark, folder).signal_candidates),
                            job_dir(spark, folder, "gate", "append_signals", run_name(run_id)))
    sinks.write_table(checked.filter(~F.col("accepted")),
                      quarantine_dir(spark, folder, f"signal_candidates_{run_name(run_id)}"))
    rows = scoring.signal_rows(checked.filter(F.col("accepted")))
    return sinks.persist_run(rows, table_dir(spark, folder, "signals"), run_name(run_id))


def derive_signal_features(spark: SparkSession, folder: str,
                           as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Scoring features of the scored commodities from prices and balances."""
    t = Tables(spark, folder)
    daily = daily_prices(t.price_landing, None, as_date(as_of), SCORED_CODES)
    features = plan.derive_signal_features(daily, t.supply_demand_balance,
                                           plan.codes_frame(spark), as_of)
    return features.select(*plan.FEATURE_COLUMNS)


def signal_run(spark: SparkSession, folder: str, as_of: dt.date | str = DEFAULT_AS_OF,
               run_at: dt.datetime = DEFAULT_RUN_AT,
               client_factory: Callable[[], object] = narrative.RuleNarrator,
               codes: Sequence[str] = SCORED_CODES) -> DataFrame:
    """End-to-end scheduled run; analysed rows that pass the gate are appended.

    The narrated rows are persisted once per run before anything reads them
    twice, so each model call happens exactly once per run.
    """
    t = Tables(spark, folder)
    run = run_name("run", run_at.strftime("%Y%m%dT%H%M%S"))
    rows = plan.narrated_run(daily_prices(t.price_landing, None, as_date(as_of), codes),
                             t.supply_demand_balance,
                             plan.codes_frame(spark, codes), as_of, run_at, client_factory)
    narrated = sinks.persist(rows, job_dir(spark, folder, "runs", "signal_run",
                                           f"run={run_name(run, *sorted(set(codes)))}"))
    _append_run(spark, folder, narrated, run, codes)
    return narrated.select(*plan.SIGNAL_RUN_COLUMNS)


def _append_run(spark: SparkSession, folder: str, narrated: DataFrame, run: str, codes: Sequence[str]) -> None:
    """Append a run's analysed rows that pass the gate to the signals table.

    Each code has its own partition, so a later run for fewer codes replaces only theirs.
    """
    sinks.persist_runs(plan.appendable(narrated), table_dir(spark, folder, "signals"),
                       {code: run_name(run, code) for code in codes}, "commodity_code")


REFRESH_FEATURES = ("return_30d", "volatility", "utilization_pct", "inventory_days")
REFRESH_COLUMNS = ("signal_id", "commodity_code", "generated_at", "latest_price", "price_date", "price_source",
                   *REFRESH_FEATURES, *scoring.COMPONENTS, "composite_score", "signal_rating", "ai_analysis",
                   "status")
REFRESH_AT = DEFAULT_RUN_AT + dt.timedelta(hours=7)


def daily_signal_refresh(spark: SparkSession, folder: str, as_of: dt.date | str = DEFAULT_AS_OF,
                         run_at: dt.datetime = REFRESH_AT,
                         client_factory: Callable[[], object] = narrative.RuleNarrator) -> DataFrame:
    """The daily run from raw payloads to signals: one row for each scored commodity.

    Prices of all payloads are landed by ingest day and written as a price series of their own; rejected
    elements and rows go to the quarantine.  The signals are scored and narrated from that series, stored
    once, and appended to the signals table where they pass the gate.  A retry with the same ``run_at``
    replaces what the run wrote by the same rows.
    """
    landed = land_payload_prices(spark, folder)
    sinks.write_table(rejected_prices(landed), quarantine_dir(spark, folder, "payload_prices"))
    series = table_dir(spark, folder, "payload_price_series")
    write_price_series(load_price_series(landed), series)
    daily = daily_from_series(read_price_series(spark, series).filter(F.col("commodity_code").isin(*SCORED_CODES)))
    rows = plan.narrated_run(daily, Tables(spark, folder).supply_demand_balance, plan.codes_frame(spark), as_of,
                             run_at, client_factory, keep=REFRESH_FEATURES)
    run = run_name("run", run_at.strftime("%Y%m%dT%H%M%S"))
    narrated = sinks.persist(rows.join(plan.newest_price(daily, as_of), "commodity_code", "left"),
                             job_dir(spark, folder, "runs", "daily_signal_refresh", f"run={run}"))
    _append_run(spark, folder, narrated, run, SCORED_CODES)
    return narrated.select(*REFRESH_COLUMNS)


def _feature_signals_with_context(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    signals = scoring.generate_signals(t.signal_features, keep=("return_30d", "volatility"))
    return plan.price_as_of(daily_prices(t.price_landing), signals)


def analysis_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """One narrative prompt per feature row, with the price in force on its as_of date."""
    rows = _feature_signals_with_context(spark, folder)
    return rows.select("feature_id", "signal_id", "commodity_code", "as_of",
                       narrative.prompt_column(F.col("context_price"), F.col("return_30d"),
                                               F.col("volatility")).alias("prompt"))


def enrich_narratives(spark: SparkSession, folder: str,
                      client_factory: Callable[[], object] = narrative.RuleNarrator,
                      concurrency: int = narrative.CONCURRENCY) -> DataFrame:
    """A narrative per feature signal, persisted once so no call is ever repeated."""
    answers = narrative.enrich_narratives(analysis_prompts(spark, folder), client_factory,
                                          concurrency=concurrency)
    return sinks.persist(answers.select("feature_id", "signal_id", "commodity_code", "ai_analysis",
                                        "status", "attempts"),
                         job_dir(spark, folder, "narratives", "signal_features"))


def parse_model_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Narrative text, token counts, stop reason and failure flag per stored reply."""
    return narrative.parse_model_responses(Tables(spark, folder).model_responses)


def model_usage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily calls, failures, tokens and truncated replies per model."""
    return narrative.model_usage_report(Tables(spark, folder).model_responses)


def conversation_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One ordered model request message list per conversation."""
    return narrative.conversation_requests(Tables(spark, folder).conversations)


OUTCOME_COLUMNS = ("feature_id", "signal_id", "commodity_code", "as_of", "signal_rating",
                   "composite_score", "base_date", "base_price", "outcome_date", "outcome_price",
                   "forward_return_pct")


def signal_outcomes(spark: SparkSession, folder: str, horizon: int = plan.OUTCOME_HORIZON
                    ) -> DataFrame:
    """Each scored feature row with the price move over the next ``horizon`` observations."""
    t = Tables(spark, folder)
    signals = scoring.generate_signals(t.signal_features)
    return plan.signal_outcomes(daily_prices(t.price_landing), signals, horizon) \
        .select(*OUTCOME_COLUMNS)


def rating_performance(spark: SparkSession, folder: str, horizon: int = plan.OUTCOME_HORIZON
                       ) -> DataFrame:
    """How each rating's signals moved afterwards: counts, mean return, share that rose."""
    return plan.rating_performance(signal_outcomes(spark, folder, horizon))


def signal_backtest(spark: SparkSession, folder: str, horizon: int = plan.OUTCOME_HORIZON) -> DataFrame:
    """The signal of every scored commodity on every past day, and the price move that followed."""
    t = Tables(spark, folder)
    balances = t.supply_demand_balance.filter(F.col("commodity_code").isin(*SCORED_CODES))
    return history.signal_backtest(daily_prices(t.price_landing, codes=SCORED_CODES), balances, horizon)


def narrative_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The complete model request of every submitted signal, with the market context of its day."""
    t = Tables(spark, folder)
    return history.narrative_requests(t.signal_candidates, daily_prices(t.price_landing),
                                      t.supply_demand_balance)


def rating_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted signals whose rating differs from the commodity's signal before."""
    return scoring.rating_changes(Tables(spark, folder).signal_candidates)
