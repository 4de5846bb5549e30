"""Signal scoring: four component scores, the weighted composite and its rating.

Every component starts at 50, adds the first matching step of each of its
ladders and is clamped to [0, 100].  Thresholds and weights are data below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelwise.functions.columns import is_finite, number_status, round_clean, trimmed, utc_compact_stamp
from barrelwise.functions.ladders import clamp, ladder
from barrelwise.operators.prices import SCORED_CODES

BASE_SCORE = 50.0

# Supply/demand: refinery utilisation (%) and inventory cover (days).
UTILIZATION_STEPS = ((">", 95, 30), (">", 90, 20), (">", 85, 10), ("<", 75, -15))
INVENTORY_STEPS = (("<", 25, 20), ("<", 35, 10), (">", 60, -10))
# Price momentum: 30-day return (%) and volatility (%).
RETURN_STEPS = ((">", 15, 25), (">", 5, 15), (">", 0, 5), ("<", -15, -25), ("<", -5, -15))
VOLATILITY_STEPS = (("<", 20, 5), (">", 50, -10))
# Geopolitics: risk level and OPEC compliance (%).
RISK_STEPS = ((">", 75, -25), (">", 50, -10))
COMPLIANCE_STEPS = ((">", 90, 15), ("<", 70, -15))
# Seasonal bonuses: driving season, heating season, and autumn months.
DRIVING_BONUS = 20.0
HEATING_BONUS = 20.0
AUTUMN_MONTHS = (9, 10, 11)
AUTUMN_BONUS = 5.0

# Defaults standing in for a missing feature.
DEFAULT_UTILIZATION = 100.0
DEFAULT_INVENTORY_DAYS = 40.0
DEFAULT_RETURN = 0.0
DEFAULT_VOLATILITY = 30.0
DEFAULT_RISK = 50.0
DEFAULT_COMPLIANCE = 80.0
DEFAULT_MONTH = 1

# Composite weights: supply/demand, momentum, geopolitical, seasonal.
WEIGHTS = (0.30, 0.25, 0.25, 0.20)

# Rating by rounded composite, checked in order with ">=".
RATING_STEPS = ((80.0, "Strong Buy"), (65.0, "Buy"), (35.0, "Hold"), (20.0, "Sell"))
RATING_OTHERWISE = "Strong Sell"
RATINGS = ("Strong Buy", "Buy", "Hold", "Sell", "Strong Sell")

# The scheduled quick scorer: a shorter utilisation and inventory ladder.
QUICK_UTILIZATION_STEPS = ((">", 95, 30), (">", 90, 20), ("<", 75, -15))
QUICK_INVENTORY_STEPS = (("<", 25, 20), (">", 60, -10))
QUICK_DEFAULT_UTILIZATION = 92.0
QUICK_DEFAULT_INVENTORY_DAYS = 28.0
UTILIZATION_RANGE = (0.0, 100.0)
INVENTORY_DAYS_RANGE = (0.0, 365.0)

COMPONENTS = ("supply_demand_score", "price_momentum_score", "geopolitical_score",
              "seasonal_score")
OVERRIDES = ("supply_demand_override", "price_momentum_override", "geopolitical_override",
             "seasonal_override")


def _score(inputs: list[Column], parts: list[Column]) -> Column:
    total = F.lit(BASE_SCORE)
    for p in parts:
        total = total + p
    ok = None
    for c in inputs:
        ok = is_finite(c) if ok is None else ok & is_finite(c)
    return F.when(ok, clamp(total))


def supply_demand_score(utilization: Column | None = None, days: Column | None = None) -> Column:
    """Supply/demand component from utilisation and inventory days (defaults for NULLs)."""
    u = F.coalesce(utilization if utilization is not None else F.col("utilization_pct"),
                   F.lit(DEFAULT_UTILIZATION))
    d = F.coalesce(days if days is not None else F.col("inventory_days"),
                   F.lit(DEFAULT_INVENTORY_DAYS))
    return _score([u, d], [ladder(u, UTILIZATION_STEPS), ladder(d, INVENTORY_STEPS)])


def price_momentum_score(ret: Column | None = None, vol: Column | None = None) -> Column:
    """Momentum component from the 30-day return and volatility (defaults for NULLs)."""
    r = F.coalesce(ret if ret is not None else F.col("return_30d"), F.lit(DEFAULT_RETURN))
    v = F.coalesce(vol if vol is not None else F.col("volatility"), F.lit(DEFAULT_VOLATILITY))
    return _score([r, v], [ladder(r, RETURN_STEPS), ladder(v, VOLATILITY_STEPS)])


def geopolitical_score() -> Column:
    """Geopolitical component from risk level and OPEC compliance (defaults for NULLs)."""
    r = F.coalesce(F.col("geopolitical_risk"), F.lit(DEFAULT_RISK))
    c = F.coalesce(F.col("opec_compliance"), F.lit(DEFAULT_COMPLIANCE))
    return _score([r, c], [ladder(r, RISK_STEPS), ladder(c, COMPLIANCE_STEPS)])


def seasonal_score() -> Column:
    """Seasonal component from the season flags and the month."""
    month = F.coalesce(F.col("month"), F.lit(DEFAULT_MONTH))
    total = (F.lit(BASE_SCORE)
             + F.when(F.coalesce("is_driving_season", F.lit(False)), DRIVING_BONUS).otherwise(0.0)
             + F.when(F.coalesce("is_heating_season", F.lit(False)), HEATING_BONUS).otherwise(0.0)
             + F.when(month.isin(list(AUTUMN_MONTHS)), AUTUMN_BONUS).otherwise(0.0))
    return clamp(total)


def composite_score(sd: Column, pm: Column, geo: Column, seas: Column) -> Column:
    """Weighted sum rounded half-up to 2 places; NULL when any component is NULL.

    Overrides of any size take part as they are; non-finite ones propagate.
    """
    first, *rest = [part * weight for weight, part in zip(WEIGHTS, (sd, pm, geo, seas))]
    return round_clean(sum(rest, first), 2)


def signal_rating(composite: Column) -> Column:
    """Rating label from the rounded composite; NULL composite gives NULL."""
    expr = None
    for limit, label in RATING_STEPS:
        expr = F.when(composite >= limit, F.lit(label)) if expr is None \
            else expr.when(composite >= limit, F.lit(label))
    return F.when(composite.isNotNull(), expr.otherwise(F.lit(RATING_OTHERWISE)))


def with_components(features: DataFrame, use_overrides: bool = True) -> DataFrame:
    """Add the four component scores, an override replacing the computed value."""
    computed = (supply_demand_score(), price_momentum_score(), geopolitical_score(),
                seasonal_score())
    out = features
    for name, override, value in zip(COMPONENTS, OVERRIDES, computed):
        if use_overrides and override in features.columns:
            value = F.coalesce(F.col(override), value)
        out = out.withColumn(name, value)
    return out


def with_signal(features: DataFrame, use_overrides: bool = True) -> DataFrame:
    """Add the four components, the composite and the rating."""
    scored = with_components(features, use_overrides)
    comp = composite_score(*[F.col(c) for c in COMPONENTS])
    return (scored.withColumn("composite_score", comp)
            .withColumn("signal_rating", signal_rating(F.col("composite_score"))))


def generate_signals(features: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One full signal per feature row: components (with overrides), composite, rating.

    ``keep`` names feature columns to carry along after the signal columns.
    """
    signal_id = F.concat(F.col("commodity_code"), F.lit("_"),
                         F.date_format("as_of", "yyyyMMdd"), F.lit("_"),
                         F.col("feature_id").cast("string"))
    return with_signal(features).select(
        "feature_id", signal_id.alias("signal_id"), "commodity_code", "as_of", *COMPONENTS,
        "composite_score", "signal_rating", *keep)


def signal_records(signals: DataFrame) -> DataFrame:
    """Generated signals as JSON object text; non-finite numbers become JSON null."""
    def num(c: str) -> Column:
        return F.when(is_finite(c), F.col(c)).alias(c)

    record = F.to_json(F.struct(
        "signal_id", "commodity_code", F.date_format("as_of", "yyyy-MM-dd").alias("as_of"),
        *[num(c) for c in COMPONENTS], num("composite_score"), "signal_rating"),
        {"ignoreNullFields": "false"})
    return signals.select("feature_id", record.alias("record"))


def _range_checks(field: str, value: Column, lo: float, hi: float) -> list[tuple[Column, str]]:
    return [(value.isNull(), f"{field}: not numeric"),
            (~is_finite(value), f"{field}: not finite"),
            (~value.between(lo, hi), f"{field}: out of range")]


def first_failure(checks: list[tuple[Column, str]]) -> Column:
    """Reason of the first check that holds, else NULL."""
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def validate_score_inputs(features: DataFrame) -> DataFrame:
    """First rejection reason per feature row ('field: reason'), NULL when it passes."""
    code_ok = F.coalesce(F.col("commodity_code").isin(list(SCORED_CODES)), F.lit(False))
    checks = [(~code_ok, "commodity_code: bad code")]
    checks += _range_checks("utilization_pct", F.col("utilization_pct"), *UTILIZATION_RANGE)
    checks += _range_checks("inventory_days", F.col("inventory_days"), *INVENTORY_DAYS_RANGE)
    reason = first_failure(checks)
    return features.select("feature_id", "commodity_code", reason.isNull().alias("accepted"),
                           reason.alias("reject_reason"))


def _raw_number(text: Column, default: float) -> tuple[Column, Column]:
    """(value, failure) of a raw numeric text; NULL text means the default."""
    t = trimmed(text)
    status = F.when(text.isNull(), F.lit(None).cast("string")).otherwise(number_status(text))
    value = F.when(text.isNull(), F.lit(default)).otherwise(t.try_cast("double"))
    return value, status


def quick_signals(requests: DataFrame) -> DataFrame:
    """Quick scores per request and distinct requested code, from two raw numbers.

    Checks run utilisation, inventory days, then the code; the first failure
    marks the row 'error' with that reason and NULL scores.
    """
    codes = F.array_distinct(F.coalesce(
        F.col("commodity_codes"), F.array(*[F.lit(c) for c in SCORED_CODES])))
    util, util_bad = _raw_number(F.col("utilization_pct"), QUICK_DEFAULT_UTILIZATION)
    days, days_bad = _raw_number(F.col("inventory_days"), QUICK_DEFAULT_INVENTORY_DAYS)
    rows = requests.select("request_id", F.explode(codes).alias("commodity_code"),
                           util.alias("u"), util_bad.alias("u_bad"),
                           days.alias("d"), days_bad.alias("d_bad"))
    code_ok = F.coalesce(F.col("commodity_code").isin(list(SCORED_CODES)), F.lit(False))
    reason = (F.when(F.col("u_bad").isNotNull(), F.col("u_bad"))
              .when(~F.col("u").between(*UTILIZATION_RANGE), F.lit("out of range"))
              .when(F.col("d_bad").isNotNull(), F.col("d_bad"))
              .when(~F.col("d").between(*INVENTORY_DAYS_RANGE), F.lit("out of range"))
              .when(~code_ok, F.lit("bad code")))
    sd = clamp(F.lit(BASE_SCORE) + ladder(F.col("u"), QUICK_UTILIZATION_STEPS)
               + ladder(F.col("d"), QUICK_INVENTORY_STEPS))
    fixed = WEIGHTS[1] * BASE_SCORE + WEIGHTS[2] * BASE_SCORE + WEIGHTS[3] * BASE_SCORE
    comp = F.round(sd.cast("decimal(38,12)") * F.lit(WEIGHTS[0]).cast("decimal(4,2)")
                   + F.lit(fixed).cast("decimal(38,12)"), 2).cast("double")
    ok = F.col("reject_reason").isNull()

    def when_ok(c: Column) -> Column:
        return F.when(ok, c)

    out = rows.withColumn("reject_reason", reason)
    return out.select(
        "request_id", "commodity_code", F.col("u").alias("utilization_pct"),
        F.col("d").alias("inventory_days"),
        F.when(ok, F.lit("submitted")).otherwise(F.lit("error")).alias("status"),
        "reject_reason",
        when_ok(sd).alias("supply_demand_score"),
        when_ok(F.lit(BASE_SCORE)).alias("price_momentum_score"),
        when_ok(F.lit(BASE_SCORE)).alias("geopolitical_score"),
        when_ok(F.lit(BASE_SCORE)).alias("seasonal_score"),
        when_ok(comp).alias("composite_score"),
        when_ok(signal_rating(comp)).alias("signal_rating"))


# ---------------------------------------------------------------------------
# Write gate for analysed signals
# ---------------------------------------------------------------------------

SCORE_LIMIT = 1000.0
DEFAULT_RATING = "Hold"
DEFAULT_SCORE = 50.0
DEFAULT_CONFIDENCE = 0.5
GATED_SCORES = (*COMPONENTS, "composite_score")
NARRATIVE_LIMIT = 4000


def validate_signals(candidates: DataFrame) -> DataFrame:
    """Analysed candidates with defaults filled, ``accepted`` and the first reason."""
    rows = candidates.filter(F.col("status") == "analyzed")
    filled = rows.withColumn("signal_rating", F.coalesce("signal_rating", F.lit(DEFAULT_RATING)))
    for c in GATED_SCORES:
        filled = filled.withColumn(c, F.coalesce(F.col(c), F.lit(DEFAULT_SCORE)))
    filled = filled.withColumn("confidence_score",
                               F.coalesce("confidence_score", F.lit(DEFAULT_CONFIDENCE)))
    checks = [(~F.col("commodity_code").isin(list(SCORED_CODES)), "bad code"),
              (~F.col("signal_rating").isin(list(RATINGS)), "bad rating")]
    for c in GATED_SCORES:
        checks += [(~is_finite(c), f"{c}: not finite"),
                   (~F.col(c).between(-SCORE_LIMIT, SCORE_LIMIT), f"{c}: out of range")]
    checks += [(~is_finite("confidence_score"), "confidence_score: not finite"),
               (~F.col("confidence_score").between(0.0, 1.0), "confidence_score: out of range")]
    reason = first_failure(checks)
    return filled.withColumn("reject_reason", reason) \
        .withColumn("accepted", F.col("reject_reason").isNull())


GATE_COLUMNS = ("candidate_id", "commodity_code", "signal_rating", *GATED_SCORES,
                "confidence_score", "accepted", "reject_reason")


def signal_rows(accepted: DataFrame) -> DataFrame:
    """Accepted signals in the shape of the signals table."""
    return accepted.select(
        F.concat(F.col("commodity_code"), F.lit("_"), utc_compact_stamp("generated_at"))
        .alias("signal_id"),
        "commodity_code", "generated_at", *COMPONENTS, "composite_score", "signal_rating",
        F.coalesce(F.substring(F.col("ai_analysis"), 1, NARRATIVE_LIMIT), F.lit(""))
        .alias("ai_analysis"),
        "confidence_score",
        F.coalesce(F.to_json(F.col("data_sources")), F.lit("[]")).alias("data_sources"))


def rating_changes(candidates: DataFrame) -> DataFrame:
    """Accepted signals whose rating differs from that of the commodity's signal before.

    Signals follow each other by ``generated_at``, then ``candidate_id``.  A commodity's first signal changes
    nothing.
    """
    signals = validate_signals(candidates).filter("accepted")
    before = Window.partitionBy("commodity_code").orderBy("generated_at", "candidate_id")
    earlier = F.lag(F.struct("generated_at", "signal_rating", "composite_score")).over(before)
    # Ratings are listed from the best to the worst.
    rank = {name: F.array_position(F.array(*map(F.lit, RATINGS)), F.col(name))
            for name in ("signal_rating", "previous_rating")}
    return (signals.withColumn("earlier", earlier)
            .filter(F.col("earlier.signal_rating") != F.col("signal_rating"))
            .select("candidate_id", "commodity_code", "generated_at", "signal_rating", "composite_score",
                    F.col("earlier.generated_at").alias("previous_generated_at"),
                    F.col("earlier.signal_rating").alias("previous_rating"),
                    F.col("earlier.composite_score").alias("previous_score"))
            .withColumn("direction", F.when(rank["signal_rating"] < rank["previous_rating"], "up")
                        .otherwise("down")))
