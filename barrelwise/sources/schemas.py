"""Fixed schemas of the landed and derived tables (never inferred)."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, TS, DT, L, I, B = (T.StringType(), T.DoubleType(), T.TimestampType(), T.DateType(),
                         T.LongType(), T.IntegerType(), T.BooleanType())


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ENERGY_COMMODITIES = _struct(
    ("commodity_id", S), ("code", S), ("name", S), ("energy_type", S), ("current_price", D),
    ("unit", S), ("eia_series_id", S), ("updated_at", TS))

PRICE_LANDING = _struct(
    ("commodity_code", S), ("commodity_name", S), ("price_date", S), ("price_value", D),
    ("source", S), ("ingested_at", TS))

PRICE_SERIES = _struct(
    ("commodity_code", S), ("commodity_name", S), ("price_date", DT), ("price_value", D),
    ("source", S), ("ingested_at", TS))

_PERIOD_VALUE = T.ArrayType(_struct(("period", S), ("value", S)))

EIA_PAYLOADS = _struct(
    ("payload_id", L), ("commodity_code", S), ("series_id", S), ("frequency", S),
    ("fetched_at", TS), ("response", _struct(("error", S), ("data", _PERIOD_VALUE))))

FRED_PAYLOADS = _struct(
    ("payload_id", L), ("series_id", S), ("fetched_at", TS),
    ("observations", T.ArrayType(_struct(("date", S), ("value", S)))))

BALANCE_MEASURES = ("production_mbd", "consumption_mbd", "imports_mbd", "exports_mbd",
                    "inventory_mmbl", "inventory_change_mmbl", "spare_capacity_mbd",
                    "utilization_pct")

SUPPLY_DEMAND_BALANCE = _struct(
    ("commodity_code", S), ("period", S), ("date", DT), *[(m, D) for m in BALANCE_MEASURES])

PIPELINES = _struct(
    ("pipeline_id", S), ("name", S), ("commodity", S), ("origin", S), ("destination", S),
    ("capacity_bpd", D), ("current_flow_bpd", D), ("status", S), ("length_miles", D),
    ("countries_crossed", S))

REFINERIES = _struct(
    ("refinery_id", S), ("name", S), ("region", S), ("country", S), ("capacity_bpd", D),
    ("utilization_pct", D), ("status", S), ("crude_type", S), ("throughput_bpd", D))

SIGNAL_FEATURES = _struct(
    ("feature_id", L), ("commodity_code", S), ("as_of", DT), ("utilization_pct", D),
    ("inventory_days", D), ("return_30d", D), ("volatility", D), ("geopolitical_risk", D),
    ("opec_compliance", D), ("month", I), ("is_driving_season", B), ("is_heating_season", B),
    ("supply_demand_override", D), ("price_momentum_override", D),
    ("geopolitical_override", D), ("seasonal_override", D))

SCORE_REQUESTS = _struct(
    ("request_id", L), ("requested_at", TS), ("commodity_codes", T.ArrayType(S)),
    ("utilization_pct", S), ("inventory_days", S))

MODEL_RESPONSES = _struct(
    ("response_id", L), ("requested_at", TS), ("model_ref", S),
    ("body", _struct(
        ("output", _struct(("message", _struct(
            ("content", T.ArrayType(_struct(("text", S)))), ("stopReason", S))))),
        ("usage", _struct(("inputTokens", L), ("outputTokens", L))),
        ("stopReason", S))),
    ("error", S))

SIGNAL_CANDIDATES = _struct(
    ("candidate_id", L), ("commodity_code", S), ("generated_at", TS), ("status", S),
    ("supply_demand_score", D), ("price_momentum_score", D), ("geopolitical_score", D),
    ("seasonal_score", D), ("composite_score", D), ("signal_rating", S), ("ai_analysis", S),
    ("confidence_score", D), ("data_sources", T.ArrayType(S)), ("response_id", L))

CONVERSATIONS = _struct(("conv_id", L), ("turn", L), ("role", S), ("text", S))

SIGNALS = _struct(
    ("signal_id", S), ("commodity_code", S), ("generated_at", TS), ("supply_demand_score", D),
    ("price_momentum_score", D), ("geopolitical_score", D), ("seasonal_score", D),
    ("composite_score", D), ("signal_rating", S), ("ai_analysis", S), ("confidence_score", D),
    ("data_sources", S))

TABLES: dict[str, T.StructType] = {
    "energy_commodities": ENERGY_COMMODITIES,
    "price_landing": PRICE_LANDING,
    "eia_payloads": EIA_PAYLOADS,
    "fred_payloads": FRED_PAYLOADS,
    "supply_demand_balance": SUPPLY_DEMAND_BALANCE,
    "pipelines": PIPELINES,
    "refineries": REFINERIES,
    "signal_features": SIGNAL_FEATURES,
    "score_requests": SCORE_REQUESTS,
    "model_responses": MODEL_RESPONSES,
    "signal_candidates": SIGNAL_CANDIDATES,
    "conversations": CONVERSATIONS,
}
