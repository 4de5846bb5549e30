"""Flatten raw source payloads (EIA responses, FRED observations) into typed rows.

Each payload is one row holding an array, so flattening is a per-row
``posexplode`` with no shuffle; the only join is against the commodity
dimension, sized at run time by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelwise.functions.columns import (
    NUMBER_PATTERN, is_finite, iso_date_or_month, parse_number, strict_iso_date, trimmed)
from barrelwise.operators.commodities import current_dimension

EIA_SOURCE = "EIA"
FRED_SOURCE = "FRED"
# FRED series ids and the commodity codes they price.
FRED_SERIES_CODES = (("DCOILWTICO", "WTI"), ("DCOILBRENTEU", "BRENT"), ("DHHNGSP", "HH"))
# Code every weekly petroleum summary row is filed under.
PETROLEUM_SUMMARY_CODE = "WTI"


def _usable_response(frequencies: tuple[str, ...]) -> Column:
    return (F.col("frequency").isin(list(frequencies)) & F.col("response").isNotNull()
            & F.col("response.error").isNull())


def usable_daily_payload() -> Column:
    """A daily payload with a response and no error."""
    return _usable_response(("daily",))


def _elements(payloads: DataFrame, frequencies: tuple[str, ...]) -> DataFrame:
    """One row per data element of the usable payloads, position counted from 1."""
    return (payloads.filter(_usable_response(frequencies))
            .select("payload_id", "commodity_code", "series_id", "frequency", "fetched_at",
                    F.posexplode("response.data").alias("pos", "el"))
            .withColumn("position", (F.col("pos") + 1).cast("int")))


def value_reject_reason(text: Column) -> Column:
    """Why an element value cannot be a price, NULL when it can."""
    t = trimmed(text)
    return (F.when(text.isNull(), F.lit("null value"))
            .when(t == "", F.lit("empty value"))
            .when(t == ".", F.lit("missing value"))
            .when(~t.rlike(NUMBER_PATTERN), F.lit("unparsable value"))
            .when(~is_finite(t.try_cast("double")), F.lit("non-finite value")))


def classify_eia_elements(payloads: DataFrame, commodities: DataFrame) -> DataFrame:
    """Daily payload elements as price rows, each tagged with a reject reason or NULL."""
    names = current_dimension(commodities, trim_code=False).select(
        F.col("code").alias("__code"), F.col("name").alias("__name"))
    els = _elements(payloads, ("daily",))
    return (els.join(names, els["commodity_code"] == names["__code"], "left")
            .select("payload_id", "position", "commodity_code",
                    F.coalesce("__name", F.lit("")).alias("commodity_name"),
                    F.col("el.period").alias("price_date"),
                    parse_number(F.col("el.value")).alias("price_value"),
                    F.lit(EIA_SOURCE).alias("source"), F.col("fetched_at").alias("ingested_at"),
                    F.col("el.value").alias("raw_value"),
                    value_reject_reason(F.col("el.value")).alias("reject_reason")))


EIA_ROW_COLUMNS = ("payload_id", "position", "commodity_code", "commodity_name", "price_date",
                   "price_value", "source", "ingested_at")


def eia_price_rows(payloads: DataFrame, commodities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted price rows, quarantined elements with payload_id, position, reason)."""
    tagged = classify_eia_elements(payloads, commodities)
    accepted = tagged.filter(F.col("reject_reason").isNull()).select(*EIA_ROW_COLUMNS)
    rejected = tagged.filter(F.col("reject_reason").isNotNull()).select(
        "payload_id", "position", "commodity_code", "price_date", "raw_value", "reject_reason")
    return accepted, rejected


def petroleum_rows(payloads: DataFrame) -> DataFrame:
    """Weekly and monthly payload elements as (period, date, value) rows."""
    els = _elements(payloads, ("weekly", "monthly"))
    return els.select("payload_id", "position", "commodity_code", "series_id", "frequency",
                      F.col("el.period").alias("period"),
                      iso_date_or_month(F.col("el.period")).alias("period_date"),
                      parse_number(F.col("el.value")).alias("value"))


def petroleum_summary(payloads: DataFrame) -> DataFrame:
    """The newest element of each weekly payload as a production-only balance row."""
    usable = _usable_response(("weekly",)) & (F.size("response.data") >= 1)
    first = F.get(F.col("response.data"), 0)
    zero = F.lit(0.0)
    return payloads.filter(usable).select(
        "payload_id", F.lit(PETROLEUM_SUMMARY_CODE).alias("commodity_code"),
        first["period"].alias("period"), strict_iso_date(first["period"]).alias("date"),
        parse_number(first["value"]).alias("production_mbd"),
        *[zero.alias(c) for c in ("consumption_mbd", "imports_mbd", "exports_mbd",
                                  "inventory_mmbl", "inventory_change_mmbl",
                                  "spare_capacity_mbd", "utilization_pct")])


def fred_code(series_id: Column) -> Column:
    """Commodity code priced by a FRED series id, NULL if unmapped."""
    expr = None
    for series, code in FRED_SERIES_CODES:
        expr = F.when(series_id == series, F.lit(code)) if expr is None \
            else expr.when(series_id == series, F.lit(code))
    return expr


def classify_fred_observations(payloads: DataFrame) -> DataFrame:
    """Every observation as a price row, in the columns of ``classify_eia_elements``."""
    code, value = fred_code(F.col("series_id")), F.col("el.value")
    reason = (F.when(code.isNull(), F.lit("unmapped series"))
              .when(strict_iso_date(F.col("el.date")).isNull(), F.lit("bad date"))
              .otherwise(value_reject_reason(value)))
    return (payloads.select("payload_id", "series_id", "fetched_at", F.posexplode("observations").alias("pos", "el"))
            .select("payload_id", (F.col("pos") + 1).cast("int").alias("position"), code.alias("commodity_code"),
                    F.lit("").alias("commodity_name"), F.col("el.date").alias("price_date"),
                    parse_number(value).alias("price_value"), F.lit(FRED_SOURCE).alias("source"),
                    F.col("fetched_at").alias("ingested_at"), value.alias("raw_value"),
                    reason.alias("reject_reason")))


def fred_latest_prices(payloads: DataFrame) -> DataFrame:
    """The first (newest) observation of each payload; never an older one."""
    first = F.get(F.col("observations"), 0)
    return payloads.select(
        "payload_id", "series_id", fred_code(F.col("series_id")).alias("commodity_code"),
        "fetched_at", strict_iso_date(first["date"]).alias("observation_date"),
        parse_number(first["value"]).alias("price_value"))
