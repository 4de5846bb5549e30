"""Data-quality reports over landed price rows.

All three are hash aggregates with map-side partial aggregation; the repeated
row count uses a two-level aggregation (distinct rows first, then groups), so
no group's rows are ever collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelwise.functions.columns import is_finite, strict_iso_date, trimmed, utc_date

# Lateness bands in days between price date and ingest date: a band applies when
# the lag is below its bound; anything later is '31+'.
LATENESS_BANDS = (("early", 0), ("0-1", 2), ("2-7", 8), ("8-30", 31))
LATEST_BAND = "31+"

LANDING_COLUMNS = ("commodity_code", "commodity_name", "price_date", "price_value", "source",
                   "ingested_at")


def landing_quality_report(landing: DataFrame) -> DataFrame:
    """Fault counts per (source as given, UTC ingest date)."""
    v = F.col("price_value")
    # Landed files hold far more rows than their size suggests.  Dealt out by their hash, repeats stay together and
    # adaptive execution keeps what a task compares at once small; repeats of one row may still be split.
    dealt = (landing.select(*LANDING_COLUMNS, F.xxhash64(*LANDING_COLUMNS).alias("row_hash"))
             .hint("rebalance", "row_hash"))
    distinct_rows = dealt.groupBy(*LANDING_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    flagged = distinct_rows.select(
        "source", utc_date("ingested_at").alias("ingest_date"), "n",
        v.isNull().alias("is_null"),
        (v.isNotNull() & ~is_finite(v)).alias("is_nonfinite"),
        (v == 0).alias("is_zero"),
        (v < 0).alias("is_negative"),
        strict_iso_date("price_date").isNull().alias("bad_date"),
        (F.col("commodity_code") != trimmed("commodity_code")).alias("untrimmed"))

    def rows_where(flag: str):
        return F.sum(F.when(F.col(flag), F.col("n")).otherwise(F.lit(0))).cast("bigint")

    agg = flagged.groupBy("source", "ingest_date").agg(
        F.sum("n").cast("bigint").alias("total_rows"),
        rows_where("is_null").alias("null_value_rows"),
        rows_where("is_nonfinite").alias("nonfinite_value_rows"),
        rows_where("is_zero").alias("zero_value_rows"),
        rows_where("is_negative").alias("negative_value_rows"),
        rows_where("bad_date").alias("bad_date_rows"),
        rows_where("untrimmed").alias("untrimmed_code_rows"),
        F.count(F.lit(1)).alias("distinct_rows"))
    return agg.select(
        "source", "ingest_date", "total_rows", "null_value_rows", "nonfinite_value_rows",
        "zero_value_rows", "negative_value_rows", "bad_date_rows", "untrimmed_code_rows",
        (F.col("total_rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"))


def lateness_band(lag):
    """Band label of a lag in days."""
    expr = None
    for label, bound in LATENESS_BANDS:
        expr = F.when(lag < bound, F.lit(label)) if expr is None \
            else expr.when(lag < bound, F.lit(label))
    return expr.otherwise(F.lit(LATEST_BAND))


def late_arrivals(landing: DataFrame) -> DataFrame:
    """Rows and worst lag per (source, lateness band) for rows with a valid date."""
    day = strict_iso_date("price_date")
    lag = F.datediff(utc_date("ingested_at"), day)
    rows = landing.filter(day.isNotNull()).select("source", lag.alias("lag_days"))
    return (rows.groupBy("source", lateness_band(F.col("lag_days")).alias("band"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.max("lag_days").cast("int").alias("max_lag_days")))


def unknown_codes(landing: DataFrame, commodities: DataFrame) -> DataFrame:
    """Landed codes (as given) that match no dimension code exactly.

    The per-code aggregate shrinks the landing table to one row per code
    before any join, so the joins run on code-grain tables.
    """
    known = commodities.select(F.col("code").alias("known")).distinct()
    per_code = landing.groupBy("commodity_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"))
    unknown = per_code.join(known, per_code["commodity_code"] == known["known"], "left_anti")
    by_text = known.select(F.col("known").alias("k_trim"), F.lit(True).alias("trimmed_match"))
    upper = known.select(F.col("known").alias("k_up"), F.lit(True).alias("upper_match"))
    return (unknown
            .join(by_text, trimmed("commodity_code") == F.col("k_trim"), "left")
            .join(upper, F.upper(trimmed("commodity_code")) == F.col("k_up"), "left")
            .select("commodity_code", "rows", "first_ingested_at", "last_ingested_at",
                    F.coalesce("trimmed_match", F.lit(False)).alias("trimmed_match"),
                    F.coalesce("upper_match", F.lit(False)).alias("upper_match")))
