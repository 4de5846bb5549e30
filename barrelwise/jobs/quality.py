"""Data-quality reports over landed prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barrelwise.operators import quality as ops
from barrelwise.sources.tables import Tables


def landing_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fault counts of landed price rows per source and UTC ingest day."""
    return ops.landing_quality_report(Tables(spark, folder).price_landing)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and worst lag per source and lateness band."""
    return ops.late_arrivals(Tables(spark, folder).price_landing)


def unknown_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Landed commodity codes the commodity dimension does not know."""
    t = Tables(spark, folder)
    return ops.unknown_codes(t.price_landing, t.energy_commodities)
