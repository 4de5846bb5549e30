"""Commodity dimension jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barrelwise.jobs.common import quarantine_dir, table_dir
from barrelwise.operators import commodities as ops
from barrelwise.sources import sinks
from barrelwise.sources.tables import Tables


def conform_commodities(spark: SparkSession, folder: str) -> DataFrame:
    """Write the conformed dimension and its quarantine; return the dimension."""
    dimension, quarantine = ops.conform_commodities(Tables(spark, folder).energy_commodities)
    sinks.write_table(quarantine, quarantine_dir(spark, folder, "energy_commodities"))
    return sinks.persist(dimension, table_dir(spark, folder, "energy_commodities"))


def export_commodity_records(spark: SparkSession, folder: str) -> DataFrame:
    """The conformed commodity dimension serialised as JSON records."""
    dimension, _ = ops.conform_commodities(Tables(spark, folder).energy_commodities)
    return ops.commodity_records(dimension)
