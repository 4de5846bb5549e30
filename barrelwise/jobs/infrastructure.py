"""Pipeline and refinery jobs over a folder of landed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelwise.jobs.common import (
    DEFAULT_RUN_AT, quarantine_dir, report_dir, run_name, table_dir)
from barrelwise.operators import detours
from barrelwise.operators import infrastructure as ops
from barrelwise.plans.price_reports import register_view
from barrelwise.session import job_dir
from barrelwise.sources import sinks
from barrelwise.sources.tables import Tables

DEFAULT_COMMODITY = "Crude Oil"


def _pipes(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).pipelines


def _refineries(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).refineries


def pipe_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Utilisation percentage of every pipeline row."""
    return ops.pipe_utilization_rows(_pipes(spark, folder))


def pipe_disruption(spark: SparkSession, folder: str) -> DataFrame:
    """Disruption flag and estimated offline barrels of every pipeline row."""
    return ops.pipe_disruption_rows(_pipes(spark, folder))


def refinery_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Throughput implied by capacity and utilisation, and capacity offline."""
    return ops.refinery_throughput_rows(_refineries(spark, folder))


def refinery_disruption(spark: SparkSession, folder: str) -> DataFrame:
    """Disruption flag and estimated offline capacity of every refinery row."""
    return ops.refinery_disruption_rows(_refineries(spark, folder))


def asset_union(spark: SparkSession, folder: str) -> DataFrame:
    """Pipelines and refineries in one asset shape, tagged and padded with NULLs."""
    return ops.asset_union(_pipes(spark, folder), _refineries(spark, folder))


def derive_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Asset ids, derived from names where the stored id is empty."""
    return ops.derive_ids(_pipes(spark, folder), _refineries(spark, folder))


def infrastructure_disruption(spark: SparkSession, folder: str) -> DataFrame:
    """The disruption view, also registered as ``infrastructure_disruption``."""
    return register_view(ops.infrastructure_disruption(_pipes(spark, folder),
                                                       _refineries(spark, folder)),
                         "infrastructure_disruption")


def pipe_metrics(spark: SparkSession, folder: str, commodity: str = DEFAULT_COMMODITY,
                 computed_at: dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    """Pipeline report persisted under its prefix; rows read back in report order."""
    report = ops.pipe_metrics(_pipes(spark, folder), commodity, computed_at)
    path = report_dir(spark, folder, "pipe_metrics",
                      run_name(commodity, computed_at.strftime("%Y%m%dT%H%M%S")))
    return sinks.persist(report, path, [F.col("is_disrupted").desc(),
                                        F.col("utilization_pct").desc_nulls_last(),
                                        F.col("pipeline_id")])


def refinery_metrics(spark: SparkSession, folder: str,
                     computed_at: dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    """Refinery report persisted under its prefix, most offline first."""
    report = ops.refinery_metrics(_refineries(spark, folder), computed_at)
    path = report_dir(spark, folder, "refinery_metrics",
                      run_name(computed_at.strftime("%Y%m%dT%H%M%S")))
    return sinks.persist(report, path, [F.col("estimated_offline_bpd").desc_nulls_last(),
                                        F.col("refinery_id")])


def infrastructure_summary(spark: SparkSession, folder: str, commodity: str = DEFAULT_COMMODITY,
                           computed_at: dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    """One summary row, appended to the ``infrastructure_summary`` history table.

    Each (commodity, computed_at) run owns one partition of the history, so a
    rerun replaces its row instead of appending a duplicate.
    """
    row = ops.infrastructure_summary(_pipes(spark, folder), _refineries(spark, folder),
                                     commodity, computed_at)
    history = job_dir(spark, folder, "tables", "infrastructure_summary")
    return sinks.persist_run(row, history,
                             run_name(commodity, computed_at.strftime("%Y%m%dT%H%M%S")))


def conform_pipes(spark: SparkSession, folder: str) -> DataFrame:
    """Write the conformed pipelines table and its quarantine; return the table."""
    accepted, quarantine = ops.conform_pipes(_pipes(spark, folder))
    sinks.write_table(quarantine, quarantine_dir(spark, folder, "pipelines"))
    return sinks.persist(accepted, table_dir(spark, folder, "pipelines"))


def conform_refineries(spark: SparkSession, folder: str) -> DataFrame:
    """Write the conformed refineries table and its quarantine; return the table."""
    accepted, quarantine = ops.conform_refineries(_refineries(spark, folder))
    sinks.write_table(quarantine, quarantine_dir(spark, folder, "refineries"))
    return sinks.persist(accepted, table_dir(spark, folder, "refineries"))


def export_asset_records(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed pipelines and refineries serialised with their derived fields."""
    pipes, _ = ops.conform_pipes(_pipes(spark, folder))
    refineries, _ = ops.conform_refineries(_refineries(spark, folder))
    return ops.asset_records(pipes, refineries)


def outage_detours(spark: SparkSession, folder: str) -> DataFrame:
    """What other pipelines could carry of each disrupted pipeline's flow, and what stays cut off."""
    pipes, _ = ops.conform_pipes(_pipes(spark, folder))
    return detours.outage_detours(pipes)


def country_supply_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Per country, the pipeline and refinery capacity that depends on it and what is offline."""
    pipes, _ = ops.conform_pipes(_pipes(spark, folder), keep=("countries_crossed",))
    refineries, _ = ops.conform_refineries(_refineries(spark, folder))
    return ops.country_supply_risk(pipes, refineries)
