"""Pipeline and refinery operators: utilisation, disruption, offline capacity.

All row-level expressions; status labels compare exactly (case and padding
matter), and a NULL or unknown label matches no disruption class.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelwise.functions.columns import ratio, strip_underscores, trimmed

# Pipeline status labels.
PIPELINE_STATUSES = ("Operational", "Reduced Flow", "Shutdown", "Planned Maintenance",
                     "Force Majeure")
# Pipeline statuses that count as disrupted ('Planned Maintenance' does not).
PIPELINE_DISRUPTED = ("Shutdown", "Reduced Flow", "Force Majeure")
# Refinery status labels.
REFINERY_STATUSES = ("Operating", "Maintenance", "Shutdown", "Idle")
# Refinery statuses that count as disrupted ('Idle' does not).
REFINERY_DISRUPTED = ("Shutdown", "Maintenance")
# Share of capacity a refinery in maintenance is estimated to have offline.
MAINTENANCE_OFFLINE_SHARE = 0.5
# Commodity reported for every refinery in the asset view.
REFINERY_COMMODITY = "Crude Oil"
ALL_COMMODITIES = "All"


def _status_in(labels: tuple[str, ...]) -> Column:
    return F.coalesce(F.col("status").isin(list(labels)), F.lit(False))


def pipe_utilization() -> Column:
    """flow / capacity x 100 to one place; NULL for zero or missing capacity."""
    cap = F.col("capacity_bpd")
    return F.when(cap != 0, ratio(F.col("current_flow_bpd"), cap, 1, 100))


def pipe_is_disrupted() -> Column:
    """Pipeline status counts as disrupted (never NULL)."""
    return _status_in(PIPELINE_DISRUPTED)


def pipe_offline() -> Column:
    """Capacity when shut or under force majeure, the flow shortfall when reduced, else 0."""
    status = F.col("status")
    return (F.when(status.isin("Shutdown", "Force Majeure"), F.col("capacity_bpd"))
            .when(status == "Reduced Flow", F.col("capacity_bpd") - F.col("current_flow_bpd"))
            .otherwise(F.lit(0.0)))


def refinery_throughput() -> Column:
    """capacity x utilisation / 100, unrounded."""
    return F.col("capacity_bpd") * F.col("utilization_pct") / 100.0


def refinery_offline(throughput: Column | None = None) -> Column:
    """Capacity minus throughput, whatever the status."""
    t = refinery_throughput() if throughput is None else throughput
    return F.col("capacity_bpd") - t


def refinery_is_disrupted() -> Column:
    """Refinery status counts as disrupted (never NULL)."""
    return _status_in(REFINERY_DISRUPTED)


def refinery_estimated_offline() -> Column:
    """Capacity when shut, half of it in maintenance, else 0."""
    status = F.col("status")
    return (F.when(status == "Shutdown", F.col("capacity_bpd"))
            .when(status == "Maintenance", F.col("capacity_bpd") * MAINTENANCE_OFFLINE_SHARE)
            .otherwise(F.lit(0.0)))


def pipe_utilization_rows(pipes: DataFrame) -> DataFrame:
    """Pipelines with their utilisation."""
    return pipes.select("pipeline_id", "name", "capacity_bpd", "current_flow_bpd",
                        pipe_utilization().alias("utilization_pct"))


def pipe_disruption_rows(pipes: DataFrame) -> DataFrame:
    """Pipelines with disruption flag and estimated offline barrels."""
    return pipes.select("pipeline_id", "name", "status",
                        pipe_is_disrupted().alias("is_disrupted"),
                        pipe_offline().alias("estimated_offline_bpd"))


def refinery_throughput_rows(refineries: DataFrame) -> DataFrame:
    """Refineries with implied throughput and capacity offline."""
    return refineries.select("refinery_id", "name", "capacity_bpd", "utilization_pct",
                             refinery_throughput().alias("throughput_bpd"),
                             refinery_offline().alias("offline_bpd"))


def refinery_disruption_rows(refineries: DataFrame) -> DataFrame:
    """Refineries with disruption flag and estimated offline capacity."""
    return refineries.select("refinery_id", "name", "status",
                             refinery_is_disrupted().alias("is_disrupted"),
                             refinery_estimated_offline().alias("estimated_offline_bpd"))


ASSET_COLUMNS = ("asset_type", "asset_id", "asset_name", "commodity", "origin", "destination",
                 "capacity_bpd", "current_flow_bpd", "status", "region", "country", "crude_type",
                 "length_miles")


def _pipe_assets(pipes: DataFrame) -> DataFrame:
    return pipes.select(
        F.lit("Pipeline").alias("asset_type"), F.col("pipeline_id").alias("asset_id"),
        F.col("name").alias("asset_name"), "commodity", "origin", "destination",
        "capacity_bpd", "current_flow_bpd", "status", "length_miles")


def _refinery_assets(refineries: DataFrame) -> DataFrame:
    return refineries.select(
        F.lit("Refinery").alias("asset_type"), F.col("refinery_id").alias("asset_id"),
        F.col("name").alias("asset_name"), F.lit(REFINERY_COMMODITY).alias("commodity"),
        "capacity_bpd", F.col("throughput_bpd").alias("current_flow_bpd"), "status",
        "region", "country", "crude_type")


def asset_union(pipes: DataFrame, refineries: DataFrame) -> DataFrame:
    """Pipelines and refineries in one shape, tagged and padded with NULLs."""
    return (_pipe_assets(pipes)
            .unionByName(_refinery_assets(refineries), allowMissingColumns=True)
            .select(*ASSET_COLUMNS))


DISRUPTION_COLUMNS = (
    "asset_type", "asset_id", "asset_name", "commodity", "origin", "destination", "capacity_bpd",
    "current_flow_bpd", "utilization_pct", "status", "is_disrupted", "estimated_offline_bpd",
    "region", "country", "crude_type", "length_miles", "capacity_offline_bpd")


def infrastructure_disruption(pipes: DataFrame, refineries: DataFrame) -> DataFrame:
    """Every asset with utilisation, disruption flag and offline estimates, disrupted first."""
    p = pipes.select(
        F.lit("Pipeline").alias("asset_type"), F.col("pipeline_id").alias("asset_id"),
        F.col("name").alias("asset_name"), "commodity", "origin", "destination",
        "capacity_bpd", "current_flow_bpd", pipe_utilization().alias("utilization_pct"),
        "status", pipe_is_disrupted().alias("is_disrupted"),
        pipe_offline().alias("estimated_offline_bpd"), "length_miles")
    r = refineries.select(
        F.lit("Refinery").alias("asset_type"), F.col("refinery_id").alias("asset_id"),
        F.col("name").alias("asset_name"), F.lit(REFINERY_COMMODITY).alias("commodity"),
        "capacity_bpd", F.col("throughput_bpd").alias("current_flow_bpd"), "utilization_pct",
        "status", refinery_is_disrupted().alias("is_disrupted"),
        refinery_estimated_offline().alias("estimated_offline_bpd"), "region", "country",
        "crude_type", refinery_offline().alias("capacity_offline_bpd"))
    return (p.unionByName(r, allowMissingColumns=True).select(*DISRUPTION_COLUMNS)
            .orderBy(F.col("is_disrupted").desc(), F.col("estimated_offline_bpd").desc_nulls_last(),
                     F.col("asset_type"), F.col("asset_id")))


PIPE_COLUMNS = ("pipeline_id", "name", "commodity", "origin", "destination", "capacity_bpd",
                "current_flow_bpd", "status", "length_miles", "countries_crossed")


def pipe_metrics(pipes: DataFrame, commodity: str, computed_at: dt.datetime) -> DataFrame:
    """Pipelines of one commodity (or all) with utilisation and disruption, disrupted first."""
    rows = pipes if commodity == ALL_COMMODITIES else pipes.filter(F.col("commodity") == commodity)
    return (rows.select(*PIPE_COLUMNS, pipe_utilization().alias("utilization_pct"),
                        pipe_is_disrupted().alias("is_disrupted"),
                        pipe_offline().alias("estimated_offline_bpd"),
                        F.lit(computed_at).cast("timestamp").alias("computed_at"))
            .orderBy(F.col("is_disrupted").desc(), F.col("utilization_pct").desc_nulls_last(),
                     F.col("pipeline_id")))


def refinery_metrics(refineries: DataFrame, computed_at: dt.datetime) -> DataFrame:
    """Refineries with whole-barrel throughput and offline estimates, most offline first."""
    throughput = ratio(F.col("capacity_bpd") * F.col("utilization_pct"), F.lit(100.0), 0)
    return (refineries.select(
        "refinery_id", "name", "region", "country", "capacity_bpd", "utilization_pct", "status",
        "crude_type", throughput.alias("throughput_bpd"),
        refinery_offline(throughput).alias("offline_bpd"),
        refinery_is_disrupted().alias("is_disrupted"),
        refinery_estimated_offline().alias("estimated_offline_bpd"),
        F.lit(computed_at).cast("timestamp").alias("computed_at"))
        .orderBy(F.col("estimated_offline_bpd").desc_nulls_last(), F.col("refinery_id")))


def infrastructure_summary(pipes: DataFrame, refineries: DataFrame, commodity: str,
                           computed_at: dt.datetime) -> DataFrame:
    """One row: disrupted and operational pipelines, refinery offline capacity, operating count.

    Each side is a single global aggregate (partial sums per task, one row
    after the shuffle), so the cross join pairs one row with one row.
    """
    p = pipes if commodity == ALL_COMMODITIES else pipes.filter(F.col("commodity") == commodity)
    pipe_counts = p.agg(
        F.count_if(F.col("status").isin(list(PIPELINE_DISRUPTED))).alias("disrupted_pipelines"),
        F.count_if(F.col("status") == "Operational").alias("operational_pipelines"))
    ref_agg = refineries.agg(
        F.sum(F.when(F.col("status").isin(list(REFINERY_DISRUPTED)), refinery_offline()))
        .alias("total_refinery_offline_bpd"),
        F.count_if(F.col("status") == "Operating").alias("operating_refineries"))
    return pipe_counts.crossJoin(ref_agg).select(
        F.lit(commodity).alias("commodity"),
        F.lit(computed_at).cast("timestamp").alias("computed_at"),
        F.col("disrupted_pipelines").cast("bigint"), F.col("operational_pipelines").cast("bigint"),
        "total_refinery_offline_bpd", F.col("operating_refineries").cast("bigint"))


def _fill_text(columns: tuple[str, ...]) -> list[Column]:
    return [F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns]


def _fill_numbers(columns: tuple[str, ...]) -> list[Column]:
    return [F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in columns]


def pipeline_id_from_name(name: Column) -> Column:
    """PIPE_ plus the name with spaces as '_', outer '_' stripped."""
    return strip_underscores(F.concat(F.lit("PIPE_"), F.replace(name, F.lit(" "), F.lit("_"))))


def refinery_id_from_name(name: Column, region: Column) -> Column:
    """REF_ plus the name with spaces as '_', '_' and the region, outer '_' stripped."""
    return strip_underscores(F.concat(F.lit("REF_"), F.replace(name, F.lit(" "), F.lit("_")),
                                      F.lit("_"), region))


def conform_pipes(pipes: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Distinct pipeline records with defaults, derived ids and parsed countries.

    Returns (accepted, quarantined); a status outside the known labels is
    quarantined.  ``keep`` names stored columns to carry along with the accepted rows.
    """
    filled = pipes.distinct().select(
        *_fill_text(("pipeline_id", "name", "commodity", "origin", "destination")),
        *_fill_numbers(("capacity_bpd", "current_flow_bpd")),
        F.coalesce(F.col("status"), F.lit("Operational")).alias("status"),
        *_fill_numbers(("length_miles",)),
        F.coalesce(F.col("countries_crossed"), F.lit("")).alias("countries_crossed"))
    ok = F.col("status").isin(list(PIPELINE_STATUSES))
    countries = F.coalesce(F.from_json("countries_crossed", "array<string>"),
                           F.array().cast("array<string>"))
    accepted = filled.filter(ok).select(
        F.when(F.col("pipeline_id") == "", pipeline_id_from_name(F.col("name")))
        .otherwise(F.col("pipeline_id")).alias("pipeline_id"),
        "name", "commodity", "origin", "destination", "capacity_bpd", "current_flow_bpd",
        "status", "length_miles", countries.alias("countries"), *keep)
    quarantine = filled.filter(~ok).withColumn("reject_reason", F.lit("unknown status"))
    return accepted, quarantine


def conform_refineries(refineries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct refinery records with defaults, derived ids and recomputed throughput."""
    filled = refineries.distinct().select(
        *_fill_text(("refinery_id", "name", "region", "country")),
        *_fill_numbers(("capacity_bpd", "utilization_pct")),
        F.coalesce(F.col("status"), F.lit("Operating")).alias("status"),
        F.coalesce(F.col("crude_type"), F.lit("")).alias("crude_type"),
        *_fill_numbers(("throughput_bpd",)))
    ok = F.col("status").isin(list(REFINERY_STATUSES))
    accepted = filled.filter(ok).select(
        F.when(F.col("refinery_id") == "", refinery_id_from_name(F.col("name"), F.col("region")))
        .otherwise(F.col("refinery_id")).alias("refinery_id"),
        "name", "region", "country", "capacity_bpd", "utilization_pct", "status", "crude_type",
        refinery_throughput().alias("throughput_bpd"))
    quarantine = filled.filter(~ok).withColumn("reject_reason", F.lit("unknown status"))
    return accepted, quarantine


def derive_ids(pipes: DataFrame, refineries: DataFrame) -> DataFrame:
    """Stored id when non-empty, else one derived from the name (and region)."""
    def pick(stored: Column, derived: Column) -> tuple[Column, Column]:
        empty = F.coalesce(stored, F.lit("")) == ""
        return F.when(empty, derived).otherwise(stored), empty

    pid, pflag = pick(F.col("pipeline_id"), pipeline_id_from_name(F.coalesce("name", F.lit(""))))
    rid, rflag = pick(F.col("refinery_id"), refinery_id_from_name(
        F.coalesce("name", F.lit("")), F.coalesce("region", F.lit(""))))
    p = pipes.select(F.lit("Pipeline").alias("asset_type"), "name", pid.alias("asset_id"),
                     pflag.alias("derived"))
    r = refineries.select(F.lit("Refinery").alias("asset_type"), "name", rid.alias("asset_id"),
                          rflag.alias("derived"))
    return p.unionByName(r)


def asset_records(pipes: DataFrame, refineries: DataFrame) -> DataFrame:
    """Conformed pipelines and refineries as JSON records with their derived fields.

    A record carries utilisation as 0.0 when capacity is not positive (reports
    leave it NULL), the disruption flag, and for refineries throughput and
    offline capacity; output is (asset_type, asset_id, record).
    """
    util = F.when(F.col("capacity_bpd") > 0,
                  ratio(F.col("current_flow_bpd"), F.col("capacity_bpd"), 1, 100)) \
        .otherwise(F.lit(0.0))
    p = pipes.select(
        F.lit("Pipeline").alias("asset_type"), F.col("pipeline_id").alias("asset_id"),
        F.to_json(F.struct(*PIPE_COLUMNS[:-1], F.col("countries").alias("countries_crossed"),
                           util.alias("utilization_pct"),
                           pipe_is_disrupted().alias("is_disrupted"))).alias("record"))
    r = refineries.select(
        F.lit("Refinery").alias("asset_type"), F.col("refinery_id").alias("asset_id"),
        F.to_json(F.struct(
            "refinery_id", "name", "region", "country", "capacity_bpd", "utilization_pct",
            "status", "crude_type", "throughput_bpd",
            refinery_offline(F.col("throughput_bpd")).alias("offline_bpd"))).alias("record"))
    return p.unionByName(r)


def countries_crossed() -> Column:
    """The distinct countries in the stored text: a JSON array, or else names between commas."""
    stored = F.coalesce(F.from_json("countries_crossed", "array<string>"), F.split("countries_crossed", ","))
    return F.array_distinct(F.filter(F.transform(stored, trimmed), lambda name: name != ""))


def country_supply_risk(pipes: DataFrame, refineries: DataFrame) -> DataFrame:
    """Capacity that depends on each country, and how much of it is offline.

    Takes conformed assets, pipelines with their stored ``countries_crossed``.  A pipeline counts in
    full for every country that it crosses.
    """
    def totals(side: str, offline: Column) -> list[Column]:
        return [F.lit(1).alias(side), F.col("capacity_bpd").alias(f"{side}_capacity"), offline.alias(f"{side}_offline")]

    crossing = pipes.select(F.explode(countries_crossed()).alias("country"), *totals("pipe", pipe_offline()))
    located = refineries.select(trimmed("country").alias("country"),
                                *totals("refinery", refinery_estimated_offline())).filter("country != ''")

    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0.0))

    offline = F.col("pipe_offline_bpd") + F.col("refinery_offline_bpd")
    capacity = F.col("pipe_capacity_bpd") + F.col("refinery_capacity_bpd")
    return (crossing.unionByName(located, allowMissingColumns=True).groupBy("country")
            .agg(F.count("pipe").alias("pipes"), total("pipe_capacity").alias("pipe_capacity_bpd"),
                 total("pipe_offline").alias("pipe_offline_bpd"), F.count("refinery").alias("refineries"),
                 total("refinery_capacity").alias("refinery_capacity_bpd"),
                 total("refinery_offline").alias("refinery_offline_bpd"))
            .withColumn("offline_pct", F.try_divide(offline, capacity) * 100.0))
