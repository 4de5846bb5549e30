"""Jobs that flatten and land raw source payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelwise.functions.columns import utc_date
from barrelwise.jobs.common import quarantine_dir
from barrelwise.session import job_dir
from barrelwise.sources import payloads as ops
from barrelwise.sources import sinks
from barrelwise.sources.tables import Tables

LANDED_COLUMNS = ("commodity_code", "commodity_name", "price_date", "price_value", "source",
                  "ingested_at")


def eia_price_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted price rows; rejected elements are written to the quarantine."""
    t = Tables(spark, folder)
    accepted, rejected = ops.eia_price_rows(t.eia_payloads, t.energy_commodities)
    sinks.write_table(rejected, quarantine_dir(spark, folder, "eia_elements"))
    return accepted


def petroleum_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly and monthly payload elements as typed period and value rows."""
    return ops.petroleum_rows(Tables(spark, folder).eia_payloads)


def petroleum_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Newest element of each weekly payload as a production-only balance row."""
    return ops.petroleum_summary(Tables(spark, folder).eia_payloads)


def fred_latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Newest observation of each FRED payload, mapped to a commodity code."""
    return ops.fred_latest_prices(Tables(spark, folder).fred_payloads)


def landing_root(spark: SparkSession, folder: str) -> str:
    """Folder under which price rows are landed as JSON Lines."""
    return job_dir(spark, folder, "landing", "eia_prices")


def by_ingest_day(rows: DataFrame) -> DataFrame:
    """Price rows with year, month and day of ingest, rebalanced so that a task writes one day."""
    day = utc_date("ingested_at")
    return (rows.select(*LANDED_COLUMNS, *[F.date_format(day, pattern).alias(name) for name, pattern in
                                           (("year", "yyyy"), ("month", "MM"), ("day", "dd"))])
            .hint("rebalance", "year", "month", "day"))


def land_payload_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Land the price rows of all EIA and FRED payloads by ingest day and read them back.

    Rejected elements are written to the quarantine.  The landed files are replaced as a whole.
    """
    t = Tables(spark, folder)
    tagged = ops.classify_eia_elements(t.eia_payloads, t.energy_commodities).unionByName(
        ops.classify_fred_observations(t.fred_payloads))
    sinks.write_table(tagged.filter(F.col("reject_reason").isNotNull()),
                      quarantine_dir(spark, folder, "payload_elements"))
    root = job_dir(spark, folder, "landing", "payload_prices")
    rows = by_ingest_day(tagged.filter(F.col("reject_reason").isNull()))
    sinks.write_json_lines(rows, root, ["year", "month", "day"], dynamic=False)
    landed = spark.read.schema(rows.select(*LANDED_COLUMNS).schema).json(root)
    return landed.select(*LANDED_COLUMNS)


def land_eia_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Land price rows as JSON Lines under year/month/day of ingest; count per day.

    Only the days present in this run are replaced, so rerunning the same input
    leaves the landed files and counts unchanged, and an empty day writes
    nothing.  The counts are those of the landed files, for the days on which payloads were fetched.
    """
    t = Tables(spark, folder)
    accepted, _ = ops.eia_price_rows(t.eia_payloads, t.energy_commodities)
    root = landing_root(spark, folder)
    sinks.write_json_lines(by_ingest_day(accepted), root, ["year", "month", "day"])
    landed = spark.read.schema("ingested_at string, year int, month int, day int").json(root)
    fetched = t.eia_payloads.select(utc_date("fetched_at").alias("ingest_date")).distinct()
    return (landed.groupBy(F.make_date("year", "month", "day").alias("ingest_date"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("records_written"))
            .join(fetched, "ingest_date", "left_semi"))
