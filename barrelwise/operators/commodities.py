"""Commodity dimension: current row per code, conformance, and enrichment joins.

The dimension has one row per commodity, so it grows with the number of
commodities, not with price volume.  Joins against it carry no broadcast hint:
adaptive execution measures the aggregated dimension at run time and switches to
a broadcast hash join when it is under ``spark.sql.autoBroadcastJoinThreshold``,
keeping a shuffled join as the fallback when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelwise.functions.columns import empty_to_null, trimmed
from barrelwise.sources.schemas import ENERGY_COMMODITIES

# Energy types a commodity record may carry, exactly as written.
ENERGY_TYPES = ("Crude Oil", "Natural Gas", "Gasoline", "Heating Oil", "Electricity",
                "Renewable", "Nuclear", "Coal")

# The six seeded commodities: code, name, energy type, unit, EIA series id.
SEEDED_COMMODITIES = (
    ("WTI", "West Texas Intermediate", "Crude Oil", "USD/barrel", "PET.RWTC.D"),
    ("BRENT", "Brent Crude", "Crude Oil", "USD/barrel", "PET.RBRTE.D"),
    ("HH", "Henry Hub Natural Gas", "Natural Gas", "USD/MMBtu", "NG.RNGWHHD.D"),
    ("RBOB", "RBOB Gasoline", "Gasoline", "USD/gallon", "PET.EER_EPMRU_PF4_YCG_DPG.D"),
    ("HO", "No. 2 Heating Oil", "Heating Oil", "USD/gallon", "PET.EER_EPD2F_PF4_Yhou_DPG.D"),
    ("URANIUM", "Uranium U3O8", "Nuclear", "USD/lb", ""),
)

DEFAULT_UNIT = "USD/barrel"
UNKNOWN_TYPE = "Unknown"


def current_dimension(commodities: DataFrame, trim_code: bool = True) -> DataFrame:
    """Per code, the record with the newest ``updated_at`` (ties: smallest name).

    Output columns: ``code, name, energy_type, unit`` plus the rest of the row.
    """
    code = trimmed("code") if trim_code else F.col("code")
    key = F.struct((-F.unix_micros("updated_at")).alias("neg_ts"), F.col("name"),
                   F.col("commodity_id"), F.col("energy_type"), F.col("current_price"),
                   F.col("unit"), F.col("eia_series_id"), F.col("updated_at"))
    return (commodities.withColumn("code", code).groupBy("code").agg(F.min(key).alias("r"))
            .select("code", "r.commodity_id", "r.name", "r.energy_type", "r.current_price",
                    "r.unit", "r.eia_series_id", "r.updated_at"))


def names_with_fallback(dimension: DataFrame) -> DataFrame:
    """``commodity_code, commodity_name`` with NULL or '' names left NULL for a fallback."""
    return dimension.select(F.col("code").alias("commodity_code"),
                            empty_to_null("name").alias("commodity_name"))


def enrich_commodity(rows: DataFrame, dimension: DataFrame) -> DataFrame:
    """Attach name, type and unit; the code, 'Unknown' and 'USD/barrel' are fallbacks.

    ``dimension`` must hold one row per code (see :func:`current_dimension`), so
    the left join never multiplies fact rows.
    """
    dim = dimension.select(F.col("code").alias("__code"),
                           empty_to_null("name").alias("__name"),
                           empty_to_null("energy_type").alias("__type"),
                           empty_to_null("unit").alias("__unit"))
    joined = rows.join(dim, rows["commodity_code"] == dim["__code"], "left")
    return (joined
            .withColumn("commodity_name", F.coalesce("__name", "commodity_code"))
            .withColumn("energy_type", F.coalesce("__type", F.lit(UNKNOWN_TYPE)))
            .withColumn("unit", F.coalesce("__unit", F.lit(DEFAULT_UNIT)))
            .drop("__code", "__name", "__type", "__unit"))


def enrich_as_of(rows: DataFrame, commodities: DataFrame, at: str = "ingested_at") -> DataFrame:
    """Attach the name, type and unit that were in force for the commodity at time ``at`` of each row.

    A record holds from its ``updated_at`` until the commodity's next one; of several of the same time, the one with
    the smallest name holds, as in :func:`current_dimension`.  A commodity's records are one row of the join, as
    many as it was restated, so no row is multiplied.  Rows from before the first record, and of unknown
    commodities, get the fallbacks of :func:`enrich_commodity`.
    """
    record = F.struct("updated_at", "name", "energy_type", "unit")
    order = F.struct("name", "commodity_id", "energy_type", "current_price", "unit", "eia_series_id")
    dated = (commodities.filter("updated_at is not null").withColumn("code", trimmed("code"))
             .groupBy("code", "updated_at").agg(F.min_by(record, order).alias("record")))
    history = dated.groupBy(F.col("code").alias("__code")).agg(
        F.array_sort(F.collect_list("record")).alias("__records"))
    joined = rows.join(history, rows["commodity_code"] == history["__code"], "left")
    held = F.filter("__records", lambda r: r["updated_at"] <= F.col(at))
    known = joined.withColumn("__held", F.try_element_at(held, F.lit(-1)))
    return known.withColumns({
        "commodity_name": F.coalesce(empty_to_null("__held.name"), "commodity_code"),
        "energy_type": F.coalesce(empty_to_null("__held.energy_type"), F.lit(UNKNOWN_TYPE)),
        "unit": F.coalesce(empty_to_null("__held.unit"), F.lit(DEFAULT_UNIT)),
    }).drop("__code", "__records", "__held")


def seeded_commodities(spark: SparkSession) -> DataFrame:
    """The six seeded commodity records (price 0.0, no update time)."""
    rows = [(f"NRG_{code}", code, name, etype, 0.0, unit, series, None)
            for code, name, etype, unit, series in SEEDED_COMMODITIES]
    return spark.createDataFrame(rows, ENERGY_COMMODITIES)


def conform_commodities(commodities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current dimension with one valid row per code, and the quarantined rows.

    Rows with an energy type outside the known labels are quarantined.  Among
    the valid rows of a non-empty code the newest ``updated_at`` wins (ties:
    larger price, then larger name).  Seeded commodities missing from the input
    are added.
    """
    spark = commodities.sparkSession
    coded = commodities.withColumn("code", trimmed("code"))
    valid_type = F.coalesce(F.col("energy_type").isin(list(ENERGY_TYPES)), F.lit(False))
    quarantine = (coded.filter(~valid_type)
                  .withColumn("reject_reason", F.lit("unknown energy type")))
    valid = coded.filter(valid_type & (F.col("code") != ""))
    key = F.struct("updated_at", "current_price", "name", "commodity_id", "energy_type",
                   "unit", "eia_series_id")
    best = (valid.groupBy("code").agg(F.max(key).alias("r"))
            .select(
                F.when(F.col("r.commodity_id") == "", F.concat(F.lit("NRG_"), F.col("code")))
                .otherwise(F.col("r.commodity_id")).alias("commodity_id"),
                "code", F.col("r.name").alias("name"), F.col("r.energy_type").alias("energy_type"),
                F.coalesce(F.col("r.current_price"), F.lit(0.0)).alias("current_price"),
                F.coalesce(F.col("r.unit"), F.lit(DEFAULT_UNIT)).alias("unit"),
                F.col("r.eia_series_id").alias("eia_series_id"),
                F.col("r.updated_at").alias("updated_at")))
    seeds = seeded_commodities(spark)
    missing = seeds.join(best.select("code"), "code", "left_anti")
    return best.unionByName(missing), quarantine


def commodity_records(dimension: DataFrame) -> DataFrame:
    """Conformed commodity rows as JSON records, update time as ISO text in UTC."""
    record = F.to_json(F.struct(
        "commodity_id", "code", "name", "energy_type", "current_price", "unit", "eia_series_id",
        "updated_at"), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC",
                        "ignoreNullFields": "false"})
    return dimension.select("code", record.alias("record"))
