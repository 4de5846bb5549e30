"""Weekly inventories against their own past: seasonal range and the chance of running low."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelwise.functions.columns import is_finite
from barrelwise.operators.balances import drawdown_risk

RANGE_YEARS = 5
# The 53rd week, which few years have, is compared with the 52nd.
LAST_WEEK = 52
LEAST_WEEKS = 52
WEEKS_AHEAD = 4
# Weeks of a commodity's own record that weigh as much as what all commodities did.
SHARED_WEIGHT = 52.0


def weekly_inventory(balances: DataFrame) -> DataFrame:
    """One row per commodity and date: the restatement with the larger inventory, then consumption.

    Balances without a finite inventory are left out.
    """
    best = F.max(F.struct("inventory_mmbl", "consumption_mbd")).alias("best")
    return (balances.filter(is_finite("inventory_mmbl")).groupBy("commodity_code", "date").agg(best)
            .select("commodity_code", "date", "best.*"))


def seasonal_range(balances: DataFrame, years: int = RANGE_YEARS) -> DataFrame:
    """Every inventory with the range of the same ISO week in the ``years`` ISO years before."""
    iso_year = F.extract(F.lit("YEAROFWEEK"), F.col("date"))
    past = (Window.partitionBy("commodity_code", "week").orderBy("iso_year").rangeBetween(-years, -1))
    inventory, mean = F.col("inventory_mmbl"), F.col("mean_mmbl")
    return (weekly_inventory(balances)
            .withColumn("iso_year", iso_year)
            .withColumn("week", F.least(F.weekofyear("date"), F.lit(LAST_WEEK)))
            .select("commodity_code", "date", "inventory_mmbl",
                    F.size(F.collect_set("iso_year").over(past)).cast("bigint").alias("years"),
                    F.min("inventory_mmbl").over(past).alias("low_mmbl"),
                    F.max("inventory_mmbl").over(past).alias("high_mmbl"),
                    F.avg("inventory_mmbl").over(past).alias("mean_mmbl"))
            .withColumn("difference_pct", F.try_divide(inventory - mean, mean) * 100.0)
            .withColumn("position", F.when(inventory < F.col("low_mmbl"), "below")
                        .when(inventory > F.col("high_mmbl"), "above")
                        .when(F.col("years") > 0, "within")))


def _totals(rows: DataFrame) -> DataFrame:
    """Per risk class and date, how many weeks of all commodities had shown their outcome by then.

    The dates of all weeks are included, so every week finds its totals by equality.
    """
    shown = rows.filter("became_critical is not null").select(
        "risk_class", F.col("shown_on").alias("date"), F.col("became_critical").cast("double").alias("hit"),
        F.lit(1.0).alias("seen"))
    asked = rows.select("risk_class", "date", F.lit(0.0).alias("hit"), F.lit(0.0).alias("seen"))
    by_date = shown.unionByName(asked).groupBy("risk_class", "date").agg(
        F.sum("hit").alias("hit"), F.sum("seen").alias("seen"))
    so_far = (Window.partitionBy("risk_class").orderBy("date")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return by_date.select("risk_class", "date", F.sum("hit").over(so_far).alias("all_hits"),
                          F.sum("seen").over(so_far).alias("all_seen"))


def drawdown_warnings(balances: DataFrame) -> DataFrame:
    """For every week, the chance that one of the commodity's next four is critical.

    The chance is how often that followed earlier weeks of the same risk class.  The share among all
    commodities comes first, and the commodity's own record outweighs it as it grows.  Only outcomes
    that had shown by the week's date count.  Weeks with less than a year of history have no row.
    """
    weeks = Window.partitionBy("commodity_code").orderBy("date")
    ahead = weeks.rowsBetween(1, WEEKS_AHEAD)
    own = (Window.partitionBy("commodity_code", "risk_class").orderBy("place")
           .rangeBetween(Window.unboundedPreceding, -WEEKS_AHEAD))
    critical = F.col("is_critical")
    rows = (weekly_inventory(balances)
            .withColumn("risk_class", drawdown_risk())
            .withColumn("is_critical", F.col("risk_class") == "Critical")
            .withColumn("place", F.row_number().over(weeks))
            .withColumn("shown_on", F.lead("date", WEEKS_AHEAD).over(weeks))
            .withColumn("became_critical", F.when(F.col("shown_on").isNotNull(), F.max(critical).over(ahead))))

    def own_total(value: Column) -> Column:
        return F.coalesce(F.sum(value).over(own), F.lit(0.0))

    shared = (F.col("all_hits") + 1.0) / (F.col("all_seen") + 2.0)
    return (rows.withColumn("hits", own_total(F.col("became_critical").cast("double")))
            .withColumn("seen", own_total(F.lit(1.0)))
            .filter(F.col("place") > LEAST_WEEKS)
            .join(_totals(rows), ["risk_class", "date"])
            .select("commodity_code", "date", "is_critical",
                    ((F.col("hits") + SHARED_WEIGHT * shared) / (F.col("seen") + SHARED_WEIGHT)).alias("risk"),
                    "became_critical"))
