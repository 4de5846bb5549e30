"""Figures that compare prices: refining margins, and one price from sources that disagree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MARGIN_CODES = ("WTI", "BRENT", "RBOB", "HO")
GALLONS_A_BARREL = 42.0
YEAR_DAYS = 365
# Margins closer than this are equal.
SAME_MARGIN = 1e-6

# Share by which two quotes of a day may differ before one of them is doubted.
DOUBTFUL_GAP = 0.1
CONTEXT_DAYS = 7


def refining_margins(daily: DataFrame) -> DataFrame:
    """Margins of turning WTI into petrol and heating oil, Brent's premium, and the margin's yearly rank.

    ``daily`` holds daily prices; 0 stands for a missing one.  Each date is compared with the 365 days
    before it.  For that, a date's margin goes to its own block of 365 days and to the next one, so no
    task holds more than two years.
    """
    def price(code: str) -> Column:
        return F.max(F.when(F.col("commodity_code") == code, F.col("price_value"))).alias(code)

    gasoline = GALLONS_A_BARREL * F.col("RBOB") - F.col("WTI")
    distillate = GALLONS_A_BARREL * F.col("HO") - F.col("WTI")
    days = (daily.filter(F.col("commodity_code").isin(*MARGIN_CODES) & (F.col("price_value") != 0))
            .groupBy("price_date").agg(*map(price, MARGIN_CODES))
            .select("price_date", (F.col("BRENT") - F.col("WTI")).alias("brent_premium"),
                    gasoline.alias("gasoline_margin"), distillate.alias("distillate_margin"))
            .withColumn("margin_321", (2.0 * F.col("gasoline_margin") + F.col("distillate_margin")) / 3.0))
    day, block = F.unix_date("price_date"), F.floor(F.unix_date("price_date") / YEAR_DAYS)
    year = Window.partitionBy("block").orderBy("day").rangeBetween(-YEAR_DAYS, -1)
    today = F.col("margin_321")
    lower = F.size(F.filter("year", lambda past: today - past > SAME_MARGIN))
    return (days.withColumn("day", day).withColumn("own", block)
            .withColumn("block", F.explode(F.array(block, block + 1)))
            .withColumn("year", F.collect_list("margin_321").over(year))
            .filter(F.col("block") == F.col("own"))
            .withColumn("year_rank_pct", F.when(today.isNotNull(), F.try_divide(lower * 100.0, F.size("year"))))
            .drop("day", "own", "block", "year"))


def _gap(a: Column, b: Column) -> Column:
    """Difference of two values as a share of the larger absolute one."""
    return F.try_divide(F.abs(a - b), F.greatest(F.abs(a), F.abs(b)))


def reconciled_prices(series: DataFrame) -> DataFrame:
    """One price per commodity and day from all sources that quote it; 0 stands for no quote.

    The price is the median of the day's quotes, which one faulty source among three or more can't move
    away from the others.  Two quotes more than a tenth apart can't outvote each other: then the one
    nearer to the median of the quotes of the week before and after counts, unless both are near it.
    Only the dates of such pairs look up their neighbours, by equality.
    """
    keys = ["commodity_code", "price_date"]
    quotes = series.filter(F.col("price_value") != 0).select(*keys, "price_value")
    days = quotes.groupBy(*keys).agg(
        F.count("price_value").alias("sources"), F.median("price_value").alias("middle"),
        F.min("price_value").alias("low"), F.max("price_value").alias("high"))
    low, high, usual = F.col("low"), F.col("high"), F.col("usual")
    near = [F.lit(n) for n in range(-CONTEXT_DAYS, CONTEXT_DAYS + 1) if n]
    context = (days.filter((F.col("sources") == 2) & (_gap(low, high) > DOUBTFUL_GAP))
               .select("commodity_code", F.col("price_date").alias("doubted"), F.explode(F.array(*near)).alias("n"))
               .withColumn("price_date", F.date_add("doubted", F.col("n")))
               .join(quotes, keys).groupBy("commodity_code", F.col("doubted").alias("price_date"))
               .agg(F.median("price_value").alias("usual")))
    low_off, high_off = _gap(low, usual), _gap(high, usual)
    chosen = (F.when(usual.isNull() | (F.greatest(low_off, high_off) <= DOUBTFUL_GAP), F.col("middle"))
              .when(low_off < high_off, low).when(high_off < low_off, high).otherwise(F.col("middle")))
    return days.join(context, keys, "left").select(*keys, "sources", chosen.alias("reconciled_price"))
