"""Unusual daily price moves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelwise.operators.prices import by_code

USUAL_ROWS = 20      # prices before a day whose moves are usual
LEAST_RETURNS = 10   # returns among them that a judgement needs
TIMES_USUAL = 5.0
SAME_MOVE = 1e-6     # percentage points below which moves are the same


def unusual_moves(daily: DataFrame) -> DataFrame:
    """Each daily price with its return, the median size of the returns before, and whether it is ``unusual``.

    A return needs a positive price directly before.  A move is unusual if it is over ``TIMES_USUAL`` times the median
    of the absolute returns at the ``USUAL_ROWS`` prices before, of which ``LEAST_RETURNS`` must have one.
    """
    w = by_code()
    price, previous = F.col("price_value"), F.lag("price_value").over(w)
    moved = (daily.select("commodity_code", "price_date", "price_value", previous.alias("previous_price"))
             .withColumn("return_pct", F.when(F.col("previous_price") > 0,
                                              (price - F.col("previous_price")) / F.col("previous_price") * 100.0)))
    sizes = F.sort_array(F.collect_list(F.abs("return_pct")).over(w.rowsBetween(-USUAL_ROWS, -1)))
    n = F.size("sizes")
    middle = (F.try_element_at("sizes", F.floor((n + 1) / 2).cast("int"))
              + F.try_element_at("sizes", F.floor((n + 2) / 2).cast("int"))) / 2.0
    known = moved.withColumn("sizes", sizes).withColumn("usual_move_pct", F.when(n > 0, middle))
    unusual = ((n >= LEAST_RETURNS)
               & (F.abs("return_pct") > TIMES_USUAL * F.col("usual_move_pct") + SAME_MOVE))
    return known.select("commodity_code", "price_date", "price_value", "previous_price", "return_pct",
                        "usual_move_pct", F.coalesce(unusual, F.lit(False)).alias("unusual"))
