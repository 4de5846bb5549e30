"""Figures at every daily price, kept current while prices land.

A batch changes few days, and a figure looks back over a few dozen prices.  So each commodity's newest daily
prices are kept as state; a batch is joined with them and only the days from its earliest on are computed.
Where a revision reaches further back than the state, that commodity is read from ``price_series``.

Every batch writes the rows it computed to its own partition; of each day the newest version counts.  State is written
last and merging is idempotent, so a batch that is replayed after a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelwise.operators import prices as ops
from barrelwise.operators.alerts import unusual_moves
from barrelwise.sources import sinks
from barrelwise.sources.price_store import read_price_series, upsert_price_series
from barrelwise.sources.schemas import PRICE_LANDING
from barrelwise.streaming.incremental import (
    BATCH, FILES_PER_BATCH, file_stream, run_until_caught_up, write_batch_partition)

#: Prices before a day that its figures may depend on.
REACH = 31
#: Newest daily prices kept for each commodity: what ``REACH`` needs, and room for usual revisions.
STATE_ROWS = 64
#: Files of state that a batch may have to rewrite; each holds some of the commodities.
STATE_PARTS = 32

DAILY = "commodity_code string, price_date date, price_value double, source string, ingested_at timestamp"


def newest_daily(rows: DataFrame) -> DataFrame:
    """The row in force for each commodity and date; merging results of parts gives that of the whole."""
    order = F.struct(-F.unix_micros("ingested_at"), "source", -F.col("price_value"))
    row = F.struct("price_value", "source", "ingested_at")
    return rows.groupBy("commodity_code", "price_date").agg(F.min_by(row, order).alias("row")).select(
        "commodity_code", "price_date", "row.*")


def rows_in_force(accepted: DataFrame) -> DataFrame:
    """Accepted rows that are the ``newest`` delivery of their source or the price of their ``day``.

    One exchange serves both choices.  Few rows of a task repeat each other, so they are not combined before it.
    """
    day = Window.partitionBy("commodity_code", "price_date")
    source = Window.partitionBy("commodity_code", "price_date", "source")
    newest = F.row_number().over(source.orderBy(*map(F.desc, ("ingested_at", "price_value", "commodity_name"))))
    first = F.row_number().over(day.orderBy(F.desc_nulls_first("ingested_at"), "source", F.desc("price_value")))
    return (accepted.repartition("commodity_code", "price_date")
            .withColumn("newest", newest == 1).withColumn("day", first == 1).filter("newest or day"))


def _read_state(spark: SparkSession, path: str) -> DataFrame | None:
    """The state, or None before the first batch."""
    try:
        return spark.read.schema(f"{DAILY}, part int").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _newest_days(daily: DataFrame) -> DataFrame:
    """The ``STATE_ROWS`` newest daily prices of each commodity."""
    newest = Window.partitionBy("commodity_code").orderBy(F.desc("price_date"))
    return daily.withColumn("place", F.row_number().over(newest)).filter(F.col("place") <= STATE_ROWS).drop("place")


def keep_current(spark: SparkSession, source_dir: str, work_dir: str,
                 figures: Callable[[DataFrame], DataFrame], glob: str = "*.parquet",
                 files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Process newly landed price files; return ``figures`` at every daily price landed so far.

    ``figures`` adds columns to daily prices and may look back over ``REACH`` prices.
    """
    table, state, results = (f"{work_dir}/{name}" for name in ("price_series", "state", "figures"))
    part = F.pmod(F.hash("commodity_code"), F.lit(STATE_PARTS)).alias("part")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(ops.rejected_prices(batch), f"{work_dir}/quarantine", batch_id)
        rows = sinks.persist(rows_in_force(ops.accepted_prices(batch)), f"{work_dir}/accepted")
        upsert_price_series(rows.filter("newest"), table, f"{work_dir}/staging", repeats=False)
        changes = rows.filter("day").select("commodity_code", "price_date", "price_value", "source", "ingested_at")
        stored = _read_state(spark, state)
        if stored is None:  # nothing to merge with
            write_batch_partition(figures(changes.select("commodity_code", "price_date", "price_value")),
                                  results, batch_id)
            sinks.write_table(_newest_days(changes).select("*", part).repartition("part"), state, ["part"],
                              dynamic=True)
            return
        since = changes.groupBy("commodity_code").agg(F.min("price_date").alias("since"))
        parts = changes.select(part).distinct()
        stored = stored.join(parts, "part", "left_semi").drop("part")

        # Enough prices before the first change, or all there are?
        before = F.count_if(F.col("price_date") < F.col("since"))
        reached = (stored.join(since, "commodity_code").groupBy("commodity_code")
                   .agg(before.alias("before"), F.count("*").alias("rows")))
        late = sinks.persist(reached.filter((F.col("before") < REACH) & (F.col("rows") >= STATE_ROWS))
                             .select("commodity_code"), f"{work_dir}/late")
        touched = stored.join(since, "commodity_code", "left_semi")
        base = touched.unionByName(changes).join(late, "commodity_code", "left_anti")
        if not late.isEmpty():
            base = base.unionByName(read_price_series(spark, table).join(late, "commodity_code", "left_semi")
                                    .select(*changes.columns))
        base = sinks.persist(newest_daily(base), f"{work_dir}/base")

        found = figures(base.select("commodity_code", "price_date", "price_value"))
        write_batch_partition(found.join(since, "commodity_code").filter("price_date >= since").drop("since"),
                              results, batch_id)

        others = stored.join(since, "commodity_code", "left_anti")
        merged = sinks.persist(_newest_days(base).unionByName(others).select("*", part), f"{work_dir}/new-state")
        sinks.write_table(merged.repartition("part"), state, ["part"], dynamic=True)

    stream = file_stream(spark, source_dir, PRICE_LANDING, glob, files_per_batch)
    run_until_caught_up(stream, handle, f"{work_dir}/checkpoint", "price_state")
    empty = figures(spark.createDataFrame([], DAILY).select("commodity_code", "price_date", "price_value"))
    try:
        versions = spark.read.schema(empty.withColumn(BATCH, F.lit(0).cast("long")).schema).parquet(results)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty
    row = F.struct(*[c for c in empty.columns if c not in ("commodity_code", "price_date")])
    return (versions.groupBy("commodity_code", "price_date").agg(F.max_by(row, BATCH).alias("row"))
            .select("commodity_code", "price_date", "row.*"))


def stream_price_metrics(spark: SparkSession, source_dir: str, work_dir: str, **options) -> DataFrame:
    """Return, volatility and moving average at every daily price, kept current from landed files."""
    return keep_current(spark, source_dir, work_dir, ops.price_metrics, **options)


def price_alerts(spark: SparkSession, source_dir: str, work_dir: str, **options) -> DataFrame:
    """Unusual daily moves, kept current from landed files; revisions add, change and withdraw them."""
    moves = keep_current(spark, source_dir, work_dir, unusual_moves, **options)
    return moves.filter("unusual").drop("unusual")
