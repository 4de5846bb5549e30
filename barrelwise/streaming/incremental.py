"""Restartable Structured Streaming jobs over landed files.

Each job reads newly landed files as a file stream, processes every micro-batch
with ``foreachBatch`` and checkpoints its progress.  Writes are keyed by batch
(or merged idempotently), so a batch replayed after a failure or a restart
replaces its own output instead of duplicating it: exactly-once results on top
of at-least-once batch delivery.  ``trigger(availableNow=True)`` processes
everything present and stops, which suits a scheduled run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barrelwise.functions.columns import trimmed
from barrelwise.operators import narrative
from barrelwise.operators import prices as price_ops
from barrelwise.operators.prices import DEFAULT_AS_OF, SCORED_CODES
from barrelwise.plans import signal_run as plan
from barrelwise.sources import payloads, sinks
from barrelwise.sources.price_store import read_price_series, upsert_price_series
from barrelwise.sources.schemas import EIA_PAYLOADS, PRICE_LANDING, SIGNALS

BATCH = "batch_id"
# Landed files per micro-batch: large enough that a day's files merge in one
# batch, small enough that a backlog is worked off in bounded steps.
FILES_PER_BATCH = 1000


def file_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                glob: str = "*.parquet", files_per_batch: int | None = FILES_PER_BATCH
                ) -> DataFrame:
    """Parquet files landing in ``source_dir`` (matching ``glob``) as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                        checkpoint: str, name: str) -> None:
    """Process all available input with ``handler`` per batch, then stop."""
    query = (stream.writeStream.queryName(name).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace this batch's partition of ``path`` (idempotent under replay)."""
    sinks.write_table(df.withColumn(BATCH, F.lit(batch_id).cast("long")), path, [BATCH],
                      dynamic=True)


def price_upsert_handler(table: str, staging: str, quarantine: str
                         ) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler merging landed price rows into price_series."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        # A batch is a set of immutable files; reading it once per output is
        # cheaper than caching it and gives the same rows on a replay.
        write_batch_partition(price_ops.rejected_prices(batch), quarantine, batch_id)
        upsert_price_series(price_ops.accepted_prices(batch), table, staging)
    return handle


def incremental_prices(spark: SparkSession, source_dir: str, table: str, work_dir: str,
                       glob: str = "*.parquet", files_per_batch: int = FILES_PER_BATCH
                       ) -> DataFrame:
    """Keep price_series current from landed price files; return the table.

    No watermark is used: a revision to an old date still replaces the stored
    value, because the merge re-reads the months a batch touches.
    """
    stream = file_stream(spark, source_dir, PRICE_LANDING, glob, files_per_batch)
    handler = price_upsert_handler(table, f"{work_dir}/staging", f"{work_dir}/quarantine")
    run_until_caught_up(stream, handler, f"{work_dir}/checkpoint", "incremental_prices")
    return read_price_series(spark, table)


PAYLOAD_ROW_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()), T.StructField("position", T.IntegerType()),
    T.StructField("commodity_code", T.StringType()), T.StructField("commodity_name", T.StringType()),
    T.StructField("price_date", T.StringType()), T.StructField("price_value", T.DoubleType()),
    T.StructField("source", T.StringType()), T.StructField("ingested_at", T.TimestampType()),
    T.StructField(BATCH, T.LongType())])


def stream_payload_rows(spark: SparkSession, source_dir: str, commodities: DataFrame,
                        out_dir: str, glob: str = "*.parquet",
                        files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Flatten streamed EIA payloads into price rows and a quarantine, exactly once.

    ``commodities`` is a static lookup joined to every batch.
    """
    stream = file_stream(spark, source_dir, EIA_PAYLOADS, glob, files_per_batch)
    rows_dir, quarantine_dir = f"{out_dir}/rows", f"{out_dir}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        accepted, rejected = payloads.eia_price_rows(batch, commodities)
        write_batch_partition(accepted, rows_dir, batch_id)
        write_batch_partition(rejected, quarantine_dir, batch_id)

    run_until_caught_up(stream, handle, f"{out_dir}/checkpoint", "stream_payload_rows")
    try:
        landed = spark.read.schema(PAYLOAD_ROW_SCHEMA).parquet(rows_dir)
    except AnalysisException:
        landed = spark.createDataFrame([], PAYLOAD_ROW_SCHEMA)
    return landed.select(*payloads.EIA_ROW_COLUMNS)


SIGNAL_HISTORY_SCHEMA = T.StructType([*SIGNALS.fields, T.StructField("run_id", T.StringType())])


def incremental_signals(spark: SparkSession, source_dir: str, balances: DataFrame,
                        work_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                        client_factory: Callable[[], object] = narrative.RuleNarrator,
                        glob: str = "*.parquet", files_per_batch: int = FILES_PER_BATCH
                        ) -> DataFrame:
    """Re-score the commodities each landed price batch touched; append once per batch.

    Each batch first merges into price_series, then runs the signal plan for the
    scored codes that appear in the batch.  The batch's signals replace the
    batch's own partition of the signals table, so a replay never appends twice.
    The run time of a batch is its newest ``ingested_at``.
    """
    table = f"{work_dir}/price_series"
    signals_dir = f"{work_dir}/signals"
    upsert = price_upsert_handler(table, f"{work_dir}/staging", f"{work_dir}/quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, batch_id)
        touched = (batch.select(trimmed("commodity_code").alias("commodity_code"))
                   .filter(F.col("commodity_code").isin(list(SCORED_CODES))).distinct())
        newest = batch.agg(F.max("ingested_at").alias("t")).first()
        if newest is None or newest["t"] is None:
            return
        codes = [row["commodity_code"] for row in touched.collect()]  # scored codes only
        series = read_price_series(spark, table).filter(F.col("commodity_code").isin(codes))
        rows = plan.narrated_run(price_ops.daily_from_series(series), balances, touched,
                                 as_of, newest["t"], client_factory)
        run = f"batch-{batch_id}"
        narrated = sinks.persist(rows, f"{work_dir}/runs/run={run}")
        sinks.persist_run(plan.appendable(narrated), signals_dir, run)

    stream = file_stream(spark, source_dir, PRICE_LANDING, glob, files_per_batch)
    run_until_caught_up(stream, handle, f"{work_dir}/checkpoint", "incremental_signals")
    try:
        history = spark.read.schema(SIGNAL_HISTORY_SCHEMA).parquet(signals_dir)
    except AnalysisException:
        history = spark.createDataFrame([], SIGNAL_HISTORY_SCHEMA)
    return history
