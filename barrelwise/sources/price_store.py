"""The price_series table on storage: monthly partitions and idempotent upserts.

Without a transactional table format, an upsert rewrites only the months a
batch touches: it merges the stored rows of those months with the batch
(newest delivery wins per key), stages the merged months, then replaces just
those partitions.  The merge is idempotent, so replaying a batch after a
failure gives the same table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barrelwise.operators.prices import PRICE_SERIES_COLUMNS, newest_delivery
from barrelwise.sources import sinks
from barrelwise.sources.schemas import PRICE_SERIES

MONTH = "price_month"
STORED_SCHEMA = T.StructType([*PRICE_SERIES.fields, T.StructField(MONTH, T.StringType())])


def with_month(series: DataFrame) -> DataFrame:
    """Add the yyyy-MM partition column."""
    return series.withColumn(MONTH, F.date_format("price_date", "yyyy-MM"))


def clustered_by_month(series: DataFrame) -> DataFrame:
    """Rebalance rows by month before a partitioned write, sorted by code and date.

    Each task then holds rows of one month, so the write makes about one file
    per task instead of one per task and month.  The rebalance shuffle lets
    adaptive execution split a month that is too large and merge small ones,
    without the sampling pass a range partitioning would need; the sort makes
    Parquet statistics on code and date useful for skipping.
    """
    return (with_month(series).hint("rebalance", MONTH)
            .sortWithinPartitions(MONTH, "commodity_code", "price_date"))


def write_price_series(series: DataFrame, path: str, dynamic: bool = False) -> None:
    """Write price_series partitioned by month of price_date."""
    sinks.write_table(clustered_by_month(series), path, [MONTH], dynamic=dynamic)


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """Stored rows with their month column, or None when nothing is stored yet."""
    try:
        return spark.read.schema(STORED_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Stored rows with their month column; empty when the table does not exist yet."""
    stored = stored_table(spark, path)
    return stored if stored is not None else spark.createDataFrame([], STORED_SCHEMA)


def read_price_series(spark: SparkSession, path: str) -> DataFrame:
    """The stored price_series rows (empty when nothing is stored)."""
    return read_stored(spark, path).select(*PRICE_SERIES_COLUMNS)


def upsert_price_series(batch_series: DataFrame, path: str, staging: str, repeats: bool = True) -> None:
    """Merge a batch of accepted rows into the stored table; without ``repeats`` each key occurs once.

    Only the months present in the batch are read and rewritten; the stored
    side is pruned by a semi join on the partition column, which Spark turns
    into dynamic partition pruning of the scan.  The merged months are staged
    first because a job cannot overwrite the files it is reading; with nothing
    stored yet the batch is written directly.
    """
    spark = batch_series.sparkSession
    batch = with_month(batch_series).select(*PRICE_SERIES_COLUMNS)
    stored = stored_table(spark, path)
    if stored is None:
        write_price_series(newest_delivery(batch) if repeats else batch, path, dynamic=True)
        return
    months = with_month(batch_series).select(MONTH).distinct()
    current = stored.join(months, MONTH, "left_semi").select(*PRICE_SERIES_COLUMNS)
    merged = newest_delivery(current.unionByName(batch))
    sinks.write_table(clustered_by_month(merged), staging, [MONTH])
    staged = spark.read.schema(STORED_SCHEMA).parquet(staging)
    sinks.write_table(staged, path, [MONTH], dynamic=True)
