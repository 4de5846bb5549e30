"""Writers for tables, reports, landing files and quarantines.

Every writer replaces what it owns: whole-table loads overwrite their folder,
per-run and per-batch outputs overwrite only their own partitions (dynamic
partition overwrite), so a rerun or a replayed batch never leaves a second copy.
Results are read back from the written files, which also cuts the lineage of
long plans: a lost executor recomputes from the files, not from the raw input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                dynamic: bool = False, mode: str = "overwrite") -> None:
    """Write Parquet; with ``dynamic`` only the partitions present in ``df`` are replaced.

    The mode is always set on the writer, so a session-wide setting never turns
    a full replacement into a partial one or the other way round.
    """
    writer = df.write.mode(mode).option("partitionOverwriteMode",
                                        "dynamic" if dynamic else "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(df_like: DataFrame, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a written Parquet table, with a schema when given."""
    reader = df_like.sparkSession.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def persist(df: DataFrame, path: str, order_by: Sequence[Column] = ()) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the rows read back (re-sorted if asked)."""
    write_table(df, path)
    out = df.sparkSession.read.schema(df.schema).parquet(path)
    return out.orderBy(*order_by) if order_by else out


def persist_run(df: DataFrame, path: str, run_id: str) -> DataFrame:
    """Replace the ``run_id`` partition of a history table; return that run's rows.

    The run owns its partition: running it again replaces all of its rows, also by none.
    """
    part = f"{path}/run_id={run_id}"
    write_table(df, part)
    return df.sparkSession.read.schema(df.schema).parquet(part)


def persist_runs(df: DataFrame, path: str, run_of: Mapping[str, str], key: str) -> None:
    """Replace one partition of a history table for each value of column ``key``, in one write.

    ``run_of`` names the partition of every value.  A value without rows leaves an empty one.
    """
    runs = F.create_map(*[F.lit(x) for pair in run_of.items() for x in pair])
    write_table(df.withColumn("run_id", runs[F.col(key)]), path, ["run_id"], dynamic=True)
    found = {r[0] for r in df.select(key).distinct().collect()}
    for value in run_of.keys() - found:
        persist_run(df.limit(0), path, run_of[value])


# Values come back as they were: with outer white space, line breaks, quotes and backslashes.
_CSV = {"header": "true", "dateFormat": "yyyy-MM-dd", "timestampFormat": ISO_TIMESTAMP, "timeZone": "UTC",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}


def write_csv_report(df: DataFrame, path: str) -> DataFrame:
    """Write a CSV report with a header (dates yyyy-MM-dd, NULLs empty) and read it back."""
    df.write.mode("overwrite").options(**_CSV).csv(path)
    return (df.sparkSession.read.schema(df.schema)
            # Unquoted empty fields read as this mark, which stands for NULL; quoted ones stay empty text.
            .options(**_CSV, multiLine="true", mode="FAILFAST", nullValue="\0").csv(path))


def write_json_report(df: DataFrame, path: str) -> DataFrame:
    """Write a JSON Lines report with every column in each object and read it back."""
    (df.write.mode("overwrite").option("timestampFormat", ISO_TIMESTAMP).option("timeZone", "UTC")
     .option("ignoreNullFields", "false").json(path))
    return (df.sparkSession.read.schema(df.schema).option("timestampFormat", ISO_TIMESTAMP)
            .option("timeZone", "UTC").option("mode", "FAILFAST").json(path))


def write_json_lines(df: DataFrame, path: str, partition_by: Sequence[str], dynamic: bool = True) -> None:
    """JSON Lines with ISO UTC timestamps; touched partitions are replaced, or all unless ``dynamic``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if dynamic else "static")
     .option("timestampFormat", ISO_TIMESTAMP).option("timeZone", "UTC")
     .option("ignoreNullFields", "false").partitionBy(*partition_by).json(path))
