"""Intermediate tables in shared storage.

A staged table cuts the lineage of a long job: when an executor is lost, later
steps read the written files again instead of repeating everything before them.
Files go below the session's output root, which on a cluster is shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from barrelwise.session import output_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name in shared storage that no other run uses."""
    return f"{output_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` to a new folder and return the table read back from it."""
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer while ``df`` has a column of that name."""
    while name.lower() in {c.lower() for c in df.columns}:
        name += "_"
    return name
