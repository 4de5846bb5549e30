"""Read the landed tables of a folder with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barrelwise.sources.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    """Path of a landed table in a folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``{folder}/{name}.parquet`` with its declared schema.

    The explicit schema keeps column types stable across deliveries and lets the
    Parquet reader prune columns and push filters without a schema-inference pass.
    """
    schema = TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def landed_files(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """Folder and file-name pattern under which a stream finds a table's files.

    A table is a folder of part files, or one file.  Raises FileNotFoundError if there is
    neither, because a stream would wait for it in silence.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        raise FileNotFoundError(table_path(folder, name))
    if files.getFileStatus(path).isDirectory():
        return table_path(folder, name), "*.parquet"
    return folder, f"{name}.parquet"


class Tables:
    """Lazy accessors for the tables of one input folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
