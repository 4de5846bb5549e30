"""Parameters and output locations shared by the jobs."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import SparkSession

from barrelwise.operators.prices import DEFAULT_AS_OF
from barrelwise.session import job_dir

UTC = dt.timezone.utc
# Default computation / run time of scheduled jobs: midnight UTC at the start of
# the default as-of date.
DEFAULT_RUN_AT = dt.datetime(DEFAULT_AS_OF.year, DEFAULT_AS_OF.month, DEFAULT_AS_OF.day,
                             tzinfo=UTC)


def run_name(*parts: object) -> str:
    """A folder-safe run name built from the job's parameters."""
    text = "_".join(str(p) for p in parts)
    return re.sub(r"[^A-Za-z0-9_.-]", "-", text)


def report_dir(spark: SparkSession, folder: str, report: str, run: str) -> str:
    """Output prefix of one report run over one input folder."""
    return job_dir(spark, folder, "reports", report, f"run={run}")


def table_dir(spark: SparkSession, folder: str, table: str) -> str:
    """Folder of a persisted table for one input folder."""
    return job_dir(spark, folder, "tables", table)


def quarantine_dir(spark: SparkSession, folder: str, table: str) -> str:
    """Folder of the rejected rows of one table for one input folder."""
    return job_dir(spark, folder, "quarantine", table)
