"""Session settings and output locations.

Jobs that persist results write below an output root read from the session:
``barrelwise.output.dir`` when set, else a folder under the checkpoint directory
(``spark.checkpoint.dir``), else one under ``spark.sql.warehouse.dir``.  On a
cluster all three name shared storage, so no job writes to a machine-local
temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession

OUTPUT_ROOT_CONF = "barrelwise.output.dir"


def build_session(master: str = "local[*]", app_name: str = "barrelwise",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Session with the settings the jobs assume: UTC clock, AQE on, UI off."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _checkpoint_dir(spark: SparkSession) -> str | None:
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return conf or None


def output_root(spark: SparkSession) -> str:
    """Shared folder under which jobs persist their tables and reports."""
    explicit = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = _checkpoint_dir(spark)
    if ckpt:
        return ckpt.rstrip("/") + "/barrelwise-output"
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    local_master = spark.sparkContext.master.split("[")[0] == "local"
    if not local_master and warehouse.startswith(("/", "file:")):
        raise ValueError(f"set {OUTPUT_ROOT_CONF} or spark.checkpoint.dir to shared storage: "
                         "executors do not see each other's local folders")
    return warehouse.rstrip("/") + "/barrelwise-output"


def dataset_tag(folder: str) -> str:
    """Stable short name for an input folder, so outputs of two inputs never mix."""
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(folder.rstrip("/")) or "data")
    digest = hashlib.sha1(folder.encode("utf-8")).hexdigest()[:8]
    return f"{base}-{digest}"


def job_dir(spark: SparkSession, folder: str, *parts: str) -> str:
    """Output folder of one job over one input folder."""
    return "/".join([output_root(spark), dataset_tag(folder), *parts])
