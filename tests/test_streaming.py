"""Incremental jobs: any split into batches and any restart give the batch result."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from barrelwise.operators import prices as ops
from barrelwise.sources import payloads
from barrelwise.sources.tables import Tables
from barrelwise.streaming import incremental



def test_incremental_prices_equals_batch_load_and_restarts_cleanly(spark, data_root, tmp_path):
    landing = Tables(spark, os.path.join(data_root, "sf0.001")).price_landing
    source = str(tmp_path / "landed")
    (landing.withColumn("__bucket", F.abs(F.hash("commodity_code", "price_date")) % 3)
     .repartition(3, "__bucket").drop("__bucket").write.parquet(source))
    work = str(tmp_path / "work")
    table = f"{work}/price_series"
    first = incremental.incremental_prices(spark, source, table, work, files_per_batch=1).collect()
    expected = ops.load_price_series(landing).collect()
    assert sorted(first) == sorted(expected)
    again = incremental.incremental_prices(spark, source, table, work, files_per_batch=1).collect()
    assert sorted(again) == sorted(expected)
    keys = [(r["commodity_code"], r["price_date"], r["source"]) for r in again]
    assert len(keys) == len(set(keys))


def test_replaying_a_batch_changes_nothing(spark, data_root, tmp_path):
    landing = Tables(spark, os.path.join(data_root, "odd")).price_landing
    work = str(tmp_path / "work")
    handler = incremental.price_upsert_handler(f"{work}/t", f"{work}/s", f"{work}/q")
    handler(landing, 0)
    once = spark.read.parquet(f"{work}/t").drop("price_month").collect()
    handler(landing, 0)
    handler(landing.limit(0), 1)
    twice = spark.read.parquet(f"{work}/t").drop("price_month").collect()
    assert sorted(once) == sorted(twice)
    assert sorted(tuple(r) for r in once) == sorted(
        tuple(r) for r in ops.load_price_series(landing).collect())


def test_stream_payload_rows_equals_batch_flattening(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    t = Tables(spark, folder)
    source = str(tmp_path / "payloads")
    t.eia_payloads.repartition(4).write.parquet(source)
    out = str(tmp_path / "out")
    got = incremental.stream_payload_rows(spark, source, t.energy_commodities, out,
                                          files_per_batch=1).collect()
    expected, rejected = payloads.eia_price_rows(t.eia_payloads, t.energy_commodities)
    assert sorted(got) == sorted(expected.collect())
    assert incremental.stream_payload_rows(spark, source, t.energy_commodities, out).count() == \
        len(got)
    quarantined = spark.read.parquet(f"{out}/quarantine").drop("batch_id")
    assert quarantined.count() == rejected.count()


def test_incremental_signals_append_once_per_batch(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    t = Tables(spark, folder)
    source = str(tmp_path / "landed")
    landing = t.price_landing
    (landing.withColumn("__half", (F.col("ingested_at") >= F.lit("2024-01-01")).cast("int"))
     .repartition(2, "__half").drop("__half").write.parquet(source))
    work = str(tmp_path / "work")
    first = incremental.incremental_signals(spark, source, t.supply_demand_balance, work,
                                            files_per_batch=1).collect()
    assert {r["run_id"] for r in first} <= {"batch-0", "batch-1"}
    per_batch = {}
    for r in first:
        per_batch.setdefault(r["run_id"], []).append(r["commodity_code"])
    assert all(len(codes) == len(set(codes)) for codes in per_batch.values())
    again = incremental.incremental_signals(spark, source, t.supply_demand_balance, work,
                                            files_per_batch=1).collect()
    assert sorted(again) == sorted(first)
