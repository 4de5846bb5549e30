"""Numbers of any size, odd white space, reruns, and tables stored as folders."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from barrelwise.functions.columns import parse_number, strict_iso_date
from barrelwise.jobs import prices as price_jobs
from barrelwise.jobs import signals, streams
from barrelwise.operators import balances as bal
from barrelwise.operators import narrative, prices, scoring
from barrelwise.plans import signal_run
from barrelwise.session import job_dir
from barrelwise.sources import sinks

DAY = dt.date(2026, 12, 1)


def daily(spark, values, code="WTI"):
    rows = [(code, DAY + dt.timedelta(days=i), float(v), "EIA") for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "commodity_code string, price_date date, price_value double, "
                                       "source string")


@pytest.mark.parametrize("base, price, expected", [
    (0.000001, 0.0000015, 50.0), (0.0000001, 0.0000002, 100.0), (1e25, 2e25, 100.0),
    (40.0, 39.17, -2.08)])
def test_returns_follow_one_rule_at_every_size(spark, base, price, expected):
    rows = prices.return_pct(daily(spark, [base, price]), 1).orderBy("price_date").collect()
    assert [r["return_pct"] for r in rows] == [None, expected]


def test_means_include_very_large_prices(spark):
    got = prices.moving_average(daily(spark, [1.0, 1e21]), 2).orderBy("price_date").collect()
    assert got[1]["moving_avg"] == pytest.approx(5e20)


def test_coefficient_of_variation_is_null_for_a_mean_of_zero(spark):
    row = prices.price_stats(daily(spark, [0.1, 0.2, -0.3]), dt.date(2026, 12, 31)).first()
    assert row["coefficient_of_variation_pct"] is None


def test_composite_takes_an_override_of_any_size(spark):
    row = spark.range(1).select(scoring.composite_score(
        F.lit(1e27), F.lit(50.0), F.lit(50.0), F.lit(50.0)).alias("c")).first()
    assert row["c"] == pytest.approx(3e26)


BALANCE = ("commodity_code string, period string, date date, production_mbd double, "
           "consumption_mbd double, imports_mbd double, exports_mbd double, inventory_mmbl double, "
           "inventory_change_mmbl double, spare_capacity_mbd double, utilization_pct double")


def balance_rows(spark, balances, code="WTI", repeat=1, utilization=90.0):
    rows = [(code, f"w{i}", DAY + dt.timedelta(days=7 * i), float(b), 0.0, 0.0, 0.0, 1.0, 0.0, 0.0,
             utilization) for i, b in enumerate(balances) for _ in range(repeat)]
    return spark.createDataFrame(rows, BALANCE)


def test_tiny_consumption_gives_a_coverage(spark):
    rows = balance_rows(spark, [5.0]).withColumn("consumption_mbd", F.lit(0.00000001))
    names = spark.createDataFrame([("WTI", "Crude")], "commodity_code string, commodity_name string")
    assert bal.supply_demand_fundamentals(rows, names).first()["inventory_coverage_days"] == 1e8


@pytest.mark.parametrize("repeat", [1, 40])
def test_trend_does_not_depend_on_repeats(spark, repeat):
    rows = bal.with_trend(balance_rows(spark, [10, 20, 40], repeat=repeat))
    got = {r["period"]: r["balance_vs_4w_avg_mbd"] for r in rows.collect()}
    assert got == {"w0": 10.0, "w1": 10.0, "w2": 25.0}
    assert rows.count() == 3 * repeat


def test_balance_anomalies(spark):
    rows = balance_rows(spark, [10, 11, 10, 11, 30, 11]).unionByName(
        balance_rows(spark, [5, 5, 5, 5.1], code="HH")).unionByName(
        balance_rows(spark, [5, 5, 5, 5], code="HO"))
    got = {(r["commodity_code"], r["period"]): r for r in bal.balance_anomalies(rows).collect()}
    assert set(got) == {("WTI", "w4"), ("HH", "w3")}
    assert got["WTI", "w4"]["trailing_mean_mbd"] == 10.5
    assert got["WTI", "w4"]["trailing_deviation_mbd"] == pytest.approx((1 / 3) ** 0.5)
    assert got["HH", "w3"]["deviations"] is None


def test_outer_white_space_of_any_kind_is_ignored(spark):
    at = dt.datetime(2026, 12, 2)
    landing = spark.createDataFrame(
        [("\tWTI", "Crude", "2026-12-01", 1.0, "EIA\n", at), ("WTI ", "Crude", "2026-12-01", 1.0, " EIA", at),
         ("WTI", "Crude", "2026-12-01\n", 1.0, "EIA", at)],
        "commodity_code string, commodity_name string, price_date string, price_value double, "
        "source string, ingested_at timestamp")
    loaded = prices.load_price_series(landing).collect()
    assert [(r["commodity_code"], r["source"]) for r in loaded] == [("WTI", "EIA")]
    assert [r["reject_reason"] for r in prices.rejected_prices(landing).collect()] == ["bad date"]
    row = spark.createDataFrame([("\t7.5\n", "2026-12-01\n")], "n string, d string").select(
        parse_number("n").alias("n"), strict_iso_date("d").alias("d")).first()
    assert (row["n"], row["d"]) == (7.5, None)


def test_a_run_for_one_code_keeps_the_signals_of_the_others(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    signals.signal_run(spark, folder)
    table = job_dir(spark, folder, "tables", "signals")
    day = F.date_format("generated_at", "yyyy-MM-dd") == "2026-12-31"
    before = sorted(r["signal_id"] for r in spark.read.parquet(table).filter(day).collect())
    signals.signal_run(spark, folder, codes=("WTI",))
    after = sorted(r["signal_id"] for r in spark.read.parquet(table).filter(day).collect())
    assert after == before and len(set(after)) > 1


def test_an_empty_rerun_replaces_the_rows_of_the_run(spark, tmp_path):
    rows = spark.range(3)
    assert sinks.persist_run(rows, str(tmp_path / "t"), "r").count() == 3
    assert sinks.persist_run(rows.limit(0), str(tmp_path / "t"), "r").count() == 0
    assert spark.read.schema("id long").parquet(str(tmp_path / "t")).count() == 0


def test_a_balance_without_utilisation_is_listed_as_used(spark):
    features = signal_run.derive_signal_features(
        daily(spark, [1.0]), balance_rows(spark, [1.0], utilization=None),
        signal_run.codes_frame(spark, ["WTI", "HH"]), dt.date(2026, 12, 31))
    got = {r["commodity_code"]: r["sources"] for r in features.select(
        "commodity_code", signal_run.data_sources_json().alias("sources")).collect()}
    assert got == {"WTI": '["price_landing","supply_demand_balance"]', "HH": "[]"}


def test_model_calls_are_spread_over_tasks(spark):
    prompts = spark.range(600, numPartitions=1).select("id", F.lit("Rating: Buy").alias("prompt"))
    answered = narrative.enrich_narratives(prompts)
    assert answered.select(F.spark_partition_id()).distinct().count() > 8
    assert answered.columns == ["id", "ai_analysis", "status", "attempts"]
    assert answered.select("id").distinct().count() == 600


def test_codes_are_filtered_before_the_first_shuffle(spark, data_root):
    features = signals.derive_signal_features(spark, os.path.join(data_root, "sf0.001"))
    plan = features._jdf.queryExecution().optimizedPlan().toString()
    scan = plan[:plan.index("Relation [commodity_code")]
    assert "WTI" in scan[scan.rindex("Filter"):]


def test_a_far_price_date_adds_no_rows_to_the_lookup(spark):
    rows = daily(spark, [1.0, 2.0]).unionByName(
        daily(spark, [9.0]).withColumn("price_date", F.lit("9999-01-01").cast("date")))
    asked = spark.createDataFrame([("WTI", dt.date(2027, 5, 1)), ("WTI", dt.date(2026, 12, 1)),
                                   ("WTI", dt.date(2020, 1, 1)), ("XX", DAY)],
                                  "commodity_code string, as_of date")
    found = signal_run.price_as_of(rows, asked)
    assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {(r["commodity_code"], r["as_of"].year): r["context_price"] for r in found.collect()} == {
        ("WTI", 2027): 2.0, ("WTI", 2026): 1.0, ("WTI", 2020): None, ("XX", 2026): None}


def test_streams_read_tables_stored_as_folders(spark, data_root, tmp_path):
    source, folder = os.path.join(data_root, "sf0.001"), str(tmp_path / "landed")
    os.mkdir(folder)
    rewritten = ("price_landing", "eia_payloads")
    for file in os.listdir(source):
        if file.removesuffix(".parquet") not in rewritten:
            shutil.copyfile(f"{source}/{file}", f"{folder}/{file}")
    for name in rewritten:
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    expected = price_jobs.load_price_series(spark, folder).count()
    assert streams.incremental_prices(spark, folder).count() == expected > 0
    assert streams.stream_payload_rows(spark, folder).count() > 0
    found = streams.incremental_signals(spark, folder).collect()
    assert {r["commodity_code"] for r in found} >= {"WTI", "BRENT"}
    part = spark.createDataFrame([("NEW", "New", "2026-12-01", 1.0, "EIA", dt.datetime(2026, 12, 2))],
                                 spark.read.parquet(f"{folder}/price_landing.parquet").schema)
    part.write.mode("append").parquet(f"{folder}/price_landing.parquet")
    assert streams.incremental_prices(spark, folder).count() == expected + 1
    with pytest.raises(FileNotFoundError):
        streams.incremental_prices(spark, str(tmp_path))


def test_series_records(spark):
    summary = spark.createDataFrame(
        [("WTI", "daily", 2, 70.0, "FRED"), ("", "daily", 0, None, None)],
        "commodity_code string, frequency string, points long, latest_price double, latest_source string")
    got = prices.series_records(summary, dt.datetime(2026, 12, 31)).collect()
    assert [(r["series_id"], r["source"], r["point_count"]) for r in got] == [("PS_WTI", "FRED", 2), ("", "EIA", 0)]
