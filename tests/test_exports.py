"""Serving exports land where readers look for them; the CTR scan reads only what it needs."""

import os
import re

from pyspark.sql import functions as F

from recspark.operators import serving
from recspark.plans import batch
from recspark.sources.tables import Tables
from tests.conftest import data_dir


def test_history_export_bucket_holds_each_advertisers_history(spark, scratch):
    folder = data_dir("sf0.01")
    export = batch.history_all_advertisers(spark, folder, "2025-11-10", work_dir=scratch)
    assert export.count() > 0
    store = Tables(spark, folder).recommendations
    adv = serving.busiest_advertiser(store)
    bucket = spark.range(1).select(serving.advertiser_bucket(F.lit(adv))).first()[0]
    path = f"{scratch}/history/advertiser_bucket={bucket}"
    assert os.path.isdir(path)
    from_bucket = spark.read.parquet(path).where(F.col("advertiser_id") == adv)
    got = sorted((str(r["date"]), r["model"], r["product_id"], r["rank"]) for r in from_bucket.collect())
    want = sorted((str(r["date"]), r["model"], r["product_id"], r["rank"]) for r in serving.history(store, adv, "2025-11-10").collect())
    assert got == want and got
    assert len([d for d in os.listdir(f"{scratch}/history") if d.startswith("advertiser_bucket=")]) <= serving.HISTORY_BUCKETS


def test_current_lists_export_is_one_folder_for_the_day(spark, scratch):
    folder = data_dir("sf0.01")
    export = batch.current_lists_export(spark, folder, "2025-11-10", work_dir=scratch)
    path = f"{scratch}/current_lists/date=2025-11-10"
    assert os.listdir(f"{scratch}/current_lists") == ["date=2025-11-10"]
    store = Tables(spark, folder).recommendations
    want = store.where(F.col("date") == F.lit("2025-11-10").cast("date")).count()
    assert export.count() == want == spark.read.parquet(path).count()
    keys = export.select("advertiser_id", "model", "rank").distinct().count()
    assert keys == want


def test_ctr_scan_pushes_filters_and_prunes_columns(spark):
    plan = batch.ctr_scores(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(product_id), In(type, [click,impression]), IsNotNull(advertiser_id)]" in plan
    assert "ReadSchema: struct<advertiser_id:string,product_id:string,type:string,file_path:string>" in plan
    assert "file_time" not in plan.split("ReadSchema: struct<advertiser_id:string,product_id:string,type")[1].split(">")[0]


def test_backtest_moves_each_days_counts_once_for_all_lists(spark):
    plan = batch.backtest_models(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(advertiser_id#\d+, product_id#\d+", plan)
    assert not re.search(r"hashpartitioning\(lookback_days#\d+, date#\d+, advertiser_id#\d+, product_id#\d+", plan)
