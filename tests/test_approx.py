"""Approximate distinct counts stay within 5% of the exact counts."""

from pyspark.sql import functions as F

from recspark.plans import batch
from tests.conftest import data_dir


def test_stats_approx_within_tolerance(spark):
    folder = data_dir("sf0.1")
    approx = batch.stats_approx(spark, folder).first()
    exact = batch.stats_global(spark, folder).first()
    assert approx["total_recommendations"] == exact["total_recommendations"]
    assert approx["latest_date"] == exact["latest_date"]
    assert abs(approx["approx_distinct_advertisers"] - exact["distinct_advertisers"]) <= 0.05 * exact["distinct_advertisers"]
    assert abs(approx["approx_distinct_dates"] - exact["distinct_dates"]) <= 0.05 * exact["distinct_dates"]


def test_candidates_per_list_within_tolerance(spark):
    folder = data_dir("sf0.01")
    approx = batch.approx_candidates_per_list(spark, folder)
    exact = (
        batch.count_product_views(spark, folder)
        .groupBy("date", "advertiser_id")
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    joined = exact.join(approx, ["date", "advertiser_id"], "full_outer")
    assert joined.where(F.col("exact").isNull() | F.col("approx_products").isNull()).count() == 0
    worst = joined.select(F.max(F.abs(F.col("approx_products") - F.col("exact")) / F.col("exact"))).first()[0]
    assert worst <= 0.05
