"""Popularity over longer times, from small results of each day rather than from all logs again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.functions import folder_day
from recspark.operators.active import keep_active
from recspark.operators.ranking import rank_in_groups, top_n
from recspark.schemas import TOP_N
from recspark.session import path_exists

PRODUCT = ["advertiser_id", "product_id"]
SCORES = "advertiser_id string, product_id string, score double, date date"
SUMMARY = "advertiser_id string, total_views long, top array<struct<product_id: string, views: long>>, log_date date"


def _daily_views(views: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Views of active advertisers' products per log day."""
    rows = keep_active(views, advertisers).where("product_id is not null").withColumn("log_date", folder_day("file_path"))
    return rows.where("log_date is not null").groupBy("log_date", *PRODUCT).agg(F.count(F.lit(1)).alias("views"))


def _replace_days(frame: DataFrame, folder: str, day: str) -> None:
    """Write a table in one folder per day, in place of what it held for these days."""
    frame.hint("rebalance", day).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(folder)


def _fading(days: Column, half_life: float) -> Column:
    return F.pow(F.lit(0.5), days / half_life)


def update_scores(spark: SparkSession, views: DataFrame, advertisers: DataFrame, scores: str, day: dt.date, half_life: float = 7.0) -> DataFrame:
    """Store the view scores of a serving day, and return them unranked.

    A view on the day before adds 1, one a ``half_life`` (in days) older half
    as much. ``scores`` is the folder of stored scores. The latest ones from
    before ``day`` fade by the days passed since, and only log days after those
    are read. Without any, all earlier log days are.
    """
    known = None
    if path_exists(spark, scores):
        stored = spark.read.schema(SCORES).parquet(scores).where(F.col("date") < F.lit(day))
        known = stored.agg(F.max("date")).first()[0]
    new = views.where(folder_day("file_path") < F.lit(day))
    if known:
        new = new.where(folder_day("file_path") >= F.lit(known))
    age = F.date_diff(F.lit(day - dt.timedelta(days=1)), "log_date")
    parts = _daily_views(new, advertisers).select(*PRODUCT, (F.col("views") * _fading(age, half_life)).alias("score"))
    if known:
        faded = keep_active(stored.where(F.col("date") == F.lit(known)), advertisers)
        parts = parts.unionByName(faded.select(*PRODUCT, (F.col("score") * _fading(F.lit((day - known).days), half_life)).alias("score")))
    updated = parts.groupBy(*PRODUCT).agg(F.sum("score").alias("score")).withColumn("date", F.lit(day))
    _replace_days(updated, scores, "date")
    return spark.read.schema(SCORES).parquet(scores).where(F.col("date") == F.lit(day))


def rank_scores(scores: DataFrame) -> DataFrame:
    """Every scored product, numbered within its advertiser by the score to nine decimals."""
    rounded = scores.withColumn("score", F.round("score", 9))
    ranked = rank_in_groups(rounded, ["date", "advertiser_id"], [F.desc("score"), F.asc("product_id")])
    return ranked.select("date", *PRODUCT, "score", "rank")


def summarize_views(views: DataFrame, advertisers: DataFrame, n: int = TOP_N, precision: int = 2_000) -> DataFrame:
    """One summary per log day and active advertiser: all its views, and its most viewed products.

    It holds the ``n`` most viewed products and all with more than one view in
    ``precision``, so fewer than ``n + precision`` of them. What it leaves out of
    a product's views over many days is thus at most one in ``precision`` of the
    advertiser's views over those days.
    """
    counts = _daily_views(views, advertisers).checkpoint()
    key = ["log_date", "advertiser_id"]
    totals = counts.groupBy(*key).agg(F.sum("views").alias("total_views"))
    frequent = counts.join(totals, key).where(F.col("views") * precision > F.col("total_views")).select(*key, "product_id", "views")
    first = top_n(counts, key, [F.desc("views"), F.asc("product_id")], n).select(*key, "product_id", "views")
    held = frequent.unionByName(first).distinct().groupBy(*key).agg(F.collect_list(F.struct("product_id", "views")).alias("top"))
    return held.join(totals, key).select("advertiser_id", "total_views", "top", "log_date")


def store_summaries(summaries: DataFrame, folder: str) -> None:
    """Write summaries in one folder per log day, in place of earlier ones of these days."""
    _replace_days(summaries, folder, "log_date")


def trailing_lists(summaries: DataFrame, days: int = 28, n: int = TOP_N) -> DataFrame:
    """The most viewed products of each advertiser over the last ``days`` days, for the day after each log day.

    Days without logs count as days. ``views`` may fall short by what the summaries leave out.
    """
    summarized = [row.log_date for row in summaries.select("log_date").distinct().collect()]  # the calendar
    served = summaries.sparkSession.createDataFrame([(day + dt.timedelta(days=1),) for day in summarized], "date date")
    reach = F.explode(F.sequence(F.date_add("log_date", 1), F.date_add("log_date", days)))
    sent = summaries.withColumn("date", reach).join(F.broadcast(served), "date", "left_semi")
    totals = sent.groupBy("date", "advertiser_id").agg(F.sum("total_views").alias("total_views"))
    # Dealt by product before a day's views go to each day they count for: all sums are then made in place.
    daily = summaries.select("log_date", "advertiser_id", F.inline("top")).repartition(*PRODUCT)
    reached = daily.withColumn("date", reach).join(F.broadcast(served), "date", "left_semi")
    counts = reached.groupBy("date", *PRODUCT).agg(F.sum("views").alias("views"))
    ranked = top_n(counts, ["date", "advertiser_id"], [F.desc("views"), F.asc("product_id")], n)
    return ranked.join(totals, ["date", "advertiser_id"]).select("date", "advertiser_id", "rank", "product_id", "views", "total_views")
