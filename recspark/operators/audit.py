"""Per serving day row counts the daily job reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recspark.functions import serving_day, serving_day_from_path
from recspark.schemas import ADS_VIEWS, IMPRESSION, PRODUCT_VIEWS, TOP_N


def _day_counts(log: DataFrame, active: DataFrame, candidate: Column, prefix: str, n: int) -> DataFrame:
    """Rows, active rows and list rows per serving day, from one scan of a log.

    A list holds ``min(n, candidates)`` products, so the rows a run writes
    are counted from distinct candidates per advertiser, with no ranking.
    ``active`` holds distinct ids, so the left join never multiplies rows;
    it is a dimension and is broadcast when small. Each level aggregates
    partially before its shuffle.
    """
    flagged = log.select(
        serving_day_from_path("file_path").alias("date"),
        "advertiser_id",
        "product_id",
        candidate.alias("_candidate"),
    ).join(
        active.select(F.col("advertiser_id").alias("_active_id"), F.lit(True).alias("_is_active")),
        F.col("advertiser_id") == F.col("_active_id"),
        "left",
    )
    per_product = flagged.groupBy("date", "advertiser_id", "product_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.coalesce("_is_active", F.lit(False))).alias("_active"),
        F.max("_candidate").alias("_candidate"),
    )
    per_advertiser = per_product.groupBy("date", "advertiser_id").agg(
        F.sum("_rows").alias("_rows"),
        F.max("_active").alias("_active"),
        F.count_if(F.col("_active") & F.col("product_id").isNotNull() & F.col("_candidate")).alias("_candidates"),
    )
    return per_advertiser.groupBy("date").agg(
        F.sum("_rows").alias(f"{prefix}_rows"),
        F.sum(F.when(F.col("_active"), F.col("_rows")).otherwise(0)).alias(f"{prefix}_active_rows"),
        F.sum(F.least(F.col("_candidates"), F.lit(n))).alias(f"{prefix}_written"),
    )


def audit_counts(
    landed: DataFrame, active: DataFrame, ads: DataFrame, views: DataFrame, n: int = TOP_N
) -> DataFrame:
    """One row per serving day of a landed folder.

    ``active`` is the distinct active list and ``ads``/``views`` the raw
    logs. Lists are TopCTR over products with an impression and TopProduct
    over viewed products, at most ``n`` each. Days where a log has no landed
    file are not run, so they write 0 rows.
    """
    days = landed.groupBy(serving_day("folder_date").alias("date")).agg(
        (
            (F.count_if(F.col("log") == ADS_VIEWS) > 0)
            & (F.count_if(F.col("log") == PRODUCT_VIEWS) > 0)
        ).alias("_runnable")
    )
    # A scalar subquery: the number of active advertisers, the same every day.
    n_active = active.select(F.count(F.lit(1))).scalar()
    ad_days = _day_counts(ads, active, F.col("type") == IMPRESSION, "ads", n)
    view_days = _day_counts(views, active, F.lit(True), "product_view", n)
    joined = days.join(ad_days, "date", "left").join(view_days, "date", "left")
    zero = F.lit(0).cast("bigint")
    written = F.coalesce("ads_written", zero) + F.coalesce("product_view_written", zero)
    return joined.select(
        "date",
        n_active.alias("active_advertisers"),
        F.coalesce("ads_rows", zero).alias("ads_rows"),
        F.coalesce("ads_active_rows", zero).alias("ads_active_rows"),
        F.coalesce("product_view_rows", zero).alias("product_view_rows"),
        F.coalesce("product_view_active_rows", zero).alias("product_view_active_rows"),
        F.when(F.col("_runnable"), written).otherwise(zero).cast("bigint").alias("rows_written"),
    )
