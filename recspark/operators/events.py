"""Event counts per serving day, advertiser and product.

Every grouping key starts with the serving day, so one plan serves one day or
many. Logs are bags: identical rows are separate events and all count.
Aggregations run partial-then-final, so a busy advertiser or product is
combined inside each map task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.functions import ctr, serving_day_from_path
from recspark.schemas import CLICK, IMPRESSION

KEY = ("date", "advertiser_id", "product_id")


def with_serving_day(log: DataFrame) -> DataFrame:
    """Replace the in-file ``date`` by the serving day of the row's folder."""
    return log.withColumn("date", serving_day_from_path("file_path"))


def _known_ids(log: DataFrame) -> DataFrame:
    return log.where(F.col("advertiser_id").isNotNull() & F.col("product_id").isNotNull())


def count_ad_events(ads: DataFrame) -> DataFrame:
    """Events per serving day, advertiser, product and type (types kept as written)."""
    rows = _known_ids(with_serving_day(ads)).where(F.col("type").isNotNull())
    return rows.groupBy(*KEY, "type").agg(F.count(F.lit(1)).alias("events"))


def pivot_ad_events(ads: DataFrame) -> DataFrame:
    """Impression and click counts side by side; zero where a type is absent.

    Fixed output columns (no data-dependent pivot, which would cost an extra
    job to find the values). A product seen only with other types gets 0 and 0.
    """
    rows = _known_ids(with_serving_day(ads)).where(F.col("type").isNotNull())
    return rows.groupBy(*KEY).agg(
        F.count_if(F.col("type") == IMPRESSION).alias("impression"),
        F.count_if(F.col("type") == CLICK).alias("click"),
    )


def ad_events(ads: DataFrame) -> DataFrame:
    """One row per impression or click of a serving day (``date``), with a one in the column of its kind, ready to be added up."""
    rows = _known_ids(ads).where(F.col("type").isin(IMPRESSION, CLICK))
    return rows.select(*KEY, *[(F.col("type") == kind).cast("long").alias(kind) for kind in (IMPRESSION, CLICK)])


def view_events(views: DataFrame) -> DataFrame:
    """One row per product view of a serving day (``date``), with a one in ``views``, ready to be added up."""
    return _known_ids(views).select(*KEY, F.lit(1).cast("long").alias("views"))


def ctr_scores(ads: DataFrame) -> DataFrame:
    """CTR of each product shown at least once, per serving day and advertiser.

    Rows of other types cannot change a candidate's counts, so they are
    dropped before the shuffle (and the filter reaches the scan).
    """
    rows = _known_ids(with_serving_day(ads)).where(F.col("type").isin(IMPRESSION, CLICK))
    counts = rows.groupBy(*KEY).agg(
        F.count_if(F.col("type") == CLICK).alias("click"),
        F.count_if(F.col("type") == IMPRESSION).alias("impression"),
    )
    return scores_of_counts(counts)


def scores_of_counts(counts: DataFrame) -> DataFrame:
    """Counts of products shown at least once, with their CTR."""
    return counts.where(F.col("impression") > 0).withColumn("ctr", ctr("click", "impression"))


def count_product_views(views: DataFrame) -> DataFrame:
    """Views per serving day, advertiser and product."""
    rows = _known_ids(with_serving_day(views))
    return rows.groupBy(*KEY).agg(F.count(F.lit(1)).alias("views"))
