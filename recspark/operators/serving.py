"""Queries that read the recommendation store.

All take the store as a DataFrame (a date-partitioned table or a JDBC read)
and an explicit ``as_of`` day standing for "today", so results do not depend
on when they run. Date predicates are plain comparisons on the partition
column, which prunes the store's date folders at planning time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recspark.functions import as_of_date
from recspark.operators.distinct import distinct_estimate

HISTORY_DAYS = 7

# Folders of the all-advertiser history export.
HISTORY_BUCKETS = 1024


def advertiser_bucket(advertiser_id, buckets: int = HISTORY_BUCKETS):
    """The export folder an advertiser's history lives in."""
    col = F.col(advertiser_id) if isinstance(advertiser_id, str) else advertiser_id
    return F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int")


def lookup(store: DataFrame, advertiser: str, model: str, as_of: dt.date | str | None = None) -> DataFrame:
    """One advertiser's list under one model on ``as_of``, in rank order.

    Exact matches only (``'topctr'`` is not ``'TopCTR'``); no fallback to other
    days. A product stored at two ranks appears twice.
    """
    rows = store.where(
        (F.col("advertiser_id") == F.lit(advertiser))
        & (F.col("model") == F.lit(model))
        & (F.col("date") == as_of_date(as_of))
    )
    return rows.select("product_id", "rank").orderBy("rank")


def history(store: DataFrame, advertiser: str, as_of: dt.date | str | None = None, days: int = HISTORY_DAYS) -> DataFrame:
    """One advertiser's lists under all models from ``as_of - days`` on.

    The lower bound is inclusive and there is no upper bound: ``days + 1``
    dates up to ``as_of`` plus any later ones. Newest date first, then rank,
    then model.
    """
    rows = store.where(
        (F.col("advertiser_id") == F.lit(advertiser))
        & (F.col("date") >= F.date_sub(as_of_date(as_of), days))
    )
    return rows.select("date", "model", "product_id", "rank").orderBy(
        F.col("date").desc(), F.col("rank").asc(), F.col("model").asc()
    )


def current_lists(store: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Every advertiser's lists under every model on one day."""
    return store.where(F.col("date") == as_of_date(as_of)).select(
        "advertiser_id", "model", "product_id", "rank"
    )


def recent_lists(store: DataFrame, as_of: dt.date | str | None = None, days: int = HISTORY_DAYS) -> DataFrame:
    """Every advertiser's lists from ``as_of - days`` on: the history of all advertisers."""
    return store.where(F.col("date") >= F.date_sub(as_of_date(as_of), days)).select(
        "advertiser_id", "date", "model", "product_id", "rank"
    )


def recommendation_count(store: DataFrame) -> DataFrame:
    """Rows in the store, as one row ``total`` (0 for an empty store)."""
    return store.agg(F.count(F.lit(1)).alias("total"))


def stats_global(store: DataFrame) -> DataFrame:
    """Rows, exact distinct advertisers, exact distinct dates and latest date."""
    return store.agg(
        F.count(F.lit(1)).alias("total_recommendations"),
        F.count_distinct("advertiser_id").alias("distinct_advertisers"),
        F.count_distinct("date").alias("distinct_dates"),
        F.max("date").alias("latest_date"),
    )


def stats_by_model(store: DataFrame) -> DataFrame:
    """Rows per model, ordered by model."""
    return store.groupBy("model").agg(F.count(F.lit(1)).alias("total")).orderBy("model")


def stats(store: DataFrame) -> DataFrame:
    """The totals of :func:`stats_global` and the per-model counts in one row.

    The global totals (one row) and the per-model counts (one row per model)
    are stacked and folded by one last aggregation, so no join is needed; the
    folded array has one element per distinct model.
    """
    totals = stats_global(store).select(
        "total_recommendations",
        "distinct_advertisers",
        "distinct_dates",
        "latest_date",
        F.lit(None).cast("string").alias("model"),
        F.lit(None).cast("bigint").alias("total"),
    )
    per_model = store.groupBy("model").agg(F.count(F.lit(1)).alias("total")).select(
        F.lit(None).cast("bigint").alias("total_recommendations"),
        F.lit(None).cast("bigint").alias("distinct_advertisers"),
        F.lit(None).cast("bigint").alias("distinct_dates"),
        F.lit(None).cast("date").alias("latest_date"),
        "model",
        "total",
    )
    stacked = totals.unionByName(per_model)
    by_model = F.sort_array(
        F.collect_list(
            F.when(F.col("total_recommendations").isNull(), F.struct("model", "total"))
        )
    )
    return stacked.agg(
        F.max("total_recommendations").alias("total_recommendations"),
        F.max("distinct_advertisers").alias("distinct_advertisers"),
        F.max("distinct_dates").alias("distinct_dates"),
        F.max("latest_date").alias("latest_date"),
        by_model.alias("by_model"),
    )


def stats_approx(store: DataFrame) -> DataFrame:
    """Store totals with sketched distinct counts instead of exact ones.

    Exact distinct counts shuffle every distinct value; sketches of fixed size
    are merged instead, in one pass.
    """
    return store.agg(
        F.count(F.lit(1)).alias("total_recommendations"),
        F.max("date").alias("latest_date"),
        distinct_estimate("advertiser_id").alias("approx_distinct_advertisers"),
        distinct_estimate("date").alias("approx_distinct_dates"),
    )


def duplicate_products(store: DataFrame) -> DataFrame:
    """Products stored at more than one rank of the same list, with those ranks."""
    return (
        store.groupBy("advertiser_id", "model", "date", "product_id")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.sort_array(F.collect_list("rank")).alias("ranks"),
        )
        .where(F.col("occurrences") >= 2)
    )


def busiest_advertiser(store: DataFrame) -> str | None:
    """The advertiser with the most stored rows, ties to the smallest id."""
    row = (
        store.groupBy("advertiser_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rows").desc(), F.col("advertiser_id").asc())
        .select("advertiser_id")
        .first()
    )
    return None if row is None else row[0]


def model_overlap(store: DataFrame) -> DataFrame:
    """Per serving day and advertiser: list sizes of both models and the products they share.

    Products are compared as distinct ids per list, so an old tail that
    repeats a product counts it once.
    """
    per_list = store.select("date", "advertiser_id", "model", "product_id").distinct()
    per_product = per_list.groupBy("date", "advertiser_id", "product_id").agg(
        F.count_if(F.col("model") == F.lit("TopCTR")).alias("_ctr"),
        F.count_if(F.col("model") == F.lit("TopProduct")).alias("_views"),
    )
    return per_product.groupBy("date", "advertiser_id").agg(
        F.count_if(F.col("_ctr") > 0).alias("top_ctr_products"),
        F.count_if(F.col("_views") > 0).alias("top_product_products"),
        F.count_if((F.col("_ctr") > 0) & (F.col("_views") > 0)).alias("shared_products"),
    )


def list_changes(store: DataFrame) -> DataFrame:
    """Per list and serving day with a list the day before: products kept, added and dropped.

    Each list's distinct products are tagged with their day and the next
    day, so one aggregation per (list, product, day) compares consecutive
    days without a self-join.
    """
    products = store.select("advertiser_id", "model", "date", "product_id").distinct()
    today = products.select("advertiser_id", "model", "product_id", "date", F.lit(1).alias("_today"), F.lit(0).alias("_before"))
    carried = products.select(
        "advertiser_id", "model", "product_id", F.date_add("date", 1).alias("date"),
        F.lit(0).alias("_today"), F.lit(1).alias("_before"),
    )
    presence = today.unionByName(carried).groupBy("advertiser_id", "model", "date", "product_id").agg(
        F.max("_today").alias("_today"), F.max("_before").alias("_before")
    )
    per_day = presence.groupBy("advertiser_id", "model", "date").agg(
        F.count_if((F.col("_today") == 1) & (F.col("_before") == 1)).alias("kept"),
        F.count_if((F.col("_today") == 1) & (F.col("_before") == 0)).alias("added"),
        F.count_if((F.col("_today") == 0) & (F.col("_before") == 1)).alias("dropped"),
        F.max("_today").alias("_has_today"),
        F.max("_before").alias("_had_before"),
    )
    return per_day.where((F.col("_has_today") == 1) & (F.col("_had_before") == 1)).select(
        "advertiser_id", "model", "date", "kept", "added", "dropped"
    )


def lists_per_day(store: DataFrame) -> DataFrame:
    """Per serving day and model: stored rows and advertisers with a list."""
    return store.groupBy("date", "model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("advertiser_id").alias("advertisers"),
    )


def stats_json(store: DataFrame) -> DataFrame:
    """The :func:`stats` record as one JSON text column ``stats``, ready for an HTTP response."""
    record = stats(store)
    return record.select(F.to_json(F.struct(*record.columns)).alias("stats"))


def history_intervals(store: DataFrame) -> DataFrame:
    """The store as periods in which a slot held one product, a row for each.

    A period ends where the slot has another product, or none, on the next
    calendar day. ``valid_from`` and ``valid_to`` are both inclusive. Repeated
    rows change nothing.
    """
    held = ["advertiser_id", "model", "rank", "product_id"]
    # Within a run of days without a gap, the date less its number stays the same.
    number = F.dense_rank().over(Window.partitionBy(*held).orderBy("date"))
    runs = store.withColumn("_run", F.date_sub("date", number)).groupBy(*held, "_run")
    periods = runs.agg(F.min("date").alias("valid_from"), F.max("date").alias("valid_to"))
    days = (F.date_diff("valid_to", "valid_from") + 1).cast("long").alias("days")
    return periods.select("advertiser_id", "model", "rank", "valid_from", "valid_to", "product_id", days)


def lists_on(intervals: DataFrame, day: dt.date) -> DataFrame:
    """The lists of one day, from the periods that :func:`history_intervals` gives."""
    return intervals.where(F.lit(day).between(F.col("valid_from"), F.col("valid_to"))).select(
        "advertiser_id", "model", "product_id", "rank", F.lit(day).alias("date")
    )
