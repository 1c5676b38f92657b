"""Input checks: landed-file headers, missing or empty log days, late files,
changed days, per-day data quality, stored lists that drift from the logs and
advertisers left without a list."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recspark.functions import folder_day, serving_day, utc_instant
from recspark.schemas import (
    ADS_VIEWS,
    CLICK,
    IMPRESSION,
    LOG_COLUMNS,
    LOGS,
    PRODUCT_VIEWS,
    SLOT_KEY,
    TOP_CTR,
    TOP_PRODUCT,
)

# Hour (UTC) of the serving day at which the daily job reads the previous day's logs.
DAILY_RUN_HOUR_UTC = 3


def _declared_header(log: Column) -> Column:
    """The declared column names of a log, as an array (null for an unknown log)."""
    expr = None
    for name in LOGS:
        names = F.array(*[F.lit(c) for c in LOG_COLUMNS[name]])
        expr = F.when(log == name, names) if expr is None else expr.when(log == name, names)
    return expr


def header_problems(landed: DataFrame) -> DataFrame:
    """Landed files whose header differs from their log's declared columns.

    ``reordered``: the same names in another order. ``missing_columns``: some
    declared name absent and nothing else present (also a missing header).
    ``unexpected_columns``: anything else. Names compare exactly.
    """
    declared = _declared_header(F.col("log"))
    names = F.split(F.col("header"), ",")
    problem = (
        F.when(F.col("header").isNull(), F.lit("missing_columns"))
        .when(names == declared, F.lit(None))
        .when(F.array_sort(names) == F.array_sort(declared), F.lit("reordered"))
        .when(
            (F.size(F.array_except(declared, names)) > 0)
            & (F.size(F.array_except(names, declared)) == 0),
            F.lit("missing_columns"),
        )
        .otherwise(F.lit("unexpected_columns"))
    )
    return (
        landed.select("file_path", "log", "folder_date", "header", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def log_rows_per_folder(ads: DataFrame, views: DataFrame) -> DataFrame:
    """Rows per log and folder day: ``(log, log_date, rows)``."""
    def per_day(df: DataFrame, log: str) -> DataFrame:
        return (
            df.select(folder_day("file_path").alias("log_date"))
            .groupBy("log_date")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(log).alias("log"), "log_date", "rows")
        )

    return per_day(ads, ADS_VIEWS).unionByName(per_day(views, PRODUCT_VIEWS))


def missing_log_days(landed: DataFrame, ads: DataFrame, views: DataFrame) -> DataFrame:
    """Serving days whose log day has no folder (``missing``) or no rows (``empty``).

    Log days run over every calendar day from the first to the last landed
    folder, so a day nothing landed for shows up too.
    """
    calendar = landed.agg(
        F.min("folder_date").alias("first"), F.max("folder_date").alias("last")
    ).select(F.explode(F.sequence("first", "last")).alias("log_date"))
    logs = F.array(*[F.lit(name) for name in LOGS])
    day_logs = calendar.select("log_date", F.explode(logs).alias("log"))
    files = (
        landed.groupBy(F.col("log"), F.col("folder_date").alias("log_date"))
        .agg(F.count(F.lit(1)).alias("files"))
    )
    rows = log_rows_per_folder(ads, views)
    joined = day_logs.join(files, ["log", "log_date"], "left").join(rows, ["log", "log_date"], "left")
    problem = F.when(F.col("files").isNull(), F.lit("missing")).when(
        F.col("rows").isNull(), F.lit("empty")
    )
    return joined.select(
        serving_day("log_date").alias("date"), "log", problem.alias("problem")
    ).where(F.col("problem").isNotNull())


def run_deadline(folder_date: Column) -> Column:
    """03:00 UTC on the serving day of a folder: when the daily job reads it."""
    day = serving_day(folder_date)
    return F.make_timestamp(
        F.year(day), F.month(day), F.dayofmonth(day),
        F.lit(DAILY_RUN_HOUR_UTC), F.lit(0), F.lit(0), F.lit("UTC"),
    )


def late_files(landed: DataFrame) -> DataFrame:
    """Files that landed after the daily run of their serving day, and by how much."""
    deadline = run_deadline(F.col("folder_date"))
    late_micros = F.unix_micros(F.col("file_time")) - F.unix_micros(deadline)
    return landed.where(late_micros > 0).select(
        "file_path", "log", "folder_date", "file_time",
        (late_micros / F.lit(3_600_000_000.0)).alias("hours_late"),
    )


def changed_serving_days(landed: DataFrame, since: dt.datetime | str) -> DataFrame:
    """Serving days with files that landed strictly after ``since`` (UTC)."""
    return (
        landed.where(F.col("file_time") > utc_instant(since))
        .groupBy(serving_day("folder_date").alias("date"))
        .agg(F.count(F.lit(1)).alias("new_files"))
    )


def log_quality(ads: DataFrame, views: DataFrame) -> DataFrame:
    """Per log and folder day: rows, and how many the jobs drop, ignore or re-date.

    Each condition is counted on its own, so one row can count several times.
    """
    known_type = F.col("type").isin(IMPRESSION, CLICK)

    def shape(df: DataFrame, log: str, other_type: Column) -> DataFrame:
        return df.select(
            F.lit(log).alias("log"),
            folder_day("file_path").alias("log_date"),
            "advertiser_id",
            "product_id",
            other_type.alias("_other_type"),
            F.col("date").alias("_in_file_date"),
        )

    rows = shape(ads, ADS_VIEWS, F.coalesce(~known_type, F.lit(True))).unionByName(
        shape(views, PRODUCT_VIEWS, F.lit(False))
    )
    return rows.groupBy("log", "log_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("advertiser_id").isNull()).alias("null_advertiser"),
        F.count_if(F.col("product_id").isNull()).alias("null_product"),
        F.count_if("_other_type").alias("other_type"),
        F.count_if(F.col("_in_file_date").isNull()).alias("date_missing"),
        F.count_if(
            F.col("_in_file_date").isNotNull() & (F.col("_in_file_date") != F.col("log_date"))
        ).alias("date_mismatch"),
    )


def runnable_serving_days(landed: DataFrame) -> DataFrame:
    """Serving days whose log day has at least one landed file of each log."""
    per_day = landed.groupBy("folder_date").agg(
        F.count_if(F.col("log") == ADS_VIEWS).alias("_ads_files"),
        F.count_if(F.col("log") == PRODUCT_VIEWS).alias("_view_files"),
    )
    return per_day.where((F.col("_ads_files") > 0) & (F.col("_view_files") > 0)).select(
        serving_day("folder_date").alias("date")
    )


def reconcile(stored: DataFrame, computed: DataFrame, dates: DataFrame) -> DataFrame:
    """Slots where stored and computed lists differ, on the given dates only.

    ``dates`` is a one-column ``date`` DataFrame of days both sides cover
    (one row per day, so it is broadcast). A slot missing on one side shows
    a null product there.
    """
    day_set = F.broadcast(dates.select("date").distinct())
    s = stored.join(day_set, "date", "left_semi").select(
        *SLOT_KEY, F.col("product_id").alias("stored_product")
    )
    c = computed.join(day_set, "date", "left_semi").select(
        *SLOT_KEY, F.col("product_id").alias("computed_product")
    )
    both = s.join(c, list(SLOT_KEY), "full_outer")
    return both.where(
        ~F.equal_null(F.col("stored_product"), F.col("computed_product"))
    ).select("advertiser_id", "model", "date", "rank", "stored_product", "computed_product")


def advertisers_without_lists(
    active: DataFrame, ads: DataFrame, views: DataFrame, serving_days: Sequence[dt.date]
) -> DataFrame:
    """(serving day, active advertiser, model) where the model has no candidate.

    ``ads`` and ``views`` are rows of active advertisers with a ``date``
    holding the serving day. Each advertiser's days with candidates are
    gathered into a set (at most one entry per day) and subtracted from the
    day list, so no advertiser-by-day grid is ever built.
    """
    days = F.array(*[F.lit(d) for d in sorted(set(serving_days))])
    ctr_days = ads.where(F.col("product_id").isNotNull() & (F.col("type") == IMPRESSION)).select(
        "advertiser_id", F.lit(TOP_CTR).alias("model"), "date"
    )
    view_days = views.where(F.col("product_id").isNotNull()).select(
        "advertiser_id", F.lit(TOP_PRODUCT).alias("model"), "date"
    )
    with_lists = (
        ctr_days.unionByName(view_days)
        .groupBy("advertiser_id", "model")
        .agg(F.collect_set("date").alias("_days"))
    )
    models = F.array(F.lit(TOP_CTR), F.lit(TOP_PRODUCT))
    grid = active.select("advertiser_id", F.explode(models).alias("model"))
    missing = grid.join(with_lists, ["advertiser_id", "model"], "left").select(
        "advertiser_id",
        "model",
        F.explode(
            F.array_except(days, F.coalesce(F.col("_days"), F.array().cast("array<date>")))
        ).alias("date"),
    )
    return missing.select("date", "advertiser_id", "model")
