"""The active-advertiser list and the filter that keeps only their log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def active_advertisers(advertisers: DataFrame) -> DataFrame:
    """Distinct non-null ids of the active list, exactly as written.

    Ids are compared as text: case and trailing spaces count, so ``'ABC'`` and
    ``'ABC '`` are two ids and a lower-cased copy matches no log row.
    """
    return (
        advertisers.select("advertiser_id")
        .where(F.col("advertiser_id").isNotNull())
        .distinct()
    )


def keep_active(log: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Rows of a log whose advertiser is on the active list.

    A left semi-join: a repeated list entry never repeats a log row, null ids
    never match, and every column of the log is kept as it is. The list is a
    dimension (one row per advertiser), so Spark broadcasts it when its
    measured size is under ``spark.sql.autoBroadcastJoinThreshold`` -- AQE
    re-checks that at run time -- and falls back to a sort-merge semi-join
    (with skew splitting) when it is not.
    """
    active = advertisers.select(F.col("advertiser_id").alias("_active_id")).where(
        F.col("_active_id").isNotNull()
    )
    return log.join(active, log["advertiser_id"] == active["_active_id"], "left_semi")
