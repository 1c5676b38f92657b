"""Small made-up inputs for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from recspark.schemas import ADS_VIEWS_SCHEMA, ADVERTISERS_SCHEMA, PRODUCT_VIEWS_SCHEMA, STORE_SCHEMA

TS = dt.datetime(2026, 5, 3, 1, 0, 0)


def path(log: str, day: str, name: str = "data.csv") -> str:
    return f"raw/{log}/date={day}/{name}"


def advertisers(spark: SparkSession, ids) -> DataFrame:
    return spark.createDataFrame([(i,) for i in ids], ADVERTISERS_SCHEMA)


def ads(spark: SparkSession, counts, day: str = "2026-05-02") -> DataFrame:
    """``counts``: (advertiser, product, type, n) -> n identical event rows."""
    rows = []
    for adv, product, kind, n in counts:
        rows += [(adv, product, kind, dt.date.fromisoformat(day), path("ads_views", day), TS)] * n
    return spark.createDataFrame(rows, ADS_VIEWS_SCHEMA)


def views(spark: SparkSession, counts, day: str = "2026-05-02") -> DataFrame:
    rows = []
    for adv, product, n in counts:
        rows += [(adv, product, dt.date.fromisoformat(day), path("product_views", day), TS)] * n
    return spark.createDataFrame(rows, PRODUCT_VIEWS_SCHEMA)


def store_rows(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(
        [(a, m, p, r, dt.date.fromisoformat(d)) for a, m, p, r, d in rows], STORE_SCHEMA
    )


# The hand-worked day: log day 2026-05-02, serving day 2026-05-03.
# A is listed twice, C is inactive, D has no events.
WORKED_ADVERTISERS = ["A", "A", "B", "D"]
WORKED_ADS = [
    ("A", "p1", "impression", 4), ("A", "p1", "click", 1),
    ("A", "p10", "impression", 8), ("A", "p10", "click", 2),
    ("A", "p9", "impression", 4), ("A", "p9", "click", 1), ("A", "p9", "hover", 1),
    ("A", "p2", "impression", 1), ("A", "p2", "click", 2),
    ("A", "p3", "click", 3),
    ("A", "p4", "impression", 5),
    ("A", "p5", "hover", 2),
    ("A", None, "impression", 1), ("A", None, "click", 1),
    ("B", "p1", "impression", 2),
    ("C", "p1", "impression", 1), ("C", "p1", "click", 1),
]
WORKED_VIEWS = [
    ("A", "p1", 3), ("A", "p2", 3), ("A", "p3", 5), ("A", None, 9),
    ("B", "p7", 1), ("C", "p1", 4),
]
