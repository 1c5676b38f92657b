"""Input-quality reports on small made-up listings and logs."""

import datetime as dt

from recspark.operators import quality
from recspark.schemas import LANDED_FILES_SCHEMA
from tests import builders as b


def listing(spark, rows):
    return spark.createDataFrame(
        [(p, log, dt.date.fromisoformat(day), t, h) for p, log, day, t, h in rows], LANDED_FILES_SCHEMA
    )


def test_header_problem_kinds(spark):
    t = dt.datetime(2026, 5, 3, 1)
    files = listing(spark, [
        ("a", "ads_views", "2026-05-02", t, "advertiser_id,product_id,type,date"),
        ("b", "ads_views", "2026-05-02", t, "product_id,advertiser_id,type,date"),
        ("c", "ads_views", "2026-05-02", t, "advertiser_id,product_id,type"),
        ("d", "ads_views", "2026-05-02", t, "advertiser_id,product_id,kind,date"),
        ("e", "product_views", "2026-05-02", t, None),
        ("f", "product_views", "2026-05-02", t, "advertiser_id,product_id,date,extra"),
        ("g", "product_views", "2026-05-02", t, "Advertiser_id,product_id,date"),
    ])
    got = {r["file_path"]: r["problem"] for r in quality.header_problems(files).collect()}
    assert got == {
        "b": "reordered",
        "c": "missing_columns",
        "d": "unexpected_columns",
        "e": "missing_columns",
        "f": "unexpected_columns",
        "g": "unexpected_columns",
    }


def test_late_files_use_the_3am_deadline_of_the_serving_day(spark):
    files = listing(spark, [
        ("on_time", "ads_views", "2026-05-02", dt.datetime(2026, 5, 3, 3, 0, 0), "h"),
        ("late", "ads_views", "2026-05-02", dt.datetime(2026, 5, 3, 4, 30, 0), "h"),
        ("leap", "ads_views", "2024-02-28", dt.datetime(2024, 2, 29, 3, 0, 1), "h"),
    ])
    got = {r["file_path"]: r["hours_late"] for r in quality.late_files(files).collect()}
    assert set(got) == {"late", "leap"}
    assert got["late"] == 1.5
    assert abs(got["leap"] - 1 / 3600) < 1e-9


def test_missing_and_empty_days_cover_the_whole_calendar(spark):
    t = dt.datetime(2026, 5, 3, 1)
    files = listing(spark, [
        ("raw/ads_views/date=2026-05-01/a.csv", "ads_views", "2026-05-01", t, "h"),
        ("raw/product_views/date=2026-05-01/a.csv", "product_views", "2026-05-01", t, "h"),
        ("raw/ads_views/date=2026-05-03/a.csv", "ads_views", "2026-05-03", t, "h"),
        ("raw/product_views/date=2026-05-03/a.csv", "product_views", "2026-05-03", t, "h"),
    ])
    ads = b.ads(spark, [("A", "p1", "impression", 1)], day="2026-05-01")
    views = b.views(spark, [("A", "p1", 1)], day="2026-05-01").unionByName(
        b.views(spark, [("A", "p1", 1)], day="2026-05-03")
    )
    got = sorted((str(r["date"]), r["log"], r["problem"]) for r in quality.missing_log_days(files, ads, views).collect())
    assert got == [
        ("2026-05-03", "ads_views", "missing"),
        ("2026-05-03", "product_views", "missing"),
        ("2026-05-04", "ads_views", "empty"),
    ]


def test_log_quality_counts_each_condition(spark):
    ads = b.ads(spark, [("A", "p1", "impression", 2), (None, "p1", "Click", 1), ("A", None, None, 1)])
    views = b.views(spark, [("A", "p1", 3)])
    rows = {r["log"]: r for r in quality.log_quality(ads, views).collect()}
    a = rows["ads_views"]
    assert (a["rows"], a["null_advertiser"], a["null_product"], a["other_type"], a["date_missing"], a["date_mismatch"]) == (4, 1, 1, 2, 0, 0)
    v = rows["product_views"]
    assert (v["rows"], v["other_type"]) == (3, 0)
