"""Landed CSV files, the daily plan's failure modes, JDBC splitting, the generator
and the incremental refresh, on small made-up inputs."""

import datetime as dt
import functools
import glob
import os

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.operators.quality import header_problems
from recspark.schemas import LANDED_FILES_SCHEMA
from recspark.sources.jdbc import date_range_predicates, merge_statement
from recspark.sources.landed import MissingLogFolderError, land_logs, read_landed_files, read_log_folders, without_quarantined
from tests import builders as b


def write_file(root, rel, text, when=None):
    target = os.path.join(root, rel)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "w") as f:
        f.write(text)
    if when is not None:
        ts = when.replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(target, (ts, ts))


def manifest(spark, entries):
    rows = [
        (rel, log, dt.date.fromisoformat(rel.split("date=")[1][:10]), when, header)
        for rel, log, when, header in entries
    ]
    return spark.createDataFrame(rows, LANDED_FILES_SCHEMA)


T0 = dt.datetime(2026, 5, 3, 1, 0)


def test_land_and_read_back_keeps_text_exactly(spark, scratch):
    rows = b.views(spark, [("A", "007", 1), ("A", "NA", 1), ("A ", "p1 ", 2), ("A", "x" * 300, 1), ("A", None, 1)])
    header = land_logs(rows, scratch, "product_views")
    back = read_log_folders(spark, scratch, "product_views", header=header)
    got = sorted((r["advertiser_id"], r["product_id"] or "<null>") for r in back.collect())
    want = sorted((r["advertiser_id"], r["product_id"] or "<null>") for r in rows.collect())
    assert got == want
    days = {r[0] for r in back.select(F.regexp_extract("file_path", r"date=([0-9-]+)/", 1)).collect()}
    assert days == {"2026-05-02"}


def test_line_breaks_and_empty_ids_survive_landing(spark, scratch):
    # Ids made up for the test.
    ids = ["", None, "a\nb", "a\r\nb", "\r", 'say "x", y', "\\", '"', "#p", " ", "\\N"]
    rows = b.views(spark, [("A", product, 1) for product in ids])
    header = land_logs(rows, scratch, "product_views")
    back = read_log_folders(spark, scratch, "product_views", header=header)
    assert sorted(map(repr, (r["product_id"] for r in back.collect()))) == sorted(map(repr, ids))


def test_small_days_are_one_file_each(spark, scratch):
    days = [b.views(spark, [("A", f"p{k}", 3) for k in range(5)], day=f"2026-05-{day:02}") for day in range(1, 13)]
    rows = functools.reduce(DataFrame.unionByName, days).repartition(8)
    land_logs(rows, scratch, "product_views")
    assert len(glob.glob(f"{scratch}/raw/product_views/date=*/*.csv")) == 12


def test_a_file_listed_without_header_is_read_by_its_own(spark, scratch):
    # Made-up landed files: the manifest lacks their headers; one is empty.
    write_file(scratch, "raw/product_views/date=2026-05-02/a.csv", "product_id,advertiser_id,date\np1,A,2026-05-02\n")
    write_file(scratch, "raw/product_views/date=2026-05-02/b.csv", "")
    m = manifest(spark, [(f"raw/product_views/date=2026-05-02/{name}.csv", "product_views", T0, None) for name in "ab"])
    assert [(r["advertiser_id"], r["product_id"]) for r in read_landed_files(spark, scratch, m, "product_views").collect()] == [("A", "p1")]


def test_quarantined_files_are_left_out_when_asked(spark, scratch):
    # Made-up landed files: the second has a column that the log doesn't declare.
    headers = {"a": "advertiser_id,product_id,date", "b": "advertiser_id,product_id,extra"}
    for name, header in headers.items():
        write_file(scratch, f"raw/product_views/date=2026-05-02/{name}.csv", f"{header}\nA,{name},\n")
    m = manifest(spark, [(f"raw/product_views/date=2026-05-02/{name}.csv", "product_views", T0, header) for name, header in headers.items()])
    header_problems(m).write.parquet(f"{scratch}/quarantine")
    products = lambda listed: sorted(r["product_id"] for r in read_landed_files(spark, scratch, listed, "product_views").collect())
    assert products(m) == ["a", "b"] and products(without_quarantined(m, f"{scratch}/quarantine")) == ["a"]


def test_landing_replaces_only_days_written(spark, scratch):
    land_logs(b.views(spark, [("A", "p1", 2)], day="2026-05-01"), scratch, "product_views")
    land_logs(b.views(spark, [("A", "p2", 1)], day="2026-05-02"), scratch, "product_views")
    land_logs(b.views(spark, [("A", "p3", 1)], day="2026-05-02"), scratch, "product_views")
    back = read_log_folders(spark, scratch, "product_views", header=["advertiser_id", "product_id"])
    assert sorted(r["product_id"] for r in back.collect()) == ["p1", "p1", "p3"]


def test_headers_bind_by_name(spark, scratch):
    # Made-up landed files: one reordered header, one without the date field.
    write_file(scratch, "raw/ads_views/date=2026-05-02/a.csv",
               "product_id,advertiser_id,type,date\np1,A,impression,1999-01-01\np1,A,click,\n")
    write_file(scratch, "raw/ads_views/date=2026-05-02/b.csv", "advertiser_id,product_id,type\nB,p2,impression\n")
    m = manifest(spark, [
        ("raw/ads_views/date=2026-05-02/a.csv", "ads_views", T0, "product_id,advertiser_id,type,date"),
        ("raw/ads_views/date=2026-05-02/b.csv", "ads_views", T0, "advertiser_id,product_id,type"),
    ])
    rows = read_landed_files(spark, scratch, m, "ads_views", [dt.date(2026, 5, 2)])
    got = sorted((r["advertiser_id"], r["product_id"], r["type"], r["date"], r["file_path"]) for r in rows.collect())
    assert got == [
        ("A", "p1", "click", None, "raw/ads_views/date=2026-05-02/a.csv"),
        ("A", "p1", "impression", dt.date(1999, 1, 1), "raw/ads_views/date=2026-05-02/a.csv"),
        ("B", "p2", "impression", None, "raw/ads_views/date=2026-05-02/b.csv"),
    ]
    with pytest.raises(MissingLogFolderError):
        read_landed_files(spark, scratch, m, "ads_views", [dt.date(2026, 5, 3)])


def _worked_files(spark, root, ads_header_only=False):
    ads_lines = ["advertiser_id,product_id,type,date"]
    if not ads_header_only:
        for adv, product, kind, n in b.WORKED_ADS:
            ads_lines += [f"{adv},{product or ''},{kind},2026-05-02"] * n
    view_lines = ["advertiser_id,product_id,date"]
    for adv, product, n in b.WORKED_VIEWS:
        view_lines += [f"{adv},{product or ''},2026-05-02"] * n
    write_file(root, "raw/ads_views/date=2026-05-02/data.csv", "\n".join(ads_lines) + "\n", T0)
    write_file(root, "raw/product_views/date=2026-05-02/data.csv", "\n".join(view_lines) + "\n", T0)
    return manifest(spark, [
        ("raw/ads_views/date=2026-05-02/data.csv", "ads_views", T0, "advertiser_id,product_id,type,date"),
        ("raw/product_views/date=2026-05-02/data.csv", "product_views", T0, "advertiser_id,product_id,date"),
    ])


def test_a_line_with_many_fields_keeps_its_first_ones(spark, scratch):
    rel = "raw/product_views/date=2026-05-02/a.csv"
    write_file(scratch, rel, "advertiser_id,product_id\nA,p" + ",x" * 400 + "\nB,q\n")
    m = manifest(spark, [(rel, "product_views", T0, "advertiser_id,product_id")])
    rows = read_landed_files(spark, scratch, m, "product_views").select("advertiser_id", "product_id").collect()
    assert sorted(map(tuple, rows)) == [("A", "p"), ("B", "q")]


def test_jdbc_date_ranges_cover_every_row_once(spark):
    clauses = date_range_predicates(dt.date(2025, 10, 1), dt.date(2025, 11, 15), 7)
    days = [dt.date(2025, 9, 1) + dt.timedelta(days=i) for i in range(120)]
    df = spark.createDataFrame([(d,) for d in days] + [(None,)], "date DATE")
    total = 0
    for clause in clauses:
        total += df.where(clause.replace('"date"', "`date`")).count()
    assert total == len(days) + 1
    assert "MERGE INTO recs t USING stage s" in merge_statement("recs", "stage")
