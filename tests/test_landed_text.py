"""Text with line breaks, quotes and empty fields through landed files, runs, streams and stages; made up for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from recspark.functions import folder_day
from recspark.sources.landed import _gather_days, _pack_days, read_serving_rows
from tests import builders as b
from tests.test_files_and_plans import T0, manifest, write_file

ODD_IDS = ["", "a\nb", "a\r\nb", '"', 'say "x", y', "\\", "#p", " ", "\\N", "p1"]


def test_serving_rows_take_the_day_from_the_folder_and_columns_from_the_header(spark, scratch):
    files = {
        "raw/ads_views/date=2026-05-02/a.csv": "date,type,product_id,advertiser_id",
        "raw/ads_views/date=2026-05-31/b.csv": "product_id,advertiser_id",
        "raw/old/ads_views/date=2026-05-02/c.csv": "advertiser_id,product_id,type,date,date",
    }
    for (path, header), line in zip(files.items(), ("2020-01-01,click,p,A", "q,B", "C,,hover,x,y")):
        write_file(scratch, path, f"{header}\n{line}\n", T0)
    rows = read_serving_rows(spark, scratch, "ads_views", list(files.items()))
    assert "file_path" not in rows.columns
    found = {(row.advertiser_id, row.product_id, row.type, row.date.isoformat()) for row in rows.collect()}
    assert found == {("A", "p", "click", "2026-05-03"), ("B", "q", None, "2026-06-01"), ("C", None, "hover", "2026-05-03")}


def test_a_folder_day_is_a_whole_date_read_without_a_date_format(spark):
    days = ["2025-10-06", "2025-02-30", "2025-10-6 ", "2025-10-6T", "2025/10/06", "2025-10-061", "x025-10-06"]
    frame = spark.createDataFrame([(f"raw/ads_views/date={day}/x.csv",) for day in days], "file_path string").select(folder_day("file_path"))
    assert [row[0] for row in frame.collect()] == [dt.date(2025, 10, 6)] + [None] * 6
    assert "gettimestamp" not in frame._jdf.queryExecution().optimizedPlan().toString()


def test_rows_move_to_their_day_in_a_part_of_their_size(spark):
    day = F.when(F.col("id") % 3 > 0, F.date_add(F.lit("2026-05-01").cast("date"), (F.col("id") % 3).cast("int")))
    text = F.when(F.col("id") % 5 > 0, F.format_string("product %020d ", F.col("id") % 7)).when(F.col("id") % 2 > 0, "")
    rows = spark.range(20_000).select(text.alias("product_id"), day.alias("date"))
    moved = rows.mapInArrow(_pack_days, "date date, piece binary")
    assert moved.agg(F.sum(F.length("piece"))).first()[0] * 4 < rows.agg(F.sum(F.length("product_id"))).first()[0]
    count = lambda df: {(r.product_id, r.date): r["count"] for r in df.groupBy("product_id", "date").count().collect()}
    assert count(_gather_days(rows)) == count(rows)
