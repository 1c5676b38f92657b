"""The models on a hand-worked day and on edge cases."""

import datetime as dt
import random

from pyspark.sql import functions as F

from recspark.operators.active import active_advertisers, keep_active
from recspark.operators.events import ctr_scores, pivot_ad_events
from recspark.operators.ranking import global_position
from tests import builders as b

SERVING = dt.date(2026, 5, 3)


def lists_of(df):
    out = {}
    for r in df.orderBy("model", "advertiser_id", "rank").collect():
        out.setdefault((r["model"], r["advertiser_id"]), []).append(r["product_id"])
    return out


def test_active_filter_keeps_rows_once_per_event(spark):
    adv = b.advertisers(spark, b.WORKED_ADVERTISERS)
    assert keep_active(b.ads(spark, b.WORKED_ADS), adv).count() == 38
    assert keep_active(b.views(spark, b.WORKED_VIEWS), adv).count() == 21
    assert sorted(r[0] for r in active_advertisers(adv).collect()) == ["A", "B", "D"]


def test_ctr_exceeds_one_and_ignores_other_types(spark):
    adv = b.advertisers(spark, ["A"])
    scores = {r["product_id"]: r for r in ctr_scores(keep_active(b.ads(spark, b.WORKED_ADS), adv)).collect()}
    assert scores["p2"]["ctr"] == 2.0
    assert scores["p9"]["click"] == 1 and scores["p9"]["impression"] == 4
    assert "p3" not in scores and "p5" not in scores
    pivot = {r["product_id"]: (r["impression"], r["click"]) for r in pivot_ad_events(b.ads(spark, b.WORKED_ADS)).where("advertiser_id = 'A'").collect()}
    assert pivot["p5"] == (0, 0)
    assert None not in pivot


def test_global_position_matches_a_single_sort(spark):
    adv = b.advertisers(spark, ["A", "B"])
    counts = [(a, f"p{i}", "impression", 1 + (i * 7) % 5) for a in "AB" for i in range(30)]
    counts += [(a, f"p{i}", "click", i % 3) for a in "AB" for i in range(30) if i % 3]
    scores = ctr_scores(keep_active(b.ads(spark, counts), adv))
    placed = global_position(scores, [F.col("date"), F.col("advertiser_id"), F.col("ctr").desc(), F.col("product_id").asc()])
    got = [(r["advertiser_id"], r["product_id"]) for r in placed.orderBy("position").collect()]
    want = [(r["advertiser_id"], r["product_id"]) for r in scores.orderBy("date", "advertiser_id", F.col("ctr").desc(), "product_id").collect()]
    assert got == want
    assert [r["position"] for r in placed.orderBy("position").collect()] == list(range(1, len(want) + 1))
