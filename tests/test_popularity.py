"""View scores, trailing lists and traffic breaks, on traffic made up for the tests."""

import datetime as dt
import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from recspark.operators.breaks import split_days, traffic_breaks
from recspark.operators.popularity import SUMMARY, rank_scores, store_summaries, summarize_views, trailing_lists, update_scores
from recspark.operators.serving import history_intervals, lists_on
from tests import builders

FIRST = dt.date(2026, 5, 1)


def many_views(spark, counts):
    """``counts``: (advertiser, product, day number, n) -> n view rows."""
    frame = spark.createDataFrame(counts, "advertiser_id string, product_id string, day int, n int").where("n > 0")
    path = F.format_string("raw/product_views/date=%s/x.csv", F.date_add(F.lit(FIRST), "day").cast("string"))
    return frame.withColumn("copy", F.explode(F.sequence(F.lit(1), "n"))).select("advertiser_id", "product_id", path.alias("file_path"))


def test_scores_updated_day_by_day_equal_one_sum(spark, scratch):
    made = np.random.default_rng(1)
    counts = [("A", f"p{k}", day, int(made.integers(0, 4))) for k in range(12) for day in range(9) if day != 5]
    views, advertisers = many_views(spark, counts), builders.advertisers(spark, ["A", "B"])
    for day in (1, 2, 3, 4, 5, 7, 9):  # the job didn't run each day, and one day has no log
        got = rank_scores(update_scores(spark, views, advertisers, f"{scratch}/scores", FIRST + dt.timedelta(days=day))).collect()
        want = Counter()
        for _, product, at, n in counts:
            if at < day and n:
                want[product] += n * 0.5 ** ((day - 1 - at) / 7)
        ordered = sorted((-round(score, 9), product) for product, score in want.items())
        assert [(row.product_id, row["rank"]) for row in sorted(got, key=lambda r: r["rank"])] == [(p, k + 1) for k, (_, p) in enumerate(ordered)]
        assert all(math.isclose(row.score, want[row.product_id], abs_tol=2e-9) for row in got)


def test_updates_read_new_log_days_only(spark, scratch):
    views, advertisers = many_views(spark, [("A", "old", 0, 8), ("A", "new", 1, 1)]), builders.advertisers(spark, ["A"])
    update_scores(spark, views, advertisers, f"{scratch}/scores", FIRST + dt.timedelta(days=1))
    left = views.where("product_id = 'new'")  # the older log is gone
    got = update_scores(spark, left, advertisers, f"{scratch}/scores", FIRST + dt.timedelta(days=2)).collect()
    assert {row.product_id for row in got} == {"old", "new"}


def test_trailing_lists_stay_within_their_error(spark, scratch):
    made = np.random.default_rng(2)
    counts = [("A", f"p{k:03}", day, int(made.poisson(300 / (k + 1)))) for k in range(300) for day in range(6)]
    counts += [("A", f"rare{day}-{k}", day, 1) for day in range(6) for k in range(1_500)] + [("B", "p", 2, 3), ("B", "q", 4, 3)]
    counts += [("W", f"p{k:05}", 0, 1) for k in range(4_100)]  # nothing stands out
    store_summaries(summarize_views(many_views(spark, counts), builders.advertisers(spark, ["A", "B", "W"]), precision=200), f"{scratch}/summaries")
    summaries = spark.read.schema(SUMMARY).parquet(f"{scratch}/summaries")
    assert summaries.agg(F.max(F.size("top"))).first()[0] <= 220
    lists = {}
    for row in trailing_lists(summaries, days=3).collect():
        lists.setdefault((row.advertiser_id, (row.date - FIRST).days), []).append(row)
    assert set(lists) == {("A", d) for d in range(1, 7)} | {("B", d) for d in range(3, 7)} | {("W", d) for d in range(1, 4)}
    for (advertiser, day), rows in lists.items():
        true = Counter()
        for owner, product, at, n in counts:
            if owner == advertiser and day - 3 <= at < day:
                true[product] += n
        true = +true
        total, listed = sum(true.values()), {row.product_id for row in rows}
        error, least = total / 200, sorted(true.values())[-min(20, len(true))]
        assert {row.total_views for row in rows} == {total} and len(rows) == len(listed) == min(20, len(true))
        assert all(0 <= true[row.product_id] - row.views <= error for row in rows)
        assert all(product in listed for product, n in true.items() if n > least + 2 * error)
        assert all(true[product] >= least - 2 * error for product in listed)


def test_splits_are_the_best_of_all():
    made = np.random.default_rng(3)
    for _ in range(60):
        n = int(made.integers(1, 9))
        totals = made.integers(1, 60, n)
        events = made.binomial(totals, np.where(np.arange(n) < made.integers(0, n + 1), *made.choice([0.0, 0.1, 0.5, 1.0], 2)))
        best = None
        for k in range(n):
            for cuts in combinations(range(1, n), k):
                starts, value = [0, *cuts], 0.0
                for first, end in zip(starts, [*cuts, n]):
                    own = events[first:end].sum()
                    value += (2 * own * math.log(own / totals[first:end].sum()) if own else 0) - 3
                key = (-round(value, 9), len(starts), starts)
                best = key if best is None or key < best else best
        assert split_days(events, totals, 3.0) == best[2]


def test_a_stopped_campaign_is_a_break(spark):
    counts = [("A", "p", day, 40 if day < 6 else 0) for day in range(12)] + [("B", "p", day, 60 + day % 3) for day in range(12)]
    rows = traffic_breaks(builders.ads(spark, []), many_views(spark, counts), builders.advertisers(spark, ["A", "B", "C"])).collect()
    got = {(row.advertiser_id, (row.start_date - FIRST).days): row for row in rows}
    assert set(got) == {("A", 0), ("A", 6), ("B", 0), ("B", 6), ("C", 0)} and {row.log for row in rows} == {"product_views"}
    assert got["A", 6].change == 0 and got["A", 0].change is None and got["B", 6].change > 1.5 and got["C", 0].share == 0


def test_intervals_give_back_every_day(spark):
    rows = [("A", "m", "p", 1, f"2026-05-{day:02}") for day in (1, 2, 3, 5, 6)] + [("A", "m", "p ", 1, "2026-05-04"), ("A", "m", "p", 2, "2026-05-04")]
    store = builders.store_rows(spark, rows)
    intervals = history_intervals(store.unionByName(store)).cache()
    assert sorted((r["rank"], r.valid_from.day, r.valid_to.day, r.product_id, r.days) for r in intervals.collect()) == [
        (1, 1, 3, "p", 3), (1, 4, 4, "p ", 1), (1, 5, 6, "p", 2), (2, 4, 4, "p", 1),
    ]
    back = [row for day in range(1, 9) for row in lists_on(intervals, dt.date(2026, 5, day)).select(store.columns).collect()]
    assert sorted(back) == sorted(store.collect())


def test_trailing_lists_move_each_days_views_once(spark):
    summaries = spark.createDataFrame([("A", 3, [("p", 3)], dt.date(2025, 10, 1))], SUMMARY)
    plan = trailing_lists(summaries)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(advertiser_id#\d+, product_id#\d+", plan)
    assert not re.search(r"hashpartitioning\(date#\d+, advertiser_id#\d+, product_id#\d+", plan)
