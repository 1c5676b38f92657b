"""The date-partitioned store: upsert rules, and the serving queries."""

import datetime as dt

import pytest

from recspark.operators import serving
from tests import builders as b


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_history_bounds_and_lookups(spark):
    store = b.store_rows(spark, [
        ("A", "TopCTR", "p1", 1, "2026-05-02"), ("A", "TopCTR", "p1", 1, "2026-05-03"),
        ("A", "TopProduct", "p3", 1, "2026-05-10"), ("A", "TopCTR", "p2", 1, "2026-05-10"),
        ("A", "TopCTR", "p4", 1, "2026-05-11"), ("B", "TopCTR", "p9", 1, "2026-05-10"),
    ])
    hist = serving.history(store, "A", "2026-05-10").collect()
    assert [(str(r["date"]), r["model"]) for r in hist] == [
        ("2026-05-11", "TopCTR"), ("2026-05-10", "TopCTR"), ("2026-05-10", "TopProduct"), ("2026-05-03", "TopCTR"),
    ]
    assert serving.lookup(store, "A", "topctr", "2026-05-10").count() == 0
    assert serving.lookup(store, "D", "TopCTR", "2026-05-10").count() == 0
    assert serving.lookup(store, "A", "TopCTR", "2026-05-04").count() == 0
    assert serving.recent_lists(store, "2026-05-10").count() == 5


def test_empty_store_stats(spark):
    empty = b.store_rows(spark, [])
    st = serving.stats(empty).first()
    assert (st[0], st[1], st[2], st[3], list(st[4])) == (0, 0, 0, None, [])
    assert serving.recommendation_count(empty).first()[0] == 0
    assert serving.stats_by_model(empty).count() == 0
    ap = serving.stats_approx(empty).first()
    assert (ap[0], ap[1], ap[2], ap[3]) == (0, None, 0.0, 0.0)


def test_stats_as_json_text(spark):
    import json

    store = b.store_rows(spark, [("A", "TopCTR", "p1", 1, "2026-05-03"), ("B", "TopProduct", "p2", 1, "2026-05-04")])
    doc = json.loads(serving.stats_json(store).first()["stats"])
    assert doc == {
        "total_recommendations": 2,
        "distinct_advertisers": 2,
        "distinct_dates": 2,
        "latest_date": "2026-05-04",
        "by_model": [{"model": "TopCTR", "total": 1}, {"model": "TopProduct", "total": 1}],
    }
