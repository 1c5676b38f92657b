"""Click rate lists and reports, on clicks made up for the tests."""

import hashlib
import math
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from recspark.functions.probability import binomial_tails, gamma_quantiles
from recspark.operators.click_rates import click_spikes, exploring_lists, position_bias, shrunken_ctr_lists
from recspark.functions.dates import to_date_value
from recspark.operators.ranking import false_alarm_shares
from recspark.schemas import TOP_CTR
from tests import builders

DAY = to_date_value("2026-05-03")


def test_gamma_quantiles_invert_the_distribution():
    shapes, u = np.repeat([1.0, 2.0, 7.0, 60.0], 6), np.array([1e-9, 0.01, 0.4, 0.6, 0.99, 1 - 1e-9] * 4)
    for k, chance, x in zip(shapes, u, gamma_quantiles(shapes, u)):
        above = math.fsum(math.exp(-x + i * math.log(x) - math.lgamma(i + 1)) for i in range(int(k)))
        below = math.fsum(math.exp(-x + i * math.log(x) - math.lgamma(i + 1)) for i in range(int(k), int(k) + 300))
        assert math.isclose(above, 1 - chance, rel_tol=1e-9) if chance > 0.5 else math.isclose(below, chance, rel_tol=1e-9)


def test_binomial_tails_are_exact_sums():
    cases = [(1, 1, 0.3), (1, 5, 0.01), (5, 5, 0.99), (3, 40, 0.02), (20, 40, 0.5), (39, 40, 0.2), (1, 40, 0.9), (50, 300, 0.1), (2, 2, 1.0)]
    for (least, trials, chance), got in zip(cases, binomial_tails(*map(np.array, zip(*cases)))):
        p = Fraction(chance)
        want = sum(math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(least, trials + 1))
        assert math.isclose(got, want, rel_tol=1e-11)


def test_false_alarm_shares_over_many_partitions(spark):
    values = np.round(np.random.default_rng(1).random(500) ** 3, 2).tolist()
    got = {r.p: r.q_value for r in false_alarm_shares(spark.createDataFrame([(v,) for v in values], "p double"), "p").collect()}
    raw = {p: p * len(values) / sum(v <= p for v in values) for p in set(values)}
    assert got == pytest.approx({p: min(share for other, share in raw.items() if other >= p) for p in raw})


def test_a_single_click_does_not_top_the_list(spark):
    # p1 has one click on one impression; p2 has shown over long that it does well.
    counts = [("A", "p1", "impression", 1), ("A", "p1", "click", 1), ("A", "p2", "impression", 400), ("A", "p2", "click", 60)]
    counts += [("A", f"q{k}", kind, n) for k in range(8) for kind, n in (("impression", 200), ("click", 6 + k))] + [("C", "p1", "impression", 1)]
    rows = shrunken_ctr_lists(builders.ads(spark, counts), builders.advertisers(spark, ["A", "A", None]), DAY, n=3).orderBy("rank").collect()
    assert [row.product_id for row in rows] == ["p2", "p1", "q7"] and rows[0].ctr < 0.15 and rows[1].ctr < 0.12
    alike = builders.ads(spark, [("A", "p1", "impression", 9), ("A", "p2", "impression", 9), ("A", "p1", "click", 1), ("A", "p2", "click", 1)])
    assert {row.ctr for row in shrunken_ctr_lists(alike, builders.advertisers(spark, ["A"]), DAY).collect()} == {1 / 9}


def test_exploring_lists_are_repeatable_draws(spark):
    counts = [("A", f"p{k}", kind, n) for k in range(30) for kind, n in (("impression", k * 7), ("click", k % 3))]
    ads, views = builders.ads(spark, counts), builders.views(spark, [("A", "new", 2), ("A", None, 1), ("B", "p", 1)])
    advertisers = builders.advertisers(spark, ["A"])
    rows = exploring_lists(ads, views, advertisers, DAY, seed=4, n=50).collect()
    assert sorted(rows) == sorted(exploring_lists(ads.repartition(5), views, advertisers, DAY, seed=4, n=50).collect())
    assert len(rows) == 30 and {row.product_id for row in rows} >= {"new", "p1"}
    usual = (sum(k % 3 for k in range(1, 30)) + 1) / (sum(k * 7 for k in range(30)) + 1)
    for row in rows:
        u = (int(hashlib.md5(f"4|2026-05-03|A|{row.product_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        x = row.score * (row.impressions + 1 / usual)
        assert math.isclose(1 - sum(math.exp(-x) * x**i / math.factorial(i) for i in range(row.clicks + 1)), u, rel_tol=1e-6)
    assert [row.rank for row in sorted(rows, key=lambda r: (-r.score, r.product_id))] == list(range(1, 31))


def test_a_planted_spike_is_found(spark):
    ads = builders.ads(spark, [("A", "p1", "impression", 50), ("A", "p1", "click", 40)], "2026-05-09")
    for day in range(1, 9):
        quiet = [("A", f"p{k}", kind, n) for k in range(1, 9) for kind, n in (("impression", 50), ("click", 1))]
        ads = ads.unionByName(builders.ads(spark, quiet, f"2026-05-0{day}"))
    spikes = click_spikes(ads, builders.advertisers(spark, ["A"])).where("spike").collect()
    assert [(str(row.log_date), row.product_id) for row in spikes] == [("2026-05-09", "p1")]


def test_position_bias_solves_its_equations_and_finds_known_factors(spark):
    made = np.random.default_rng(7)
    appeal, bias = made.uniform(0.05, 0.2, 40), {0: 1.0, 1: 2.0, 2: 1.5, 3: 0.5}
    days = [f"2026-05-{day:02}" for day in range(1, 13)]
    counts, slots = [], []
    for day in days:
        ranks = dict(zip(made.permutation(40)[:3].tolist(), (1, 2, 3)))
        slots += [("A", TOP_CTR, f"p{k}", rank, day) for k, rank in ranks.items()]
        counts += [(day, f"p{k}", 4_000 if k in ranks else 500, ranks.get(k, 0)) for k in range(40)]
    # One row for each product day would be enough for the model, but not for a log; events are repeated in Spark.
    events = [(day, p, kind, int(n)) for day, p, shown, rank in counts for kind, n in (("impression", shown), ("click", made.binomial(shown, appeal[int(p[1:])] * bias[rank])))]
    frame = spark.createDataFrame(events, "day string, product_id string, type string, n int")
    ads = frame.withColumn("n", F.explode(F.sequence(F.lit(1), "n"))).select(
        F.lit("A").alias("advertiser_id"), "product_id", "type", F.concat(F.lit("raw/ads_views/date="), "day", F.lit("/x.csv")).alias("file_path")
    ).where("n > 0")
    stored = builders.store_rows(spark, [*slots, ("A", "Other", "p1", 1, "2020-01-01")])
    rows = {row["rank"]: row for row in position_bias(ads, stored).collect()}
    assert set(rows) == set(bias) and rows[0].factor == 1
    assert all(abs(rows[rank].factor / factor - 1) < 0.12 for rank, factor in bias.items())

    shown, clicked = defaultdict(float), defaultdict(float)
    place = {(day, product): rank for _, _, product, rank, day in slots}
    for day, p, kind, n in events:
        (shown if kind == "impression" else clicked)[p, place.get((day, p), 0)] += n
    usual = sum(clicked.values()) / sum(shown.values())
    own = {p: sum(clicked[p, rank] for rank in bias) + 100 * usual for p in {p for p, _ in shown}}
    weight = {p: own[p] / (100 + sum(shown[p, rank] * rows[rank].factor for rank in bias)) for p in own}
    for rank in bias:
        expected = sum(shown[p, rank] * weight[p] for p in own)
        assert math.isclose(rows[rank].expected_clicks, expected, rel_tol=1e-9)
        assert rank == 0 or math.isclose(rows[rank].factor * expected, rows[rank].clicks, rel_tol=1e-9)
