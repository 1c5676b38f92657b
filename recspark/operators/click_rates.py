"""Lists and reports that allow for how little traffic most products have.

Most products are shown a few times a day and never clicked, so a plain click
rate ranks chance. The lists here weigh a product's clicks against what its
advertiser's products get on average; the reports tell clicks that other causes
explain (a false click spike, a good place in the list) from those the product earns.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.functions import folder_day
from recspark.functions.probability import binomial_tail, gamma_quantile
from recspark.operators.active import keep_active
from recspark.operators.ranking import false_alarm_shares, top_n
from recspark.operators.traffic import daily_traffic
from recspark.schemas import CLICK, IMPRESSION, TOP_N

PRODUCT = ["advertiser_id", "product_id"]
LISTS = ["date", "advertiser_id", "rank", "product_id", "impressions", "clicks"]


def _clicks(ads: DataFrame, *key: str) -> DataFrame:
    """Impressions and clicks per key and product, for products shown at least once."""
    rows = ads.where(F.col("type").isin(IMPRESSION, CLICK) & F.col("product_id").isNotNull() & F.col("advertiser_id").isNotNull())
    counts = rows.withColumn("log_date", folder_day("file_path")).groupBy(*key, *PRODUCT).agg(
        F.count_if(F.col("type") == IMPRESSION).alias("impressions"), F.count_if(F.col("type") == CLICK).alias("clicks")
    )
    return counts.where("impressions > 0")


def _before(log: DataFrame, day: dt.date) -> DataFrame:
    return log.where(folder_day("file_path") < F.lit(day))


def shrunken_ctr_lists(ads: DataFrame, advertisers: DataFrame, day: dt.date, n: int = TOP_N) -> DataFrame:
    """The ``n`` best products of each active advertiser by a click rate drawn towards the advertiser's own.

    Products differ from their advertiser's rate by more than chance; how much
    more, over all products, says how many clicks it takes to trust a product's
    own rate (the prior of an empirical Bayes estimate). If they differ by
    chance alone, all rates are the advertiser's. All logs before ``day`` count.
    """
    # Read twice below, and far smaller than the logs.
    counts = _clicks(keep_active(_before(ads, day), advertisers)).checkpoint()
    usual = counts.groupBy("advertiser_id").agg((F.sum("clicks") / F.sum("impressions")).alias("usual"))
    rows = counts.join(usual, "advertiser_id").withColumn("expected", F.col("usual") * F.col("impressions"))
    spread = F.try_divide(F.sum((F.col("clicks") - F.col("expected")) ** 2 - F.col("expected")), F.sum(F.col("expected") ** 2))
    spread = rows.agg(spread.alias("spread")).first().spread
    if spread is None or spread <= 0:
        rate = F.col("usual")
    else:
        rate = F.col("usual") * (F.col("clicks") + 1 / spread) / (F.col("expected") + 1 / spread)
    ranked = top_n(rows.withColumn("ctr", rate), ["advertiser_id"], [F.desc("ctr"), F.asc("product_id")], n)
    return ranked.withColumn("date", F.lit(day)).select(*LISTS, "ctr")


def exploring_lists(ads: DataFrame, views: DataFrame, advertisers: DataFrame, day: dt.date, seed: int, n: int = TOP_N) -> DataFrame:
    """Lists ranked by a draw from what is known of each product's click rate, so that unknown products get shown too.

    The less a product was shown, the wider its draws (Thompson sampling). A
    draw depends on the seed, the day and the ids alone, so a rerun gives the
    same lists. Products seen in either log before ``day`` are candidates.
    """
    traffic = keep_active(daily_traffic(_before(ads, day), _before(views, day)), advertisers).where("product_id is not null")
    counts = traffic.groupBy(*PRODUCT).agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    counts = counts.withColumn("clicks", F.when(F.col("impressions") > 0, F.col("clicks")).otherwise(0)).checkpoint()
    usual = counts.groupBy("advertiser_id").agg(((F.sum("clicks") + 1) / (F.sum("impressions") + 1)).alias("usual"))
    digest = F.md5(F.encode(F.concat_ws("|", F.lit(str(seed)), F.lit(day.isoformat()), *PRODUCT), "utf-8"))
    draw = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5) / 2.0**32
    score = gamma_quantile(F.col("clicks") + 1, F.col("impressions") + 1 / F.col("usual"), draw)
    ranked = top_n(counts.join(usual, "advertiser_id").withColumn("score", score), ["advertiser_id"], [F.desc("score"), F.asc("product_id")], n)
    return ranked.withColumn("date", F.lit(day)).select(*LISTS, "score")


def click_spikes(ads: DataFrame, advertisers: DataFrame, most_false: float = 0.05) -> DataFrame:
    """Product days with clicks, and whether they had more than the product's other days explain.

    p_value: the chance of so many clicks, had the product's clicks fallen on
    its impressions at random. q_value: the share of false alarms among all days
    that are as unlikely or more so (Benjamini and Hochberg). ``spike`` marks
    those up to ``most_false``.
    """
    days = _clicks(keep_active(ads, advertisers), "log_date").checkpoint()
    whole = days.groupBy(*PRODUCT).agg(F.sum("impressions").alias("all_impressions"), F.sum("clicks").alias("all_clicks")).where("all_clicks > 0")
    rows = days.where("clicks > 0").join(whole, PRODUCT)
    chance = F.col("impressions") / F.col("all_impressions")
    rows = rows.withColumn("expected_clicks", F.col("all_clicks") * F.col("impressions") / F.col("all_impressions"))
    rows = rows.withColumn("p_value", binomial_tail(F.col("clicks"), F.col("all_clicks"), chance)).drop("all_clicks", "all_impressions").checkpoint()

    # Certain events have q_value 1; there may be very many of them, so they stay out of the join.
    corrected = rows.join(false_alarm_shares(rows, "p_value").where("p_value < 1"), "p_value", "left")
    q_value = F.coalesce("q_value", F.lit(1.0))
    return corrected.select(
        "log_date", *PRODUCT, "impressions", "clicks", "expected_clicks", "p_value", q_value.alias("q_value"), (q_value <= most_false).alias("spike")
    )


def _bias_step(products: DataFrame, factors: np.ndarray, trust: float) -> tuple[np.ndarray, np.ndarray]:
    """Under given factors: expected clicks per rank at factor 1, and how much each falls as another rank's factor grows."""
    shown = F.aggregate("places", F.lit(0.0), lambda total, place: total + place["impressions"] * F.get(F.array(*map(F.lit, factors.tolist())), place["rank"]))
    weighed = products.select("places", (F.col("own") / (shown + trust)).alias("appeal"), (shown + trust).alias("shown"))
    each = weighed.select("places", "appeal", "shown", F.inline("places"))
    other = each.select("rank", "appeal", "shown", "impressions", F.explode("places").alias("other"))
    terms = F.col("impressions") * F.col("appeal")
    falls = other.groupBy("rank", F.col("other.rank").alias("by")).agg(F.sum(terms * F.col("other.impressions") / F.col("shown")).alias("fall"))
    expected, slopes = np.zeros(len(factors)), np.zeros((len(factors), len(factors)))
    for row in each.groupBy("rank").agg(F.sum(terms).alias("expected")).collect():
        expected[row["rank"]] = row["expected"]
    for row in falls.collect():
        slopes[row["rank"], row["by"]] = row["fall"]
    return expected, slopes


def rank_factors(products: DataFrame, clicks: np.ndarray, trust: float = 100.0) -> tuple[np.ndarray, np.ndarray]:
    """The factor of each rank on clicks, and the clicks expected at factor 1.

    ``products`` has, per product, ``own`` (its clicks and those that ``trust``
    impressions would bring at its advertiser's rate) and ``places`` (rank and
    impressions there). ``clicks`` has all clicks by rank; rank 0 has factor 1.
    A product's appeal depends on the factors and they on it. Both are settled
    by Newton steps on the logarithms of the factors, each one pass over the
    products that brings a number for every two ranks to the driver.
    """
    factors = np.where(clicks > 0, 1.0, 0.0)
    factors[0] = 1.0
    free = np.flatnonzero(clicks[1:] > 0) + 1
    expected, slopes = _bias_step(products, factors, trust)
    for _ in range(100):
        gap = clicks[free] - factors[free] * expected[free]
        if not len(free) or (np.abs(gap) <= 1e-12 * clicks[free]).all():
            break
        curve = np.diag(factors[free] * expected[free]) - factors[free, None] * slopes[np.ix_(free, free)] * factors[free]
        step = np.clip(np.linalg.solve(curve, gap), -2, 2)
        factors[free] *= np.exp(step)
        expected, slopes = _bias_step(products, factors, trust)
    return factors, expected


def position_bias(ads: DataFrame, stored: DataFrame, trust: float = 100.0) -> DataFrame:
    """Per model and rank, how many times the clicks come that the listed products' own appeal explains.

    A product day's rank is its best in that day's list of its advertiser, or 0
    if it isn't listed. Only days with lists of the model count. ``factor`` is 1
    at rank 0, and null where no clicks were to be expected.
    """
    counts = _clicks(ads, "log_date").checkpoint()
    placed = stored.groupBy("model", F.col("date").alias("log_date"), *PRODUCT).agg(F.min("rank").alias("rank"))
    days = F.broadcast(stored.select("model", F.col("date").alias("log_date")).distinct())  # the calendar, for each model
    rows = counts.join(days, "log_date").join(placed, ["model", "log_date", *PRODUCT], "left").na.fill(0, ["rank"])
    rows = rows.groupBy("model", *PRODUCT, "rank").agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")).checkpoint()
    usual = rows.groupBy("model", "advertiser_id").agg((F.sum("clicks") / F.sum("impressions")).alias("usual"))
    products = rows.groupBy("model", *PRODUCT).agg(F.sum("clicks").alias("clicks"), F.collect_list(F.struct("rank", "impressions")).alias("places"))
    products = products.join(usual, ["model", "advertiser_id"])
    products = products.select("model", (F.col("clicks") + trust * F.col("usual")).alias("own"), "places").checkpoint()

    result = []
    totals = rows.groupBy("model", "rank").agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")).collect()
    for model in sorted({row.model for row in totals}):
        ranks = {row["rank"]: row for row in totals if row.model == model}
        clicks = np.array([ranks[rank].clicks if rank in ranks else 0 for rank in range(max(ranks) + 1)], float)
        factors, expected = rank_factors(products.where(F.col("model") == model), clicks, trust)
        for rank, row in ranks.items():
            factor = 1.0 if rank == 0 else float(factors[rank]) if expected[rank] > 0 else None
            result.append((model, rank, row.impressions, row.clicks, float(expected[rank]), factor))
    return ads.sparkSession.createDataFrame(result, "model string, rank int, impressions long, clicks long, expected_clicks double, factor double")
