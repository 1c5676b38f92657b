"""Jobs over a folder of input tables, one function per report or dataset.

Each job takes the session and the folder holding the tables
(``advertisers``, ``ads_views``, ``product_views``, ``landed_files`` and
``recommendations`` as ``<name>.parquet``) plus its own parameters, and
returns a lazy DataFrame. Jobs that also write (exports, quarantine lists,
store updates) put their files in ``work_dir``, by default a fresh folder
under the session's checkpoint directory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.functions import folder_day, serving_day
from recspark.functions.dates import serving_day_from_path, to_date_value
from recspark.operators import breaks, click_rates, events, models, popularity, quality, serving, traffic
from recspark.operators.active import active_advertisers as distinct_active
from recspark.operators.active import keep_active
from recspark.operators.audit import audit_counts
from recspark.operators.distinct import distinct_estimate
from recspark.operators.ranking import global_position
from recspark.schemas import ADS_VIEWS, LOG_COLUMNS, PRODUCT_VIEWS, TOP_N
from recspark.session import new_work_dir, path_exists
from recspark.sources.landed import land_logs, read_log_folders
from recspark.sources.stage import read_stage, write_stage
from recspark.sources.store import RecommendationStore
from recspark.sources import synthetic
from recspark.sources.tables import Tables


def _active_logs(t: Tables) -> tuple[DataFrame, DataFrame]:
    return keep_active(t.ads_views, t.advertisers), keep_active(t.product_views, t.advertisers)


# Active list and filters ---------------------------------------------------


def active_advertisers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null ids of the active list, exactly as written."""
    return distinct_active(Tables(spark, tables_dir).advertisers)


def filter_active_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad events of active advertisers, all columns, over all log days."""
    t = Tables(spark, tables_dir)
    return keep_active(t.ads_views, t.advertisers)


def filter_active_product_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product views of active advertisers, all columns, over all log days."""
    t = Tables(spark, tables_dir)
    return keep_active(t.product_views, t.advertisers)


# Counts and scores ----------------------------------------------------------


def count_ad_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad events per serving day, active advertiser, product and type."""
    ads, _ = _active_logs(Tables(spark, tables_dir))
    return events.count_ad_events(ads).select("date", "advertiser_id", "product_id", "type", "events")


def pivot_ad_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions and clicks side by side per serving day, active advertiser and product."""
    ads, _ = _active_logs(Tables(spark, tables_dir))
    return events.pivot_ad_events(ads).select("date", "advertiser_id", "product_id", "impression", "click")


def ctr_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CTR per serving day, active advertiser and product shown at least once."""
    ads, _ = _active_logs(Tables(spark, tables_dir))
    return events.ctr_scores(ads).select("date", "advertiser_id", "product_id", "click", "impression", "ctr")


def count_product_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per serving day, active advertiser and product."""
    _, views = _active_logs(Tables(spark, tables_dir))
    return events.count_product_views(views).select("date", "advertiser_id", "product_id", "views")


def approx_candidates_per_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct viewed products per active advertiser and serving day.

    HyperLogLog++ sketches merge per key, so a busy advertiser costs a
    fixed-size sketch rather than a set of all its products; lists with few
    candidates are counted exactly.
    """
    _, views = _active_logs(Tables(spark, tables_dir))
    rows = events.with_serving_day(views).where(F.col("product_id").isNotNull())
    return rows.groupBy("date", "advertiser_id").agg(distinct_estimate("product_id").alias("approx_products"))


# Models and ranking ---------------------------------------------------------


def top_ctr(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """TopCTR lists of every serving day."""
    ads, _ = _active_logs(Tables(spark, tables_dir))
    return models.top_ctr(ads, n)


def top_product(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """TopProduct lists of every serving day."""
    _, views = _active_logs(Tables(spark, tables_dir))
    return models.top_product(views, n)


def union_models(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """Both models' lists of every serving day, in store column order."""
    t = Tables(spark, tables_dir)
    return models.recommend(t.ads_views, t.product_views, t.advertisers, n)


def rank_within_advertiser(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every viewed product numbered by views within its advertiser and day, no cut."""
    _, views = _active_logs(Tables(spark, tables_dir))
    return models.views_ranked(views).select("date", "advertiser_id", "product_id", "views", "rank")


def top_n_per_advertiser(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` most viewed products per active advertiser and serving day."""
    _, views = _active_logs(Tables(spark, tables_dir))
    return models.top_viewed(views, n).select("date", "advertiser_id", "product_id", "views", "rank")


def sort_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All CTR scores in one global order, numbered 1..N."""
    ads, _ = _active_logs(Tables(spark, tables_dir))
    scores = events.ctr_scores(ads)
    order = [F.col("date").asc(), F.col("advertiser_id").asc(), F.col("ctr").desc(), F.col("product_id").asc()]
    placed = global_position(scores, order)
    return placed.select("date", "advertiser_id", "product_id", "click", "impression", "ctr", "position")


# Store updates ---------------------------------------------------------------


def upsert_recommendations(spark: SparkSession, tables_dir: str, n: int = TOP_N, work_dir: str | None = None) -> DataFrame:
    """Merge every computed list slot into a copy of the store; returns the store afterwards.

    The store is created from the ``recommendations`` table in ``work_dir``,
    then the batch of both models for every serving day with rows is merged
    into it: only the touched date folders are rewritten.
    """
    work_dir = work_dir or new_work_dir(spark, "upsert-recommendations")
    t = Tables(spark, tables_dir)
    store = RecommendationStore(spark, f"{work_dir}/store")
    store.initialize(t.recommendations)
    batch = models.recommend(t.ads_views, t.product_views, t.advertisers, n)
    store.upsert(batch, staging=f"{work_dir}/staging")
    return store.read()


# Audit and input quality -----------------------------------------------------


def run_audit_counts(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """Per serving day: active advertisers, log rows before/after the filter, list rows."""
    t = Tables(spark, tables_dir)
    return audit_counts(t.landed_files, distinct_active(t.advertisers), t.ads_views, t.product_views, n)


def missing_log_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving days whose log folder is missing or holds no rows, per log."""
    t = Tables(spark, tables_dir)
    return quality.missing_log_days(t.landed_files, t.ads_views, t.product_views)


def late_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that landed after the 03:00 UTC run of their serving day."""
    return quality.late_files(Tables(spark, tables_dir).landed_files)


def changed_serving_days(spark: SparkSession, tables_dir: str, since: dt.datetime | str) -> DataFrame:
    """Serving days with files landed after ``since`` (UTC), and how many."""
    return quality.changed_serving_days(Tables(spark, tables_dir).landed_files, since)


def log_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log and log day: rows dropped, ignored or re-dated by the jobs."""
    t = Tables(spark, tables_dir)
    return quality.log_quality(t.ads_views, t.product_views)


def validate_landed_files(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Landed files whose header differs from the declared columns.

    The list is also written to ``<work_dir>/quarantine``. Give the manifest
    to :func:`recspark.sources.landed.without_quarantined` with that folder,
    and the jobs that read it leave those files out.
    """
    work_dir = work_dir or new_work_dir(spark, "validate-landed-files")
    problems = quality.header_problems(Tables(spark, tables_dir).landed_files)
    path = f"{work_dir}/quarantine"
    problems.write.mode("errorifexists").parquet(path)
    return spark.read.schema(problems.schema).parquet(path)


def reconcile_store(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """Slots where stored lists differ from lists recomputed from the logs."""
    t = Tables(spark, tables_dir)
    runnable = quality.runnable_serving_days(t.landed_files)
    both_cover = runnable.join(t.recommendations.select("date").distinct(), "date", "left_semi")
    # Only the shared days are counted and ranked.
    ads, views = (
        log.withColumn("_serving", serving_day_from_path("file_path")).join(both_cover.withColumnRenamed("date", "_serving"), "_serving", "left_semi").drop("_serving")
        for log in (t.ads_views, t.product_views)
    )
    computed = models.recommend(ads, views, t.advertisers, n)
    return quality.reconcile(t.recommendations, computed, both_cover)


def advertisers_without_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(serving day, active advertiser, model) triples whose list is empty."""
    t = Tables(spark, tables_dir)
    days = [
        r[0] for r in t.landed_files.select(serving_day("folder_date")).distinct().collect()
        if r[0] is not None
    ]
    ads, views = _active_logs(t)
    return quality.advertisers_without_lists(
        distinct_active(t.advertisers),
        events.with_serving_day(ads),
        events.with_serving_day(views),
        days,
    )


# Serving queries --------------------------------------------------------------


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recommendation store as it stands in the tables folder."""
    return Tables(spark, tables_dir).recommendations


def recommendation_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in the recommendation store, as a one-row ``total``."""
    return serving.recommendation_count(_store(spark, tables_dir))


def stats_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store-wide rows, exact distinct advertisers and dates, and the latest date."""
    return serving.stats_global(_store(spark, tables_dir))


def stats_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows per model, ordered by model."""
    return serving.stats_by_model(_store(spark, tables_dir))


def stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary record: store-wide totals plus per-model counts as a sorted array."""
    return serving.stats(_store(spark, tables_dir))


def stats_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store-wide totals with sketched distinct counts, for very large stores."""
    return serving.stats_approx(_store(spark, tables_dir))


def duplicate_products_in_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products stored at more than one rank of a list (left by a shorter rerun)."""
    return serving.duplicate_products(_store(spark, tables_dir))


def lookup_recommendations(
    spark: SparkSession, tables_dir: str, model: str, as_of: dt.date | str, advertiser: str | None = None
) -> DataFrame:
    """One advertiser's list for ``as_of``; by default the advertiser with the most stored rows."""
    store = _store(spark, tables_dir)
    advertiser = advertiser if advertiser is not None else serving.busiest_advertiser(store)
    return serving.lookup(store, advertiser, model, as_of)


def recommendation_history(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str, advertiser: str | None = None
) -> DataFrame:
    """One advertiser's recent lists; by default the advertiser with the most stored rows."""
    store = _store(spark, tables_dir)
    advertiser = advertiser if advertiser is not None else serving.busiest_advertiser(store)
    return serving.history(store, advertiser, as_of)


def current_lists_export(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str, work_dir: str | None = None
) -> DataFrame:
    """Every list of ``as_of``, exported as one folder for a serving cache."""
    work_dir = work_dir or new_work_dir(spark, "current-lists")
    day = serving.current_lists(_store(spark, tables_dir), as_of)
    path = f"{work_dir}/current_lists/date={dt.date.fromisoformat(str(as_of)).isoformat()}"
    day.sortWithinPartitions("advertiser_id", "model", "rank").write.mode("errorifexists").parquet(path)
    return spark.read.schema(day.schema).parquet(path)


def history_all_advertisers(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | str,
    work_dir: str | None = None,
    buckets: int = serving.HISTORY_BUCKETS,
) -> DataFrame:
    """Every advertiser's recent lists, exported partitioned by advertiser.

    Advertisers are hashed into ``buckets`` folders (``advertiser_bucket=k``),
    one file each, sorted by advertiser, newest date first: a history request
    computes its bucket with :func:`recspark.operators.serving.advertiser_bucket`
    and reads one small file, and the folder count stays bounded however many
    advertisers there are.
    """
    work_dir = work_dir or new_work_dir(spark, "history-all")
    recent = serving.recent_lists(_store(spark, tables_dir), as_of)
    path = f"{work_dir}/history"
    bucketed = recent.withColumn("advertiser_bucket", serving.advertiser_bucket("advertiser_id", buckets))
    (
        bucketed.repartition("advertiser_bucket")
        .sortWithinPartitions("advertiser_id", F.col("date").desc(), "rank", "model")
        .write.mode("errorifexists")
        .partitionBy("advertiser_bucket")
        .parquet(path)
    )
    return spark.read.schema(bucketed.schema).parquet(path).select(
        "advertiser_id", "date", "model", "product_id", "rank"
    )


# Traffic ------------------------------------------------------------------------


def advertiser_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily and weekly traffic of every active advertiser, over all days that files landed for."""
    t = Tables(spark, tables_dir)
    covered = t.landed_files.agg(F.min("folder_date").alias("first"), F.max("folder_date").alias("last")).first()
    report = traffic.advertiser_report(t.ads_views, t.product_views, t.advertisers, covered["first"] or dt.date.min, covered["last"] or dt.date.min)
    return report if covered["first"] else report.limit(0)


def product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product that the logs and the store know, with its traffic."""
    t = Tables(spark, tables_dir)
    return traffic.product_catalog(t.ads_views, t.product_views, t.recommendations)


def backtest_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both models scored on past days, with one and with seven days of logs behind the lists."""
    t = Tables(spark, tables_dir)
    return traffic.backtest(t.ads_views, t.product_views, t.advertisers, t.landed_files)


def serving_snapshot(spark: SparkSession, tables_dir: str, as_of: dt.date | str, work_dir: str | None = None) -> DataFrame:
    """Write the lists to serve on one day under ``work_dir``, in place of an earlier snapshot of that day."""
    t, day = Tables(spark, tables_dir), to_date_value(as_of)
    work_dir = work_dir or new_work_dir(spark, "serving-snapshot")
    lists = traffic.latest_lists(t.recommendations, t.advertisers, day).withColumn("date", F.lit(day))
    write_stage(lists, work_dir, "serving_snapshot", [day])
    return read_stage(spark, work_dir, "serving_snapshot", lists.schema).where(F.col("date") == F.lit(day)).drop("date")


# Landing ------------------------------------------------------------------------


def land_raw_logs(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Land both logs as header CSV files per log day and read them back."""
    work_dir = work_dir or new_work_dir(spark, "land-raw-logs")
    t = Tables(spark, tables_dir)
    parts = []
    for name, rows in ((ADS_VIEWS, t.ads_views), (PRODUCT_VIEWS, t.product_views)):
        header = land_logs(rows, work_dir, name)
        back = read_log_folders(spark, work_dir, name, header=header)
        parts.append(
            back.select(
                F.lit(name).alias("log"),
                "advertiser_id",
                "product_id",
                (F.col("type") if "type" in LOG_COLUMNS[name] else F.lit(None).cast("string")).alias("type"),
                folder_day("file_path").alias("log_date"),
            )
        )
    return parts[0].unionByName(parts[1])


# Load-test data ------------------------------------------------------------------


def load_profile(spark: SparkSession, tables_dir: str, seed: int = 4) -> synthetic.LoadProfile:
    """Sizes for generated data matching the input tables."""
    t = Tables(spark, tables_dir)
    return synthetic.profile_like(t.advertisers, t.ads_views, t.product_views, t.landed_files, seed)


def generate_advertisers(spark: SparkSession, tables_dir: str, seed: int = 4) -> DataFrame:
    """Seeded active and inactive advertiser ids, as many as the input tables have."""
    return synthetic.generate_advertisers(spark, load_profile(spark, tables_dir, seed))


def generate_catalogs(spark: SparkSession, tables_dir: str, seed: int = 4) -> DataFrame:
    """Seeded product catalogs, sized like the input tables' advertisers."""
    profile = load_profile(spark, tables_dir, seed)
    return synthetic.generate_catalogs(spark, synthetic.generate_advertisers(spark, profile), profile)


def generate_product_views(spark: SparkSession, tables_dir: str, seed: int = 4) -> DataFrame:
    """Seeded product views per day, at the input tables' daily volume."""
    profile = load_profile(spark, tables_dir, seed)
    catalogs = synthetic.generate_catalogs(spark, synthetic.generate_advertisers(spark, profile), profile)
    return synthetic.generate_product_views(spark, catalogs, profile)


def generate_ads_views(spark: SparkSession, tables_dir: str, seed: int = 4) -> DataFrame:
    """Seeded ad events per day (clicks 1 : impressions 99), at the input tables' daily volume."""
    profile = load_profile(spark, tables_dir, seed)
    catalogs = synthetic.generate_catalogs(spark, synthetic.generate_advertisers(spark, profile), profile)
    return synthetic.generate_ads_views(spark, catalogs, profile)


def generate_dataset(spark: SparkSession, tables_dir: str, seed: int = 4, work_dir: str | None = None) -> DataFrame:
    """Land a generated dataset the size of the input tables and return its rows read back."""
    work_dir = work_dir or new_work_dir(spark, "generated")
    return synthetic.write_dataset(spark, load_profile(spark, tables_dir, seed), work_dir)


# Store monitoring ------------------------------------------------------------------


def model_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many products the two models' stored lists share, per serving day and advertiser."""
    return serving.model_overlap(_store(spark, tables_dir))


def list_changes_between_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products kept, added and dropped by each stored list from one serving day to the next."""
    return serving.list_changes(_store(spark, tables_dir))


def lists_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows and listed advertisers per serving day and model."""
    return serving.lists_per_day(_store(spark, tables_dir))


# Lists that allow for little traffic ----------------------------------------------


def shrunken_ctr_lists(spark: SparkSession, tables_dir: str, day: dt.date | str, n: int = TOP_N) -> DataFrame:
    """Lists of one serving day by click rates that allow for how little most products are shown."""
    t = Tables(spark, tables_dir)
    return click_rates.shrunken_ctr_lists(t.ads_views, t.advertisers, to_date_value(day), n)


def exploring_lists(spark: SparkSession, tables_dir: str, day: dt.date | str, seed: int, n: int = TOP_N) -> DataFrame:
    """Lists of one serving day that also try new and little-shown products."""
    t = Tables(spark, tables_dir)
    return click_rates.exploring_lists(t.ads_views, t.product_views, t.advertisers, to_date_value(day), seed, n)


def click_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which products drew clicks, with how unlikely so many were."""
    t = Tables(spark, tables_dir)
    return click_rates.click_spikes(t.ads_views, t.advertisers)


def position_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each place in the stored lists raises or lowers clicks."""
    t = Tables(spark, tables_dir)
    return click_rates.position_bias(t.ads_views, t.recommendations)


# Popularity over time ---------------------------------------------------------------


def decayed_view_scores(spark: SparkSession, tables_dir: str, day: dt.date | str, half_life: float = 7.0, work_dir: str | None = None) -> DataFrame:
    """Ranked view scores of one serving day, in which older views fade.

    The scores of the serving day before are stored under ``work_dir`` first,
    unless they are there already; those of ``day`` come from them and one log day.
    """
    t, day = Tables(spark, tables_dir), to_date_value(day)
    scores = f"{work_dir or new_work_dir(spark, 'view-scores')}/scores"
    before = day - dt.timedelta(days=1)
    if not path_exists(spark, f"{scores}/date={before}"):
        popularity.update_scores(spark, t.product_views, t.advertisers, scores, before, half_life)
    return popularity.rank_scores(popularity.update_scores(spark, t.product_views, t.advertisers, scores, day, half_life))


def trailing_top_products(spark: SparkSession, tables_dir: str, window: int = 28, n: int = TOP_N, work_dir: str | None = None) -> DataFrame:
    """Most viewed products over the last four weeks, for every day, from stored daily summaries."""
    t = Tables(spark, tables_dir)
    folder = f"{work_dir or new_work_dir(spark, 'view-summaries')}/summaries"
    popularity.store_summaries(popularity.summarize_views(t.product_views, t.advertisers, n), folder)
    return popularity.trailing_lists(spark.read.schema(popularity.SUMMARY).parquet(folder), window, n)


def traffic_breaks(spark: SparkSession, tables_dir: str, penalty: float = 12.0) -> DataFrame:
    """Periods between the days on which an active advertiser's share of the traffic changed for good."""
    t = Tables(spark, tables_dir)
    return breaks.traffic_breaks(t.ads_views, t.product_views, t.advertisers, penalty)


def list_history_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store as periods in which a slot held one product."""
    return serving.history_intervals(_store(spark, tables_dir))
