"""Every table job against its reference SQL, on regular and on dirty data."""

import pytest

from recspark.plans import batch
from recspark.plans import batch_sql as sql
from tests.compare import assert_same_rows
from tests.conftest import data_dir

JOBS = {
    "active_advertisers": (batch.active_advertisers, {}, sql.ACTIVE_ADVERTISERS_SQL),
    "filter_active_ads": (batch.filter_active_ads, {}, sql.FILTER_ACTIVE_ADS_SQL),
    "filter_active_product_views": (batch.filter_active_product_views, {}, sql.FILTER_ACTIVE_PRODUCT_VIEWS_SQL),
    "count_ad_events": (batch.count_ad_events, {}, sql.COUNT_AD_EVENTS_SQL),
    "pivot_ad_events": (batch.pivot_ad_events, {}, sql.PIVOT_AD_EVENTS_SQL),
    "ctr_scores": (batch.ctr_scores, {}, sql.CTR_SCORES_SQL),
    "count_product_views": (batch.count_product_views, {}, sql.COUNT_PRODUCT_VIEWS_SQL),
    "top_ctr": (batch.top_ctr, {}, sql.TOP_CTR_SQL),
    "top_product": (batch.top_product, {}, sql.TOP_PRODUCT_SQL),
    "union_models": (batch.union_models, {}, sql.UNION_MODELS_SQL),
    "rank_within_advertiser": (batch.rank_within_advertiser, {}, sql.RANK_WITHIN_ADVERTISER_SQL),
    "top_n_per_advertiser": (batch.top_n_per_advertiser, {"n": 5}, sql.TOP_N_PER_ADVERTISER_SQL),
    "sort_by_score": (batch.sort_by_score, {}, sql.SORT_BY_SCORE_SQL),
    "upsert_recommendations": (batch.upsert_recommendations, {}, sql.UPSERT_RECOMMENDATIONS_SQL),
    "run_audit_counts": (batch.run_audit_counts, {}, sql.RUN_AUDIT_COUNTS_SQL),
    "missing_log_days": (batch.missing_log_days, {}, sql.MISSING_LOG_DAYS_SQL),
    "late_log_files": (batch.late_log_files, {}, sql.LATE_LOG_FILES_SQL),
    "changed_serving_days": (batch.changed_serving_days, {"since": "2025-11-01 00:00:00"}, sql.CHANGED_SERVING_DAYS_SQL),
    "log_quality_report": (batch.log_quality_report, {}, sql.LOG_QUALITY_REPORT_SQL),
    "validate_landed_files": (batch.validate_landed_files, {}, sql.VALIDATE_LANDED_FILES_SQL),
    "reconcile_store": (batch.reconcile_store, {}, sql.RECONCILE_STORE_SQL),
    "advertisers_without_lists": (batch.advertisers_without_lists, {}, sql.ADVERTISERS_WITHOUT_LISTS_SQL),
    "recommendation_count": (batch.recommendation_count, {}, sql.RECOMMENDATION_COUNT_SQL),
    "stats_global": (batch.stats_global, {}, sql.STATS_GLOBAL_SQL),
    "stats_by_model": (batch.stats_by_model, {}, sql.STATS_BY_MODEL_SQL),
    "stats": (batch.stats, {}, sql.STATS_SQL),
    "duplicate_products_in_lists": (batch.duplicate_products_in_lists, {}, sql.DUPLICATE_PRODUCTS_IN_LISTS_SQL),
    "lookup_recommendations": (batch.lookup_recommendations, {"model": "TopCTR", "as_of": "2025-11-10"}, sql.LOOKUP_RECOMMENDATIONS_SQL),
    "recommendation_history": (batch.recommendation_history, {"as_of": "2025-11-10"}, sql.RECOMMENDATION_HISTORY_SQL),
    "current_lists_export": (batch.current_lists_export, {"as_of": "2025-11-10"}, sql.CURRENT_LISTS_EXPORT_SQL),
    "history_all_advertisers": (batch.history_all_advertisers, {"as_of": "2025-11-10"}, sql.HISTORY_ALL_ADVERTISERS_SQL),
    "land_raw_logs": (batch.land_raw_logs, {}, sql.LAND_RAW_LOGS_SQL),
    "model_overlap": (batch.model_overlap, {}, sql.MODEL_OVERLAP_SQL),
    "list_changes_between_days": (batch.list_changes_between_days, {}, sql.LIST_CHANGES_BETWEEN_DAYS_SQL),
    "lists_per_day": (batch.lists_per_day, {}, sql.LISTS_PER_DAY_SQL),
    "advertiser_report": (batch.advertiser_report, {}, sql.ADVERTISER_REPORT_SQL),
    "product_catalog": (batch.product_catalog, {}, sql.PRODUCT_CATALOG_SQL),
    "serving_snapshot": (batch.serving_snapshot, {"as_of": "2025-11-10"}, sql.SERVING_SNAPSHOT_SQL),
    "shrunken_ctr_lists": (batch.shrunken_ctr_lists, {"day": "2025-12-01"}, sql.SHRUNKEN_CTR_LISTS_SQL),
    "click_spikes": (batch.click_spikes, {}, sql.CLICK_SPIKES_SQL),
    "decayed_view_scores": (batch.decayed_view_scores, {"day": "2025-12-01"}, sql.DECAYED_VIEW_SCORES_SQL),
    "trailing_top_products": (batch.trailing_top_products, {}, sql.TRAILING_TOP_PRODUCTS_SQL),
    "list_history_intervals": (batch.list_history_intervals, {}, sql.LIST_HISTORY_INTERVALS_SQL),
    "backtest_models": (batch.backtest_models, {}, sql.BACKTEST_MODELS_SQL),
}

ORDERED = {"stats_by_model", "lookup_recommendations", "recommendation_history"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, name, folder):
    job, params, query = JOBS[name]
    tables = data_dir(folder)
    assert_same_rows(job(spark, tables, **params), tables, query, ordered=name in ORDERED)
