"""Each query that has reference SQL beside its code is compared with it."""

from functools import partial

import pytest

from shopstream.operators import (
    analytics, baselines, encoding, intent_prep, journeys, merchandising, monitoring, quality, rec_prep, recommend, table_checks, warehouse)
from shopstream.plans import intent_job, intent_monitoring, rec_job, reports, warehouse_job
from shopstream.sources import ingest
from tests.conftest import assert_same, duck

CASES = [
    ("intent_events", intent_job.intent_events, intent_prep.INTENT_EVENTS_SQL),
    ("action_sequences", intent_job.action_sequences, intent_prep.ACTION_SEQUENCES_SQL),
    ("detail_events", rec_job.detail_events, rec_prep.DETAIL_EVENTS_SQL),
    ("item_sequences", rec_job.item_sequences, rec_prep.ITEM_SEQUENCES_SQL),
    ("training_sessions", rec_job.training_sessions, rec_prep.TRAINING_SESSIONS_SQL),
    ("item_vocabulary", rec_job.item_vocabulary, rec_prep.ITEM_VOCABULARY_SQL),
    ("masked_item_corpus", rec_job.masked_item_corpus, rec_prep.MASKED_ITEM_CORPUS_SQL),
    ("ordered_event_positions", reports.ordered_event_positions, rec_prep.EVENT_POSITIONS_SQL),
    ("sku_activity", reports.sku_activity, analytics.SKU_ACTIVITY_SQL),
    ("top_viewed_skus", reports.top_viewed_skus, analytics.TOP_VIEWED_SKUS_SQL),
    ("quarantine_bad_events", intent_job.quarantine_bad_events, quality.QUARANTINE_SQL),
    ("daily_funnel", warehouse_job.daily_funnel, analytics.DAILY_FUNNEL_SQL),
    ("catalog_unit_vectors", rec_job.catalog_unit_vectors, recommend.CATALOG_UNIT_VECTORS_SQL),
    ("recommend_top10", rec_job.recommend_top10, recommend.RECOMMEND_TOP10_SQL),
    ("content_flattened", reports.content_flattened, ingest.CONTENT_FLATTENED_SQL),
    ("event_head_cap", reports.event_head_cap, reports.EVENT_HEAD_CAP_SQL),
    ("labelled_intent_set", intent_job.labelled_intent_set, intent_prep.LABELLED_INTENT_SET_SQL),
    ("warehouse_cart_labels", warehouse_job.warehouse_cart_labels, warehouse.CART_LABELS_SQL),
    ("abandonment_by_day", warehouse_job.abandonment_by_day, warehouse.ABANDONMENT_BY_DAY_SQL),
    ("tenant_summary", warehouse_job.tenant_summary, warehouse.TENANT_SUMMARY_SQL),
    ("raw_payload_checks", warehouse_job.raw_payload_checks, warehouse.RAW_PAYLOAD_CHECKS_SQL),
    ("random_split", intent_job.random_split, intent_prep.RANDOM_SPLIT_SQL),
    ("intent_tensor_shapes", intent_job.intent_tensor_shapes, intent_prep.INTENT_TENSOR_SHAPES_SQL),
    ("intent_query_tokens", intent_job.intent_query_tokens, encoding.INTENT_QUERY_TOKENS_SQL),
    ("intent_event_checks", partial(intent_job.intent_event_checks, on_failure="warn"), reports.INTENT_EVENT_CHECKS_SQL),
    ("detail_event_checks", partial(rec_job.detail_event_checks, on_failure="warn"), reports.DETAIL_EVENT_CHECKS_SQL),
    ("session_stats_checks", warehouse_job.session_stats_checks, reports.SESSION_STATS_CHECKS_SQL),
    ("corpus_stats", rec_job.corpus_stats, reports.CORPUS_STATS_SQL),
    ("intent_request_encoding", intent_job.intent_request_encoding, encoding.INTENT_REQUEST_ENCODING_SQL),
    ("padded_one_hot", intent_job.padded_one_hot, intent_prep.PADDED_ONE_HOT_SQL),
    ("search_result_views", reports.search_result_views, reports.SEARCH_RESULT_VIEWS_SQL),
    ("catalog_coverage", reports.catalog_coverage, reports.CATALOG_COVERAGE_SQL),
    ("rec_context_windows", rec_job.rec_context_windows, rec_prep.REC_CONTEXT_WINDOWS_SQL),
    ("leave_last_out", rec_job.leave_last_out, rec_prep.LEAVE_LAST_OUT_SQL),
    ("session_context_vectors", rec_job.session_context_vectors, recommend.SESSION_CONTEXT_VECTORS_SQL),
    ("similar_items", rec_job.similar_items, recommend.SIMILAR_ITEMS_SQL),
    ("fallback_recommendations", rec_job.fallback_recommendations, rec_job.FALLBACK_RECOMMENDATIONS_SQL),
    ("hit_rate_at_10", rec_job.hit_rate_at_10, rec_job.HIT_RATE_AT_10_SQL),
    ("content_checks", warehouse_job.content_checks, reports.CONTENT_CHECKS_SQL),
    ("model_contracts", warehouse_job.model_contracts, warehouse_job.MODEL_CONTRACTS_SQL),
    ("search_results_flat", reports.search_results_flat, ingest.SEARCH_RESULTS_FLAT_SQL),
    ("search_raw_load", reports.search_raw_load, ingest.SEARCH_RAW_LOAD_SQL),
    ("search_query_stats", reports.search_query_stats, analytics.SEARCH_QUERY_STATS_SQL),
    ("warehouse_raw_load", reports.warehouse_raw_load, ingest.WAREHOUSE_RAW_LOAD_SQL),
    ("validation_history", reports.validation_history, reports.VALIDATION_HISTORY_SQL),
    ("serve_recommendations", rec_job.serve_recommendations, rec_job.SERVE_RECOMMENDATIONS_SQL),
    ("user_defined_checks", partial(reports.user_defined_checks, on_failure="warn"), table_checks.BROWSING_CHECKS_SQL),
    ("recommender_baselines", rec_job.recommender_baselines, baselines.RECOMMENDER_BASELINES_SQL),
    ("session_funnel_paths", warehouse_job.session_funnel_paths, journeys.SESSION_FUNNEL_PATHS_SQL),
    ("abandoned_cart_items", warehouse_job.abandoned_cart_items, journeys.ABANDONED_CART_ITEMS_SQL),
    ("cart_affinity", reports.cart_affinity, merchandising.CART_AFFINITY_SQL),
    ("category_price_funnel", reports.category_price_funnel, merchandising.CATEGORY_PRICE_FUNNEL_SQL),
    ("search_to_purchase", reports.search_to_purchase, merchandising.SEARCH_TO_PURCHASE_SQL),
    ("masked_eval_windows", rec_job.masked_eval_windows, rec_prep.MASKED_EVAL_WINDOWS_SQL),
    ("sequences_to_first_add", intent_monitoring.sequences_to_first_add, intent_prep.SEQUENCES_TO_FIRST_ADD_SQL),
    ("serving_drift", intent_monitoring.serving_drift, monitoring.SERVING_DRIFT_SQL),
    ("table_profile", reports.table_profile, reports.TABLE_PROFILE_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_reference_sql(spark, request, folder, name, query, sql):
    root = request.getfixturevalue(folder)
    assert_same(query(spark, root), duck(root), sql)
