"""Every job with reference SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import os

import pytest

from basketry.plans import affinity, analysis, basket_jobs, changes, extraction, listings, mining_jobs, parsing, quality, saved
from tests.oracle import assert_same_rows, duckdb_rows

# Jobs whose output depends most on the dirty rows; they also run on the odd copy of the tables.
DIRTY_SENSITIVE = [
    (parsing.parse_interaction_lines, parsing.PARSE_INTERACTION_LINES_SQL),
    (parsing.interaction_line_rejects, parsing.INTERACTION_LINE_REJECTS_SQL),
    (parsing.parse_review_lines, parsing.PARSE_REVIEW_LINES_SQL),
    (parsing.review_line_rejects, parsing.REVIEW_LINE_REJECTS_SQL),
    (parsing.interactions_csv_roundtrip, parsing.INTERACTIONS_CSV_ROUNDTRIP_SQL),
    (basket_jobs.baskets_by_user, basket_jobs.BASKETS_BY_USER_SQL),
    (basket_jobs.baskets_by_business, basket_jobs.BASKETS_BY_BUSINESS_SQL),
    (basket_jobs.qualified_baskets, basket_jobs.QUALIFIED_BASKETS_SQL),
    (basket_jobs.basket_count, basket_jobs.BASKET_COUNT_SQL),
    (basket_jobs.basket_size_histogram, basket_jobs.BASKET_SIZE_HISTOGRAM_SQL),
    (basket_jobs.item_counts, basket_jobs.ITEM_COUNTS_SQL),
    (basket_jobs.top_items, basket_jobs.TOP_ITEMS_SQL),
    (saved.load_saved_itemsets, saved.LOAD_SAVED_ITEMSETS_SQL),
    (saved.itemset_lines_roundtrip, saved.ITEMSET_LINES_ROUNDTRIP_SQL),
    (saved.itemsets_parquet_roundtrip, saved.LOAD_SAVED_ITEMSETS_SQL),
    (saved.common_itemsets, saved.COMMON_ITEMSETS_SQL),
    (saved.positional_matches, saved.POSITIONAL_MATCHES_SQL),
    (saved.comparison_lines, saved.COMPARISON_LINES_SQL),
    (extraction.extract_state_interactions, extraction.EXTRACT_STATE_INTERACTIONS_SQL),
    (extraction.extract_drop_interactions, extraction.EXTRACT_DROP_INTERACTIONS_SQL),
    (quality.duplicate_reviews, quality.DUPLICATE_REVIEWS_SQL),
    (quality.dedupe_reviews, quality.DEDUPE_REVIEWS_SQL),
    (quality.orphan_reviews, quality.ORPHAN_REVIEWS_SQL),
    (quality.business_record_conflicts, quality.BUSINESS_RECORD_CONFLICTS_SQL),
    (quality.state_filter_misses, quality.STATE_FILTER_MISSES_SQL),
    (quality.latest_review_lines, quality.LATEST_REVIEW_LINES_SQL),
    (quality.merge_review_drop, quality.MERGE_REVIEW_DROP_SQL),
    (extraction.review_drop_audit, extraction.REVIEW_DROP_AUDIT_SQL),
    (affinity.similar_businesses, affinity.SIMILAR_BUSINESSES_SQL),
    (affinity.co_reviewer_groups, affinity.CO_REVIEWER_GROUPS_SQL),
    (affinity.frequent_review_sequences, affinity.FREQUENT_REVIEW_SEQUENCES_SQL),
    (changes.refresh_itemsets_after_drop, changes.REFRESH_ITEMSETS_AFTER_DROP_SQL),
    (changes.rule_backtest, changes.RULE_BACKTEST_SQL),
    (listings.duplicate_listings, listings.DUPLICATE_LISTINGS_SQL),
]

MINING = [
    (basket_jobs.pair_counts, basket_jobs.PAIR_COUNTS_SQL),
    (basket_jobs.frequent_triples, basket_jobs.FREQUENT_TRIPLES_SQL),
    (basket_jobs.restricted_baskets, basket_jobs.RESTRICTED_BASKETS_SQL),
    (basket_jobs.chunk_thresholds, basket_jobs.CHUNK_THRESHOLDS_SQL),
    (mining_jobs.son_frequent_by_user, mining_jobs.FREQUENT_BY_USER_SQL),
    (mining_jobs.son_frequent_by_business, mining_jobs.FREQUENT_BY_BUSINESS_SQL),
    (mining_jobs.son_candidates_by_user, mining_jobs.CANDIDATES_BY_USER_SQL),
    (mining_jobs.son_candidates_by_business, mining_jobs.CANDIDATES_BY_BUSINESS_SQL),
    (mining_jobs.son_report_by_user, mining_jobs.SON_REPORT_BY_USER_SQL),
    (mining_jobs.son_qualified_users, mining_jobs.FREQUENT_QUALIFIED_USERS_SQL),
    (mining_jobs.son_report_by_business, mining_jobs.SON_REPORT_BY_BUSINESS_SQL),
    (mining_jobs.son_report_qualified_users, mining_jobs.SON_REPORT_QUALIFIED_USERS_SQL),
    (mining_jobs.candidate_support, mining_jobs.CANDIDATE_SUPPORT_SQL),
    (mining_jobs.candidate_support_qualified_users, mining_jobs.CANDIDATE_SUPPORT_QUALIFIED_USERS_SQL),
    (mining_jobs.son_qualified_businesses, mining_jobs.FREQUENT_QUALIFIED_BUSINESSES_SQL),
    (mining_jobs.fpgrowth_by_user, mining_jobs.FREQUENT_BY_USER_SQL),
    (mining_jobs.fpgrowth_by_business, mining_jobs.FREQUENT_BY_BUSINESS_SQL),
    (mining_jobs.fpgrowth_qualified_users, mining_jobs.FREQUENT_QUALIFIED_USERS_SQL),
    (mining_jobs.compare_son_fpgrowth, mining_jobs.COMPARE_SON_FPGROWTH_SQL),
    (mining_jobs.apriori_itemsets, mining_jobs.APRIORI_ITEMSETS_SQL),
    (mining_jobs.itemsets_ranked, mining_jobs.ITEMSETS_RANKED_SQL),
    (mining_jobs.report_lines, mining_jobs.REPORT_LINES_SQL),
    (mining_jobs.nv_chain_itemsets, mining_jobs.NV_CHAIN_ITEMSETS_SQL),
    (saved.saved_itemset_support, saved.SAVED_ITEMSET_SUPPORT_SQL),
    (saved.containing_baskets, saved.CONTAINING_BASKETS_SQL),
    (saved.compare_saved_run_with_mining, saved.COMPARE_SAVED_RUN_WITH_MINING_SQL),
    (analysis.frequent_itemsets_per_state, analysis.FREQUENT_ITEMSETS_PER_STATE_SQL),
    (analysis.yearly_frequent_pairs, analysis.YEARLY_FREQUENT_PAIRS_SQL),
    (analysis.frequent_category_sets, analysis.FREQUENT_CATEGORY_SETS_SQL),
    (analysis.positive_review_itemsets, analysis.POSITIVE_REVIEW_ITEMSETS_SQL),
    (analysis.support_threshold_sweep, analysis.SUPPORT_THRESHOLD_SWEEP_SQL),
    (analysis.maximal_itemsets, analysis.MAXIMAL_ITEMSETS_SQL),
    (analysis.closed_itemsets, analysis.CLOSED_ITEMSETS_SQL),
    (analysis.association_rules, analysis.ASSOCIATION_RULES_SQL),
    (analysis.rule_recommendations, analysis.RULE_RECOMMENDATIONS_SQL),
    (analysis.itemsets_with_top_item, analysis.ITEMSETS_WITH_TOP_ITEM_SQL),
    (analysis.approx_pair_support, basket_jobs.PAIR_COUNTS_SQL),
]


def _name(case) -> str:
    return case[0].__name__


@pytest.mark.parametrize("case", DIRTY_SENSITIVE + MINING, ids=_name)
def test_small_tables(spark, small_dir, case):
    job, sql = case
    assert_same_rows(job(spark, small_dir).collect(), duckdb_rows(small_dir, sql), job.__name__)


@pytest.mark.parametrize("case", DIRTY_SENSITIVE, ids=_name)
def test_odd_tables(spark, data_root, case):
    odd = f"{data_root}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd copy of the tables")
    job, sql = case
    assert_same_rows(job(spark, odd).collect(), duckdb_rows(odd, sql), job.__name__)
