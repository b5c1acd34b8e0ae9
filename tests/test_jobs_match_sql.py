"""Check that every job expressible in SQL returns exactly the rows of its DuckDB reference query."""

import pytest

from patronlens.plans import (
    campaigns,
    campaigns_sql,
    clusters,
    clusters_sql,
    exploration,
    exploration_sql,
    feeds,
    feeds_sql,
    forecasting,
    forecasting_sql,
    ingest,
    ingest_sql,
    market_baskets,
    market_baskets_sql,
    quality,
    quality_sql,
    scoring,
    scoring_sql,
    segmentation,
    segmentation_sql,
    value,
    value_sql,
)
from tests.support import assert_same_rows, assert_scalable_plan

REFERENCE_SQL = {
    ingest.invoice_csv_ingest: ingest_sql.ACCEPTED_INVOICE_LINES,
    ingest.snapshot_csv_ingest: ingest_sql.ACCEPTED_CUSTOMERS,
    ingest.invoice_csv_round_trip: ingest_sql.RELOADED_LINES,
    ingest.invoice_year_load: ingest_sql.TRADING_YEAR_LINES,
    ingest.snapshot_preparation: ingest_sql.PREPARED_SNAPSHOT,
    ingest.snapshot_upsert: ingest_sql.UPDATED_SNAPSHOT,
    quality.cleaning_funnel: quality_sql.OUTCOME_TOTALS,
    quality.cancelled_lines: quality_sql.CANCELLED_LINES,
    quality.snapshot_audit: quality_sql.SNAPSHOT_VIOLATIONS,
    quality.snapshot_negative_spend: quality_sql.NEGATIVE_SPENDERS,
    quality.outlier_limits: quality_sql.OUTLIER_LIMITS,
    quality.capped_invoice_lines: quality_sql.CAPPED_LINES,
    quality.capping_box_stats: quality_sql.BOX_STATS,
    quality.snapshot_clamped_totals: quality_sql.CLAMPED_TOTALS,
    quality.snapshot_capping_summary: quality_sql.TOTALS_BEFORE_AND_AFTER_CAPPING,
    exploration.invoice_data_profile: exploration_sql.INVOICE_PROFILE,
    exploration.invoice_missing_values: exploration_sql.MISSING_VALUES,
    exploration.snapshot_data_profile: exploration_sql.SNAPSHOT_PROFILE,
    exploration.invoice_numeric_summary: exploration_sql.NUMERIC_SUMMARY,
    exploration.customer_measure_summary: exploration_sql.CUSTOMER_METRIC_STATS,
    exploration.invoice_value_counts: exploration_sql.VALUE_COUNTS,
    exploration.first_and_last_lines: exploration_sql.FIRST_AND_LAST_LINES,
    exploration.product_summary: exploration_sql.PRODUCT_TOTALS,
    exploration.top_products: exploration_sql.BEST_SELLERS,
    exploration.product_return_rates: exploration_sql.RETURN_RATES,
    exploration.cancellation_matching: exploration_sql.MATCHED_RETURNS,
    exploration.invoice_totals: exploration_sql.RANKED_INVOICES,
    exploration.top_invoice_lines: exploration_sql.LARGEST_LINES,
    exploration.channel_summary: exploration_sql.CHANNEL_TOTALS,
    exploration.top_customers: exploration_sql.TOP_CUSTOMERS,
    segmentation.rfm_segmentation: segmentation_sql.INVOICE_SEGMENTS,
    segmentation.rfm_segment_id_lists: segmentation_sql.ID_LIST_CUSTOMERS,
    segmentation.snapshot_rfm_segmentation: segmentation_sql.SNAPSHOT_SEGMENTS,
    segmentation.country_rfm_segmentation: segmentation_sql.COUNTRY_SEGMENTS,
    segmentation.trading_year_segmentation: segmentation_sql.TRADING_YEAR_SEGMENTS,
    segmentation.rf_code_customers: segmentation_sql.BEST_AND_WORST_CODES,
    segmentation.incremental_rfm_refresh: segmentation_sql.REFRESHED_SEGMENTS,
    segmentation.monthly_segment_history: segmentation_sql.MONTHLY_SEGMENTS,
    segmentation.segment_migration: segmentation_sql.SEGMENT_TRANSITIONS,
    segmentation.segment_profile: segmentation_sql.SEGMENT_PROFILES,
    segmentation.segment_top_products: segmentation_sql.TOP_PRODUCTS_BY_SEGMENT,
    segmentation.rf_score_grid: segmentation_sql.SCORE_GRID,
    segmentation.rfm_histograms: segmentation_sql.SNAPSHOT_HISTOGRAMS,
    segmentation.invoice_rfm_histograms: segmentation_sql.INVOICE_HISTOGRAMS,
    campaigns.new_brand_audience: campaigns_sql.NEW_BRAND_MEMBERS,
    campaigns.discount_audience: campaigns_sql.DISCOUNT_MEMBERS,
    campaigns.segmented_customer_interests: campaigns_sql.SEGMENTS_WITH_INTERESTS,
    campaigns.campaign_audiences: campaigns_sql.CAMPAIGN_MEMBERS,
    campaigns.campaign_response: campaigns_sql.CAMPAIGN_RESPONSES,
    campaigns.audience_changes: campaigns_sql.MEMBERSHIP_CHANGES,
    campaigns.campaign_files_run: campaigns_sql.FILE_CUSTOMER_AUDIENCE_FLAGS,
    value.historical_cltv: value_sql.HISTORICAL_VALUES,
    value.cltv_tier_summary: value_sql.TIER_TOTALS,
    value.repeat_churn_rate: value_sql.REPEAT_RATES,
    value.cohort_retention: value_sql.COHORTS_BY_MONTH,
    value.segment_tier_matrix: value_sql.SEGMENTS_BY_TIER,
    value.win_back_list: value_sql.WIN_BACK_CALLS,
    forecasting.lifetime_summary: forecasting_sql.INVOICE_LIFETIMES,
    forecasting.snapshot_lifetime_summary: forecasting_sql.SNAPSHOT_LIFETIMES,
    scoring.expected_purchases: scoring_sql.EXPECTED_PURCHASES,
    scoring.company_purchase_forecast: scoring_sql.TOTAL_PURCHASES,
    scoring.discounted_cltv: scoring_sql.DISCOUNTED_VALUES,
    scoring.top_predicted_customers: scoring_sql.TOP_INVOICE_CUSTOMERS,
    scoring.purchase_frequency_fit: scoring_sql.INVOICE_FREQUENCY_FIT,
    scoring.order_value_relationship: scoring_sql.ORDER_VALUE_CORRELATION,
    clusters.scaled_rfm_features: clusters_sql.SCALED_METRICS,
    market_baskets.invoice_baskets: market_baskets_sql.HOME_MARKET_BASKETS,
    market_baskets.frequent_itemsets: market_baskets_sql.FREQUENT_ITEMSETS,
    market_baskets.basket_rules: market_baskets_sql.ASSOCIATION_RULES,
    market_baskets.country_pair_rules: market_baskets_sql.COUNTRY_PAIR_RULES,
    market_baskets.rule_recommendations: market_baskets_sql.RECOMMENDATIONS,
    feeds.stream_feed_ingest: feeds_sql.LINES_WITH_OUTCOME,
    feeds.stream_customer_totals: feeds_sql.CUSTOMER_TOTALS,
    feeds.stream_daily_revenue: feeds_sql.DAILY_REVENUE,
    feeds.stream_invoice_baskets: feeds_sql.ASSEMBLED_BASKETS,
    feeds.stream_outlier_alerts: feeds_sql.OUTLIER_ALERTS,
    feeds.stream_cltv_scoring: feeds_sql.LATEST_SCORES,
    feeds.stream_reactivated_customers: feeds_sql.REACTIVATED_CUSTOMERS,
}


@pytest.fixture(scope="module", autouse=True)
def started(request, datasets):
    """Submit the jobs for all selected tests up front so they run concurrently."""
    for item in request.session.items:
        if item.module is request.module:
            datasets[item.callspec.params["dataset"]].start(item.callspec.params["job"])


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_sql(job, dataset):
    expected = dataset.sql(REFERENCE_SQL[job])
    assert_same_rows(dataset.rows(job), expected)
    assert_scalable_plan(dataset.plan(job))
