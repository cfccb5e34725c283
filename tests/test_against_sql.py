"""Compare every query expressible in SQL with its DuckDB reference on sample, edge-case and empty tables."""

import pytest

from dialtally.analytics import duckdb_sql as analytics_sql
from dialtally.analytics import queries as analytics
from dialtally.deliveries import duckdb_sql as deliveries_sql
from dialtally.deliveries import queries as deliveries
from dialtally.layers import duckdb_sql as layers_sql
from dialtally.layers import queries as layers
from dialtally.matching import duckdb_sql as matching_sql
from dialtally.matching import queries as matching
from dialtally.plans import duckdb_sql as plans_sql
from dialtally.plans import queries as plans
from dialtally.quality import duckdb_sql as quality_sql
from dialtally.quality import queries as quality
from dialtally.streaming import duckdb_sql as streaming_sql
from dialtally.streaming import queries as streaming
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    plans.employee_join: plans_sql.EMPLOYEES,
    plans.address_split: plans_sql.SPLIT_ADDRESSES,
    plans.it_top_sellers: plans_sql.IT_TOP_SELLERS,
    plans.marketing_addresses: plans_sql.MARKETING_ADDRESSES,
    plans.department_breakdown: plans_sql.DEPARTMENT_BREAKDOWN,
    plans.top_performers_per_department: plans_sql.TOP_PERFORMERS,
    plans.top_products_per_department: plans_sql.TOP_PRODUCTS,
    plans.best_salesperson_per_country: plans_sql.BEST_SALESPEOPLE,
    plans.best_salesperson_by_id: plans_sql.BEST_SALESPEOPLE_BY_ID,
    plans.report_run: plans_sql.FILES_FROM_DELIVERIES,
    plans.report_run_halt_on_failure: plans_sql.STRICT_RUN_OUTCOME,
    plans.report_run_skip_intermediate: plans_sql.BASIC_RUN_OUTCOME,
    plans.run_journal: plans_sql.JOURNAL_OF_TWO_RUNS,
    quality.dq_key_not_null: quality_sql.NULL_ID_CHECKS,
    quality.dq_key_unique: quality_sql.UNIQUE_ID_CHECKS,
    quality.dq_row_count: quality_sql.ROW_COUNT_CHECKS,
    quality.dq_non_negative: quality_sql.NON_NEGATIVE_CHECKS,
    quality.dq_foreign_key: quality_sql.CALLER_CHECK,
    quality.dq_successful_le_made: quality_sql.SUCCESSES_CHECK,
    quality.dq_address_format: quality_sql.ADDRESS_CHECK,
    quality.dq_basic_suite: quality_sql.BASIC_CHECKS,
    quality.dq_intermediate_suite: quality_sql.INTERMEDIATE_CHECKS,
    quality.dq_gate: quality_sql.WARNINGS,
    quality.dq_offending_values: quality_sql.OFFENDING_VALUES,
    quality.dq_configured_rules: quality_sql.CONFIGURED_RULE_RESULTS,
    quality.dq_duplicate_keys: quality_sql.DUPLICATE_IDS,
    quality.dq_namesakes: quality_sql.SHARED_NAMES,
    quality.dq_one_to_one: quality_sql.UNPAIRED_EMPLOYEES,
    quality.dq_orphan_callers: quality_sql.ORPHAN_CALLERS,
    quality.dq_join_impact: quality_sql.JOIN_IMPACT,
    quality.dq_department_scorecard: quality_sql.DEPARTMENT_ISSUES,
    quality.dq_column_profile: quality_sql.COLUMN_PROFILE,
    quality.dq_label_variants: quality_sql.LABEL_VARIANTS,
    quality.dq_id_gaps: quality_sql.ID_GAPS,
    quality.dq_sales_drift: quality_sql.MONTHLY_DRIFT,
    deliveries.csv_scan: deliveries_sql.DELIVERED_SALES,
    deliveries.csv_type_inference: deliveries_sql.INFERRED_TYPES,
    deliveries.csv_delivery_audit: deliveries_sql.FILE_AUDIT,
    deliveries.csv_header_drift: deliveries_sql.HEADER_LAYOUTS,
    deliveries.csv_strict_load: deliveries_sql.REJECTED_LINES,
    deliveries.csv_column_gate: deliveries_sql.FILES_WITH_REQUIRED_COLUMNS,
    deliveries.dq_gate_per_batch: deliveries_sql.BATCH_VERDICTS,
    deliveries.csv_single_file_sink: deliveries_sql.PROFILES_AS_PUBLISHED,
    deliveries.csv_export_per_country: deliveries_sql.SALES_PER_COUNTRY,
    layers.bronze_ingest: layers_sql.RAW_INVENTORY,
    layers.silver_sales_enriched: layers_sql.ENRICHED_SALES,
    layers.silver_employees_clean: layers_sql.CLEAN_EMPLOYEES,
    layers.silver_sales_quarantine: layers_sql.QUARANTINED_SALES,
    layers.gold_reports_from_clean_rows: layers_sql.CLEAN_AND_RAW_METRICS,
    layers.sales_upsert: layers_sql.CURRENT_SALES,
    layers.gold_totals_incremental: layers_sql.CURRENT_SALES_TOTALS,
    layers.employee_upsert: layers_sql.CURRENT_EMPLOYEES,
    layers.layered_run_incremental: layers_sql.METRICS_AFTER_EACH_LOAD,
    layers.quarantine_release: layers_sql.RELEASED_SALES,
    layers.month_end_restatement: layers_sql.RESTATED_MONTHS,
    layers.department_history: layers_sql.DEPARTMENT_PERIODS,
    layers.department_units_at_sale_time: layers_sql.UNITS_AT_SALE_TIME,
    analytics.address_standardize: analytics_sql.STANDARDIZED_ADDRESSES,
    analytics.bonus_winner_per_department: analytics_sql.BONUS_WINNERS,
    analytics.top_sellers_all_departments: analytics_sql.TOP_SELLERS_PER_DEPARTMENT,
    analytics.top_products_all_countries: analytics_sql.TOP_PRODUCTS_PER_COUNTRY,
    analytics.best_salesperson_per_month: analytics_sql.MONTHLY_LEADERS,
    analytics.employee_scorecard: analytics_sql.EMPLOYEE_SCORECARDS,
    analytics.sales_dashboard_totals: analytics_sql.DASHBOARD_TOTALS,
    analytics.department_monthly_trend: analytics_sql.MONTHLY_TREND,
    analytics.product_mix_by_age_band: analytics_sql.PRODUCT_MIX_BY_AGE,
    streaming.stream_csv_ingest: streaming_sql.RECORDS_PER_DELIVERY_DAY,
    streaming.stream_sales_dedup: streaming_sql.DISTINCT_SALES,
    streaming.stream_top_products: plans_sql.TOP_PRODUCTS,
    streaming.stream_best_salesperson: plans_sql.BEST_SALESPEOPLE,
    streaming.stream_department_breakdown: streaming_sql.CURRENT_DEPARTMENT_TOTALS,
    streaming.stream_daily_country_sales: streaming_sql.DAILY_COUNTRY_SALES,
    streaming.stream_quality_monitor: streaming_sql.DAILY_QUALITY_COUNTS,
    matching.duplicate_employee_groups: matching_sql.SAME_PERSON_GROUPS,
    matching.company_name_groups: matching_sql.COMPANY_GROUPS,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_sample_tables(spark, sample_folder, query):
    assert_matches_sql(query(spark, sample_folder), SQL_BY_QUERY[query], sample_folder)


@parametrize_queries
@pytest.mark.usefixtures("as_if_large")
def test_edge_case_tables_with_large_data_plans(spark, awkward_folder, query):
    assert_matches_sql(
        query(spark, awkward_folder), SQL_BY_QUERY[query], awkward_folder
    )


@parametrize_queries
def test_empty_tables(spark, empty_folder, query):
    assert_matches_sql(query(spark, empty_folder), SQL_BY_QUERY[query], empty_folder)
