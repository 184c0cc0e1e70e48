"""Compare every result that can be expressed in SQL with its reference query."""

from concurrent.futures import ThreadPoolExecutor
from threading import Lock

import pytest

from riskledger.jobs import billing as billing_jobs
from riskledger.jobs import customer_policies, exchange, loading, merging
from riskledger.plans import (
    activity,
    billing,
    claims,
    customers,
    deliveries,
    payoff,
    premiums,
    quality,
    risk,
    transactions,
    words,
)
from riskledger.streaming import claims as claim_streams
from riskledger.streaming import payments as payment_streams
from riskledger.streaming import transactions as transaction_streams
from riskledger.streaming import windows
from riskledger.streaming import words as word_streams
from tests.support import assert_matches_sql, collect_rows

SQL_BY_REPORT = {
    transactions.customer_policy_links: transactions.CUSTOMER_POLICY_LINKS_SQL,
    transactions.complaint_counts: transactions.COMPLAINT_COUNTS_SQL,
    transactions.claim_counts: transactions.CLAIM_COUNTS_SQL,
    transactions.service_counts: transactions.SERVICE_COUNTS_SQL,
    transactions.payment_fairness: transactions.PAYMENT_FAIRNESS_SQL,
    transactions.policy_transactions: transactions.POLICY_TRANSACTIONS_SQL,
    payoff.payoff_schedule: payoff.PAYOFF_SCHEDULE_SQL,
    payoff.payoff_schedule_rows: payoff.PAYOFF_SCHEDULE_ROWS_SQL,
    payoff.exposure_by_year: payoff.EXPOSURE_BY_YEAR_SQL,
    risk.customer_policies: risk.CUSTOMER_POLICIES_SQL,
    risk.policy_risk_scores: risk.POLICY_RISK_SCORES_SQL,
    risk.claim_risk_at_claim_date: risk.CLAIM_RISK_AT_CLAIM_DATE_SQL,
    risk.risk_history: risk.RISK_HISTORY_SQL,
    risk.risk_migration: risk.RISK_MIGRATION_SQL,
    risk.risk_rule_sensitivity: risk.RISK_RULE_SENSITIVITY_SQL,
    risk.risk_by_demographics: risk.RISK_BY_DEMOGRAPHICS_SQL,
    risk.top_exposure_customers: risk.TOP_EXPOSURE_CUSTOMERS_SQL,
    claims.claim_cover_check: claims.CLAIM_COVER_CHECK_SQL,
    claims.repeat_claims: claims.REPEAT_CLAIMS_SQL,
    claims.claim_development_triangle: claims.CLAIM_DEVELOPMENT_TRIANGLE_SQL,
    claims.outstanding_claims: claims.OUTSTANDING_CLAIMS_SQL,
    premiums.missed_payment_streaks: premiums.MISSED_PAYMENT_STREAKS_SQL,
    premiums.unmarked_defaulters: premiums.UNMARKED_DEFAULTERS_SQL,
    premiums.premium_arrears: premiums.PREMIUM_ARREARS_SQL,
    premiums.policy_retention_curve: premiums.POLICY_RETENTION_CURVE_SQL,
    premiums.customer_future_premium: premiums.CUSTOMER_FUTURE_PREMIUM_SQL,
    activity.policy_timeline: activity.POLICY_TIMELINE_SQL,
    activity.monthly_activity: activity.MONTHLY_ACTIVITY_SQL,
    activity.complaint_outcomes: activity.COMPLAINT_OUTCOMES_SQL,
    customers.customer_360: customers.CUSTOMER_360_SQL,
    quality.orphan_records: quality.ORPHAN_RECORDS_SQL,
    quality.repeated_keys: quality.REPEATED_KEYS_SQL,
    quality.reused_transaction_refs: quality.REUSED_TRANSACTION_REFS_SQL,
    quality.field_rule_violations: quality.FIELD_RULE_VIOLATIONS_SQL,
    words.word_counts: words.WORD_COUNTS_SQL,
    words.distinct_word_count: words.DISTINCT_WORD_COUNT_SQL,
    words.top_words_per_file: words.TOP_WORDS_PER_FILE_SQL,
    words.frequent_words: words.FREQUENT_WORDS_SQL,
    deliveries.csv_line_audit: deliveries.CSV_LINE_AUDIT_SQL,
    deliveries.appended_runs: deliveries.APPENDED_RUNS_SQL,
    deliveries.customer_change_log: deliveries.CUSTOMER_CHANGE_LOG_SQL,
    customer_policies.customer_policies_job: risk.CUSTOMER_POLICIES_SQL,
    exchange.exchange_packed_transactions: exchange.PACKED_TRANSACTIONS_SQL,
    loading.load_customers: loading.LOADED_CUSTOMERS_SQL,
    loading.load_policies: loading.LOADED_POLICIES_SQL,
    loading.load_policy_activity: loading.LOADED_POLICY_ACTIVITY_SQL,
    merging.upsert_policies: merging.UPSERTED_POLICIES_SQL,
    merging.merge_new_payments: merging.MERGED_PAYMENTS_SQL,
    word_streams.stream_word_counts_job: word_streams.BATCH_WORD_COUNTS_SQL,
    word_streams.stream_running_word_counts: word_streams.RUNNING_WORD_COUNTS_SQL,
    windows.stream_event_time_word_counts: windows.EVENT_TIME_WORD_COUNTS_SQL,
    windows.stream_trending_words: windows.TRENDING_WORDS_SQL,
    claim_streams.stream_claim_triage: claim_streams.CLAIM_ROUTES_SQL,
    claim_streams.stream_complaints_after_claims: claim_streams.COMPLAINTS_AFTER_CLAIMS_SQL,
    payment_streams.stream_payment_ingest: payment_streams.INGESTED_PAYMENTS_SQL,
    payment_streams.stream_policy_risk: payment_streams.PAID_POLICY_RISK_SQL,
    transaction_streams.stream_policy_transactions: transaction_streams.DISTINCT_TRANSACTIONS_SQL,
    billing_jobs.claim_overpayment_review: billing_jobs.OVERPAID_CLAIMS_SQL,
    billing_jobs.claim_adjudication_job: billing_jobs.CLAIM_DECISIONS_SQL,
    billing.loss_ratio_by_cohort: billing.LOSS_RATIOS_SQL,
    billing.provider_peer_comparison: billing.PEER_COMPARISON_SQL,
    billing.provider_shared_claimants: billing.SHARED_CLAIMANTS_SQL,
    billing.procedure_bundles: billing.PROCEDURE_BUNDLES_SQL,
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since planning time dominates small queries."""
    # Concurrent runs of the same query could publish to the same table name.
    query_locks = {query: Lock() for query in SQL_BY_REPORT}

    def compare(query, data_dir):
        with query_locks[query]:
            assert_matches_sql(query(spark, data_dir), SQL_BY_REPORT[query], data_dir)

    selected_cases = [
        (test.callspec.params["query"], test.callspec.params["tables"])
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (query, tables): pool.submit(compare, query, request.getfixturevalue(tables))
        for query, tables in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_REPORT)
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_result_matches_reference_sql(comparisons, query, tables):
    comparisons[query, tables].result()


def test_every_scenario_is_reported_even_without_policies(spark, empty_dir):
    scenarios = collect_rows(risk.risk_rule_sensitivity(spark, empty_dir))
    assert len({scenario[:3] for scenario in scenarios}) == len(scenarios) == 36
    assert {scenario[3:] for scenario in scenarios} == {(0, 0, 0)}
