"""Tests for physical plan properties that only affect performance at scale."""

import re

import pytest

from riskledger.operators.parsing import accepted, parse_table
from riskledger.plans import (
    activity,
    claims,
    customers,
    premiums,
    risk,
    transactions,
    words,
)
from riskledger.sources.tables import read_table
from tests.support import get_physical_plan, settings


def get_scanned_columns(plan):
    return sorted(
        re.sub(r":\w+", "", schema) for schema in re.findall(r"struct<([^>]*)>\n", plan)
    )


@pytest.mark.parametrize(
    "report",
    [
        risk.customer_policies,
        risk.risk_history,
        risk.risk_rule_sensitivity,
        risk.claim_risk_at_claim_date,
        claims.claim_cover_check,
        premiums.premium_arrears,
        activity.monthly_activity,
        customers.customer_360,
        words.frequent_words,
    ],
)
def test_plan_has_no_python_udfs_cross_joins_or_forced_broadcasts(
    spark, sample_dir, report
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(report(spark, sample_dir))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|Broadcast", plan)


def test_transactions_scan_each_table_once_with_column_pruning(spark, sample_dir):
    plan = get_physical_plan(transactions.policy_transactions(spark, sample_dir))
    expected = [
        "customerid",
        "policyid",
        "policyid",
        "policyid,customerid",
        "policyid,status",
    ]
    assert get_scanned_columns(plan) == expected


def test_filters_are_pushed_down_to_scan(spark, sample_dir):
    plan = get_physical_plan(premiums.approx_paying_policies(spark, sample_dir))
    assert "PushedFilters: [IsNotNull(policyid), IsNotNull(datetime)]" in plan


def test_top_words_apply_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(words.top_words_per_file(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_policy_timeline_reuses_exchange_for_large_policy_events(spark, sample_dir):
    timeline_df = activity.policy_timeline(spark, sample_dir)
    timeline_df.collect()
    assert "ReusedExchange" in get_physical_plan(timeline_df)


def test_filter_does_not_duplicate_line_parsing_or_validation(spark, sample_dir):
    parsed_df = accepted(
        parse_table(read_table(spark, sample_dir, "csv_lines"), "payments")
    )
    plan = get_physical_plan(parsed_df)
    assert (plan.count("split("), plan.count("RLIKE(")) == (1, 1)


@pytest.mark.parametrize(
    "report",
    [words.approx_distinct_words, words.frequent_words, words.top_words_per_file],
)
def test_word_reports_reuse_exchange_for_subtotals_and_totals(
    spark, sample_dir, report
):
    result_df = report(spark, sample_dir)
    result_df.collect()
    assert "ReusedExchange" in get_physical_plan(result_df)


def test_customer_policies_plan_has_seven_shuffles(spark, sample_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            get_physical_plan(risk.customer_policies(spark, sample_dir)).count(
                "Exchange"
            )
            == 7
        )


def test_monthly_activity_reads_only_preaggregated_volumes(spark, sample_dir):
    assert all(
        "volumes" in path
        for path in activity.monthly_activity(spark, sample_dir).inputFiles()
    )
