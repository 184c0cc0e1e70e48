"""Tests that compare approximate aggregations and samples with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from riskledger.operators.claims import AUDIT_WEIGHTS
from riskledger.plans.claims import claim_audit_sample
from riskledger.plans.payoff import PAYOFF_SCHEDULE_ROWS_SQL, insured_value_quantiles
from riskledger.plans.premiums import approx_paying_policies
from riskledger.plans.quality import column_profile
from riskledger.plans.risk import LOWEST_POLICY_RISK_SQL
from riskledger.plans.transactions import INVALID_PAYMENT_SQL
from riskledger.plans.words import TEXT_WORDS_SQL, approx_distinct_words
from riskledger.sources.schemas import BOOK_TABLES, SCHEMAS
from tests.support import collect_rows, settings, fetch_sql_rows


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_estimates_within_tolerance(result_df, exact_sql, data_dir, estimated):
    """Assert that the last ``estimated`` columns are within 5% or +/-2 and the rest are exact."""
    actual = collect_rows(result_df)
    expected = fetch_sql_rows(exact_sql, data_dir)
    assert [row[:-estimated] for row in actual] == [
        row[:-estimated] for row in expected
    ]
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row[-estimated:] == pytest.approx(
            expected_row[-estimated:], rel=0.05, abs=2
        )


def test_approx_distinct_words(spark, data_dir):
    exact_sql = f"""
    SELECT if(grouping(file_name) = 1, 'corpus', 'file'), coalesce(file_name, ''),
        count(*), count(DISTINCT word)
    FROM ({TEXT_WORDS_SQL}) GROUP BY ROLLUP (file_name)
    """
    assert_estimates_within_tolerance(
        approx_distinct_words(spark, data_dir), exact_sql, data_dir, estimated=1
    )


def test_approx_paying_policies(spark, data_dir):
    exact_sql = f"""
    WITH paid AS (
        SELECT policyid, date_trunc('month', datetime)::DATE AS first_day FROM payments
        WHERE policyid IS NOT NULL AND datetime IS NOT NULL AND NOT {INVALID_PAYMENT_SQL}
    )
    SELECT first_day, count(*), count(DISTINCT policyid),
        (SELECT count(DISTINCT policyid) FROM paid
            WHERE first_day BETWEEN this.first_day - INTERVAL 11 MONTH AND this.first_day),
        (SELECT count(DISTINCT policyid) FROM paid WHERE first_day <= this.first_day)
    FROM paid this GROUP BY first_day
    """
    assert_estimates_within_tolerance(
        approx_paying_policies(spark, data_dir), exact_sql, data_dir, estimated=3
    )


def test_column_profile(spark, data_dir):
    exact_sql = " UNION ALL ".join(f"""
        SELECT '{table}', '{column}', count(*), count(*) - count({column}),
            count(*) FILTER ({column}::VARCHAR = ''), min({column})::VARCHAR, max({column})::VARCHAR,
            count(DISTINCT {column})
        FROM {table}
        """ for table in BOOK_TABLES for column in SCHEMAS[table].names)
    assert_estimates_within_tolerance(
        column_profile(spark, data_dir), exact_sql, data_dir, estimated=1
    )


def test_insured_value_quantiles(spark, data_dir):
    amounts_sql = f"""
    SELECT payoff_year, list(amount ORDER BY amount) FROM ({PAYOFF_SCHEDULE_ROWS_SQL}) GROUP BY 1
    """
    amounts = dict(fetch_sql_rows(amounts_sql, data_dir))
    estimates = sorted(collect_rows(insured_value_quantiles(spark, data_dir)))
    percentiles = (25, 50, 75, 90, 99)
    assert [row[:2] for row in estimates] == [
        (y, pct) for y in sorted(amounts) for pct in percentiles
    ]
    assert estimates == sorted(estimates, key=lambda row: (row[0], row[3]))
    for year, pct, count, amount in estimates:
        min_rank = bisect_left(amounts[year], amount) + 1
        max_rank = bisect_right(amounts[year], amount)
        tolerance = count / 200 + 1
        assert count == len(amounts[year]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def test_audit_sample_matches_stratum_sampling_fractions(spark, data_dir):
    strata_sql = f"""
    SELECT claimid, CASE min(risk) WHEN -1 THEN 'high' WHEN 1 THEN 'low' ELSE 'unscored' END
    FROM claims LEFT JOIN ({LOWEST_POLICY_RISK_SQL}) USING (policyid) GROUP BY claimid
    """
    strata = dict(fetch_sql_rows(strata_sql, data_dir))
    sample = collect_rows(claim_audit_sample(spark, data_dir))
    assert len(sample) == len({claim_id for claim_id, _, _ in sample})
    assert all(row[1:] == (strata[row[0]], AUDIT_WEIGHTS[row[1]]) for row in sample)
    population_counts = Counter(strata.values())
    sample_counts = Counter(row[1] for row in sample)
    for stratum, fraction in {"high": 0.2, "low": 0.02, "unscored": 0.5}.items():
        expected = population_counts[stratum] * fraction
        assert (
            abs(sample_counts[stratum] - expected)
            <= 4 * math.sqrt(expected * (1 - fraction)) + 1
        )


def test_audit_sample_depends_on_seed_not_partition_count(spark, sample_dir):
    sample = collect_rows(claim_audit_sample(spark, sample_dir))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_rows(claim_audit_sample(spark, sample_dir)) == sample
    assert collect_rows(claim_audit_sample(spark, sample_dir, seed=1)) != sample
