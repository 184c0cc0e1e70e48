"""Tests for the business rules, using scalar inputs and the worked example."""

import math
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import element_at, lit

from riskledger import RiskRules
from riskledger.functions.fields import parse_value
from riskledger.functions.payments import is_invalid_payment, is_unfair
from riskledger.functions.payoff import risk_score, try_amount_after
from riskledger.functions.sql import register_functions
from riskledger.operators.portfolio import attach_schedules
from riskledger.plans.customers import customer_360
from riskledger.plans.payoff import payoff_schedule
from riskledger.plans.risk import (
    customer_policies,
    policy_risk_scores,
    risk_migration,
    risk_rule_sensitivity,
)
from riskledger.plans.transactions import payment_fairness, policy_transactions
from riskledger.sources.schemas import DATE, INT
from riskledger.sources.tables import read_tables
from tests import worked_example
from tests.support import create_df, sort_rows, collect_rows, write_tables


def evaluate_columns(spark, columns):
    return list(spark.range(1).select(*columns).first())


def test_worked_example(spark, folder):
    write_tables(folder, **worked_example.TABLES)
    assert collect_rows(policy_transactions(spark, folder)) == sort_rows(
        worked_example.TRANSACTIONS
    )
    scored_df = customer_policies(spark, folder, worked_example.RULES)
    assert collect_rows(scored_df) == sort_rows(worked_example.CUSTOMER_POLICIES)


def test_any_substring_of_quoted_received_is_valid_status(spark):
    valid = ["received", '"received"', "rec", '"', "", None]
    invalid = ["notreceived", "Received", "received ", '"notreceived"', " "]
    flags = [
        is_invalid_payment(lit(status).cast("string")) for status in valid + invalid
    ]
    assert evaluate_columns(spark, flags) == [False] * len(valid) + [True] * len(
        invalid
    )


def test_is_unfair_requires_invalid_payment_and_enough_valid_payments(spark):
    cases = {
        (3, 0, 2): False,
        (2, 1, 2): True,
        (3, 2, 2): False,
        (1, 1, 1): True,
        (4, 1, 5): False,
    }
    flags = [
        is_unfair(lit(total), lit(invalid), threshold)
        for total, invalid, threshold in cases
    ]
    assert evaluate_columns(spark, flags) == list(cases.values())


def test_schedule_truncates_amounts_to_integers_each_year(spark):
    policies_df = create_df(
        spark, "policies", [("P", "C", 0, 250000, 5, date(2015, 3, 1))]
    )
    schedule = attach_schedules(policies_df, 0.25).first().schedule
    assert schedule == list(
        zip(range(2016, 2021), [312500, 390625, 488281, 610351, 762938])
    )


@pytest.mark.parametrize("rate", ["0.25", "0.1", "0.4", "0.075", "0", "-0.3", "2"])
def test_growth_is_exact_up_to_64_bits(spark, rate):
    def compound(amount, years):
        for _ in range(years):
            amount = math.trunc(amount * (1 + Fraction(rate)))
        return amount if -(2**63) <= amount < 2**63 else None

    amounts = [0, 3, 4, -7, 14, 250003, 2**53 + 1, 2**62 + 3, -(2**62) - 3, 2**63 - 1]
    cases = [
        (amount, years) for amount in amounts for years in (-1, 0, 1, 2, 40, 150, 3000)
    ]
    df = spark.createDataFrame(cases, "amount BIGINT, years INT")
    result_df = df.withColumn(
        "grown", try_amount_after(df.amount, df.years, float(rate))
    )
    assert collect_rows(result_df) == sort_rows(
        (*case, compound(*case)) for case in cases
    )


def test_growth_equal_to_threshold_is_high_risk(spark):
    scores = [
        risk_score(lit(100), lit(maturity_value), 0.1)
        for maturity_value in (109, 110, 111, None)
    ]
    assert evaluate_columns(spark, scores) == [-1, -1, 1, None]


@pytest.mark.parametrize(
    "report",
    [
        payoff_schedule,
        customer_policies,
        policy_risk_scores,
        risk_migration,
        risk_rule_sensitivity,
        customer_360,
    ],
)
def test_report_raises_on_64_bit_amount_overflow(spark, folder, report):
    policy = ("P", "C", 0, 250000, 200, date(2020, 1, 1))
    write_tables(
        folder,
        customers=[("C",)],
        policies=[policy],
        claims=[],
        complaints=[],
        payments=[],
    )
    with pytest.raises(Exception, match="64 bits"):
        report(spark, folder).collect()


def test_schedule_scales_to_extreme_tenure(spark):
    policies_df = create_df(
        spark, "policies", [("P", "C", 0, 3, 1_000_000, date(2020, 1, 1))]
    )
    schedule_df = attach_schedules(policies_df, 0.25)
    size, last_entry = schedule_df.select(
        F.size("schedule"), element_at("schedule", -1)
    ).first()
    assert (size, last_entry.year, last_entry.amount) == (1_000_000, 1_002_020, 3)


def test_integers_and_dates_are_parsed_strictly(spark):
    int_cases = {
        " +7 ": 7,
        "-007": -7,
        "2147483648": None,
        "1.0": None,
        "\t5": None,
        "٣": None,
    }
    date_cases = {"2020-02-29": date(2020, 2, 29), "2021-02-29": None, "2019-3-7": None}
    date_cases |= {"2022": None, "0000-01-01": None, "2020-01-01 ": None}
    for cases, data_type in ((int_cases, INT), (date_cases, DATE)):
        parsed = [parse_value(lit(text), data_type) for text in cases]
        assert evaluate_columns(spark, parsed) == list(cases.values())


def test_rules_default_to_current_year_and_reject_invalid_values():
    assert RiskRules().as_of_year == date.today().year
    for invalid_kwargs in (
        {"payment_threshold": 0},
        {"payment_threshold": 1.5},
        {"growth_rate": -1},
    ):
        with pytest.raises(ValueError):
            RiskRules(**invalid_kwargs)


def test_sql_functions_match_reports(spark, awkward_dir):
    rules = RiskRules(
        as_of_year=2022, payment_threshold=3, growth_rate=0.4, unfair_rate=1.5
    )
    register_functions(spark, rules)
    policies_df, payments_df = read_tables(spark, awkward_dir, "policies", "payments")
    sql_statuses_df = spark.sql(
        """
        SELECT policyid, payment_status(count(*), count_if(is_invalid_payment(status)))
        FROM {payments} WHERE policyid IS NOT NULL GROUP BY policyid
        """,
        payments=payments_df,
    )
    fairness_df = payment_fairness(spark, awkward_dir, rules)
    assert collect_rows(sql_statuses_df) == collect_rows(
        fairness_df, "policyid", "payment_status"
    )

    scores_df = policy_risk_scores(spark, awkward_dir, rules)
    sql_scores_df = spark.sql(
        """
        SELECT policyid, claim_risk(avgclaimamount, tenure, year(startdate), state)
        FROM {policies} LEFT JOIN {unfair} USING (policyid)
        """,
        policies=policies_df,
        unfair=scores_df.filter("unfair")
        .selectExpr("policyid", "'unfair' AS state")
        .distinct(),
    )
    assert collect_rows(sql_scores_df) == collect_rows(scores_df, "policyid", "risk")
