"""Edge-case and shuffle-volume tests for risk history and claim-date risk on synthetic data."""

import random
import re
from datetime import date

import pytest

from riskledger.plans import risk
from tests.support import assert_matches_sql, collect_rows, settings, write_tables


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    """Write edge-case tables with nulls, duplicates and a skewed policy ID.

    Policies have multiple terms, some with a non-positive amount or tenure or a future start date.
    """
    rng = random.Random(1)

    def generate_policy_id():
        return rng.choices(
            [str(rng.randrange(400)), "large", "", None], [75, 20, 1, 4]
        )[0]

    def generate_date():
        random_date = date(
            rng.randint(2005, 2027), *rng.choice([(1, 1), (6, 30), (12, 31)])
        )
        return rng.choices([random_date, None], [19, 1])[0]

    def generate_policy_row(policy_id):
        amounts = [1, 3, 1000, 50_000] * 3 + (
            [] if policy_id == "large" else [0, -1000, None]
        )
        tenures = [1, 2, 6, 9] * 3 + ([] if policy_id == "large" else [0, -2, None])
        customer_id = rng.choice(["known", "known", "unknown", None])
        return (
            policy_id,
            customer_id,
            1,
            rng.choice(amounts),
            rng.choice(tenures),
            generate_date(),
        )

    statuses = ["received", "received", "bounced", "", None]
    policies = [generate_policy_row(generate_policy_id()) for _ in range(1200)]
    payments = [
        (str(n), generate_policy_id(), "", rng.choice(statuses), generate_date())
        for n in range(4000)
    ]
    claims = [(str(n), generate_policy_id(), "", generate_date()) for n in range(1500)]
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        customers=[("known",), ("known",), (None,)],
        policies=policies + policies[::9],
        payments=payments + payments[::9],
        claims=claims + claims[::9],
    )


def count_shuffled_rows(spark, report, data_dir, capsys):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = report(spark, data_dir)
        result_df.collect()
        result_df.explain("formatted")
    row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert row_counts
    return sum(map(float, row_counts))


def test_risk_history_matches_reference_sql_on_edge_cases(spark, odd_dir):
    assert_matches_sql(
        risk.risk_history(spark, odd_dir), risk.RISK_HISTORY_SQL, odd_dir
    )


def test_future_value_overflow_raises_only_for_policy_with_history(spark, folder):
    future_policy = ("P", "C", 1, 1000, 500, date(2030, 1, 1))
    write_tables(folder, customers=[("C",)], policies=[future_policy], payments=[])
    assert collect_rows(risk.risk_history(spark, folder)) == []
    write_tables(folder, policies=[("P", "C", 1, 1000, 2, date(2020, 1, 1))])
    with pytest.raises(Exception, match="beyond 64 bits"):
        risk.risk_history(spark, folder).collect()


def test_each_policy_year_is_shuffled_once(spark, folder, capsys):
    policies = [(str(n), "C", 1, 1000, 40, date(1995, 1, 1)) for n in range(3000)]
    write_tables(folder, customers=[("C",)], policies=policies, payments=[])
    assert count_shuffled_rows(
        spark, risk.risk_history, folder, capsys
    ) < 1.5 * 30 * len(policies)


def test_claim_date_risk_matches_reference_sql_on_edge_cases(spark, odd_dir):
    scores_df = risk.claim_risk_at_claim_date(spark, odd_dir)
    assert_matches_sql(scores_df, risk.CLAIM_RISK_AT_CLAIM_DATE_SQL, odd_dir)


def test_payments_are_shuffled_once_and_preaggregated_for_skewed_policy(
    spark, folder, capsys
):
    monthly_payments = [
        (str(n), str(n // 12), "", None, date(2020, 1 + n % 12, 1))
        for n in range(30_000)
    ]
    skewed_payments = [
        (str(n), "large", "", None, date(2020, 1, 1)) for n in range(30_000, 45_000)
    ]
    write_tables(
        folder,
        customers=[("C",)],
        policies=[("large", "C", 1, 1000, 5, date(2019, 1, 1))],
        claims=[
            ("first", "large", "", date(2020, 1, 1)),
            ("second", "1", "", date(2020, 6, 1)),
        ],
        payments=monthly_payments + skewed_payments,
    )
    assert count_shuffled_rows(
        spark, risk.claim_risk_at_claim_date, folder, capsys
    ) < 1.2 * len(monthly_payments)
