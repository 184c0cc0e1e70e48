"""Tests that compare reports for three policies with manually calculated results.

Each policy's claim amount starts at 1000 and grows to 1250, 1562, 1952, 2440 and 3050. Policy A is
flagged as unfair in March 2022. B has no missed payments, but few payments overall. D is flagged as
unfair in 2023, but by 2024 has too many missed payments to meet that rule.
"""

from datetime import date

import pytest

from riskledger.plans import claims, deliveries, premiums, risk
from tests.support import sort_rows, collect_rows, write_tables

day = date.fromisoformat

PAYMENTS = {
    "A": {
        "2020-03-01": "received",
        "2021-03-01": "received",
        "2022-03-01": "notreceived",
    },
    "B": {"2020-06-01": "received", "2024-06-01": "received"},
    "D": {
        "2022-01-01": "received",
        "2023-01-01": "notreceived",
        "2024-01-01": "notreceived",
    },
}
EXPORT_LINES = [
    "id,value",
    "P1,a",
    "P2,b",
    "id,value",
    "P1,a",
    "P2,c",
    "P3,d",
    "id,value",
]

EXPECTED_ROWS_BY_REPORT = {
    risk.risk_history: [
        ("A", 2020, 2021, 1),
        ("A", 2022, 2023, -1),
        ("A", 2024, 2024, 1),
        ("B", 2020, 2024, 1),
        ("D", 2022, 2022, 1),
        ("D", 2023, 2023, -1),
        ("D", 2024, 2024, 1),
    ],
    risk.claim_risk_at_claim_date: [
        ("1", "A", day("2021-12-01"), 2, 0, 1),
        ("2", "A", day("2022-03-01"), 3, 1, -1),
        ("3", "A", day("2022-05-31"), 3, 1, -1),
        ("4", "B", day("2023-07-01"), 1, 0, 1),
        ("5", "D", day("2022-06-01"), 1, 0, 1),
    ],
    # The third claim is filed 91 days after the second, so it is not a repeat.
    claims.repeat_claims: [("A", "2", day("2022-03-01"), "1", 90, 1)],
    # The older cohort grew from three claims to four in its fourth development year.
    claims.outstanding_claims: [(2020, 2, 4, 1.0, 0.0), (2022, 1, 1, 4 / 3, 1 / 3)],
    premiums.premium_arrears: [
        ("A", day("2020-03-01"), 3, 100, 3, 1, 3, 100),
        ("B", day("2020-06-01"), 10, 200, 4, 3, 2, 600),
        ("D", day("2022-01-01"), 5, 50, 3, 2, 2, 100),
    ],
    premiums.policy_retention_curve: [
        (2020, 1, 2, 0, 1.0),
        (2020, 2, 2, 1, 0.5),
        (2020, 3, 1, 0, 0.5),
        (2020, 4, 1, 0, 0.5),
        (2022, 1, 1, 1, 0.0),
    ],
    premiums.missed_payment_streaks: [
        ("D", 1, day("2023-01-01"), day("2024-01-01"), 2, True)
    ],
    premiums.unmarked_defaulters: [("D", 3, 2, 1, -1)],
    # Only B is still paying, with five years left. The lapse rate above is 2 in 7 policy-years.
    premiums.customer_future_premium: [
        ("C", 1, 1000, sum(200 * (5 / 7) ** year for year in range(1, 6)))
    ],
    deliveries.appended_runs: [
        ("policies.csv", 1, 1, 2, 0, 0),
        ("policies.csv", 2, 4, 1, 1, 1),
        ("policies.csv", 3, 8, 0, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        customers=[("C",)],
        policies=[
            ("A", "C", 100, 1000, 3, day("2020-03-01")),
            ("B", "C", 200, 1000, 10, day("2020-06-01")),
            ("D", "C", 50, 1000, 5, day("2022-01-01")),
        ],
        claims=[
            (claim_id, policy_id, "", claim_date)
            for claim_id, policy_id, claim_date, *_ in EXPECTED_ROWS_BY_REPORT[
                risk.claim_risk_at_claim_date
            ]
        ],
        payments=[
            (policy_id + payment_date, policy_id, "", status, day(payment_date))
            for policy_id, history in PAYMENTS.items()
            for payment_date, status in history.items()
        ],
        csv_lines=[
            (line_no, "policies.csv", line)
            for line_no, line in enumerate(EXPORT_LINES, 1)
        ],
    )


@pytest.mark.parametrize("report", EXPECTED_ROWS_BY_REPORT)
def test_report_matches_expected_rows(spark, worked_dir, report):
    assert collect_rows(report(spark, worked_dir)) == list(
        map(pytest.approx, sort_rows(EXPECTED_ROWS_BY_REPORT[report]))
    )
