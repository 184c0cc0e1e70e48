"""Customer-policy links and their claim, complaint and payment aggregates."""

from pyspark.sql import DataFrame, SparkSession

from riskledger.operators import transactions
from riskledger.rules import REPORTING_RULES, RiskRules
from riskledger.sources.tables import read_book, read_table, read_tables

INVALID_PAYMENT_SQL = """(NOT contains('"received"', coalesce(status, '')))"""


def customer_policy_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join policies to customers; duplicates on either side fan out."""
    return transactions.link_policies(
        *read_tables(spark, data_dir, "customers", "policies")
    )


CUSTOMER_POLICY_LINKS_SQL = """
SELECT policyid, customerid FROM customers JOIN policies USING (customerid)
"""


def complaint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints per customer and policy, omitting policies with no complaints."""
    tables = read_tables(spark, data_dir, "customers", "policies", "complaints")
    return transactions.count_complaints(*tables)


COMPLAINT_COUNTS_SQL = f"""
SELECT policyid, customerid, count(*) AS complaints_count
FROM ({CUSTOMER_POLICY_LINKS_SQL}) JOIN complaints USING (policyid)
GROUP BY ALL
"""


def claim_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims per customer and policy.

    ``claims_count``, used in transactions, counts left join rows and is always at least 1.
    ``matched_claims`` is 0 for a policy with no claims.
    """
    tables = read_tables(spark, data_dir, "customers", "policies", "claims")
    return transactions.count_claims(*tables)


CLAIM_COUNTS_SQL = f"""
SELECT policyid, customerid, count(*) AS claims_count, count(claims.policyid) AS matched_claims
FROM ({CUSTOMER_POLICY_LINKS_SQL}) LEFT JOIN claims USING (policyid)
GROUP BY ALL
"""


def service_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and distinct claim and complaint counts per customer and policy."""
    tables = read_tables(
        spark, data_dir, "customers", "policies", "claims", "complaints"
    )
    return transactions.count_service_events(*tables)


SERVICE_COUNTS_SQL = f"""
SELECT policyid, customerid, claims_count, complaints_count,
    (SELECT count(DISTINCT claimid) FROM claims c WHERE c.policyid = link.policyid)
        AS distinct_claims,
    (SELECT count(DISTINCT compliantid) FROM complaints c WHERE c.policyid = link.policyid)
        AS distinct_complaints
FROM ({CLAIM_COUNTS_SQL}) link LEFT JOIN ({COMPLAINT_COUNTS_SQL}) USING (policyid, customerid)
"""


def payment_fairness(
    spark: SparkSession, data_dir: str, rules: RiskRules = REPORTING_RULES
) -> DataFrame:
    """Count total and invalid payments per policy and flag unfair policies."""
    payments = read_table(spark, data_dir, "payments")
    return transactions.classify_payments(payments, rules.payment_threshold)


PAYMENT_FAIRNESS_SQL = f"""
SELECT policyid,
    count(*) AS total_payments,
    count(*) FILTER ({INVALID_PAYMENT_SQL}) AS invalid_payments,
    CASE WHEN total_payments // nullif(invalid_payments, 0) >= 2 THEN 'unfair' END
        AS payment_status
FROM payments WHERE policyid IS NOT NULL
GROUP BY policyid
"""


def policy_transactions(
    spark: SparkSession, data_dir: str, rules: RiskRules = REPORTING_RULES
) -> DataFrame:
    """Return the claim count, complaint count and payment status of each customer-policy link."""
    return transactions.build_transactions(
        read_book(spark, data_dir), rules.payment_threshold
    )


POLICY_TRANSACTIONS_SQL = f"""
SELECT policyid, customerid, claims_count, complaints_count, payment_status
FROM ({CUSTOMER_POLICY_LINKS_SQL})
JOIN ({CLAIM_COUNTS_SQL}) USING (policyid, customerid)
LEFT JOIN ({COMPLAINT_COUNTS_SQL}) USING (policyid, customerid)
LEFT JOIN ({PAYMENT_FAIRNESS_SQL}) USING (policyid)
"""
