"""Reports on individual customers and customers linked by shared contact details."""

from pyspark.sql import DataFrame, SparkSession

from riskledger.operators import identity
from riskledger.operators.customers import build_customer_overview
from riskledger.plans.activity import EVENTS_SQL
from riskledger.plans.risk import POLICY_RISK_SCORES_SQL
from riskledger.plans.transactions import PAYMENT_FAIRNESS_SQL
from riskledger.rules import REPORTING_RULES, RiskRules
from riskledger.sources.tables import read_book, read_table, read_tables


def customer_360(
    spark: SparkSession, data_dir: str, rules: RiskRules = REPORTING_RULES
) -> DataFrame:
    """Summarize each customer's policies, premium, events, risk and last activity."""
    return build_customer_overview(read_book(spark, data_dir), rules)


CUSTOMER_360_SQL = f"""
WITH holdings AS (
    SELECT customerid, policyid, max(premium) AS premium FROM policies GROUP BY ALL
), happened AS (
    SELECT policyid, count(*) FILTER (kind = 'claim') AS claimed,
        count(*) FILTER (kind = 'complaint') AS complained, max(datetime) AS latest
    FROM ({EVENTS_SQL}) GROUP BY policyid
), high AS (
    SELECT DISTINCT customerid, policyid, risk FROM ({POLICY_RISK_SCORES_SQL}) WHERE risk = -1
)
SELECT customerid, count(policyid) AS policy_count,
    coalesce(sum(premium), 0)::BIGINT AS total_premium,
    coalesce(sum(claimed), 0)::BIGINT AS claim_count,
    coalesce(sum(complained), 0)::BIGINT AS complaint_count,
    coalesce(sum(total_payments), 0)::BIGINT AS payment_count,
    coalesce(sum(invalid_payments), 0)::BIGINT AS invalid_payment_count,
    count(risk) AS high_risk_policies, max(latest) AS last_activity
FROM (SELECT DISTINCT customerid FROM customers)
LEFT JOIN holdings USING (customerid)
LEFT JOIN happened USING (policyid)
LEFT JOIN ({PAYMENT_FAIRNESS_SQL}) USING (policyid)
LEFT JOIN high USING (customerid, policyid)
GROUP BY customerid
"""


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers linked directly or transitively by shared contact details."""
    return identity.group_identities(read_table(spark, data_dir, "customers"))


def suspect_contact_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's contact-graph distance to a theft claim without a police report."""
    customers, policies, claims = read_tables(
        spark, data_dir, "customers", "policies", "claims"
    )
    suspects = identity.find_suspects(customers, policies, claims)
    return identity.measure_contact_distance(customers, suspects)
