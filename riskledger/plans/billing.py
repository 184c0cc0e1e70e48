"""Reports on providers and their bills."""

import string

from pyspark.sql import DataFrame, SparkSession

from riskledger.operators import providers
from riskledger.operators.billing import validate_items
from riskledger.operators.parsing import accepted
from riskledger.operators.profitability import compute_loss_ratios
from riskledger.rules import REPORTING_RULES, RiskRules
from riskledger.sources.tables import read_table, read_tables


def _normalize_code_sql(column: str) -> str:
    lowercased = (
        f"translate({column}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return f"nullif(trim({lowercased}, ' '), '')"


USABLE_ITEMS_SQL = f"""
SELECT claim_items.*, {_normalize_code_sql("procedure_code")} AS code, {_normalize_code_sql("provider_type")} AS kind
FROM claim_items LEFT JOIN providers USING (provider_id)
WHERE claimid IS NOT NULL AND code IS NOT NULL AND units > 0 AND billed_amount > 0
"""

DISTINCT_CLAIMS_SQL = """
SELECT claimid, policyid, datetime AS claim_date FROM claims
QUALIFY row_number()
    OVER (PARTITION BY claimid ORDER BY datetime NULLS LAST, policyid NULLS LAST) = 1
"""


def loss_ratio_by_cohort(
    spark: SparkSession, data_dir: str, rules: RiskRules = REPORTING_RULES
) -> DataFrame:
    """Compute the ratio of paid claims to earned premium by start-year cohort and calendar year."""
    tables = read_tables(spark, data_dir, "policies", "claims", "claim_items")
    return compute_loss_ratios(*tables, rules.as_of_year)


LOSS_RATIOS_SQL = f"""
WITH terms AS (
    SELECT policyid, premium, startdate, (startdate + to_years(tenure))::DATE AS enddate
    FROM policies WHERE startdate IS NOT NULL AND tenure > 0 AND premium > 0
    QUALIFY row_number() OVER (PARTITION BY policyid ORDER BY startdate, -tenure, -premium) = 1
), earned AS (
    SELECT year(startdate)::INT AS start_year, year(day)::INT AS calendar_year,
        sum(policies) / 365.25 AS policy_years, sum(premiums) / 365.25 AS earned_premium
    FROM (
        SELECT startdate, count(*) AS policies, sum(premium) AS premiums,
            unnest(range(startdate, least(enddate, DATE '2025-01-01'), INTERVAL 1 DAY)) AS day
        FROM terms GROUP BY startdate, enddate
    ) GROUP BY ALL
), losses AS (
    SELECT year(startdate) AS start_year, year(claim_date) AS calendar_year,
        count(DISTINCT claimid) AS claims, sum(paid_amount) AS paid
    FROM ({DISTINCT_CLAIMS_SQL}) JOIN terms USING (policyid) LEFT JOIN claim_items USING (claimid)
    WHERE claim_date >= startdate AND claim_date < enddate GROUP BY ALL
)
SELECT earned.*, coalesce(claims, 0) AS claim_count, coalesce(paid, 0)::BIGINT AS paid_total,
    paid_total / earned_premium AS loss_ratio
FROM earned LEFT JOIN losses USING (start_year, calendar_year)
"""


def provider_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's prices and procedure mix with other providers of the same type."""
    items_df, providers_df = read_tables(spark, data_dir, "claim_items", "providers")
    return providers.compare_with_peers(
        accepted(validate_items(items_df)), providers_df
    )


PEER_COMPARISON_SQL = f"""
WITH work AS (
    SELECT provider_id, kind, code,
        count(*) AS items, sum(units) AS units, sum(billed_amount) AS billed
    FROM ({USABLE_ITEMS_SQL}) WHERE kind IS NOT NULL GROUP BY ALL
), own AS (
    SELECT provider_id, kind, sum(items)::BIGINT AS item_count, sum(billed)::BIGINT AS billed_total
    FROM work GROUP BY ALL
), peers AS (
    SELECT own.provider_id, code, sum(billed) / sum(units) AS price,
        sum(items) / sum(sum(items)) OVER (PARTITION BY own.provider_id) AS share
    FROM own JOIN work ON work.kind = own.kind AND work.provider_id <> own.provider_id
    GROUP BY own.provider_id, code
)
SELECT provider_id, own.kind AS provider_type, item_count, billed_total,
    sum(billed) FILTER (price IS NOT NULL) / sum(units * price) AS price_index,
    coalesce(sum(least(items / item_count, share)) FILTER (share IS NOT NULL), 0) AS mix_overlap
FROM own JOIN work USING (provider_id) LEFT JOIN peers USING (provider_id, code) GROUP BY ALL
"""


def provider_shared_claimants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find provider pairs with high claimant overlap, which may indicate claim steering."""
    tables = read_tables(spark, data_dir, "claim_items", "claims", "policies")
    return providers.find_shared_claimants(providers.get_provider_claimants(*tables))


SHARED_CLAIMANTS_SQL = """
WITH claimants AS (
    SELECT *, count(*) OVER (PARTITION BY provider_id) AS size
    FROM (
        SELECT DISTINCT provider_id, customerid
        FROM claim_items JOIN claims USING (claimid) JOIN policies USING (policyid)
        WHERE provider_id IS NOT NULL AND customerid IS NOT NULL
    )
)
SELECT a.provider_id AS provider_a, b.provider_id AS provider_b,
    a.size AS claimants_a, b.size AS claimants_b, count(*) AS shared_claimants,
    count(*) / (a.size + b.size - count(*)) AS overlap
FROM claimants a JOIN claimants b USING (customerid) WHERE a.provider_id < b.provider_id
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 3 AND 10 * count(*) >= a.size + b.size - count(*)
"""


def procedure_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of procedures billed on the same claim."""
    return providers.mine_bundles(read_table(spark, data_dir, "claim_items"))


PROCEDURE_BUNDLES_SQL = f"""
WITH RECURSIVE billed AS (
    SELECT DISTINCT claimid,
        trim(translate(procedure_code, '{string.ascii_lowercase}', '{string.ascii_uppercase}'), ' ')
            AS code
    FROM claim_items WHERE claimid IS NOT NULL AND code <> ''
), total AS (
    SELECT count(DISTINCT claimid) AS claims FROM billed
), singles AS (
    SELECT *, count(*) OVER (PARTITION BY code) / (FROM total) AS share FROM billed
), contained AS (
    SELECT claimid, [code] AS procedures, share FROM singles
    UNION ALL
    SELECT claimid, list_append(procedures, code), contained.share * singles.share
    FROM contained JOIN singles USING (claimid) WHERE code > procedures[-1]
    QUALIFY count(*) OVER (PARTITION BY procedures, code) >= greatest(10, (FROM total) / 2000)
)
SELECT procedures, count(*) AS claim_count, count(*) / (FROM total) / max(share) AS lift
FROM contained WHERE len(procedures) > 1 GROUP BY procedures
"""
