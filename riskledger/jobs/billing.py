"""Provider overpayment review and claim adjudication jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskledger.concurrency import run_concurrently
from riskledger.operators import billing
from riskledger.operators.billing import BillingRules
from riskledger.operators.claims import distinct_claims, with_coverage_verdict
from riskledger.operators.parsing import accepted
from riskledger.operators.skew import skew_join, union_by_name
from riskledger.plans.billing import DISTINCT_CLAIMS_SQL, USABLE_ITEMS_SQL
from riskledger.plans.claims import CLAIM_COVER_CHECK_SQL
from riskledger.plans.payoff import PAYOFF_SCHEDULE_ROWS_SQL
from riskledger.rules import RiskRules
from riskledger.sources import filesystem
from riskledger.sources.schemas import SCHEMAS
from riskledger.sources.scratch import materialize, create_scratch_folder
from riskledger.sources.tables import read_tables


def _build_rejected_items(
    validated: DataFrame, extra_rejects: DataFrame, reason: str
) -> DataFrame:
    """Union the items that failed validation with ``extra_rejects``, tagged with ``reason``."""
    rejects = union_by_name(
        [validated, extra_rejects.withColumn("reject_reason", lit(reason))]
    )
    columns = [*SCHEMAS["claim_items"].names, "reject_reason"]
    return rejects.dropna(subset="reject_reason").select(*columns)


def _write_outputs(
    output: str, details: Mapping[str, DataFrame], name: str, result: DataFrame
) -> DataFrame:
    """Write the detail tables before the result, so a complete result implies a complete run."""
    spark = result.sparkSession
    run_concurrently(
        spark, lambda table: details[table].write.parquet(f"{output}/{table}"), details
    )
    result.write.parquet(f"{output}/{name}")
    return spark.read.schema(result.schema).parquet(f"{output}/{name}")


def run_overpayment_review(
    spark: SparkSession,
    data_dir: str,
    output: str,
    rules: BillingRules = BillingRules(),
) -> DataFrame:
    """Write ``claims`` to review, their ``overbilled_items`` and rejected items (``set_aside``).

    Returns:
        The claims to review.

    Raises:
        FileExistsError: The output directory already exists.
    """
    filesystem.require_absent(spark, output)
    items, providers = read_tables(spark, data_dir, "claim_items", "providers")
    validated = billing.validate_items(items)
    priced = materialize(
        billing.with_usual_amounts(accepted(validated), providers, rules), "priced"
    )
    unpriced = priced.filter(col("usual_amount").isNull())
    details = {
        "set_aside": _build_rejected_items(validated, unpriced, "too_few_peers"),
        "overbilled_items": priced.filter("overbilled").select(
            *items.columns, "usual_amount"
        ),
    }
    return _write_outputs(
        output, details, "claims", billing.review_overpayments(priced)
    )


def claim_overpayment_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the overpayment review in a scratch directory and return the overbilled claims."""
    return run_overpayment_review(
        spark, data_dir, f"{create_scratch_folder(spark, 'review')}/output"
    )


_PRICED_ITEMS_SQL = f"""
SELECT *, billed_amount > 1.5 * usual AS overbilled FROM (
    SELECT *, units * CASE
        WHEN count(provider_id) OVER own >= 10
            THEN quantile_disc(billed_amount // units, 0.5) OVER own
        WHEN count(kind) OVER alike >= 10 THEN quantile_disc(billed_amount // units, 0.5) OVER alike
        END AS usual
    FROM ({USABLE_ITEMS_SQL})
    WINDOW own AS (PARTITION BY code, provider_id), alike AS (PARTITION BY code, kind)
)
"""

OVERPAID_CLAIMS_SQL = f"""
SELECT claimid, sum(billed_amount)::BIGINT AS billed_total,
    count(*) FILTER (overbilled) AS overbilled_items,
    (sum(billed_amount - usual) FILTER (overbilled))::BIGINT AS excess_billed,
    first(item_id ORDER BY usual - billed_amount, item_id) FILTER (overbilled) AS worst_item_id,
    coalesce(sum(paid_amount - usual) FILTER (overbilled AND paid_amount > usual), 0)::BIGINT
        AS overpaid
FROM ({_PRICED_ITEMS_SQL}) GROUP BY claimid HAVING overbilled_items > 0
"""


def run_adjudication(
    spark: SparkSession,
    data_dir: str,
    output: str,
    rules: BillingRules = BillingRules(),
    growth_rate: float = RiskRules.growth_rate,
) -> DataFrame:
    """Write the ``decisions``, the denied or reduced ``adjusted_items``, and a ``quarantine``.

    Only covered claims are payable. Duplicate items are denied, overbilled items are reduced to
    their usual amount, and a policy's annual payout is capped at its insured value.

    Returns:
        The decisions, one per claim id.

    Raises:
        FileExistsError: The output directory already exists.
    """
    filesystem.require_absent(spark, output)
    claims, policies, items, providers = read_tables(
        spark, data_dir, "claims", "policies", "claim_items", "providers"
    )
    coverage = with_coverage_verdict(distinct_claims(claims), policies)
    coverage = materialize(
        coverage.withColumnRenamed("datetime", "claim_date"), "claims"
    )
    validated = billing.validate_items(items)
    priced = billing.with_usual_amounts(accepted(validated), providers, rules)
    priced = materialize(skew_join(priced, coverage, "claimid", "left"), "priced")

    has_claim = col("verdict").isNotNull()
    adjusted = billing.with_adjustments(priced.filter(has_claim))
    changed = adjusted.dropna(subset="adjustment")
    details = {
        "quarantine": _build_rejected_items(
            validated, priced.filter(~has_claim), "unknown_claim"
        ),
        "adjusted_items": changed.select(*items.columns, "adjustment", "allowed"),
    }
    decisions = billing.adjudicate_claims(coverage, adjusted, policies, growth_rate)
    return _write_outputs(output, details, "decisions", decisions)


def claim_adjudication_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run adjudication in a scratch directory and return the decision for each claim."""
    return run_adjudication(
        spark, data_dir, f"{create_scratch_folder(spark, 'adjudication')}/output"
    )


CLAIM_DECISIONS_SQL = f"""
WITH checked AS (
    SELECT DISTINCT cover.* FROM ({CLAIM_COVER_CHECK_SQL}) cover JOIN ({DISTINCT_CLAIMS_SQL}) chosen
    ON cover.claimid = chosen.claimid AND cover.policyid IS NOT DISTINCT FROM chosen.policyid
        AND cover.claim_date IS NOT DISTINCT FROM chosen.claim_date
), items AS (
    SELECT claimid, billed_amount, CASE WHEN overbilled THEN usual ELSE billed_amount END AS fair,
        provider_id IS NOT NULL AND service_date IS NOT NULL AND policyid IS NOT NULL
        AND row_number() OVER (
            PARTITION BY provider_id, code, service_date, billed_amount, policyid ORDER BY item_id
        ) > 1 AS again
    FROM ({_PRICED_ITEMS_SQL}) JOIN checked USING (claimid)
), assessed AS (
    SELECT claimid, policyid, claim_date, verdict,
        coalesce(sum(billed_amount), 0)::BIGINT AS billed_total,
        count(*) FILTER (again) AS duplicate_items,
        coalesce(sum(fair) FILTER (NOT again AND verdict = 'covered'), 0)::BIGINT AS allowed_amount
    FROM checked LEFT JOIN items USING (claimid) GROUP BY ALL
), limits AS (
    SELECT policyid, payoff_year, max(amount) AS insured
    FROM (
        SELECT policyid, payoff_year, amount FROM ({PAYOFF_SCHEDULE_ROWS_SQL})
        UNION ALL SELECT policyid, year(startdate), avgclaimamount FROM policies
    ) GROUP BY ALL
)
SELECT assessed.*, least(allowed_amount, greatest(0, insured + allowed_amount - sum(allowed_amount)
    OVER (PARTITION BY assessed.policyid, year(claim_date) ORDER BY claim_date, claimid)
))::BIGINT AS payable_amount
FROM assessed
LEFT JOIN limits ON limits.policyid = assessed.policyid AND payoff_year = year(claim_date)
"""
