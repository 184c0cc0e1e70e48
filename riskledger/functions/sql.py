"""Business rules as Spark SQL functions.

These are SQL expressions that Spark inlines into the calling query, not Python UDFs.
"""

from pyspark.sql import SparkSession

from riskledger.functions.payments import UNFAIR, VALID_STATUS_TEXT
from riskledger.functions.payoff import HIGH_RISK, LOW_RISK, growth_factor
from riskledger.rules import RiskRules


def register_functions(spark: SparkSession, rules: RiskRules) -> None:
    """Register the following temporary SQL functions using the given rules.

    * ``is_invalid_payment(status)``
    * ``payment_status(total, invalid)``
    * ``insured_value(amount, tenure, years)``: 0 if the year is outside the schedule
    * ``claim_risk(amount, tenure, start_year, status)``
    """
    factor = growth_factor(rules.growth_rate)
    current_sql = f"insured_value(amount, tenure, {rules.as_of_year} - start_year)"
    definitions = {
        "is_invalid_payment(status STRING) RETURNS BOOLEAN": f"""
            status IS NOT NULL AND NOT contains('{VALID_STATUS_TEXT}', status)
        """,
        "payment_status(total BIGINT, invalid BIGINT) RETURNS STRING": f"""
            CASE WHEN invalid > 0 AND total >= invalid * {rules.payment_threshold}
            THEN '{UNFAIR}' END
        """,
        "insured_value(amount BIGINT, tenure INT, years INT) RETURNS BIGINT": f"""
            CASE WHEN amount IS NULL OR tenure IS NULL OR years IS NULL THEN NULL
            WHEN years < 1 OR years > tenure THEN 0
            ELSE aggregate(
                array_repeat(0, years),
                amount,
                (grown, step) -> grown::DECIMAL(19) * {factor.numerator} div {factor.denominator}
            ) END
        """,
        "claim_risk(amount BIGINT, tenure INT, start_year INT, status STRING) RETURNS INT": f"""
            CASE insured_value(amount, tenure, tenure) - {current_sql}
                > {current_sql} * if(status = '{UNFAIR}', {rules.unfair_rate}D, {rules.fair_rate}D)
            WHEN true THEN {LOW_RISK} WHEN false THEN {HIGH_RISK} END
        """,
    }
    for signature, body in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
