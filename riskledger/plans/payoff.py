"""Insured values, projected year by year until each policy matures."""

from pyspark.sql import DataFrame, SparkSession

from riskledger.operators import portfolio
from riskledger.rules import REPORTING_RULES, RiskRules
from riskledger.sources.tables import read_table


def amount_sql(years: str, growth_pct: str = "25") -> str:
    """Build SQL for a policy row's insured value after ``years`` years, or 0 outside its term."""
    return f"""(CASE WHEN {years} BETWEEN 1 AND tenure THEN list_reduce(
        list_prepend(avgclaimamount::HUGEINT, range({years})),
        lambda grown, step: grown * (100 + {growth_pct}) // 100
    ) ELSE 0 END)::BIGINT"""


SCORABLE_POLICIES_SQL = """
SELECT *, year(startdate)::INT AS start_year FROM policies
WHERE avgclaimamount IS NOT NULL AND tenure IS NOT NULL AND startdate IS NOT NULL
"""


def payoff_schedule(
    spark: SparkSession, data_dir: str, rules: RiskRules = REPORTING_RULES
) -> DataFrame:
    """Return each policy row with an array of its yearly insured values."""
    return portfolio.attach_schedules(
        read_table(spark, data_dir, "policies"), rules.growth_rate
    )


PAYOFF_SCHEDULE_SQL = f"""
SELECT policyid,
    CASE WHEN avgclaimamount IS NOT NULL AND tenure IS NOT NULL AND startdate IS NOT NULL THEN
        list_transform(
            range(1, tenure + 1),
            lambda k: {{'year': (year(startdate) + k)::INT, 'amount': {amount_sql("k")}}}
        )
    END AS schedule
FROM policies
"""


def payoff_schedule_rows(
    spark: SparkSession, data_dir: str, rules: RiskRules = REPORTING_RULES
) -> DataFrame:
    """Explode each policy row's insured values into one row per policy year."""
    return portfolio.explode_schedules(
        read_table(spark, data_dir, "policies"), rules.growth_rate
    )


PAYOFF_SCHEDULE_ROWS_SQL = f"""
SELECT policyid, k::INT AS policy_year, (start_year + k)::INT AS payoff_year,
    {amount_sql("k")} AS amount, k = tenure AS is_final
FROM (SELECT *, unnest(range(1, tenure + 1)) AS k FROM ({SCORABLE_POLICIES_SQL}))
"""


def exposure_by_year(
    spark: SparkSession, data_dir: str, rules: RiskRules = REPORTING_RULES
) -> DataFrame:
    """Compute the portfolio's total insured value and maturing value per calendar year."""
    return portfolio.compute_yearly_exposure(
        read_table(spark, data_dir, "policies"), rules.growth_rate
    )


EXPOSURE_BY_YEAR_SQL = f"""
SELECT *, sum(maturing_amount) OVER (ORDER BY payoff_year)::BIGINT AS matured_to_date
FROM (
    SELECT payoff_year, count(*) AS policy_rows, sum(amount)::BIGINT AS insured_amount,
        count(*) FILTER (is_final) AS maturing_rows,
        coalesce(sum(amount) FILTER (is_final), 0)::BIGINT AS maturing_amount
    FROM ({PAYOFF_SCHEDULE_ROWS_SQL}) GROUP BY payoff_year
)
"""


def insured_value_quantiles(
    spark: SparkSession, data_dir: str, rules: RiskRules = REPORTING_RULES
) -> DataFrame:
    """Estimate the quartiles and upper percentiles of insured value per calendar year."""
    return portfolio.estimate_yearly_quantiles(
        read_table(spark, data_dir, "policies"), rules.growth_rate
    )
