"""Loss ratios: paid claims relative to earned premium."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    explode,
    greatest,
    least,
    lit,
    make_date,
    min_by,
    sequence,
    struct,
    zeroifnull,
)

from riskledger.operators.claims import anniversary, distinct_claims
from riskledger.operators.skew import skew_join, union_by_name

DAYS_PER_YEAR = 365.25


def _get_first_terms(policies: DataFrame) -> DataFrame:
    """Return the ``start``, exclusive ``end`` and ``premium`` of each policy's earliest term.

    Ties are broken by longest tenure, then highest premium.
    """
    start = col("startdate")
    tenure = col("tenure")
    premium = col("premium")
    term = struct(
        start.alias("start"), anniversary(start, tenure).alias("end"), premium
    )
    return (
        policies.filter(start.isNotNull() & (tenure > 0) & (premium > 0))
        .groupBy("policyid")
        .agg(min_by(term, struct(start, -tenure, -premium)).alias("term"))
        .select("policyid", "term.*", F.year("term.start").alias("start_year"))
    )


def compute_loss_ratios(
    policies: DataFrame, claims: DataFrame, items: DataFrame, as_of_year: int
) -> DataFrame:
    """Compute the loss ratio per cohort and calendar year.

    Earned premium is prorated daily, and only claims dated within the policy term are included.
    """

    def get_year_start(year: Column) -> Column:
        return make_date(year, lit(1), lit(1))

    terms = _get_first_terms(policies).filter(col("start_year") <= as_of_year)
    year = col("calendar_year")
    last_year = least(F.year(date_sub("end", 1)), lit(as_of_year))
    days = datediff(
        least("end", get_year_start(year + 1)), greatest("start", get_year_start(year))
    )
    yearly_terms = terms.withColumn(
        "calendar_year", explode(sequence("start_year", last_year))
    )
    exposure = yearly_terms.select(
        "start_year", year, "premium", (days / DAYS_PER_YEAR).alias("years")
    )

    paid_totals = items.groupBy("claimid").agg(F.sum("paid_amount").alias("paid"))
    claim_date = col("datetime")
    losses = (
        skew_join(
            distinct_claims(claims).join(paid_totals, "claimid", "left"),
            terms,
            "policyid",
        )
        .filter(
            (claim_date >= col("start"))
            & (claim_date < col("end"))
            & (F.year(claim_date) <= as_of_year)
        )
        .select(
            "start_year", F.year(claim_date).alias("calendar_year"), "claimid", "paid"
        )
    )
    return (
        union_by_name([exposure, losses])
        .groupBy("start_year", "calendar_year")
        .agg(
            F.sum("years").alias("policy_years"),
            F.sum(col("years") * col("premium")).alias("earned_premium"),
            count("claimid").alias("claim_count"),
            zeroifnull(F.sum("paid")).alias("paid_total"),
        )
        .withColumn("loss_ratio", col("paid_total") / col("earned_premium"))
    )
