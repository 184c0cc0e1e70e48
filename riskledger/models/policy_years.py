"""Predict a policy's next-year outcomes from its terms, holder and history.

Both models train on one example per policy and past year. Features use only the years before the
example, so data dated in or after the target year cannot leak into a score.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_or,
    coalesce,
    col,
    count,
    dayofyear,
    explode,
    least,
    lit,
    log,
    log1p,
    sequence,
    when,
    zeroifnull,
)

from riskledger.models.classifier import Backtest, backtest, with_prior
from riskledger.operators.customers import AGE_RANGE, FAMILY_SIZE_RANGE, profiles
from riskledger.operators.skew import skew_join, union_by_name
from riskledger.operators.transactions import count_payments
from riskledger.rules import REPORTING_RULES, RiskRules
from riskledger.sources.scratch import materialize, create_scratch_folder
from riskledger.sources.tables import read_tables

# Values outside these ranges are data entry errors and are treated as missing.
VALID_RANGES = {
    "age": AGE_RANGE,
    "sizeoffamily": FAMILY_SIZE_RANGE,
    "premium": (2_000, 4_999),
    "avgclaimamount": (250_000, 499_999),
}
POLICY_FEATURES = (*VALID_RANGES, "male")

# Pseudo-counts that smooth the invalid payment rate, which is noisy for short histories.
PRIOR_INVALID_PAYMENTS = 0.3
PRIOR_PAYMENTS = 4


def build_policy_features(customers: DataFrame, policies: DataFrame) -> DataFrame:
    """Return the start date, tenure and ``POLICY_FEATURES`` (scaled to [-1, 1]) per policy id."""

    def min_max_scale(name: str) -> Column:
        low, high = VALID_RANGES[name]
        value = col(name)
        return when(value.between(low, high), (value - low) * 2 / (high - low) - 1)

    encoded_gender = when(col("gender") == "M", 1.0).when(col("gender") == "F", -1.0)
    return (
        skew_join(policies, profiles(customers), "customerid", "left")
        .groupBy("policyid")
        .agg(
            *[F.max(min_max_scale(name)).alias(name) for name in VALID_RANGES],
            F.max(encoded_gender).alias("male"),
            F.min("startdate").alias("startdate"),
            F.max("tenure").alias("tenure"),
        )
    )


def _aggregate_prior_years(
    agg_expr: Column, start_offset: int = Window.unboundedPreceding
) -> Column:
    lookback_window = (
        Window.partitionBy("policyid").orderBy("year").rangeBetween(start_offset, -1)
    )
    return coalesce(agg_expr.over(lookback_window), lit(0))


def _build_weighted_examples(
    panel: DataFrame, history_features: list[Column], label_col: str, year: int
) -> DataFrame:
    """Deduplicate examples by ``features`` and label, using the row count as ``weight``.

    Missing features are imputed with 0. Only examples from ``year`` keep their ``policyid``.
    """
    features = [
        zeroifnull(value.cast("double"))
        for value in (*map(col, POLICY_FEATURES), *history_features)
    ]
    holdout_id = when(col("year") == year, col("policyid")).alias("policyid")
    examples = panel.groupBy(holdout_id, array(*features).alias("features"), label_col)
    return examples.agg(count("*").alias("weight"))


def _backtest_year(
    panel: DataFrame,
    history_features: list[Column],
    label_col: str,
    year: int,
    model_dir: str,
) -> Backtest:
    """Train on ``POLICY_FEATURES`` and history features of earlier years, then score ``year``."""
    examples = materialize(
        _build_weighted_examples(panel, history_features, label_col, year), "examples"
    )
    is_train = col("policyid").isNull()
    train_df = examples.filter(is_train).withColumn(
        "label", col(label_col).cast("double")
    )
    zero_features = array_repeat(lit(0.0), len(POLICY_FEATURES) + len(history_features))
    feature_vector = array_to_vector(coalesce("features", zero_features)).alias(
        "features"
    )
    return backtest(
        LogisticRegression(regParam=1e-4, tol=1e-5),
        with_prior(train_df).select("label", "weight", feature_vector),
        examples.filter(~is_train).select("policyid", label_col, feature_vector),
        label_col,
        model_dir,
    )


def backtest_claim_propensity(
    customers: DataFrame,
    policies: DataFrame,
    claims: DataFrame,
    year: int,
    model_dir: str,
) -> Backtest:
    """Predict the probability of a claim in ``year`` for each policy in force all that year."""
    start_year = F.year("startdate")
    end_year = least(start_year + col("tenure").cast("long") - 1, lit(year)).cast("int")
    in_force = policies.filter((start_year < year) & (col("tenure") > 1)).select(
        "policyid",
        explode(sequence(start_year + 1, end_year)).alias("year"),
        lit(True).alias("held"),
    )
    claim_years = claims.select(
        "policyid", F.year("datetime").alias("year"), "claimid"
    ).dropna()
    panel = (
        union_by_name([in_force, claim_years.filter(col("year") <= year)])
        .groupBy("policyid", "year")
        .agg(bool_or("held").alias("held"), count("claimid").alias("claims"))
        .withColumns(
            {
                "claimed": col("claims") > 0,
                "earlier": _aggregate_prior_years(F.sum("claims")),
            }
        )
        .filter("held")
        .join(build_policy_features(customers, policies), "policyid")
    )
    # The second logarithm keeps a group policy's thousands of claims from dominating the fit.
    history_features = [
        log1p(log1p("earlier")),
        col("earlier") > 0,
        log(col("year") - start_year),
    ]
    return _backtest_year(panel, history_features, "claimed", year, model_dir)


def claim_propensity_model(
    spark: SparkSession,
    data_dir: str,
    rules: RiskRules = REPORTING_RULES,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the claim label and probability for each policy in force in the as-of year."""
    tables = read_tables(spark, data_dir, "customers", "policies", "claims")
    output_dir = model_dir or create_scratch_folder(spark, "claim-propensity")
    return backtest_claim_propensity(*tables, rules.as_of_year, output_dir).scores


def backtest_missed_payments(
    customers: DataFrame,
    policies: DataFrame,
    payments: DataFrame,
    year: int,
    model_dir: str,
) -> Backtest:
    """For each policy with payments in ``year``, predict the probability that any is invalid."""
    payments_to_date = payments.filter(F.year("datetime") <= year)
    panel = (
        count_payments(payments_to_date, F.year("datetime").alias("year"))
        .withColumns(
            {
                "missed": col("invalid_payments") > 0,
                "paid": _aggregate_prior_years(F.sum("total_payments")),
                "invalid": _aggregate_prior_years(F.sum("invalid_payments")),
                "most_paid": _aggregate_prior_years(F.max("total_payments")),
                "paid_last_year": _aggregate_prior_years(F.sum("total_payments"), -1),
                "invalid_last_year": _aggregate_prior_years(
                    F.sum("invalid_payments"), -1
                ),
            }
        )
        .join(build_policy_features(customers, policies), "policyid", "left")
    )
    policy_age = col("year") - F.year("startdate")
    start_year_fraction = dayofyear("startdate") / 366
    history_features = [
        log((col("invalid") + PRIOR_INVALID_PAYMENTS) / (col("paid") + PRIOR_PAYMENTS)),
        col("invalid_last_year") > 0,
        col("paid") == 0,
        # More instalments mean more chances to miss one; the first and last years have fewer.
        log1p(least("most_paid", lit(12))),
        log1p(least("paid_last_year", lit(12))),
        when(policy_age == 0, start_year_fraction),
        when(policy_age == 1, start_year_fraction),
        when(policy_age == col("tenure"), 1 - start_year_fraction),
    ]
    return _backtest_year(panel, history_features, "missed", year, model_dir)


def missed_payment_model(
    spark: SparkSession,
    data_dir: str,
    rules: RiskRules = REPORTING_RULES,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the missed-payment label and probability for each policy paying in the as-of year."""
    tables = read_tables(spark, data_dir, "customers", "policies", "payments")
    output_dir = model_dir or create_scratch_folder(spark, "missed-payments")
    return backtest_missed_payments(*tables, rules.as_of_year, output_dir).scores
