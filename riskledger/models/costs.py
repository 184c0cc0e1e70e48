"""Predict a claim's cost from the features available when it is reported.

The model is a linear regression on the log of the billed total, so feature effects are
multiplicative and a prediction is the typical cost rather than the mean. It is solved with the
normal equations, which take one pass over all historical claims.
"""

import logging

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    var_pop,
    when,
    zeroifnull,
)

from riskledger.functions.text import normalize_ascii
from riskledger.models.classifier import Backtest, store
from riskledger.models.policy_years import POLICY_FEATURES, build_policy_features
from riskledger.operators.claims import distinct_claims
from riskledger.operators.skew import skew_join, union_by_name
from riskledger.rules import REPORTING_RULES, RiskRules
from riskledger.sources import filesystem
from riskledger.sources.scratch import materialize, create_scratch_folder
from riskledger.sources.tables import read_tables

logger = logging.getLogger(__name__)

# Inflation is assumed constant within these years. Dates outside them are data entry errors.
PRICED_YEARS = (1990, 2060)


def _build_features() -> Column:
    """Build the feature vector, imputing missing values with 0, the midpoint of their range."""

    def encode_binary(col_name: str, positive: str, negative: str) -> Column:
        code = normalize_ascii(col(col_name))
        return when(code == positive, 1).when(code == negative, -1)

    theft = encode_binary("claimtype", "theft", "accident")
    police_report = encode_binary("policyfir", "yes", "no")
    min_year, max_year = PRICED_YEARS
    year_offset = (
        least(greatest(F.year("datetime"), lit(min_year)), lit(max_year)) - min_year
    )
    features = [
        theft,
        police_report,
        theft * police_report,
        year_offset,
        *map(col, POLICY_FEATURES),
    ]
    return array_to_vector(
        array(*(zeroifnull(value.cast("double")) for value in features))
    )


def build_reported_claim_features(
    customers: DataFrame, policies: DataFrame, claims: DataFrame
) -> DataFrame:
    """Return the earliest dated record per claim id, joined to its policy and holder features."""
    first_reports = distinct_claims(
        claims.dropna(subset="datetime"), "claimtype", "policyfir"
    )
    return skew_join(
        first_reports, build_policy_features(customers, policies), "policyid", "left"
    )


def predict_costs(claim_features: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's ``predicted_cost`` to rows from ``build_reported_claim_features``."""
    model = LinearRegressionModel.load(f"{model_dir}/model")
    # Clamp to the valid range: billed totals are at least 1 and fit in 64 bits.
    log_cost = least(greatest("prediction", lit(0.0)), log(lit(2.0**63)))
    predictions = model.transform(
        claim_features.withColumn("features", _build_features())
    )
    return predictions.select(
        *claim_features.columns, exp(log_cost).alias("predicted_cost")
    )


def backtest_costs(
    claim_features: DataFrame, claim_items: DataFrame, year: int, model_dir: str
) -> Backtest:
    """Train on claims before ``year``, and write ``model``, ``scores`` and ``quality``."""
    spark = claim_features.sparkSession
    filesystem.require_absent(spark, f"{model_dir}/model")
    items_by_claim = claim_items.filter(col("billed_amount") > 0).groupBy("claimid")
    totals = items_by_claim.agg(F.sum("billed_amount").alias("billed_total"))
    examples = materialize(claim_features.join(totals, "claimid", "left"), "examples")

    is_train = F.year("datetime") < year
    past_claims = (
        examples.filter(is_train)
        .dropna(subset="billed_total")
        .withColumn("weight", lit(1.0))
    )
    # Two pseudo-examples of negligible weight keep the fit defined on empty or constant data.
    pseudo_examples = spark.range(1, 3, numPartitions=1).toDF("billed_total")
    train_df = union_by_name(
        [past_claims, pseudo_examples.withColumn("weight", lit(1e-6))]
    ).select(
        _build_features().alias("features"),
        log("billed_total").alias("label"),
        "weight",
    )
    estimator = LinearRegression(regParam=1e-3, solver="normal", weightCol="weight")
    estimator.fit(train_df).save(f"{model_dir}/model")

    predictions = predict_costs(examples.filter(~is_train), model_dir)
    scores = store(
        predictions.select("claimid", "billed_total", "predicted_cost"),
        f"{model_dir}/scores",
    )
    metrics = scores.agg(
        count("billed_total").alias("held_out_rows"),
        avg(log(col("predicted_cost") / col("billed_total")) ** 2).alias("log_error"),
        var_pop(log("billed_total")).alias("log_variance"),
    )
    metrics = store(metrics, f"{model_dir}/quality")
    logger.info("quality of %s: %s", model_dir, metrics.first().asDict())
    return Backtest(scores, metrics)


def claim_cost_model(
    spark: SparkSession,
    data_dir: str,
    rules: RiskRules = REPORTING_RULES,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the billed total and predicted cost of each claim from the as-of year onward."""
    *tables, claim_items = read_tables(
        spark, data_dir, "customers", "policies", "claims", "claim_items"
    )
    output_dir = model_dir or create_scratch_folder(spark, "claim-costs")
    return backtest_costs(
        build_reported_claim_features(*tables),
        claim_items,
        rules.as_of_year,
        output_dir,
    ).scores
