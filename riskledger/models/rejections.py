"""Predict from a complaint's text whether it will be rejected."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, sort_array

from riskledger.functions.text import is_rejected, terms
from riskledger.models.classifier import Backtest, backtest, score, with_prior
from riskledger.rules import REPORTING_RULES, RiskRules
from riskledger.sources.scratch import materialize_with_metric, create_scratch_folder
from riskledger.sources.tables import read_table

# Precision of the Gaussian prior on a term's weight. Its effect shrinks as the term gains examples.
PRIOR_PRECISION = 6

# Size of the hashed feature space. Every term is included, however rare.
NUM_HASH_FEATURES = 2**16


def _with_features(complaints: DataFrame, model_dir: str) -> DataFrame:
    tokenized = complaints.withColumn("terms", terms(col("description")))
    return HashingTF.load(f"{model_dir}/hashing").transform(tokenized).drop("terms")


def backtest_rejections(
    complaints: DataFrame, cutoff_year: int, model_dir: str
) -> Backtest:
    """Train on decided complaints before ``cutoff_year``, and score all complaints from then on."""
    labelled = complaints.withColumn("rejected", is_rejected(col("status")))
    year = F.year("datetime")
    decided = labelled.filter((year < cutoff_year) & col("rejected").isNotNull())
    sorted_terms = sort_array(terms(col("description")))
    label = col("rejected").cast("double")
    examples = decided.groupBy(sorted_terms.alias("terms"), label.alias("label")).agg(
        count("*").cast("double").alias("weight")
    )
    examples, total_weight = materialize_with_metric(
        with_prior(examples), F.sum("weight"), "examples"
    )

    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    hashing_tf.save(f"{model_dir}/hashing")
    train_df = examples.withColumn("terms", coalesce("terms", array()))
    holdout_df = labelled.filter(year >= cutoff_year).select(
        "compliantid", "description", "rejected"
    )
    return backtest(
        LogisticRegression(
            regParam=PRIOR_PRECISION / total_weight, standardization=False, tol=1e-4
        ),
        hashing_tf.transform(train_df),
        _with_features(holdout_df, model_dir),
        "rejected",
        model_dir,
    )


def score_complaints(complaints: DataFrame, model_dir: str) -> DataFrame:
    """Add a ``score`` to new complaints by applying the saved model to their ``description``."""
    return score(_with_features(complaints, model_dir), model_dir)


def complaint_rejection_model(
    spark: SparkSession,
    data_dir: str,
    rules: RiskRules = REPORTING_RULES,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the rejection label and probability for each complaint from the last two years."""
    complaints = read_table(spark, data_dir, "complaints")
    output_dir = model_dir or create_scratch_folder(spark, "rejections")
    return backtest_rejections(complaints, rules.as_of_year - 1, output_dir).scores
