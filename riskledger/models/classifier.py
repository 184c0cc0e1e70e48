"""Binary classifier lifecycle: train, save, score with the saved model, and evaluate."""

import logging
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, floor, lit, try_divide

from riskledger.sources import filesystem

logger = logging.getLogger(__name__)

# Number of score bins used to compute ROC AUC. Scores in the same bin count as ties.
_SCORE_BINS = 100_000


class Backtest(NamedTuple):
    """The holdout rows with their ``score``, and a single row of evaluation metrics."""

    scores: DataFrame
    quality: DataFrame


def store(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_prior(train_df: DataFrame) -> DataFrame:
    """Add one pseudo-example per ``label``, with null features and weight 0.5.

    This keeps the fit well defined when the training set is empty or has only one class.
    """
    spark = train_df.sparkSession
    prior = spark.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label"), lit(0.5).alias("weight")
    )
    return train_df.unionByName(prior, allowMissingColumns=True)


def score(examples: DataFrame, model_dir: str) -> DataFrame:
    """Replace ``features`` with ``score``, the saved model's positive-class probability."""
    model = LogisticRegressionModel.load(f"{model_dir}/model")
    probability = vector_to_array(col("probability"))[1].alias("score")
    return model.transform(examples).select(
        *examples.drop("features").columns, probability
    )


def evaluate_scores(scored: DataFrame, label_col: str) -> DataFrame:
    """Return one row with the count, positive rate, mean score and ROC AUC of the labelled rows."""
    label = col(label_col)
    bins = (
        scored.filter(label.isNotNull())
        .groupBy(floor(col("score") * _SCORE_BINS).alias("bin"))
        .agg(
            count_if(label).alias("yes"),
            count_if(~label).alias("no"),
            F.sum("score").alias("scores"),
        )
        .withColumn("no_below", F.sum("no").over(Window.orderBy("bin")) - col("no") / 2)
    )
    positives, negatives = F.sum("yes"), F.sum("no")
    return bins.agg(
        coalesce(positives + negatives, lit(0)).alias("held_out_rows"),
        (positives / (positives + negatives)).alias("outcome_share"),
        (F.sum("scores") / (positives + negatives)).alias("mean_score"),
        try_divide(
            F.sum(col("yes") * col("no_below")), positives.cast("double") * negatives
        ).alias("auc"),
    )


def backtest(
    estimator: LogisticRegression,
    train_df: DataFrame,
    holdout_df: DataFrame,
    label_col: str,
    model_dir: str,
) -> Backtest:
    """Train and evaluate a classifier, writing ``model``, ``scores`` and ``quality``.

    Args:
        train_df: Rows with ``features``, ``label`` and ``weight``.
        holdout_df: Rows with ``features``, the boolean ``label_col``, and any passthrough columns.
        model_dir: Output directory, which must not already contain a model.
    """
    spark = train_df.sparkSession
    filesystem.require_absent(spark, f"{model_dir}/model")
    estimator.setWeightCol("weight").fit(train_df).save(f"{model_dir}/model")

    scores = store(score(holdout_df, model_dir), f"{model_dir}/scores")
    metrics = store(evaluate_scores(scores, label_col), f"{model_dir}/quality")
    logger.info("quality of %s: %s", model_dir, metrics.first().asDict())
    return Backtest(scores, metrics)
