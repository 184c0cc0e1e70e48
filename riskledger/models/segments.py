"""Customer segmentation by age, family size, policy count and claim count."""

from pyspark.ml.clustering import KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from riskledger.models.clustering import fit_best_kmeans
from riskledger.operators.customers import count_holdings
from riskledger.sources.scratch import materialize, create_scratch_folder
from riskledger.sources.tables import read_tables

FEATURE_COLUMNS = ("age", "sizeoffamily", "policy_count", "claim_count")


def _unscaled_feature(col_name: str) -> Column:
    """Return a feature as a double, log-transforming counts so outliers don't dominate scaling."""
    return (
        log1p(col_name) if col_name.endswith("_count") else col(col_name).cast("double")
    )


def _with_features(holdings: DataFrame, model_dir: str) -> DataFrame:
    """Add the standardised ``features`` vector; missing or constant features become 0."""
    scaling_stats = holdings.sparkSession.read.parquet(f"{model_dir}/scaling").first()

    def standardise(col_name: str) -> Column:
        mean, stddev = scaling_stats[col_name]
        if not stddev:
            return lit(0.0)
        return coalesce((_unscaled_feature(col_name) - mean) / stddev, lit(0.0))

    return holdings.withColumn(
        "features", array_to_vector(array(*map(standardise, FEATURE_COLUMNS)))
    )


def fit_segments(
    holdings: DataFrame, model_dir: str, num_segments: int = 5, seed: int = 0
) -> None:
    """Fit k-means on ``FEATURE_COLUMNS`` and save the ``scaling`` statistics and ``centres``.

    Customers with identical features are aggregated into one weighted point, so the table that
    k-means iterates over barely grows with the portfolio.
    """
    moments = [
        struct(
            avg(_unscaled_feature(col_name)).alias("mean"),
            stddev_pop(_unscaled_feature(col_name)).alias("deviation"),
        ).alias(col_name)
        for col_name in FEATURE_COLUMNS
    ]
    holdings.agg(*moments).write.parquet(f"{model_dir}/scaling")
    points = materialize(
        holdings.groupBy(*FEATURE_COLUMNS).agg(count("*").alias("weight")), "points"
    )
    model = fit_best_kmeans(
        _with_features(points, model_dir),
        2,
        seed,
        k=num_segments,
        tol=0.01,
        maxIter=100,
    )
    model.save(f"{model_dir}/centres")


def assign_segments(holdings: DataFrame, model_dir: str) -> DataFrame:
    """Assign existing or new customers to the ``segment`` with the nearest saved centre."""
    model = KMeansModel.load(f"{model_dir}/centres").setPredictionCol("segment")
    return model.transform(_with_features(holdings, model_dir)).drop("features")


def customer_segments(
    spark: SparkSession, data_dir: str, seed: int = 0, model_dir: str | None = None
) -> DataFrame:
    """Return every customer with their feature columns and one of five segments."""
    tables = read_tables(spark, data_dir, "customers", "policies", "claims")
    holdings = materialize(
        count_holdings(*tables).select("customerid", *FEATURE_COLUMNS), "holdings"
    )
    if holdings.isEmpty():
        return holdings.withColumn("segment", lit(0))
    output_dir = model_dir or create_scratch_folder(spark, "segments")
    fit_segments(holdings, output_dir, seed=seed)
    return assign_segments(holdings, output_dir)
