"""K-means over weighted, distinct points."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

from riskledger.concurrency import run_concurrently


def fit_best_kmeans(
    points: DataFrame, num_runs: int, seed: int, **kmeans_params: object
) -> KMeansModel:
    """Fit k-means to ``features`` and ``weight`` several times and return the lowest-cost model.

    A single run may converge to a poor local optimum.
    """

    def fit(run_index: int) -> KMeansModel:
        # The block solver fails if there are fewer distinct points than clusters.
        return KMeans(
            weightCol="weight", seed=seed + run_index, solver="row", **kmeans_params
        ).fit(points)

    models = run_concurrently(points.sparkSession, fit, range(num_runs))
    return min(models, key=lambda model: model.summary.trainingCost)
