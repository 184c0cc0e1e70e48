"""Rating factors for age band and family size, fitted by the method of marginal totals."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit

from riskledger.operators.customers import (
    AGE_RANGE,
    FAMILY_SIZE_RANGE,
    count_claims_per_holding,
    floor_to_decade,
    profiles,
)
from riskledger.operators.skew import skew_join
from riskledger.sources.scratch import materialize
from riskledger.sources.tables import read_tables

_RATING_GRID_SHAPE = (AGE_RANGE[1] // 10 + 1, FAMILY_SIZE_RANGE[1] + 1)

# Cells without claims can make a factor converge slowly to zero, which takes many cheap iterations.
_MAX_ITERATIONS = 1_000_000


def balance(exposure: np.ndarray, claims: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit row and column factors so that expected claims match the observed marginal totals."""

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return np.divide(
            numerator,
            denominator,
            out=np.zeros_like(denominator),
            where=denominator > 0,
        )

    row_totals = claims.sum(axis=1)
    column_totals = claims.sum(axis=0)
    column_factors = np.ones(exposure.shape[1])
    for _ in range(_MAX_ITERATIONS):
        row_factors = safe_divide(row_totals, exposure @ column_factors)
        column_factors = safe_divide(column_totals, row_factors @ exposure)
        if np.allclose(
            row_factors * (exposure @ column_factors), row_totals, rtol=1e-5, atol=1e-3
        ):
            return row_factors, column_factors
    raise ArithmeticError("the pricing factors do not settle")


def balance_claim_rates(
    customers: DataFrame, policies: DataFrame, claims: DataFrame
) -> DataFrame:
    """Return policy and claim counts, factors and expected claims per age band and family size.

    Spark aggregates the portfolio to at most 40 cells; the factors are then fitted on the driver.
    """
    valid_profiles = profiles(customers).filter(
        col("age").between(*AGE_RANGE) & col("sizeoffamily").between(*FAMILY_SIZE_RANGE)
    )
    cells = materialize(
        skew_join(
            count_claims_per_holding(policies, claims), valid_profiles, "customerid"
        )
        .groupBy(
            floor_to_decade(col("age")).alias("age_band"),
            col("sizeoffamily").alias("family_size"),
        )
        .agg(count("*").alias("policy_count"), F.sum("claims").alias("claim_count")),
        "rating-cells",
    )
    exposure = np.zeros(_RATING_GRID_SHAPE)
    observed = np.zeros(_RATING_GRID_SHAPE)
    for cell in cells.collect():
        index = (cell.age_band // 10, cell.family_size)
        exposure[index], observed[index] = cell.policy_count, cell.claim_count
    age_factors, family_factors = balance(exposure, observed)

    age_factor = get(lit(age_factors.tolist()), (col("age_band") / 10).cast("int"))
    family_factor = get(lit(family_factors.tolist()), "family_size")
    return cells.select(
        "*",
        age_factor.alias("age_factor"),
        family_factor.alias("family_factor"),
        (col("policy_count") * age_factor * family_factor).alias("expected_claims"),
    )


def claim_rate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit multiplicative factors that match observed claim totals by age band and family size."""
    return balance_claim_rates(
        *read_tables(spark, data_dir, "customers", "policies", "claims")
    )
