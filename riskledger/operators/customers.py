"""Customer-level aggregations that return one row per customer, even with duplicate records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from riskledger.functions.payments import is_unfair
from riskledger.functions.payoff import HIGH_RISK
from riskledger.operators import risk
from riskledger.operators.skew import skew_join, union_by_name
from riskledger.operators.transactions import LINK_KEY, count_events
from riskledger.rules import RiskRules
from riskledger.sources.scratch import materialize
from riskledger.sources.tables import Book

# Inclusive (min, max) ranges accepted by the insurer.
AGE_RANGE = (10, 59)
FAMILY_SIZE_RANGE = (0, 7)


def floor_to_decade(age: Column) -> Column:
    return age - age % 10


def profiles(customers: DataFrame) -> DataFrame:
    """Return the maximum ``age``, ``sizeoffamily`` and ``gender`` (F or M) per customer."""
    gender = col("gender")
    return customers.groupBy("customerid").agg(
        F.max("age").alias("age"),
        F.max("sizeoffamily").alias("sizeoffamily"),
        when(bool_or(gender == "M"), "M")
        .when(bool_or(gender == "F"), "F")
        .alias("gender"),
    )


def get_demographics(customers: DataFrame) -> DataFrame:
    """Return ``gender`` and ``age_band`` per customer, or ``unknown`` where no value is valid."""
    cleaned = customers.withColumn(
        "age", when(col("age").between(*AGE_RANGE), col("age"))
    )
    band_start = floor_to_decade(col("age"))
    age_band = concat(
        band_start.cast("string"), lit("-"), (band_start + 9).cast("string")
    )
    return (
        profiles(cleaned)
        .select("customerid", "gender", age_band.alias("age_band"))
        .fillna("unknown")
    )


def count_claims_per_holding(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Count the policy's distinct ``claims`` for each ``policyid`` and ``customerid`` pair."""
    claim_counts = claims.groupBy("policyid").agg(
        count_distinct("claimid").alias("claims")
    )
    holdings = policies.select(*LINK_KEY).distinct()
    return skew_join(holdings, claim_counts, "policyid", "left").fillna(0, "claims")


def claim_classes(claims: DataFrame) -> DataFrame:
    """Group claim ids into equivalence classes by the set of policies they are filed against.

    Returns one row per class and ``policyid``, with the class's minimum ``claimid`` and its size
    as ``ids``. Each policy set is identified by a 128-bit XOR of its policy id hashes.
    """
    policy_claims = claims.select("policyid", "claimid").dropna().distinct()
    hash_parts = (bit_xor(xxhash64(lit(salt), "policyid")) for salt in range(2))
    classes = (
        policy_claims.groupBy("claimid")
        .agg(struct(*hash_parts).alias("policies"))
        .groupBy("policies")
        .agg(F.min("claimid").alias("claimid"), count("*").alias("ids"))
    )
    return skew_join(policy_claims, classes.drop("policies"), "claimid")


def count_holdings(
    customers: DataFrame, policies: DataFrame, claims: DataFrame
) -> DataFrame:
    """Return each customer's profile with distinct policy and claim counts.

    A claim id can appear on several policies, so summing per-policy counts would double count. The
    customer's policy with the most claims is counted directly, and the rest via ``claim_classes``.
    A group policy's claims collapse into one class, avoiding a join explosion with its holders.
    """
    holdings = materialize(count_claims_per_holding(policies, claims), "holdings")
    totals = holdings.groupBy("customerid").agg(
        count("*").alias("policy_count"),
        F.max(struct("claims", "policyid")).alias("busiest"),
    )
    totals = materialize(totals, "holders")
    other_holdings = skew_join(
        holdings.filter(col("claims") > 0),
        totals.filter(col("policy_count") > 1),
        "customerid",
    ).filter(col("policyid") != col("busiest.policyid"))
    classes = materialize(claim_classes(claims), "claim-classes")
    other_classes = skew_join(other_holdings, classes, "policyid").select(
        "customerid", "busiest.policyid", "claimid", "ids"
    )
    extra_claim_counts = (
        skew_join(other_classes, classes, ["policyid", "claimid"], "left_anti")
        .select("customerid", "claimid", "ids")
        .distinct()
        .groupBy("customerid")
        .agg(F.sum("ids").alias("further"))
    )
    customer_profiles = profiles(customers)
    return (
        customer_profiles.join(totals, "customerid", "left")
        .join(extra_claim_counts, "customerid", "left")
        .select(
            *customer_profiles.columns,
            zeroifnull("policy_count").alias("policy_count"),
            (zeroifnull("busiest.claims") + zeroifnull("further")).alias("claim_count"),
        )
    )


def build_customer_overview(book: Book, rules: RiskRules) -> DataFrame:
    """Summarize each customer's policies, premium, events, high-risk policies and last activity."""
    holdings = (
        risk.with_outlook(risk.with_start_year(book.policies), rules)
        .groupBy(*LINK_KEY)
        .agg(
            F.max("premium").alias("premium"),
            F.min("fair_risk").alias("fair_risk"),
            F.min("unfair_risk").alias("unfair_risk"),
        )
    )
    event_counts = count_events(*book.events, F.max("datetime").alias("last_activity"))
    unfair = is_unfair(
        col("total_payments"), col("invalid_payments"), rules.payment_threshold
    )
    known_customers = book.customers.select("customerid", lit(True).alias("known"))

    def sum_or_zero(col_name: str) -> Column:
        return coalesce(F.sum(col_name), lit(0))

    return (
        union_by_name(
            [skew_join(holdings, event_counts, "policyid", "left"), known_customers]
        )
        .groupBy("customerid")
        .agg(
            count("policyid").alias("policy_count"),
            sum_or_zero("premium").alias("total_premium"),
            sum_or_zero("claims").alias("claim_count"),
            sum_or_zero("complaints").alias("complaint_count"),
            sum_or_zero("total_payments").alias("payment_count"),
            sum_or_zero("invalid_payments").alias("invalid_payment_count"),
            count_if(risk.choose_risk(unfair) == HIGH_RISK).alias("high_risk_policies"),
            F.max("last_activity").alias("last_activity"),
            bool_or("known").alias("known"),
        )
        .filter("known")
        .drop("known")
    )
