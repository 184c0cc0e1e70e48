"""Build customer policy transactions: claim counts, complaint counts and payment status.

A *link* is a customer row joined to a policy row on customer id. Duplicate rows multiply the number
of links, and a transaction counts each event once per link. Links and events are aggregated
separately and their counts multiplied, which avoids join fan-out on large policies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit, when

from riskledger.functions.payments import is_invalid_payment, payment_status
from riskledger.operators.skew import replicate_rows, skew_join, union_by_name
from riskledger.sources.tables import Book

LINK_KEY = ("policyid", "customerid")
TRANSACTION_FIGURES = ("claims_count", "complaints_count", "payment_status")
EVENT_COUNTS = ("claims", "complaints", "total_payments", "invalid_payments")


def link_policies(customers: DataFrame, policies: DataFrame) -> DataFrame:
    """Return one row per link, dropping policies without a known holder."""
    links = skew_join(
        policies.select(*LINK_KEY), customers.select("customerid"), "customerid"
    )
    return links.select(*LINK_KEY)


def count_links(customers: DataFrame, policies: DataFrame) -> DataFrame:
    """Return the ``link_count`` for each linked policy-customer pair."""
    customer_counts = customers.groupBy("customerid").agg(
        count("*").alias("customer_rows")
    )
    policy_counts = policies.groupBy(*LINK_KEY).agg(count("*").alias("policy_rows"))
    return skew_join(policy_counts, customer_counts, "customerid").select(
        *LINK_KEY, (col("policy_rows") * col("customer_rows")).alias("link_count")
    )


def with_known_holder(policies: DataFrame, customers: DataFrame) -> DataFrame:
    """Add a ``known_holder`` flag that is true if the row's customer id exists in ``customers``."""
    holders = (
        customers.select("customerid").distinct().withColumn("known_holder", lit(True))
    )
    return skew_join(policies, holders, "customerid", "left").fillna(
        False, "known_holder"
    )


def union_event_flags(
    claims: DataFrame, complaints: DataFrame, payments: DataFrame
) -> DataFrame:
    """Union all events with a non-null policy id, adding flags for ``event_count_aggregates``."""
    events = union_by_name(
        [
            claims.withColumn("is_claim", lit(True)),
            complaints.withColumn("is_complaint", lit(True)),
            payments.withColumn("is_invalid", is_invalid_payment(col("status"))),
        ]
    )
    return events.filter(col("policyid").isNotNull())


def event_count_aggregates() -> list[Column]:
    """Return the aggregate expressions for the ``EVENT_COUNTS`` columns."""
    return [
        count("is_claim").alias("claims"),
        count("is_complaint").alias("complaints"),
        count("is_invalid").alias("total_payments"),
        count_if("is_invalid").alias("invalid_payments"),
    ]


def count_events(
    claims: DataFrame, complaints: DataFrame, payments: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Compute ``EVENT_COUNTS`` and ``extra_aggs`` per policy id, for batch or streaming inputs."""
    events = union_event_flags(claims, complaints, payments)
    return events.groupBy("policyid").agg(*event_count_aggregates(), *extra_aggs)


def _claims_count() -> Column:
    """Count at least one claim per link, so zero claims and one claim give the same result."""
    return (col("link_count") * greatest("claims", lit(1))).alias("claims_count")


def _complaints_count() -> Column:
    complaints = col("complaints")
    return when(complaints > 0, col("link_count") * complaints).alias(
        "complaints_count"
    )


def _payment_status(threshold: int) -> Column:
    status = payment_status(col("total_payments"), col("invalid_payments"), threshold)
    return status.alias("payment_status")


def transaction_figures(payment_threshold: int) -> list[Column]:
    """Derive ``TRANSACTION_FIGURES`` from ``link_count`` and the nullable ``EVENT_COUNTS``."""
    return [_claims_count(), _complaints_count(), _payment_status(payment_threshold)]


def count_complaints(
    customers: DataFrame, policies: DataFrame, complaints: DataFrame
) -> DataFrame:
    """Count complaints per linked policy-customer pair, excluding policies with no complaints."""
    counts = complaints.groupBy("policyid").agg(count("*").alias("complaints"))
    joined = skew_join(count_links(customers, policies), counts, "policyid")
    return joined.select(*LINK_KEY, _complaints_count())


def count_claims(
    customers: DataFrame, policies: DataFrame, claims: DataFrame
) -> DataFrame:
    """Count claims per linked policy-customer pair.

    ``claims_count`` is at least one per link, as in a transaction, whereas ``matched_claims`` is 0
    when there are no claims.
    """
    counts = claims.groupBy("policyid").agg(count("*").alias("claims"))
    matched_count = col("link_count") * coalesce("claims", lit(0))
    joined = skew_join(count_links(customers, policies), counts, "policyid", "left")
    return joined.select(
        *LINK_KEY, _claims_count(), matched_count.alias("matched_claims")
    )


def count_service_events(
    customers: DataFrame, policies: DataFrame, claims: DataFrame, complaints: DataFrame
) -> DataFrame:
    """Return the transaction claim and complaint counts alongside their distinct id counts."""
    is_claim = col("claimid").isNotNull()
    counts = (
        union_by_name(
            [
                claims.select("policyid", "claimid"),
                complaints.select("policyid", "compliantid"),
            ]
        )
        .groupBy("policyid", "claimid", "compliantid")
        .agg(count("*").alias("copies"))
        .groupBy("policyid")
        .agg(
            F.sum(when(is_claim, col("copies"))).alias("claims"),
            F.sum(when(~is_claim, col("copies"))).alias("complaints"),
            count("claimid").alias("distinct_claims"),
            count("compliantid").alias("distinct_complaints"),
        )
    )
    distinct_count_cols = ["distinct_claims", "distinct_complaints"]
    return (
        skew_join(count_links(customers, policies), counts, "policyid", "left")
        .select(*LINK_KEY, _claims_count(), _complaints_count(), *distinct_count_cols)
        .fillna(0, distinct_count_cols)
    )


def count_payments(payments: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute ``total_payments`` and ``invalid_payments`` by policy id and any ``group_cols``."""
    return (
        payments.filter(col("policyid").isNotNull())
        .groupBy("policyid", *group_cols)
        .agg(
            count("*").alias("total_payments"),
            count_if(is_invalid_payment(col("status"))).alias("invalid_payments"),
        )
    )


def classify_payments(payments: DataFrame, payment_threshold: int) -> DataFrame:
    """Return payment counts and ``payment_status`` for every policy id that has payments."""
    return count_payments(payments).select("*", _payment_status(payment_threshold))


def summarize_links(book: Book) -> DataFrame:
    """Return ``link_count`` and the ``EVENT_COUNTS`` for each linked policy-customer pair."""
    links = count_links(book.customers, book.policies)
    return skew_join(links, count_events(*book.events), "policyid", "left").fillna(
        0, EVENT_COUNTS
    )


def build_transactions(book: Book, payment_threshold: int) -> DataFrame:
    """Build one transaction per link, reading each of the five tables once."""
    distinct_rows = summarize_links(book).select(
        *LINK_KEY, *transaction_figures(payment_threshold), "link_count"
    )
    return replicate_rows(distinct_rows, "link_count")
