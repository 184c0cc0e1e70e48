"""Identity resolution: link customers that share an identity number, email address or phone.

A contact detail shared by many customers is never expanded into pairs. Its customers are linked to
one hub node instead, so the graph has no more edges than there are contact records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    substr,
    when,
)

from riskledger.functions.fields import empty_to_null
from riskledger.functions.text import normalize_ascii, phone_digits
from riskledger.operators.graphs import connected_components, find_nearest_sources
from riskledger.operators.skew import find_duplicate_candidates, skew_join
from riskledger.sources.scratch import materialize

_CUSTOMER_NODE_PREFIX = "customer:"

# A hop between two customers may go through a shared contact node, as two edges of length 1.
_STEP_LENGTH = 2


def contacts(customers: DataFrame) -> DataFrame:
    """Explode rows into ``customerid`` and normalized ``contact`` values prefixed by type."""
    contact_values = array(
        concat(lit("identity:"), empty_to_null(col("uniqueid"))),
        concat(lit("address:"), empty_to_null(normalize_ascii(col("emailid")))),
        concat(lit("phone:"), phone_digits(col("phonenos"))),
    )
    return customers.select(
        "customerid", explode(contact_values).alias("contact")
    ).dropna()


def _find_shared_contacts(customers: DataFrame) -> DataFrame:
    """Return each shared contact's customers, their count (``holders``) and min id (``least``)."""
    candidates = materialize(
        find_duplicate_candidates(contacts(customers), "contact").distinct(), "contacts"
    )
    shared_contacts = (
        candidates.groupBy("contact")
        .agg(count("*").alias("holders"), F.min("customerid").alias("least"))
        .filter(col("holders") > 1)
    )
    return skew_join(candidates, shared_contacts, "contact")


def group_identities(customers: DataFrame) -> DataFrame:
    """Return every customer id with the minimum id and size of its connected component."""
    edges = _find_shared_contacts(customers).select(
        col("customerid").alias("a"), col("least").alias("b")
    )
    components = materialize(
        connected_components(edges.filter(col("a") != col("b"))), "members"
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    customer_groups = skew_join(components, groups, "component").withColumnRenamed(
        "node", "customerid"
    )
    return (
        customers.select("customerid")
        .distinct()
        .join(customer_groups, "customerid", "left")
        .select(
            "customerid",
            coalesce("group_id", "customerid").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def is_unreported_theft() -> Column:
    """Check whether a claim is for a theft without a police report."""
    return (normalize_ascii(col("claimtype")) == "theft") & (
        normalize_ascii(col("policyfir")) == "no"
    )


def find_suspects(
    customers: DataFrame, policies: DataFrame, claims: DataFrame
) -> DataFrame:
    """Find known customers who hold a policy with an unreported theft claim."""
    theft_policies = claims.filter(is_unreported_theft()).select("policyid").distinct()
    policyholders = (
        skew_join(policies, theft_policies, "policyid", "left_semi")
        .select("customerid")
        .distinct()
    )
    return policyholders.join(customers.select("customerid").distinct(), "customerid")


def measure_contact_distance(customers: DataFrame, suspects: DataFrame) -> DataFrame:
    """Compute the ``hops`` to the ``nearest_suspect`` for every customer connected to a suspect."""

    def to_node_id(col_name: str) -> Column:
        return concat(lit(_CUSTOMER_NODE_PREFIX), col_name)

    def to_customer_id(col_name: str) -> Column:
        return substr(col_name, lit(len(_CUSTOMER_NODE_PREFIX) + 1))

    is_pair = col("holders") == 2
    edges = (
        _find_shared_contacts(customers)
        .select(
            to_node_id("customerid").alias("a"),
            when(is_pair, to_node_id("least")).otherwise(col("contact")).alias("b"),
            when(is_pair, _STEP_LENGTH).otherwise(1).alias("length"),
        )
        .filter(col("a") != col("b"))
        .distinct()
    )
    distances = find_nearest_sources(
        edges, suspects.select(to_node_id("customerid").alias("node"))
    )
    return distances.filter(col("node").startswith(_CUSTOMER_NODE_PREFIX)).select(
        to_customer_id("node").alias("customerid"),
        (col("distance") / _STEP_LENGTH).cast("int").alias("hops"),
        to_customer_id("source").alias("nearest_suspect"),
    )
