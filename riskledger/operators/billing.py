"""Claim line item billing: median prices, overbilling detection and payable amounts."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    nullif,
    posexplode,
    struct,
    to_json,
    when,
    year,
    zeroifnull,
)

from riskledger.functions.text import normalize_ascii
from riskledger.operators.risk import scheduled_amount, with_start_year
from riskledger.operators.sequences import KeyedSequence
from riskledger.operators.skew import skew_join
from riskledger.sources.scratch import materialize

# Items that match on all of these columns, with no nulls, are duplicate charges.
_DUPLICATE_ITEM_KEY = [
    "provider_id",
    "procedure",
    "service_date",
    "billed_amount",
    "policyid",
]


@dataclass(frozen=True)
class BillingRules:
    """Thresholds for overbilling detection.

    Attributes:
        overbilling_factor: An item is overbilled above this multiple of its usual amount.
        min_peers: Minimum number of items of a procedure needed to compute its usual price. Uses
            the provider's own items, falling back to all providers of the same type.
    """

    overbilling_factor: float = 1.5
    min_peers: int = 10

    def __post_init__(self) -> None:
        if self.overbilling_factor < 1 or self.min_peers < 1:
            raise ValueError("overbilling_factor and min_peers must be at least 1")


def _normalize_code(col_name: str) -> Column:
    """Normalize a code's ASCII case and padding, returning null if it is blank."""
    return nullif(normalize_ascii(col(col_name)), lit(""))


def provider_types(providers: DataFrame) -> DataFrame:
    """Return ``provider_id`` and normalized ``provider_type`` for providers that have a type."""
    return providers.select(
        "provider_id", _normalize_code("provider_type").alias("provider_type")
    ).dropna()


def validate_items(items: DataFrame) -> DataFrame:
    """Add the normalized ``procedure`` and a ``reject_reason``, which is null for valid items."""
    reject_reason = (
        when(col("claimid").isNull(), "no_claimid")
        .when(col("procedure").isNull(), "no_procedure")
        .when(zeroifnull("units") <= 0, "no_positive_units")
        .when(zeroifnull("billed_amount") <= 0, "no_positive_amount")
    )
    normalized = items.withColumn("procedure", _normalize_code("procedure_code"))
    return normalized.withColumn("reject_reason", reject_reason)


def _median_prices(prices: DataFrame, min_peers: int) -> DataFrame:
    """Compute the exact lower ``median`` price per peer group with at least ``min_peers`` items."""
    price_counts = materialize(
        prices.groupBy("peers", "price").agg(F.sum("items").alias("items")), "prices"
    )
    group_sizes = price_counts.groupBy("peers").agg(F.sum("items").alias("size"))
    running_totals = KeyedSequence(price_counts, "peers", ["price"]).scan(
        price_counts, {"through": col("items")}
    )
    cumulative_count = col("through")
    group_size = col("size")
    return (
        skew_join(running_totals, group_sizes.filter(group_size >= min_peers), "peers")
        .filter(
            (2 * cumulative_count >= group_size)
            & (2 * (cumulative_count - col("items")) < group_size)
        )
        .select("peers", col("price").alias("median"))
    )


def with_usual_amounts(
    valid_items: DataFrame, providers: DataFrame, rules: BillingRules
) -> DataFrame:
    """Add ``usual_amount`` (null if there are too few peers) and an ``overbilled`` flag.

    Items are pre-aggregated by price before the shuffle, and medians come from running totals of
    those counts. This avoids sorting a frequent procedure or a large provider in a single task.
    """
    unit_price = call_function("div", col("billed_amount"), col("units")).alias("price")
    price_counts = (
        valid_items.filter(col("provider_id").isNotNull())
        .groupBy("provider_id", "procedure", unit_price)
        .agg(count("*").alias("items"))
    )
    peer_group_keys = [
        when(col(name).isNotNull(), to_json(struct("procedure", name)))
        for name in ("provider_id", "provider_type")
    ]
    counts_with_type = skew_join(
        price_counts, provider_types(providers), "provider_id", "left"
    )
    prices = materialize(counts_with_type, "prices").select(
        "*",
        posexplode(array_compact(array(*peer_group_keys))).alias("breadth", "peers"),
    )
    peer_groups = prices.select(
        "provider_id", "procedure", "breadth", "peers"
    ).distinct()
    usual_prices = (
        skew_join(peer_groups, _median_prices(prices, rules.min_peers), "peers")
        .groupBy("provider_id", "procedure")
        .agg(min_by("median", "breadth").alias("usual_price"))
    )
    threshold = col("usual_amount") * lit(Decimal(str(rules.overbilling_factor)))
    return (
        skew_join(
            valid_items,
            materialize(usual_prices, "usual-prices"),
            ["provider_id", "procedure"],
            "left",
        )
        .select(
            *valid_items.columns,
            (col("units") * col("usual_price")).alias("usual_amount"),
        )
        .withColumn(
            "overbilled", coalesce(col("billed_amount") > threshold, lit(False))
        )
    )


def review_overpayments(priced_items: DataFrame) -> DataFrame:
    """Sum the excess billed and overpaid amounts for each claim with an overbilled item."""
    is_overbilled = col("overbilled")
    excess = when(is_overbilled, col("billed_amount") - col("usual_amount"))
    overpaid = when(
        is_overbilled, greatest(col("paid_amount") - col("usual_amount"), lit(0))
    )
    excess_sort_key = when(is_overbilled, struct(-excess, "item_id"))
    return (
        priced_items.groupBy("claimid")
        .agg(
            F.sum("billed_amount").alias("billed_total"),
            count_if(is_overbilled).alias("overbilled_items"),
            F.sum(excess).alias("excess_billed"),
            min_by("item_id", excess_sort_key).alias("worst_item_id"),
            F.sum(overpaid).alias("overpaid"),
        )
        .filter(col("overbilled_items") > 0)
    )


def with_adjustments(items: DataFrame) -> DataFrame:
    """Add the ``adjustment``, if any, and the ``allowed`` amount to priced items with a policy."""
    duplicate_groups = (
        items.dropna(subset=_DUPLICATE_ITEM_KEY)
        .groupBy(*_DUPLICATE_ITEM_KEY)
        .agg(F.min("item_id").alias("first_item_id"), count("*").alias("bills"))
        .filter(col("bills") > 1)
    )
    is_duplicate = col("item_id") > col("first_item_id")
    adjustment = when(is_duplicate, "duplicate").when(col("overbilled"), "overbilled")
    allowed = when(is_duplicate, 0).when(col("overbilled"), col("usual_amount"))
    return skew_join(
        items, materialize(duplicate_groups, "rebilled"), _DUPLICATE_ITEM_KEY, "left"
    ).select(
        *items.columns,
        adjustment.alias("adjustment"),
        allowed.otherwise(col("billed_amount")).alias("allowed"),
    )


def payable_amounts(
    claims: DataFrame, policies: DataFrame, growth_rate: float
) -> DataFrame:
    """Return ``claimid`` and ``payable_amount`` for claims with a positive ``allowed_amount``.

    Claims are paid oldest first, up to the policy's insured value for that calendar year.
    """
    eligible_claims = claims.filter(col("allowed_amount") > 0).withColumn(
        "year", year("claim_date")
    )
    policy_years = eligible_claims.select("policyid", "year").distinct()
    policy_age = col("year") - col("start_year")
    insured_value = when(policy_age == 0, col("avgclaimamount")).otherwise(
        scheduled_amount(policy_age, growth_rate)
    )
    annual_limits = (
        skew_join(with_start_year(policies), policy_years, "policyid")
        .groupBy("policyid", "year")
        .agg(F.max(insured_value).alias("limit"))
    )
    keyed_claims = eligible_claims.withColumn(
        "budget", concat_ws(" ", "year", "policyid")
    )
    running_totals = KeyedSequence(
        keyed_claims, "budget", ["claim_date", "claimid"]
    ).scan(keyed_claims, {"claimed": col("allowed_amount")})
    remaining_limit = greatest(
        col("limit") - col("claimed") + col("allowed_amount"), lit(0)
    )
    return skew_join(running_totals, annual_limits, ["policyid", "year"]).select(
        "claimid", least("allowed_amount", remaining_limit).alias("payable_amount")
    )


def adjudicate_claims(
    claims: DataFrame,
    adjusted_items: DataFrame,
    policies: DataFrame,
    growth_rate: float,
) -> DataFrame:
    """Add billed and payable totals to deduplicated claims that already have a ``verdict``."""
    totals = adjusted_items.groupBy("claimid").agg(
        F.sum("billed_amount").alias("billed_total"),
        count_if(col("adjustment") == "duplicate").alias("duplicate_items"),
        F.sum("allowed").alias("allowed_amount"),
    )
    covered_amount = when(col("verdict") == "covered", col("allowed_amount"))
    assessed = claims.join(totals, "claimid", "left").withColumn(
        "allowed_amount", covered_amount
    )
    assessed = materialize(assessed.fillna(0), "assessed")
    payable = payable_amounts(assessed, policies, growth_rate)
    return assessed.join(payable, "claimid", "left").fillna(0)
