"""Provider abuse indicators: inflated prices, shared claimants and unbundled services."""

import math
import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    product,
    sort_array,
    struct,
    translate,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from riskledger.operators.billing import provider_types
from riskledger.operators.sequences import KeyedSequence
from riskledger.operators.skew import skew_join, union_by_name
from riskledger.sources.scratch import materialize, materialize_counting

# Customers with at most this many providers are self-joined directly, producing fewer than 16
# pairs per input row. This threshold only affects performance, not the results.
FEW_VISITS = 32


def compare_with_peers(valid_items: DataFrame, providers: DataFrame) -> DataFrame:
    """Compare each provider's prices and procedure mix with other providers of the same type.

    Peer metrics are the provider type's totals minus the provider's own, which avoids a self-join.
    A ``price_index`` of 1 and a ``mix_overlap`` of 1 mean the provider matches its peers.
    """
    metrics = {
        "items": count("*"),
        "units": F.sum("units"),
        "billed": F.sum("billed_amount"),
    }
    provider_totals = valid_items.groupBy("provider_id", "procedure").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    provider_totals = materialize(
        skew_join(provider_totals, provider_types(providers), "provider_id"),
        "provider-work",
    )
    type_totals = provider_totals.groupBy("provider_type", "procedure").agg(
        *(F.sum(name).alias(f"pooled_{name}") for name in metrics)
    )
    type_sizes = provider_totals.groupBy("provider_type").agg(
        F.sum("items").alias("type_size")
    )
    provider_sizes = provider_totals.groupBy("provider_id").agg(
        F.sum("items").alias("size")
    )
    df = skew_join(provider_totals, type_totals, ["provider_type", "procedure"])
    df = skew_join(
        skew_join(df, type_sizes, "provider_type"), provider_sizes, "provider_id"
    )

    peer_totals = {name: col(f"pooled_{name}") - col(name) for name in metrics}

    def sum_comparable(value: Column) -> Column:
        return F.sum(when(peer_totals["items"] > 0, value))

    expected_billed = col("units") * try_divide(
        peer_totals["billed"], peer_totals["units"]
    )
    peer_share = try_divide(peer_totals["items"], col("type_size") - col("size"))
    overlap_share = least(col("items") / col("size"), peer_share)
    return df.groupBy("provider_id", "provider_type").agg(
        F.sum("items").alias("item_count"),
        F.sum("billed").alias("billed_total"),
        (sum_comparable(col("billed")) / sum_comparable(expected_billed)).alias(
            "price_index"
        ),
        zeroifnull(sum_comparable(overlap_share)).alias("mix_overlap"),
    )


def get_provider_claimants(
    items: DataFrame, claims: DataFrame, policies: DataFrame
) -> DataFrame:
    """Return the distinct (``provider_id``, ``customerid``) pairs linked by a billed claim."""
    provider_links = items.select("provider_id", "claimid").dropna().distinct()
    claim_policies = claims.select("claimid", "policyid").dropna().distinct()
    policyholders = policies.select("policyid", "customerid").dropna().distinct()
    provider_links = (
        skew_join(provider_links, claim_policies, "claimid").drop("claimid").distinct()
    )
    return (
        skew_join(provider_links, policyholders, "policyid").drop("policyid").distinct()
    )


def _rank_claimants(claimants: DataFrame) -> DataFrame:
    """Add each provider's claimant count (``size``) and frequent claimant count (``frequent``).

    Frequent claimants have more than ``FEW_VISITS`` providers. Only they get a ``rarity`` (their
    negated provider count) and a ``place`` (their rank by ``rarity`` within the provider).
    """
    claimants = materialize(claimants, "claimants")
    provider_counts = (
        claimants.groupBy("customerid").count().filter(col("count") > FEW_VISITS)
    )
    rarities = materialize(
        provider_counts.select("customerid", (-col("count")).alias("rarity")), "visits"
    )
    df = skew_join(claimants, rarities, "customerid", "left")
    claimant_counts = df.groupBy("provider_id").agg(
        count("*").alias("size"), count("rarity").alias("frequent")
    )
    df = materialize(skew_join(df, claimant_counts, "provider_id"), "claimants")
    frequent_claimants = df.filter(col("rarity").isNotNull())
    ranked = KeyedSequence(
        frequent_claimants, "provider_id", ["rarity", "customerid"]
    ).scan(frequent_claimants, {"place": lit(1)})
    return union_by_name(
        [materialize(ranked, "claimants"), df.filter(col("rarity").isNull())]
    )


def find_shared_claimants(
    claimants: DataFrame, min_shared: int = 3, min_jaccard_pct: int = 10
) -> DataFrame:
    """Find provider pairs that meet both the shared claimant and Jaccard similarity thresholds.

    This is a set similarity join with prefix filtering. For a provider that requires n shared
    claimants, up to n - 1 frequent claimants (most frequent first) form the suffix and the rest
    form the prefix. Every qualifying pair shares a claimant in both prefixes, so only prefixes are
    self-joined. This keeps customers who visit most providers from causing a join explosion.

    Pairs that cannot reach the threshold even with suffix matches are pruned, and the remaining
    candidates are verified against the suffix. The overlap cannot exceed the smaller set, so a
    size filter also avoids pairing a large provider chain with every small provider.
    """

    def get_min_overlap(size: Column, denominator: int) -> Column:
        required = call_function(
            "div", size * min_jaccard_pct + denominator - 1, lit(denominator)
        )
        return greatest(required, lit(min_shared))

    ranked = _rank_claimants(claimants)
    max_suffix_size = get_min_overlap(col("size"), 100) - 1
    frequent_claimants = ranked.filter(col("place").isNotNull())
    suffixes = frequent_claimants.filter(col("place") <= max_suffix_size)
    in_prefix = col("place").isNull() | (col("place") > max_suffix_size)
    prefixes = ranked.filter(in_prefix & (col("size") > max_suffix_size))
    visits = prefixes.select("customerid", "provider_id", "size")
    join_sides = [
        visits.toDF("customerid", f"provider_{side}", f"claimants_{side}")
        for side in "ab"
    ]

    pair_cols = ["provider_a", "provider_b", "claimants_a", "claimants_b"]
    total_size = col("claimants_a") + col("claimants_b")
    shared_count = col("shared_claimants")
    min_overlap = get_min_overlap(total_size, 100 + min_jaccard_pct)
    pairs = (
        skew_join(*join_sides, "customerid")
        .filter(col("provider_a") < col("provider_b"))
        .filter(least("claimants_a", "claimants_b") >= min_overlap)
        .groupBy("provider_a", "provider_b")
        .agg(count("*").alias("met"))
    )
    suffix_bounds = suffixes.filter(
        col("place") == least("frequent", max_suffix_size)
    ).select(
        "provider_id",
        struct("rarity", "customerid", "provider_id", "place").alias("tail_end"),
    )
    provider_stats = prefixes.select("provider_id", "size", "frequent").distinct()
    provider_stats = materialize(
        provider_stats.join(suffix_bounds, "provider_id", "left"), "claimant-lists"
    )
    for side in "ab":
        join_key = f"provider_{side}"
        size_col = f"claimants_{side}"
        frequent_col = f"frequent_{side}"
        pairs = skew_join(
            pairs,
            provider_stats.toDF(join_key, size_col, frequent_col, f"of_{side}"),
            join_key,
        )
        pairs = pairs.filter(
            col("met") + col(frequent_col) >= get_min_overlap(col(size_col), 100)
        )

    # Any shared claimant missed by the prefix join is frequent and belongs to the suffix whose
    # boundary sorts later.
    later_bound = greatest("of_a", "of_b")
    max_suffix_matches = least(
        zeroifnull(later_bound["place"]), "frequent_a", "frequent_b"
    )
    probe_from_a = later_bound["provider_id"] == col("provider_a")
    candidates = pairs.filter(col("met") + max_suffix_matches >= min_overlap).select(
        *pair_cols,
        "met",
        when(probe_from_a, col("provider_a"))
        .otherwise(col("provider_b"))
        .alias("asking"),
        when(probe_from_a, col("provider_b"))
        .otherwise(col("provider_a"))
        .alias("provider_id"),
    )
    suffix_claimants = suffixes.select(col("provider_id").alias("asking"), "customerid")
    claimant_ranks = frequent_claimants.select("provider_id", "customerid", "place")
    probes = skew_join(
        materialize(candidates, "candidates"), suffix_claimants, "asking", "left"
    )
    return (
        skew_join(probes, claimant_ranks, ["provider_id", "customerid"], "left")
        .groupBy(*pair_cols)
        .agg((F.max("met") + count("place")).alias("shared_claimants"))
        .filter(shared_count >= min_overlap)
        .withColumn("overlap", shared_count / (total_size - shared_count))
    )


def mine_bundles(
    items: DataFrame, min_claims: int = 10, support_denominator: int = 2000
) -> DataFrame:
    """Mine frequent itemsets of two or more ``procedures`` using FP-growth.

    An itemset must appear in at least ``min_claims`` claims and in at least
    ``1 / support_denominator`` of all claims with a procedure. ``lift`` is the ratio of its
    observed frequency to the frequency expected if the procedures were independent.
    """
    code = trim(
        translate("procedure_code", string.ascii_lowercase, string.ascii_uppercase)
    )
    valid_items = items.filter(col("claimid").isNotNull() & (code != ""))
    # Procedures are deduplicated per claim, so basket size is bounded by the number of codes.
    baskets = (
        valid_items.groupBy("claimid")
        .agg(collect_set(code).alias("items"))
        .select("items")
    )
    baskets, num_claims = materialize_counting(baskets, lit(True), "baskets")
    min_support_count = max(min_claims, math.ceil(num_claims / support_denominator))
    if min_support_count > num_claims:
        return items.sparkSession.createDataFrame(
            [], "procedures ARRAY<STRING>, claim_count BIGINT, lift DOUBLE"
        )

    # Subtract 0.5 so floating-point rounding cannot exclude itemsets exactly at the threshold.
    raw_itemsets = (
        FPGrowth(minSupport=(min_support_count - 0.5) / num_claims)
        .fit(baskets)
        .freqItemsets
    )
    itemsets = materialize(
        raw_itemsets.select(sort_array("items").alias("procedures"), "freq"), "bundles"
    )
    exploded = itemsets.withColumn("procedure", explode("procedures"))
    is_singleton = F.size("procedures") == 1
    item_support = exploded.filter(is_singleton).select(
        "procedure", (col("freq") / num_claims).alias("share")
    )
    return (
        skew_join(exploded.filter(~is_singleton), item_support, "procedure")
        .groupBy("procedures", col("freq").alias("claim_count"))
        .agg((F.max("freq") / num_claims / product("share")).alias("lift"))
    )
