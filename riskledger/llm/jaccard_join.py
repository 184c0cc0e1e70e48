"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Candidate pairs come from joining on adaptive prefix shingles (see ``shingle_profiles``). A pair is
verified only if it has the required number of prefix matches, early enough in both sets to reach
the similarity threshold. Identical sets are deduplicated to one representative before the join.

Shingles are compared by 64-bit hashes. The probability of a hash collision within a verified pair
is below one in 10**10, even for documents of 20,000 words.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_sort,
    call_function,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
)

from riskledger.llm.corpus import DOCUMENT_KEY, read_corpus_table, exclude_documents
from riskledger.llm.shingle_profiles import JoinRules, profile_documents
from riskledger.operators.graphs import connected_components
from riskledger.operators.skew import skew_join
from riskledger.sources.scratch import materialize, materialize_counting

# Growth factors of the logarithmic set-size bands used for centre selection and for probing.
_CENTRE_BAND_FACTOR = 1.1
_PROBE_BAND_FACTOR = 1.02


class SimilarPairs(NamedTuple):
    links: DataFrame
    copies: DataFrame


class _Index(NamedTuple):
    profiles: DataFrame
    copies: DataFrame  # Node ``a`` has the same shingle set as its representative ``b``
    entries: DataFrame  # Inverted index from prefix ``shingle`` to representative (``holder``)


def _build_index(docs: DataFrame, rules: JoinRules) -> _Index:
    profiles = materialize(profile_documents(docs, rules), "profiles")
    eligible = profiles.filter(col("digest").isNotNull())
    representatives = eligible.groupBy("digest").agg(
        min_by("node", _document_sort_key("node")).alias("b")
    )
    duplicates = skew_join(
        eligible.select(col("node").alias("a"), "digest"), representatives, "digest"
    )
    duplicates = materialize(
        duplicates.filter(col("a") != col("b")).select("a", "b"), "copies"
    )

    prefixes = eligible.withColumns(
        {"recurring": F.size("shared"), "shared": F.slice("shared", 1, "prefix")}
    ).join(duplicates.select(col("a").alias("node")), "node", "left_anti")

    # Positional filter: all remaining common shingles follow the first m. This bounds the overlap
    # of a pair that counts a match at this position, and hence the other set's size (``reach``).
    max_overlap = col("recurring") - greatest(col("at") + 1 - col("matches"), lit(0))
    max_total_size = call_function(
        "div", max_overlap.cast("long") * (100 + rules.percent), lit(rules.percent)
    )
    max_other_size = (max_total_size - col("size")).alias("reach")
    entries = prefixes.select("*", posexplode("shared").alias("at", "shingle")).select(
        "shingle",
        struct("commonness", "node", "size", "matches", max_other_size).alias("holder"),
    )
    return _Index(profiles, duplicates, materialize(entries, "entries"))


def _document_sort_key(*tiebreakers: str) -> Column:
    """Build a sort key that orders documents by ID (nulls last), text hash and any tiebreakers."""
    return struct(col("doc_id").isNull().alias("nameless"), *DOCUMENT_KEY, *tiebreakers)


def _size_band(size: Column, factor: float) -> Column:
    return floor(log(factor, size)).alias("band")


def _passes_size_filter() -> Column:
    left, right = col("holder"), col("other")
    return (left["size"] <= right["reach"]) & (right["size"] <= left["reach"])


def _find_candidate_pairs(prefix_matches: DataFrame) -> DataFrame:
    """Return pairs ``(a, b)`` with enough prefix matches; ``b`` has the higher ``commonness``."""
    left, right = col("holder"), col("other")
    required_matches = least(left["matches"], right["matches"])
    a = least(left, right)
    b = greatest(left, right)
    pair_cols = a["node"].alias("a"), b["node"].alias("b"), b["size"].alias("b_size")
    return (
        prefix_matches.filter((left["node"] != right["node"]) & _passes_size_filter())
        .groupBy(*pair_cols, required_matches.alias("demanded"))
        .agg(count("*").alias("met"))
        .filter(col("met") >= col("demanded"))
    )


def _verified(pairs: DataFrame, profiles: DataFrame, rules: JoinRules) -> DataFrame:
    """Return the pairs that meet the Jaccard threshold, with their ``similarity``."""
    eligible = profiles.filter(col("digest").isNotNull())
    for side in ("a", "b"):
        shingle_sets = eligible.select(
            col("node").alias(side), struct("size", "shared").alias(f"{side}_set")
        )
        pairs = skew_join(pairs, shingle_sets, side)
    overlap = col("overlap")
    total_size = col("a_set.size") + col("b_set.size")
    return (
        pairs.withColumn(
            "overlap", F.size(array_intersect("a_set.shared", "b_set.shared"))
        )
        .filter(
            overlap.cast("long") * (100 + rules.percent) >= total_size * rules.percent
        )
        .select("a", "b", (overlap / (total_size - overlap)).alias("similarity"))
    )


def _find_edges_to_centres(index: _Index, rules: JoinRules) -> DataFrame:
    """Find verified edges from each set to its best-matching centre in each size band.

    A centre is the set with the highest ``commonness`` for a prefix shingle and size band. It is
    close to the original of a near-duplicate cluster, so these few edges connect most of the
    cluster. Size bands stop excerpts, which also have high ``commonness``, from displacing it.
    """
    centres = (
        index.entries.groupBy(
            "shingle", _size_band(col("holder.size"), _CENTRE_BAND_FACTOR)
        )
        .agg(F.max("holder").alias("other"))
        .drop("band")
    )
    best_candidates = (
        _find_candidate_pairs(skew_join(index.entries, centres, "shingle"))
        .groupBy("a", _size_band(col("b_size"), _CENTRE_BAND_FACTOR))
        .agg(max_by("b", struct("met", "b")).alias("b"))
    )
    return _verified(best_candidates, index.profiles, rules).select("a", "b")


def _with_component_id(
    df: DataFrame, node: Column, components: DataFrame, name: str
) -> DataFrame:
    """Add each node's component ID as column ``name``; isolated nodes use their own ID."""
    joined = skew_join(
        df.withColumn(name, node), components.toDF(name, "component"), name, "left"
    )
    return joined.withColumn(name, coalesce("component", name)).drop("component")


def _find_cross_component_edges(
    index: _Index, components: DataFrame, rules: JoinRules
) -> DataFrame:
    """Find all pairs of components ``a`` and ``b`` connected by at least one edge.

    For each shingle, the component with the most entries is excluded from the probe side. No
    within-component pairs are generated, but all cross-component pairs still are. Probes are first
    checked against each size band's bounds, so copies too heavily edited to meet the threshold are
    pruned before they are joined with the component's entries.
    """
    entries = _with_component_id(index.entries, col("holder.node"), components, "group")
    largest_components = (
        entries.groupBy("shingle", "group")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(struct("count", "group")).group.alias("largest"),
            count("*").alias("groups"),
        )
        .filter(col("groups") > 1)
    )
    shared_entries = skew_join(entries, largest_components, "shingle").select(
        "shingle", "holder", "group", (col("group") != col("largest")).alias("probes")
    )
    shared_entries = materialize(shared_entries, "contested")

    right_entries = shared_entries.toDF(
        "shingle", "other", "other_group", "other_probes"
    )
    right_entries = right_entries.select(
        "*", _size_band(col("other.size"), _PROBE_BAND_FACTOR)
    )
    band_bounds = struct(
        F.min("other.size").alias("size"), F.max("other.reach").alias("reach")
    )
    bands = right_entries.groupBy("shingle", "band").agg(band_bounds.alias("other"))
    probes = skew_join(shared_entries.filter("probes"), bands, "shingle").filter(
        _passes_size_filter()
    )
    is_canonical_pair = when(
        col("other_probes"), col("group") < col("other_group")
    ).otherwise(True)
    prefix_matches = skew_join(
        probes.drop("other"), right_entries, ["shingle", "band"]
    ).filter(is_canonical_pair)
    edges = _verified(_find_candidate_pairs(prefix_matches), index.profiles, rules)
    for side in ("a", "b"):
        edges = _with_component_id(edges, col(side), components, side)
    return edges.select("a", "b").distinct()


def similarity_classes(docs: DataFrame, rules: JoinRules = JoinRules()) -> DataFrame:
    """Return ``DOCUMENT_KEY``, ``n_shingles``, ``component_id`` and ``is_first`` for each row.

    ``component_id`` is the smallest document ID in the row's connected component, and ``is_first``
    marks that document. The components are exactly those of the full similarity graph, but edges
    within an already connected cluster are skipped, which keeps large near-duplicate clusters cheap.

    Null, empty and blank texts have no shingles and match nothing. Null IDs sort last, so
    ``component_id`` is null only if all IDs in the component are null. Duplicate rows get the same
    result, and sharing an ID does not make rows match. Long texts are not truncated, and the
    similarity threshold is inclusive. Empty input produces empty output. Other columns are not
    read.
    """
    index = _build_index(docs, rules)
    initial_edges = index.copies.unionByName(_find_edges_to_centres(index, rules))
    components = materialize(connected_components(initial_edges), "groups")
    members = index.profiles.select("node", *DOCUMENT_KEY, "size")
    members = _with_component_id(members, col("node"), components, "group")

    cross_edges, num_cross_edges = materialize_counting(
        _find_cross_component_edges(index, components, rules), lit(True), "bridges"
    )
    if num_cross_edges:
        members = _with_component_id(
            members, col("group"), connected_components(cross_edges), "group"
        )
    members = materialize(members, "members")

    representatives = members.groupBy("group").agg(
        F.min(_document_sort_key()).alias("first")
    )
    return skew_join(members, representatives, "group").select(
        *DOCUMENT_KEY,
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
        (_document_sort_key() == col("first")).alias("is_first"),
    )


def similar_pairs(docs: DataFrame, rules: JoinRules = JoinRules()) -> SimilarPairs:
    """Return all similar pairs of distinct shingle sets, and the exact duplicates of each set.

    ``links`` holds the IDs ``a`` and ``b`` of two representatives, smaller ID first, and their
    ``similarity``. ``copies`` maps document ``a`` to the representative ``b`` with the same set.
    The number of pairs can be quadratic in the size of a near-duplicate cluster, so prefer
    ``similarity_classes`` unless the individual pairs are needed.
    """
    index = _build_index(docs, rules)
    prefix_matches = skew_join(
        index.entries, index.entries.toDF("shingle", "other"), "shingle"
    )
    candidates = _find_candidate_pairs(
        prefix_matches.filter(col("holder.node") < col("other.node"))
    )

    def resolve_doc_ids(pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            doc_ids = index.profiles.select(col("node").alias(side), "doc_id")
            pairs = (
                skew_join(pairs, doc_ids, side)
                .drop(side)
                .withColumnRenamed("doc_id", side)
            )
        return pairs

    sorted_ids = array_sort(array("a", "b"))
    edges = resolve_doc_ids(_verified(candidates, index.profiles, rules))
    return SimilarPairs(
        edges.select(sorted_ids[0].alias("a"), sorted_ids[1].alias("b"), "similarity"),
        resolve_doc_ids(index.copies),
    )


def drop_near_duplicates(docs: DataFrame, rules: JoinRules = JoinRules()) -> DataFrame:
    """Keep one row for the first document of each component, preserving all columns."""
    duplicate_keys = (
        similarity_classes(docs, rules).filter(~col("is_first")).select(*DOCUMENT_KEY)
    )
    return exclude_documents(
        docs, materialize(duplicate_keys, "duplicates"), distinct=True
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest document ID in its component."""
    components = similarity_classes(read_corpus_table(spark, data_dir, "documents"))
    return components.select("doc_id", "n_shingles", "component_id")
