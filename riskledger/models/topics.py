"""Topic modelling of complaint text, using spherical k-means on hashed term counts.

The number of topics is unknown, so more clusters are fitted than are likely to be needed, and those
with similar centres are merged into one ``theme``. Each theme is labelled with its top terms.
A complaint that lacks those terms is a poor match for its cluster and falls back to the topic of
its own highest-weighted term, so small topics are found however large the others are.
"""

import numpy as np
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    flatten,
    floor,
    get,
    lit,
    log,
    max_by,
    md5,
    row_number,
    size,
    struct,
    when,
)

from riskledger.functions.text import complaint_subject, terms
from riskledger.models.clustering import fit_best_kmeans
from riskledger.operators.sequences import KeyedSequence
from riskledger.operators.skew import skew_join
from riskledger.sources.scratch import materialize, materialize_with_metric
from riskledger.sources.tables import read_table

# Topic id for complaints with no recurring terms, such as those without text.
NO_TOPIC = -1

# Upweight the opening words, which state the subject, so a long description cannot dominate them.
SUBJECT_WEIGHT = 3

# Minimum cosine similarity for merging two cluster centres into one theme.
TOPIC_MERGE_THRESHOLD = 0.5

# Size of the hashed feature space used for clustering. Labels use the unhashed terms.
DIMENSIONS = 2**12

# A top term must appear in at least this fraction of its theme's complaints.
TOP_TERM_SHARE = 1 / 3

# Core terms appear in at least this fraction of a theme's complaints. A complaint needs more than
# half of them to belong to the theme.
CORE_SHARE = 0.9

TERMS_PER_LABEL = 5


def _subject_weighted_terms(text: Column) -> Column:
    repeated_subject = array_repeat(terms(complaint_subject(text)), SUBJECT_WEIGHT - 1)
    return concat(flatten(repeated_subject), terms(text))


def _merge_similar_centres(centres: list[np.ndarray]) -> list[int]:
    """Greedily merge unit-length centres by cosine similarity and return each one's theme id."""
    theme_ids, centre_sums = [], []
    for centre in centres:
        similarities = [centre @ total / np.linalg.norm(total) for total in centre_sums]
        if max(similarities, default=0) >= TOPIC_MERGE_THRESHOLD:
            theme_ids.append(int(np.argmax(similarities)))
            centre_sums[theme_ids[-1]] = centre_sums[theme_ids[-1]] + centre
        else:
            theme_ids.append(len(centre_sums))
            centre_sums.append(centre)
    return theme_ids


def _with_topic_cluster(
    documents: DataFrame, num_complaints: int, num_clusters: int, seed: int
) -> DataFrame:
    """Add the ``theme`` cluster, weighting each term by the fraction of complaints without it.

    This downweights stop words without turning rare terms into themes, as IDF would.
    """
    hashing_params = {
        "inputCol": "terms",
        "outputCol": "held",
        "numFeatures": DIMENSIONS,
    }
    binary_tf = HashingTF(binary=True, **hashing_params).transform(documents)
    doc_freq = (
        binary_tf.select(Summarizer.sum(col("held"), col("weight")))
        .first()[0]
        .toArray()
    )
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(1 - doc_freq / (num_complaints + 1)),
        inputCol="held",
        outputCol="features",
    )
    points = scaler.transform(HashingTF(**hashing_params).transform(documents))
    model = fit_best_kmeans(
        points, 2, seed, k=num_clusters, distanceMeasure="cosine", tol=1e-3
    )
    theme_id = get(lit(_merge_similar_centres(model.clusterCenters())), "prediction")
    return model.transform(points).select(*documents.columns, theme_id.alias("theme"))


def _select_top_terms(clustered: DataFrame, doc_terms: DataFrame) -> DataFrame:
    """Return each theme's top terms, its ``label``, and the number of term matches ``needed``."""
    theme_sizes = clustered.groupBy("theme").agg(F.sum("weight").alias("size"))
    rank_window = Window.partitionBy("theme").orderBy(desc("mass"), "term")
    theme_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    label = array_join(collect_list("term").over(theme_window), " ")
    core_term_count = count_if(col("holders") >= CORE_SHARE * col("size")).over(
        theme_window
    )
    return (
        doc_terms.groupBy("theme", "term")
        .agg(
            F.sum("weight").alias("holders"),
            F.sum(doc_terms.weight * doc_terms.strength).alias("mass"),
        )
        .join(
            broadcast(theme_sizes), "theme"
        )  # Safe to broadcast: at most one row per cluster
        .filter(col("holders") >= TOP_TERM_SHARE * col("size"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= TERMS_PER_LABEL)
        .withColumn("is_heavy", 2 * col("mass") >= F.max("mass").over(theme_window))
        .filter("is_heavy")
        .select(
            "theme",
            "term",
            label.alias("label"),
            floor(core_term_count / 2 + 1).alias("needed"),
        )
    )


def _assign_topic_ids(labelled: DataFrame) -> DataFrame:
    """Assign each label a zero-based ``topic`` id, in descending order of complaint count."""
    sizes = labelled.groupBy("topic_terms").agg((-F.sum("weight")).alias("order"))
    sizes = materialize(sizes.withColumn("all", lit(0)), "topics")
    ranked = KeyedSequence(sizes, "all", ["order", "topic_terms"]).scan(
        sizes, {"rank": lit(1)}
    )
    return ranked.select("topic_terms", (col("rank") - 1).cast("int").alias("topic"))


def discover_topics(
    complaints: DataFrame, num_clusters: int = 32, seed: int = 0
) -> DataFrame:
    """Add a ``topic`` id and its characteristic ``topic_terms`` to every complaint row."""
    documents = (
        complaints.groupBy("description")
        .agg(count("*").alias("weight"))
        .select(
            md5("description").alias("text"),
            _subject_weighted_terms(col("description")).alias("terms"),
            "weight",
        )
        .filter(size("terms") > 0)
    )
    documents, num_complaints = materialize_with_metric(
        documents, F.sum("weight"), "texts"
    )
    if not num_complaints:
        return complaints.withColumns({"topic": lit(NO_TOPIC), "topic_terms": lit("")})

    clustered = materialize(
        _with_topic_cluster(documents, num_complaints, num_clusters, seed), "themes"
    )
    exploded = clustered.withColumn("term", explode("terms"))
    term_freq = exploded.groupBy("text", "theme", "weight", "term").count()
    doc_freq = (
        term_freq.groupBy("term")
        .agg(F.sum("weight").alias("holders"))
        .filter("holders > 1")
    )
    term_weight = col("count") * (1 - col("holders") / (num_complaints + 1))
    doc_terms = materialize(
        skew_join(term_freq, doc_freq, "term").withColumn("strength", term_weight),
        "terms",
    )

    top_term = max_by("term", struct(col("strength") * log("holders"), "term"))
    matches_theme = count("label") >= F.max("needed")
    labelled = (
        doc_terms.join(
            broadcast(_select_top_terms(clustered, doc_terms)),
            ["theme", "term"],
            "left",
        )
        .groupBy("text", "weight")
        .agg(
            when(matches_theme, F.max("label")).otherwise(top_term).alias("topic_terms")
        )
    )
    labelled = materialize(labelled, "labels")
    doc_topics = skew_join(labelled, _assign_topic_ids(labelled), "topic_terms")
    doc_topics = doc_topics.select(col("text").alias("_text"), "topic", "topic_terms")
    return (
        skew_join(
            complaints.withColumn("_text", md5("description")),
            doc_topics,
            "_text",
            "left",
        )
        .select(*complaints.columns, "topic", "topic_terms")
        .fillna({"topic": NO_TOPIC, "topic_terms": ""})
    )


def complaint_topics(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return each complaint with its topic and the terms that characterise that topic."""
    complaints = read_table(spark, data_dir, "complaints")
    return discover_topics(
        complaints.select("compliantid", "policyid", "description"), seed=seed
    )
