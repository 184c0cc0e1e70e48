import numpy as np
import pyarrow as pa
import pytest

from riskledger.llm.corpus import read_corpus_table
from riskledger.llm.neighbours import (
    SubstringTables,
    build_index,
    learn_rotation,
    measure_recall,
    nearest_embeddings,
    search,
)
from tests.llm.support import create_df, read_stored_rows, with_clashing_columns


def create_vectors_df(spark, rows):
    return create_df(
        spark, list(rows), vec_id=pa.int64(), embedding=pa.list_(pa.float32())
    )


def brute_force_knn(vectors, query_ids, k):
    scores = vectors.astype(float)[query_ids] @ vectors.astype(float).T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    return {
        (query_id, vec_id): query_scores[vec_id]
        for query_id, query_scores in zip(query_ids, scores)
        for vec_id in np.argsort(-query_scores, kind="stable")[:k].tolist()
    }


def compute_recall(rows, expected):
    hits = [row for row in rows if (row.query_id, row.vec_id) in expected]
    assert all(
        row.score == pytest.approx(expected[row.query_id, row.vec_id], 1e-12)
        for row in hits
    )
    return len(hits) / len(expected)


@pytest.mark.parametrize("count", [1, 300, 20_000])
def test_probing_returns_exactly_the_codes_within_hamming_radius(count):
    rng = np.random.default_rng(count)
    bit_flips = rng.random((count, 64)) < rng.random((count, 1))
    query_code = np.int64(-(2**62) - 12345)
    tables = SubstringTables(
        np.packbits(bit_flips, axis=1).view(np.int64).ravel() ^ query_code
    )
    for radius in range(65):
        expected = np.flatnonzero(bit_flips.sum(axis=1) <= radius)
        assert np.array_equal(tables.within(query_code, radius), expected)


def test_rotation_is_orthogonal_and_reduces_quantization_error():
    sample = np.random.default_rng(0).standard_normal((500, 64)) * np.geomspace(
        1, 0.01, 64
    )
    baseline, learned = (
        learn_rotation(sample, iterations=iterations) for iterations in (1, 20)
    )
    assert np.allclose(learned @ learned.T, np.eye(64))
    assert np.abs(sample @ learned).sum() > 1.01 * np.abs(sample @ baseline).sum()


@pytest.mark.parametrize("dimensions", [16, 200])
def test_recall_on_clusters_with_varying_norms_across_shards_and_blocks(
    spark, dimensions
):
    rng = np.random.default_rng(dimensions)
    centroids = rng.standard_normal((30, dimensions))[rng.integers(30, size=3000)]
    points = (centroids + rng.standard_normal(centroids.shape)) * rng.uniform(
        0.3, 2, (3000, 1)
    )
    points = points.astype(np.float32)
    vectors = create_vectors_df(spark, enumerate(points))
    index = build_index(vectors, sample_rows=1000, shard_rows=1000)
    rows = search(index, vectors.filter("vec_id < 60"), k=10, block_rows=25).collect()
    assert (
        len(rows) == 600
        and compute_recall(rows, brute_force_knn(points, range(60), 10)) >= 0.9
    )


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (5, [1, 0]),
        (3, [2, 1]),
        (2, [2, 1]),
        (2, [2, 1]),
        (9, [-1, 0]),
        (9, [4, 4]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0, 0],
        [1, None],
        [float("nan"), 1],
        [float("-inf"), 1],
        [1, 1, 1],
    ]
    rows = [*valid_rows, (None, [9, 9]), *enumerate(invalid_embeddings, 20)]
    vectors = with_clashing_columns(create_vectors_df(spark, rows))
    index = build_index(vectors)
    actual = sorted(
        map(
            tuple,
            search(index, vectors.filter("vec_id = 5 OR vec_id > 9"), 20).collect(),
        )
    )
    assert actual == [(5, 1, 2, 2.0), (5, 2, 3, 2.0), (5, 3, 9, -1.0)]

    empty_df = create_vectors_df(spark, [])
    assert (
        search(index, empty_df, 3).collect()
        == search(build_index(empty_df), vectors, 3).collect()
        == []
    )


def test_recall_on_stored_embeddings(spark, large_dir):
    stored_rows = sorted(
        read_stored_rows(large_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    points = np.array([row["embedding"] for row in stored_rows])
    expected = brute_force_knn(points, range(0, len(points), 20), 20)
    rows = nearest_embeddings(spark, large_dir).collect()
    assert len(rows) == len(expected) and compute_recall(rows, expected) >= 0.9

    vectors = read_corpus_table(spark, large_dir, "embeddings")
    measured_recall = measure_recall(
        build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )
    assert measured_recall == pytest.approx(compute_recall(rows, expected))
