import numpy as np
import pyarrow as pa
import pytest

from appmarts.llm import embedding_dedup, grid_join
from appmarts.llm.embedding_dedup import cluster_embeddings, embedding_duplicates
from appmarts.llm.grid_join import IntervalJoin
from tests.llm.support import (
    collect_sorted,
    sort_rows,
    min_reachable_ids,
    read_sample_rows,
    table,
)


def embeddings(spark, rows):
    return table(
        spark, {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}, rows
    )


def build_adjacency_matrix(vectors, threshold):
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors @ vectors.T / np.outer(norms, norms)
    return (cosines >= threshold) & ~np.eye(len(vectors), dtype=bool)


def brute_force(rows, threshold=0.95):
    ids, vectors = zip(*rows, strict=True)
    adjacency = build_adjacency_matrix(
        np.array(vectors, np.float32).astype(float), threshold
    )
    cluster_ids = min_reachable_ids(ids, zip(*np.nonzero(adjacency), strict=True))
    return [
        (i, int(n), c, i == c)
        for i, n, c in zip(ids, adjacency.sum(1), cluster_ids, strict=True)
    ]


@pytest.mark.parametrize("block_size", [4096, 16])
def test_matches_brute_force_across_recursion_depths(spark, monkeypatch, block_size):
    monkeypatch.setattr(embedding_dedup, "FAN_OUT", 4)
    monkeypatch.setattr(grid_join, "LEAF_VECTORS", 8)
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(40, 16)) * 0.8 ** np.arange(16)
    vectors = centroids[rng.integers(40, size=400)] + rng.normal(
        scale=0.1, size=(400, 16)
    )
    vectors = np.vstack([vectors, vectors[:20] * 1e-20, vectors[[3] * 200]])
    rows = list(
        zip(rng.permutation(len(vectors)).tolist(), vectors.tolist(), strict=True)
    )
    rows.append(rows[0])
    result = cluster_embeddings(embeddings(spark, rows), block_size=block_size)
    assert collect_sorted(result) == sort_rows(brute_force(rows))


def test_invalid_vectors_and_mismatched_dimensions_are_not_linked(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [
        *enumerate(invalid * 2),
        (20, [1.0, 0.0]),
        (21, [1.0, 0.0, 0.0]),
        (None, [2.0, 0.1]),
    ]
    assert collect_sorted(cluster_embeddings(embeddings(spark, rows))) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        (20, 1, 20, True),
        (21, 0, 21, True),
        (None, 1, 20, False),
    ]


def test_interval_join_prunes_distant_intervals(monkeypatch):
    monkeypatch.setattr(grid_join, "LEAF_VECTORS", 32)
    angles = np.linspace(0, 2 * np.pi, 2000, endpoint=False)
    circle = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    join = IntervalJoin(circle, circle, np.ones(2000, np.int64), 0.95)
    join.join(range(2000), range(2000))
    assert join.n_links.tolist() == build_adjacency_matrix(circle, 0.95).sum(1).tolist()
    assert join.n_compared < 2000 * 2000 / 2 / 5


def test_handles_empty_input(spark):
    assert collect_sorted(cluster_embeddings(embeddings(spark, []))) == []


def test_job_on_sample_data(spark, sample_dir):
    rows = read_sample_rows(sample_dir(0.01), "embeddings", "vec_id", "embedding")
    result = embedding_duplicates(spark, sample_dir(0.01), threshold=0.4)
    assert collect_sorted(result) == sort_rows(brute_force(rows, 0.4))
