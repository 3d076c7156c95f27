import math

import numpy as np
import pytest
from pyspark.sql.functions import count, countDistinct

from marketlake.llm import neighbours
from marketlake.llm.centroids import CentroidGraph, fit_balanced_centroids
from marketlake.llm.exact_search import quantise, find_top_matches
from tests.llm.corpus import make_df, to_sorted_tuples

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, score string"
INVALID_EMBEDDINGS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [math.nan]),
    (-4, [-math.inf, 1.0]),
    (None, [9.0]),
]


def brute_force_knn(matrix, query_ids, k):
    matches = []
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).sum(axis=1)
        ranked = [
            idx
            for idx in np.argsort(-scores, kind="stable").tolist()
            if idx != query_id
        ]
        matches += [
            (query_id, rank, idx, scores[idx]) for rank, idx in enumerate(ranked[:k], 1)
        ]
    return matches


def test_exact_search_matches_brute_force_across_blocks(spark):
    matrix = np.random.default_rng(0).normal(size=(150, 12)).astype(np.float32)
    matrix[:, 4:] *= np.random.default_rng(1).random((150, 8)) < 0.1
    matrix[20:70], matrix[100], matrix[110, 3:] = matrix[20], 0, 0
    rows = list(enumerate(matrix.tolist()))
    rows[110] = (110, matrix[110, :3].tolist())
    sparse = quantise(
        make_df(spark, EMBEDDINGS_SCHEMA, rows + INVALID_EMBEDDINGS + rows[:9]), 256
    ).cache()

    actual = find_top_matches(sparse.filter("id % 10 = 0"), sparse, 5, block_rows=12)

    assert to_sorted_tuples(actual) == brute_force_knn(
        np.floor(256 * matrix.astype(float)), range(0, 150, 10), 5
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(0, [1.0])], []),
        ([(0, [1.0]), (1, [-1.0]), (2, [])], [(0, 1, 2, 0), (0, 2, 1, -4)]),
    ],
)
def test_exact_search_with_few_candidates(spark, rows, expected):
    sparse = quantise(make_df(spark, EMBEDDINGS_SCHEMA, rows), 2)
    assert (
        to_sorted_tuples(find_top_matches(sparse.filter("id = 0"), sparse, 5))
        == expected
    )


def test_graph_finds_nearest_centroids_and_lists_are_balanced():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(6_000, 10))
    graph = CentroidGraph.of(fit_balanced_centroids(points, 200, rng))
    distances = ((points[:, None] - graph.centroids) ** 2).sum(axis=2)
    list_ids, _ = graph.nearest(points, 8)
    assert (list_ids[:, 0] == distances.argmin(axis=1)).mean() > 0.98
    assert np.bincount(list_ids[:, 0]).max() < 2 * 6_000 / 200
    assert (graph.nearest(points[:5], 999)[0] == distances[:5].argsort(axis=1)).all()


def test_posting_lists_meet_recall_target_on_unnormalised_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 500)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(3_000, 12)) * rng.lognormal(0, 0.3, (3_000, 1))
    matrix = matrix.astype(np.float32)
    matrix[2_000:] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    embeddings = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        rows + INVALID_EMBEDDINGS + [(-10, [0.0]), (-20, [])] + rows[:9],
    )
    vectors = neighbours.prepare_vectors(embeddings)
    queries = vectors.filter("id % 5 = 0")
    index = neighbours.build_index(vectors, neighbours.IndexSettings(list_size=30))

    probe_settings = index.tune(queries, 10, recall=0.95)
    approximate = index.search(queries, 10, probe_settings).cache()

    expected = brute_force_knn(matrix.astype(float), range(0, 3_000, 5), 10)
    exact = neighbours.find_exact_neighbours(queries, vectors, 10).cache()
    assert to_sorted_tuples(exact) == expected
    assert neighbours.measure_recall(approximate, exact) >= 0.9
    assert probe_settings.beam < len(index.graph.centroids)
    hits = to_sorted_tuples(approximate)
    assert [hit[:2] for hit in hits] == [hit[:2] for hit in expected]
    assert hits == sorted(hits, key=lambda hit: (hit[0], -hit[3], hit[2]))
    for query_id, _, neighbour_id, score in hits:
        assert score == (matrix[query_id].astype(float) * matrix[neighbour_id]).sum()
    num_indexed, num_postings = index.postings.agg(
        countDistinct("id"), count("*")
    ).first()
    assert num_indexed == 3_000 < num_postings


def test_search_probes_more_lists_when_fewer_than_k_candidates(spark):
    matrix = np.random.default_rng(0).normal(size=(300, 6))
    matrix[200:] = matrix[0]
    rows = list(
        enumerate((matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).tolist())
    )
    vectors = neighbours.prepare_vectors(make_df(spark, EMBEDDINGS_SCHEMA, rows))
    index = neighbours.build_index(
        vectors, neighbours.IndexSettings(list_size=8, replicas=1)
    )

    actual = index.search(
        vectors.filter("id % 20 = 0"), 40, neighbours.ProbeSettings(beam=2, ratio=1)
    )

    expected = [
        (query_id, rank) for query_id in range(0, 300, 20) for rank in range(1, 41)
    ]
    assert to_sorted_tuples(actual.select("query_id", "rank")) == expected


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        (INVALID_EMBEDDINGS, []),
        ([(0, [1.0])], []),
        (
            [(0, [1.0, 1.0]), (1, [-2.0]), (2, [0.5, 0.5, 9.0])],
            [(0, 1, 2, 1.0), (0, 2, 1, -2.0)],
        ),
    ],
)
def test_posting_lists_with_few_candidates(spark, rows, expected):
    vectors = neighbours.prepare_vectors(make_df(spark, EMBEDDINGS_SCHEMA, rows))
    index = neighbours.build_index(vectors)
    queries = vectors.filter("id = 0")
    assert (
        to_sorted_tuples(index.search(queries, 20, index.tune(queries, 20, 0.9)))
        == expected
    )
