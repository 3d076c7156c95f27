"""Approximate nearest neighbour search by inner product, using balanced posting lists.

Based on Chen et al., "SPANN" (2021). Only the centroids and their graph are held in memory.
Vectors near a cluster boundary are replicated across several lists, and a query probes the lists
whose centroids are almost as close as its nearest one. An extra coordinate projects all vectors
onto a sphere, reducing maximum inner product search to Euclidean nearest neighbour search
(Neyshabur and Srebro, 2015).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    exists,
    explode,
    lit,
    sqrt,
    try_divide,
    xxhash64,
)

from marketlake.llm.arrays import flatten, unflatten
from marketlake.llm.centroids import CentroidGraph, fit_balanced_centroids
from marketlake.llm.sampling import uniform
from marketlake.llm.tiles import (
    Hits,
    TiledSearch,
    find_top_k_candidates,
    filter_finite_vectors,
)
from marketlake.operators.shaping import repartition_small_input
from marketlake.storage import materialize

BLOCK_ROWS = 4_096
_MIN_SAMPLES_PER_LIST = 8
_MIN_PROBES = 4
_QUERY_BATCH_SIZE = 128
_PAIR_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building the posting lists.

    Centroids are fitted on at most ``sample_size`` vectors, with one centroid per ``list_size``
    input vectors if the sample is large enough. Each vector is assigned to up to ``replicas`` lists
    whose squared centroid distance is within ``closure`` times that of the nearest list.
    """

    list_size: int = 128
    sample_size: int = 32_768
    replicas: int = 8
    closure: float = 1.25
    seed: int = 0


@dataclass(frozen=True)
class ProbeSettings:
    """Probe up to ``beam`` nearest lists within ``ratio`` times the minimum squared distance."""

    beam: int
    ratio: float


@dataclass(frozen=True)
class PostingIndex:
    """The indexed ``vectors``, the centroid ``graph``, and one row of ``postings`` per replica."""

    vectors: DataFrame
    graph: CentroidGraph
    postings: DataFrame

    def search(
        self, queries: DataFrame, k: int, probe_settings: ProbeSettings
    ) -> DataFrame:
        """Return ``k`` approximate neighbours per query (``id``, ``vector``), excluding itself.

        The result has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the inner product
        of the original vectors in double precision. Ties go to the smaller id, and empty input
        returns no rows. Queries with fewer than ``k`` results are retried with a wider beam until
        they have enough or every list has been probed.
        """
        probes = _assign_to_cells(
            queries, partial(_select_probe_lists, self.graph, probe_settings)
        )
        search = TiledSearch(_score_inner_products, "double", k, BLOCK_ROWS)
        results = search.within_cells(probes, self.postings, queries.count())
        if (
            probe_settings.beam >= len(self.graph.centroids)
            and probe_settings.ratio == math.inf
        ):
            return results
        results = materialize(results, "neighbours")
        complete_ids = results.where(col("rank") == k).select("query_id")
        incomplete_queries = queries.join(complete_ids.toDF("id"), "id", "left_anti")
        if incomplete_queries.isEmpty():
            return results
        retry_results = self.search(
            materialize(incomplete_queries, "starved"),
            k,
            ProbeSettings(4 * probe_settings.beam, math.inf),
        )
        return results.join(complete_ids, "query_id", "left_semi").unionByName(
            retry_results
        )

    def tune(
        self, queries: DataFrame, k: int, recall: float, sample_size: int = 256
    ) -> ProbeSettings:
        """Return the narrowest probe settings that reach the target ``recall`` on a query sample.

        At most ``sample_size`` queries are used. Their ground truth comes from a brute-force search
        over all vectors.
        """
        sampled_queries = materialize(
            _sample(queries, queries.count(), sample_size), "trials"
        )
        ground_truth = find_exact_neighbours(sampled_queries, self.vectors, k).select(
            "query_id", "vec_id"
        )
        neighbour_postings = self.postings.join(
            broadcast(ground_truth), col("id") == col("vec_id")
        )
        neighbour_cells = (
            neighbour_postings.select("query_id", "vec_id", "cell")
            .toArrow()
            .to_pandas()
        )
        sample = sampled_queries.toArrow()
        beam = 4 * _MIN_PROBES
        while len(neighbour_cells):
            list_ids, ratios = _rank_lists(self.graph, sample["vector"], beam)
            query_ids = np.repeat(sample["id"].to_numpy(), list_ids.shape[1])
            probes = pd.DataFrame(
                dict(query_id=query_ids, cell=list_ids.ravel(), ratio=ratios.ravel())
            )
            required_ratios = (
                neighbour_cells.merge(probes, "left")
                .groupby(["query_id", "vec_id"])["ratio"]
                .min()
            )
            ratio = np.quantile(required_ratios.fillna(np.inf), recall, method="higher")
            if np.isfinite(ratio) or beam >= len(self.graph.centroids):
                return ProbeSettings(beam, float(ratio))
            beam += beam // 2
        return ProbeSettings(beam, math.inf)


def prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Materialize the valid rows of (``vec_id``, ``embedding``) as ``id`` and ``vector``.

    Applies ``filter_finite_vectors`` and also drops empty and all-zero vectors.
    """
    vectors = filter_finite_vectors(embeddings).where(
        exists("vector", lambda x: x != 0)
    )
    return materialize(vectors, "vectors")


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> PostingIndex:
    """Index the output of ``prepare_vectors``. Shorter vectors are treated as zero-padded."""
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") ** 2
    )
    count, width, radius = vectors.agg(
        F.count("*"), F.max(F.size("vector")), sqrt(F.max(squared_norm))
    ).first()
    centroids = np.zeros((1, 1))
    if count:
        sample = (
            _sample(vectors, count, settings.sample_size).select("vector").distinct()
        )
        sorted_sample = (
            sample.withColumn("lot", xxhash64("vector")).toArrow().sort_by("lot")
        )
        points = _project_to_sphere(sorted_sample["vector"], width, radius)
        num_lists = min(
            count // settings.list_size, len(points) // _MIN_SAMPLES_PER_LIST
        )
        centroids = fit_balanced_centroids(
            points, max(num_lists, 1), np.random.default_rng(settings.seed)
        )
    graph = CentroidGraph.of(centroids)
    postings = _assign_to_cells(
        vectors, partial(_select_posting_lists, graph, settings, radius)
    )
    return PostingIndex(vectors, graph, postings)


def find_exact_neighbours(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Run a brute-force search, equivalent to ``PostingIndex.search`` probing every list."""
    return TiledSearch(_score_inner_products, "double", k, BLOCK_ROWS).against_all(
        queries, vectors
    )


def measure_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours retrieved, or 1 if the ground truth is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = ground_truth.select(*join_keys).join(
        results.select(*join_keys, "rank"), join_keys, "left"
    )
    recall = joined.agg(try_divide(F.count("rank"), F.count("*"))).first()[0]
    return 1.0 if recall is None else recall


def _sample(vectors: DataFrame, count: int, size: int) -> DataFrame:
    candidates = vectors.where(uniform("id") * count < 2 * size + 20)
    return candidates.orderBy(uniform("id"), "id").limit(size)


def _assign_to_cells(
    vectors: DataFrame,
    select_lists: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Return one row per vector and selected list (``cell``), materializing each vector once."""

    @arrow_udf("array<int>")
    def select_cells(batch: pa.Array) -> pa.Array:
        list_ids, mask = select_lists(batch)
        return unflatten(list_ids[mask], mask.sum(axis=1))

    assignments = repartition_small_input(vectors, "id").select(
        "id", "vector", select_cells("vector").alias("cells")
    )
    return materialize(assignments, "lists").select(
        "id", "vector", explode("cells").alias("cell")
    )


def _select_posting_lists(
    graph: CentroidGraph, settings: IndexSettings, radius: float, vectors: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    points = _project_to_sphere(vectors, graph.centroids.shape[1] - 1, radius)
    list_ids, distances = graph.nearest(points, settings.replicas)
    return list_ids, distances <= settings.closure * distances[:, :1]


def _select_probe_lists(
    graph: CentroidGraph, probe_settings: ProbeSettings, vectors: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    list_ids, ratios = _rank_lists(graph, vectors, probe_settings.beam)
    return list_ids, ratios <= probe_settings.ratio


def _rank_lists(
    graph: CentroidGraph, queries: pa.Array, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's nearest lists and the minimum ratio required to probe each one."""
    points = _project_to_sphere(queries, graph.centroids.shape[1] - 1)
    list_ids, distances = graph.nearest(points, beam)
    ratios = distances / np.maximum(distances[:, :1], 1e-12)
    ratios[:, :_MIN_PROBES] = 1
    return list_ids, ratios


def _project_to_sphere(
    vectors: pa.Array, width: int, radius: float | None = None
) -> np.ndarray:
    """Divide by ``radius`` (default: each vector's norm) and append a coordinate for unit norm."""
    points = _to_matrix(vectors, width)
    points /= radius or np.maximum(
        np.linalg.norm(points, axis=1, keepdims=True), 1e-300
    )
    return np.column_stack(
        (points, np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0)))
    )


def _to_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    values, lengths = flatten(vectors)
    matrix = np.zeros((len(lengths), lengths.max(initial=width or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _score_inner_products(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[Hits]:
    """Select top-k candidates with a matrix product, then rescore each pair individually.

    Rounding error in a matrix product varies by position. Rescoring ensures that identical vectors
    tie exactly and that a replica has the same score in every list.
    """
    candidate_matrix = _to_matrix(candidates["vector"])
    candidate_ids = candidates["id"].to_numpy()
    query_matrix = _to_matrix(queries["vector"], candidate_matrix.shape[1])
    query_ids = queries["id"].to_numpy()
    tolerance = 1e-12 * np.linalg.norm(candidate_matrix, axis=1).max()
    for start in range(0, len(query_matrix), _QUERY_BATCH_SIZE):
        block = query_matrix[start : start + _QUERY_BATCH_SIZE]
        rows, columns = find_top_k_candidates(
            block @ candidate_matrix.T, k, tolerance * np.linalg.norm(block, axis=1)
        )
        chunks = np.array_split(np.arange(len(rows)), len(rows) // _PAIR_BATCH_SIZE + 1)
        scores = [
            (block[rows[chunk]] * candidate_matrix[columns[chunk]]).sum(axis=1)
            for chunk in chunks
        ]
        yield Hits(
            query_ids[start + rows], candidate_ids[columns], np.concatenate(scores)
        )
