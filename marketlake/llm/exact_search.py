"""Exact top-k search by integer inner product, using term-at-a-time scoring."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    floor,
    struct,
    transform,
    when,
)

from marketlake.llm.arrays import flatten, run_ids, run_starts
from marketlake.llm.tiles import (
    Hits,
    TiledSearch,
    find_top_k_candidates,
    filter_finite_vectors,
)

# Small enough for a batch's score arrays to fit in the CPU cache.
_QUERY_BATCH_SIZE = 16


def quantise(embeddings: DataFrame, scale: float) -> DataFrame:
    """Quantise (``vec_id``, ``embedding``) to sparse vectors with weights ``floor(scale * x)``.

    Terms are dimension indices, and zero weights are omitted. Rows are filtered by
    ``filter_finite_vectors``; empty and all-zero vectors are kept and always score 0.
    """
    weights = transform("vector", lambda x: floor(x.cast("double") * scale))
    dense = filter_finite_vectors(embeddings).select("id", weights.alias("weights"))
    terms = array_compact(transform("weights", lambda weight, i: when(weight != 0, i)))
    sparse = struct(terms.alias("terms"), array_remove("weights", 0).alias("weights"))
    return dense.select("id", sparse.alias("vector"))


def find_top_matches(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 4_096
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, excluding the query's own id.

    Both inputs have a unique ``id`` and a ``vector`` of integer ``terms`` and ``weights``. An
    inverted index is built for each candidate block. Each query accumulates its terms' weighted
    postings in a dense score array and selects the top k with a partial sort. The per-block
    results are then merged.

    The result has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, with ties broken by
    the smaller id. Candidates with no shared terms score 0 and are still ranked, duplicate terms
    in a row are summed, and scores wrap on 64-bit overflow. An empty input produces no rows.
    """
    return TiledSearch(_accumulate_scores, "long", k, block_rows).against_all(
        queries, candidates
    )


def _accumulate_scores(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[Hits]:
    candidate_ids = candidates["id"].to_numpy()
    postings = dict(_build_inverted_index(candidates))
    # Posting lists that cover much of the block are faster to add as dense rows than to scatter.
    dense_postings = {
        term: _to_dense(rows, weights, len(candidate_ids))
        for term, (rows, weights) in postings.items()
        if 4 * len(rows) > len(candidate_ids)
    }
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        scores = np.zeros((len(batch), len(candidate_ids)), np.int64)
        for term, (query_rows, query_weights) in _build_inverted_index(batch):
            if term in dense_postings:
                scores += np.outer(
                    _to_dense(query_rows, query_weights, len(batch)),
                    dense_postings[term],
                )
            elif term in postings:
                rows, weights = postings[term]
                flat_indices = np.add.outer(query_rows * len(candidate_ids), rows)
                np.add.at(
                    scores.ravel(),
                    flat_indices.ravel(),
                    np.outer(query_weights, weights).ravel(),
                )
        query_rows, rows = find_top_k_candidates(scores, k)
        yield Hits(
            batch["id"].to_numpy()[query_rows],
            candidate_ids[rows],
            scores[query_rows, rows],
        )


def _build_inverted_index(
    table: pa.Table,
) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    """Yield each term with its posting list of row indices and weights."""
    terms, counts = flatten(pc.struct_field(table["vector"], "terms"))
    weights, _ = flatten(pc.struct_field(table["vector"], "weights"))
    order = np.argsort(terms, kind="stable")
    terms = terms[order]
    rows = run_ids(counts)[order]
    weights = weights[order].astype(np.int64)
    offsets = [*run_starts(terms).tolist(), len(terms)]
    for start, end in zip(offsets, offsets[1:]):
        yield int(terms[start]), (rows[start:end], weights[start:end])


def _to_dense(rows: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    dense = np.zeros(size, np.int64)
    np.add.at(dense, rows, weights)
    return dense
