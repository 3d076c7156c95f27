"""Tiled top-k search: each tile scores a bounded query block against a bounded candidate block.

Neither side is broadcast, so both can be arbitrarily large. Each tile emits its top k hits per
query, and these partial results are merged by query.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    forall,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from marketlake.llm.arrays import flatten, unflatten, run_positions, run_starts
from marketlake.operators.joins import LookupTable
from marketlake.session import get_parallelism

_QUERIES_PER_MERGE = 4_096
_HITS_BETWEEN_MERGES = 500_000


class Hits(NamedTuple):
    """Scored query-candidate pairs."""

    queries: np.ndarray
    candidates: np.ndarray
    scores: np.ndarray


def filter_finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Return the valid (``vec_id``, ``embedding``) rows as ``id`` and ``vector``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the lexicographically greatest vector.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    valid = embeddings.filter(isnotnull("vec_id") & is_finite)
    return valid.groupBy(col("vec_id").cast("long").alias("id")).agg(
        F.max("embedding").alias("vector")
    )


def top_k_hits(partial_hits: Iterable[Hits], k: int) -> Hits:
    """Return each query's top ``k`` distinct candidates by descending score, then ascending id."""
    queries, candidates, scores = map(np.concatenate, zip(*partial_hits))
    order = np.lexsort((~candidates, scores, queries))[::-1]
    order = order[run_starts(queries[order], candidates[order])]
    order = order[run_positions(_run_lengths(queries[order])) < k]
    return Hits(queries[order], candidates[order], scores[order])


def find_top_k_candidates(
    scores: np.ndarray, k: int, tolerance: np.ndarray | int = 0
) -> tuple[np.ndarray, ...]:
    """Return the indices of scores at or above their row's k-th highest minus ``tolerance``."""
    kth = max(scores.shape[1] - k, 0)
    cutoff = np.partition(scores, kth, axis=1)[:, kth] - tolerance
    return np.nonzero(scores >= cutoff[:, None])


@dataclass(frozen=True)
class TiledSearch:
    """A top-k search that calls ``score`` on query and candidate tables of ``id`` and ``vector``.

    ``score`` is called with ``k + 1`` because self-matches are dropped afterwards.
    Results have ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` of type ``score_type``.
    """

    score: Callable[[pa.Table, pa.Table, int], Iterator[Hits]]
    score_type: str
    k: int
    block_rows: int

    def against_all(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Run an exhaustive search, scoring every query against every candidate."""
        num_queries = queries.count()
        grid = {
            "cell": lit(0),
            "query_blocks": self._blocks(lit(num_queries)),
            "candidate_blocks": self._blocks(lit(candidates.count())),
        }
        return self._search(
            queries.withColumns(grid), candidates.withColumns(grid), num_queries
        )

    def within_cells(
        self, queries: DataFrame, candidates: DataFrame, num_queries: int
    ) -> DataFrame:
        """Score each of the ``num_queries`` queries against the candidates in the same ``cell``.

        An id may appear in several cells. Large cells are split into as many tiles as needed.
        """
        num_blocks = self._blocks(count("*"))
        query_blocks = queries.groupBy("cell").agg(num_blocks.alias("query_blocks"))
        candidate_blocks = candidates.groupBy("cell").agg(
            num_blocks.alias("candidate_blocks")
        )
        grid = LookupTable(query_blocks.join(candidate_blocks, "cell"), ["cell"])
        return self._search(
            grid.join(queries, "inner"), grid.join(candidates, "inner"), num_queries
        )

    def _blocks(self, num_rows: Column) -> Column:
        return greatest(ceil(num_rows / self.block_rows), lit(1))

    def _search(
        self, queries: DataFrame, candidates: DataFrame, num_queries: int
    ) -> DataFrame:
        left = _partition_and_replicate(
            queries, "query_blocks", "candidate_blocks"
        ).groupBy("cell", "own", "other")
        right = _partition_and_replicate(candidates, "candidate_blocks", "query_blocks")
        right = right.groupBy("cell", "other", "own")
        tile_hits = left.cogroup(right).applyInArrow(
            lambda query_block, candidate_block: self._tile(
                query_block, candidate_block
            ),
            f"query_id long, ids array<long>, scores array<{self.score_type}>",
        )

        def merge_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield _merge_hits(batches, self.k)

        num_groups = max(
            get_parallelism(queries.sparkSession), num_queries // _QUERIES_PER_MERGE
        )
        grouped = tile_hits.withColumn(
            "group", pmod(xxhash64("query_id"), lit(num_groups))
        )
        return grouped.groupBy("group").applyInArrow(
            merge_group,
            f"query_id long, rank int, vec_id long, score {self.score_type}",
        )

    def _tile(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        partial_hits = (
            top_k_hits(
                [Hits(*(column[hits.queries != hits.candidates] for column in hits))],
                self.k,
            )
            for hits in self.score(queries, candidates, self.k + 1)
        )
        hits = Hits(*map(np.concatenate, zip(*partial_hits)))
        counts = _run_lengths(hits.queries)
        return pa.table(
            {
                "query_id": hits.queries[run_starts(hits.queries)],
                "ids": unflatten(hits.candidates, counts),
                "scores": unflatten(hits.scores, counts),
            }
        )


def _partition_and_replicate(
    df: DataFrame, num_blocks_col: str, num_replicas_col: str
) -> DataFrame:
    """Hash-partition rows into blocks and replicate each row for every block of the other side."""
    return df.select(
        col("cell").alias("cell"),
        pmod(xxhash64("id"), num_blocks_col).alias("own"),
        explode(sequence(lit(0), col(num_replicas_col) - 1)).alias("other"),
        col("id").alias("id"),
        col("vector").alias("vector"),
    )


def _merge_hits(batches: Iterator[pa.RecordBatch], k: int) -> pa.RecordBatch:
    buffer = []
    for batch in batches:
        ids, counts = flatten(batch["ids"])
        queries = np.repeat(batch["query_id"].to_numpy(), counts)
        buffer.append(Hits(queries, ids, flatten(batch["scores"])[0]))
        if sum(len(hits.queries) for hits in buffer[1:]) > _HITS_BETWEEN_MERGES:
            buffer = [top_k_hits(buffer, k)]
    hits = top_k_hits(buffer, k)
    ranks = run_positions(_run_lengths(hits.queries)).astype(np.int32) + 1
    return pa.record_batch(
        {
            "query_id": hits.queries,
            "rank": ranks,
            "vec_id": hits.candidates,
            "score": hits.scores,
        }
    )


def _run_lengths(values: np.ndarray) -> np.ndarray:
    return np.diff(run_starts(values), append=len(values))
