"""Compute each document's word shingles and their document frequencies.

Most shingles occur once and cannot contribute to an overlap. Shingles are therefore shuffled to
hash buckets for counting, and only the shared ones are shuffled back to their documents. Both
shuffles carry one packed block per batch and bucket, at six bytes per shingle plus its document id.

A shingle is identified by its bucket and 48 bits of its hash. Buckets hold about a million shingles
at any corpus size, so the collision probability for two 1,000-word documents is below 10**-9.
"""

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, octet_length

from marketlake.llm.arrays import (
    from_byte_buffer,
    unflatten,
    counts_to_offsets,
    run_ids,
    chunk_by_bytes,
    to_byte_buffer,
    run_starts,
    mix64,
    span_indices,
)
from marketlake.llm.memory import use_small_batches
from marketlake.llm.words import split_on_whitespace, sanitise_text
from marketlake.operators.shaping import repartition_small_input
from marketlake.session import get_parallelism

_TEXT_BYTES_PER_BUCKET = 8 * 2**20
_CHUNK_BYTES = 4 * 2**20
_MAX_BUFFERED_POSTINGS = 2_000_000
# Frequencies saturate at this value. Shingles that reach it are emitted instead of buffered.
_FREQUENCY_CAP = 2**16 - 1

_POSTING_LAYOUT = {"ids": np.int64, "low": np.uint32, "high": np.uint16}
_SHINGLE_COUNT_LAYOUT = {
    "lone_ids": np.int64,
    "lone_counts": np.int32,
    "ids": np.int64,
    "tokens": np.int64,
    "frequencies": np.uint16,
}


def build_shingle_sets(
    documents: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return the ``id`` and shingle set ``size`` for each ``doc_id`` with at least one word.

    Sets with enough shared shingles to reach ``threshold`` also have ``tokens``, the shared
    shingles in ascending frequency order, and ``list_entries``, the sum of the prefix's
    frequencies. Sets with no singleton shingles have a ``digest`` that is equal for identical sets.
    """
    use_small_batches(documents.sparkSession)
    texts = documents.select(
        col("doc_id").cast("long"), sanitise_text("text").alias("text")
    )
    texts = texts.filter(isnotnull("doc_id"))
    total_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(
        get_parallelism(documents.sparkSession), total_bytes // _TEXT_BYTES_PER_BUCKET
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_bytes(batch["text"], _CHUNK_BYTES):
                yield _build_postings(batch[chunk], shingle_size, num_buckets)

    def count_shingles(
        key: tuple[pa.Scalar, ...], blocks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for ids, hashes, frequencies in count_postings(map(_unpack_postings, blocks)):
            tokens = (hashes | np.uint64(key[0].as_py() % 2**16 << 48)).view(np.int64)
            yield from _pack_shingle_counts(ids, tokens, frequencies, num_buckets)

    def assemble_bucket(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = zip(*(_unpack(block, _SHINGLE_COUNT_LAYOUT) for block in blocks))
        yield _assemble_sets(*map(np.concatenate, columns), threshold)

    postings = repartition_small_input(texts, "doc_id").mapInArrow(
        emit_postings, _layout_to_schema(_POSTING_LAYOUT)
    )
    counts = postings.groupBy("bucket").applyInArrow(
        count_shingles, _layout_to_schema(_SHINGLE_COUNT_LAYOUT)
    )
    return counts.groupBy("bucket").applyInArrow(
        assemble_bucket,
        "id long, size long, tokens array<long>, list_entries long, digest binary",
    )


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct shingles and the text index of each hash.

    A text with fewer than ``shingle_size`` words has one shingle, and one with no words has none.
    """
    words = split_on_whitespace(texts)
    starts = counts_to_offsets(words.counts + shingle_size - 1)
    padded_hashes = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded_hashes[span_indices(starts[:-1], words.counts)] = words.hashes()
    rolling = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_size):
        rolling *= np.uint64(0x9E3779B97F4A7C15)
        rolling += padded_hashes[offset : offset + len(rolling)]
    counts = np.maximum(words.counts - shingle_size + 1, np.minimum(words.counts, 1))
    hashes = mix64(rolling[span_indices(starts[:-1], counts)])
    text_indices = run_ids(counts)
    for text_hashes in np.split(hashes, np.cumsum(counts)):
        text_hashes.sort()
    distinct = run_starts(hashes, text_indices)
    return hashes[distinct], text_indices[distinct]


def count_postings(
    blocks: Iterator[tuple[np.ndarray, np.ndarray]],
    held_postings: int = _MAX_BUFFERED_POSTINGS,
    crowded_at: int = _FREQUENCY_CAP,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each posting (id, hash) with the frequency of its hash, capped at ``crowded_at``.

    Postings of hot hashes (those at the cap) are flushed incrementally, so a passage repeated in
    a third of the corpus does not accumulate in memory.
    """
    buffer = []
    num_new = 0
    hot_hashes = np.empty(0, np.uint64)
    for block in blocks:
        buffer.append(block)
        num_new += len(block[0])
        if num_new > held_postings:
            ids, hashes = map(np.concatenate, zip(*buffer))
            frequencies = _count_frequencies(hashes, hot_hashes, crowded_at)
            is_hot = frequencies == crowded_at
            buffer = [(ids[~is_hot], hashes[~is_hot])]
            num_new = 0
            hot_hashes = np.union1d(hot_hashes, hashes[is_hot])
            yield ids[is_hot], hashes[is_hot], frequencies[is_hot]
    ids, hashes = map(np.concatenate, zip(*buffer))
    buffer.clear()
    yield ids, hashes, _count_frequencies(hashes, hot_hashes, crowded_at)


def _count_frequencies(
    hashes: np.ndarray, hot_hashes: np.ndarray, crowded_at: int
) -> np.ndarray:
    order = np.argsort(hashes)
    counts = np.diff(run_starts(hashes[order]), append=len(hashes))
    frequencies = np.empty(len(hashes), np.uint16)
    frequencies[order] = np.repeat(
        np.minimum(counts, crowded_at).astype(np.uint16), counts
    )
    frequencies[np.isin(hashes, hot_hashes)] = crowded_at
    return frequencies


def _build_postings(
    batch: pa.RecordBatch, shingle_size: int, num_buckets: int
) -> pa.RecordBatch:
    hashes, text_indices = hash_shingles(batch["text"], shingle_size)
    high = hashes >> np.uint64(32)
    bucket = high * np.uint64(num_buckets) >> np.uint64(32)
    return _pack(
        _POSTING_LAYOUT,
        bucket,
        ids=batch["doc_id"].to_numpy()[text_indices],
        low=hashes,
        high=high,
    )


def _unpack_postings(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    ids, low, high = _unpack(block, _POSTING_LAYOUT)
    return ids, high.astype(np.uint64) << np.uint64(32) | low


def _pack_shingle_counts(
    ids: np.ndarray, tokens: np.ndarray, frequencies: np.ndarray, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack each document's shared shingles and singleton count, bucketed by document id."""
    is_shared = frequencies > 1
    singleton_ids = ids[~is_shared]
    ids = ids[is_shared]
    starts = run_starts(singleton_ids)
    singleton_ids, counts = singleton_ids[starts], np.diff(
        starts, append=len(singleton_ids)
    )
    yield _pack(
        _SHINGLE_COUNT_LAYOUT,
        mix64(singleton_ids) % num_buckets,
        lone_ids=singleton_ids,
        lone_counts=counts,
    )
    columns = {
        "ids": ids,
        "tokens": tokens[is_shared],
        "frequencies": frequencies[is_shared],
    }
    yield _pack(_SHINGLE_COUNT_LAYOUT, mix64(ids) % num_buckets, **columns)


def _assemble_sets(
    singleton_ids: np.ndarray,
    singleton_counts: np.ndarray,
    ids: np.ndarray,
    tokens: np.ndarray,
    frequencies: np.ndarray,
    threshold: Fraction,
) -> pa.RecordBatch:
    order = np.argsort(ids, kind="stable")
    doc_ids = np.union1d(singleton_ids, ids[run_starts(ids)])
    singleton_totals = np.bincount(
        np.searchsorted(doc_ids, singleton_ids), singleton_counts, len(doc_ids)
    )
    rows_by_doc = np.split(order, np.searchsorted(ids[order], doc_ids[1:]))
    sizes = []
    doc_tokens = []
    list_entries = []
    digests = []
    for num_singletons, rows in zip(
        singleton_totals.astype(np.int64).tolist(), rows_by_doc
    ):
        rows = rows[np.unique(tokens[rows], return_index=True)[1]]
        sizes.append(num_singletons + len(rows))
        prefix_length = len(rows) - math.ceil(threshold * sizes[-1]) + 1
        rows = (
            rows[np.argsort(frequencies[rows], kind="stable")]
            if prefix_length > 0
            else rows[:0]
        )
        doc_tokens.append(tokens[rows])
        list_entries.append(int(frequencies[rows[:prefix_length]].sum()))
        digests.append(
            None
            if num_singletons
            else hashlib.blake2b(doc_tokens[-1], digest_size=16).digest()
        )
    return pa.record_batch(
        {
            "id": doc_ids,
            "size": sizes,
            "tokens": unflatten(
                np.concatenate(doc_tokens), np.fromiter(map(len, doc_tokens), np.int64)
            ),
            "list_entries": list_entries,
            "digest": pa.array(digests, pa.binary()),
        }
    )


def _layout_to_schema(layout: dict[str, type]) -> str:
    return ", ".join(["bucket long", *(f"{name} binary" for name in layout)])


def _pack(
    layout: dict[str, type], bucket: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Serialise the columns into one binary row per bucket. Omitted columns are left empty."""
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    starts = run_starts(bucket[order])
    packed = {"bucket": bucket[order[starts]].astype(np.int64)}
    for name, dtype in layout.items():
        values = (
            columns[name].astype(dtype)[order]
            if name in columns
            else np.empty(0, dtype)
        )
        offsets = np.minimum(np.append(starts, len(order)), len(values))
        packed[name] = from_byte_buffer(values, offsets * values.itemsize)
    return pa.record_batch(packed)


def _unpack(block: pa.RecordBatch, layout: dict[str, type]) -> list[np.ndarray]:
    return [
        to_byte_buffer(block[name])[0].view(dtype) for name, dtype in layout.items()
    ]
