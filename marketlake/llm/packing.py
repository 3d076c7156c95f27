"""Pack tokenised documents into as few training sequences as possible.

Only the histogram of piece lengths is collected to the driver. The resulting packing plan is
broadcast as a small slot table, and each piece is joined to a slot by its rank within its size class.
"""

import math
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    expr,
    flatten,
    least,
    lit,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from marketlake.llm.arrays import (
    unflatten,
    counts_to_offsets,
    run_ids,
    run_positions,
    chunk_by_bytes,
)
from marketlake.llm.memory import use_small_batches
from marketlake.llm.ordering import add_exclusive_prefix_sum
from marketlake.llm.patterns import PackingPlan, plan_sequences
from marketlake.llm.tokens import CHUNK_BYTES, Encoder, Vocabulary
from marketlake.llm.words import sanitise_text
from marketlake.operators.shaping import repartition_small_input
from marketlake.storage import materialize

# For larger capacities, lengths are bucketed into size classes to bound the cost of planning.
_MAX_SIZE_CLASSES = 1024
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenise (``doc_id``, ``text``) rows and pack them into sequences of up to ``capacity`` tokens.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than the
    capacity are split: the first piece holds the remainder and the rest are full length. The result
    has one row per piece, with ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the
    document), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit integers), ``ids`` (if
    ``with_ids``), ``sequence_id`` and ``offset`` (token offset in the sequence, with no gaps).

    Null or empty text is encoded as ``end_id`` alone. Every row is treated as a document, even with
    a null or duplicate id. Other columns are ignored, and empty input returns no rows.
    """
    use_small_batches(documents.sparkSession)
    texts = documents.select(
        col("doc_id").cast("long"), sanitise_text("text").alias("text")
    )
    split_documents = partial(
        _tokenise_and_split,
        vocabulary=vocabulary,
        capacity=capacity,
        end_id=end_id,
        with_ids=with_ids,
    )
    pieces = repartition_small_input(texts, "doc_id").mapInArrow(
        split_documents, _PIECE_SCHEMA + ", ids array<int>" * with_ids
    )
    return pack_pieces(materialize(pieces, "pieces"), capacity)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to any DataFrame with a ``length`` column.

    Lengths must be between 1 and ``capacity``. Existing ``sequence_id`` and ``offset`` columns are
    replaced; all others are preserved. ``pieces`` is read several times, so materialize it first.
    """
    bucket_width = math.ceil(capacity / _MAX_SIZE_CLASSES)
    max_size = capacity // bucket_width
    size_class = least(ceil(col("length") / bucket_width), lit(max_size))
    bucketed = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"), size_class.alias("size")
    )
    histogram = np.zeros(max_size + 1, np.int64)
    for size, count in bucketed.groupBy("size").count().collect():
        histogram[size] = count
    slots = _build_slot_table(pieces.sparkSession, plan_sequences(histogram))
    row_schema = bucketed.schema["row"].dataType
    sort_hash = xxhash64(
        *(col("row")[f.name] for f in row_schema if isinstance(f.dataType, AtomicType))
    )
    ranked = add_exclusive_prefix_sum(bucketed, "size", sort_hash, lit(1), "rank")
    assigned = ranked.join(
        broadcast(slots),
        expr("size = seat_size AND rank >= first_rank AND rank < end_rank"),
    ).withColumn(
        "sequence_id", expr("first_sequence + (rank - first_rank) DIV per_sequence")
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
    offset = F.sum("row.length").over(sequence_window) - col("row.length")
    return assigned.select("row.*", "sequence_id", offset.alias("offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's ``ids`` and piece ``offsets``. Requires pieces packed with ``ids``."""
    pieces = sort_array(collect_list(struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        flatten(pieces["ids"]).alias("ids"), pieces["offset"].alias("offsets")
    )


def _tokenise_and_split(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    with_ids: bool,
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(vocabulary)
    for batch in batches:
        for chunk in chunk_by_bytes(batch["text"], CHUNK_BYTES):
            ids, token_counts = encoder.encode(batch["text"][chunk])
            ids = np.insert(ids, np.cumsum(token_counts), end_id)
            piece_counts = token_counts // capacity + 1
            doc_idx = run_ids(piece_counts)
            piece_idx = run_positions(piece_counts)
            ends = token_counts[doc_idx] % capacity + 1 + piece_idx * capacity
            lengths = np.minimum(ends, capacity)
            bounds = counts_to_offsets(lengths).tolist()
            columns = {
                "doc_id": batch["doc_id"][chunk].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids_crc32": [
                    zlib.crc32(ids[start:end]) for start, end in zip(bounds, bounds[1:])
                ],
            }
            if with_ids:
                columns["ids"] = unflatten(ids.astype(np.int32), lengths)
            yield pa.record_batch(columns)


def _build_slot_table(spark: SparkSession, plan: PackingPlan) -> DataFrame:
    """Build a lookup table of the piece rank range and first sequence id per pattern and size.

    A plan has a few patterns per size, so the table has a few thousand rows for any corpus.
    """
    rows, next_rank_by_size, sequence_id = [], {}, 0
    for pattern, count in plan:
        for size, per_sequence in pattern.items():
            first_rank = next_rank_by_size.get(size, 0)
            next_rank_by_size[size] = first_rank + count * per_sequence
            rows.append(
                (size, first_rank, next_rank_by_size[size], sequence_id, per_sequence)
            )
        sequence_id += count
    column_names = [
        "seat_size",
        "first_rank",
        "end_rank",
        "first_sequence",
        "per_sequence",
    ]
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return spark.createDataFrame(pa.table(list(columns), column_names))
