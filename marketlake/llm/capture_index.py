"""Build a globally sorted index of captures from many archives with an external merge sort.

Each task sorts its captures into runs. All runs are range-partitioned on the same sampled keys,
so each range can be merged independently with a loser tree. Concatenating the ranges gives the
full index. A range boundary can fall between captures of one URL, which avoids skew from hot URLs.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, concat_ws, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from marketlake.llm.arrays import unflatten, counts_to_offsets
from marketlake.llm.sampling import uniform
from marketlake.llm.urls import url_key
from marketlake.operators.joins import lookup
from marketlake.session import get_parallelism
from marketlake.storage import materialize

_ADDED_COLUMNS = ("url_key", "index_position", "capture_number")
_SAMPLES_PER_RANGE = 16
# Caps the number of splitters sent to each task. Past this limit, the ranges get larger instead.
_MAX_RANGES = 100_000


def merge_index(captures: DataFrame, range_rows: int = 100_000) -> DataFrame:
    """Order captures (``url``, ``captured_at``, ``record_id``) by URL key, time and record id.

    Adds ``url_key``, ``index_position`` (0-based, contiguous) and ``capture_number`` (1-based
    within each URL key). Null URLs get the same key as empty ones, null timestamps sort first,
    and duplicates get consecutive positions. Other columns are preserved unless an added column
    replaces them. ``captures`` is scanned several times, so it should be materialized.
    """
    rows = captures.drop(*_ADDED_COLUMNS).withColumn("url_key", url_key("url"))
    sort_columns = ("url_key", "captured_at", "record_id")
    sort_key = concat_ws(
        "\0", *(coalesce(col(name).cast("string"), lit("")) for name in sort_columns)
    )
    keyed = rows.select(sort_key.alias("key"), struct("*").alias("row"))
    capture_schema = keyed.schema.toNullable()
    runs = keyed.mapInArrow(
        partial(
            _partition_sorted_runs, splitters=_sample_range_bounds(keyed, range_rows)
        ),
        StructType().add("range", IntegerType()).add("run", ArrayType(capture_schema)),
    )
    merged_schema = (
        StructType()
        .add("range", IntegerType())
        .add("place", LongType())
        .add(capture_schema["row"])
    )
    arrow_schema = to_arrow_schema(merged_schema)
    runs_by_range = runs.groupBy("range")
    merged = runs_by_range.applyInArrow(
        lambda group: _merge_range(group).cast(arrow_schema), merged_schema
    )
    merged = materialize(merged, "index")

    position = (col("range_start") + col("place")).alias("index_position")
    index = merged.join(broadcast(_compute_range_offsets(merged)), "range").select(
        "row", "row.url_key", position
    )
    url_bounds = index.groupBy("url_key").agg(
        F.min("index_position").alias("first"), F.max("index_position").alias("last")
    )
    capture_number = coalesce(col("index_position") - col("first"), lit(0)) + 1
    return lookup(index, url_bounds.where("first < last"), ["url_key"]).select(
        "row.*", "index_position", capture_number.alias("capture_number")
    )


def merge_runs[T](runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """Merge sorted runs with a loser tree, using one comparison per item per tree level.

    Each internal node stores the loser of its comparison. When the winning run advances, only the
    comparisons on its path to the root are repeated.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]

    def sorts_before(i: int, j: int) -> bool:
        return heads[j] is None or heads[i] is not None and heads[i] < heads[j]

    losers = [0] * len(runs)
    winners = [0] * len(runs) + list(range(len(runs)))
    for node in range(len(runs) - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if sorts_before(left, right) else (right, left)
        )
    winner = winners[1] if runs else None
    while runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = len(runs) + winner
        while node := node // 2:
            if sorts_before(losers[node], winner):
                losers[node], winner = winner, losers[node]


def _sample_range_bounds(keyed: DataFrame, range_rows: int) -> list[str]:
    row_count = keyed.count()
    num_ranges = min(
        max(get_parallelism(keyed.sparkSession), row_count // range_rows), _MAX_RANGES
    )
    sample = keyed.select("key").where(
        uniform("key") * row_count < num_ranges * _SAMPLES_PER_RANGE
    )
    keys = sample.distinct().toArrow().sort_by("key")["key"]
    return keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE].to_pylist()


def _partition_sorted_runs(
    batches: Iterator[pa.RecordBatch], splitters: list[str]
) -> Iterator[pa.RecordBatch]:
    """Sort and range-partition each batch, emitting one row per non-empty key range."""
    bounds = np.array(splitters, object)
    for batch in batches:
        run = batch.sort_by("key")
        range_ids = bounds.searchsorted(run["key"].to_numpy(zero_copy_only=False))
        unique_range_ids, counts = np.unique(
            range_ids.astype(np.int32), return_counts=True
        )
        yield pa.record_batch(
            {"range": unique_range_ids, "run": unflatten(run.to_struct_array(), counts)}
        )


def _merge_range(group: pa.Table) -> pa.Table:
    captures = pc.list_flatten(group["run"])
    keys = pc.struct_field(captures, "key").to_pylist()
    offsets = counts_to_offsets(pc.list_value_length(group["run"]).to_numpy()).tolist()
    runs = [
        zip(keys[start:end], range(start, end))
        for start, end in zip(offsets, offsets[1:])
    ]
    order = [row for _, row in merge_runs(runs)]
    return pa.table(
        {
            "range": pa.repeat(group["range"][0], len(order)),
            "place": np.arange(len(order)),
            "row": pc.struct_field(captures, "row").take(order),
        }
    )


def _compute_range_offsets(merged: DataFrame) -> DataFrame:
    sizes = merged.groupBy("range").count().toArrow().sort_by("range")
    starts = list(accumulate(sizes["count"].to_pylist(), initial=0))[:-1]
    table = pa.table(
        {"range": sizes["range"], "range_start": pa.array(starts, pa.int64())}
    )
    return merged.sparkSession.createDataFrame(table)
