"""Cosine similarity search using locality-sensitive hashing (LSH) to avoid comparing all pairs.

Vectors are hashed with random hyperplanes (Charikar, 2002): the smaller the angle between two
vectors, the more likely they lie on the same side of a plane. Only vectors that match on a whole
band become candidates. A short sketch prunes most false positives; the rest are verified exactly.
"""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    ceil,
    col,
    explode,
    lit,
    pandas_udf,
    pmod,
    posexplode,
    sequence,
    xxhash64,
    zip_with,
)

from marketlake.operators.joins import LookupTable
from marketlake.operators.shaping import select_with_pushdown_barrier
from marketlake.operators.vectors import Vectors
from marketlake.storage import materialize

_SKETCH_WORDS = 4
_SKETCH_BITS = 64 * _SKETCH_WORDS
_MATMUL_BATCH_ROWS = 512
# Large buckets are compared in tiles of roughly TILE_SIZE x TILE_SIZE members.
TILE_SIZE = 512


class Banding(NamedTuple):
    bands: int
    bits: int
    most_differing_bits: int


def choose_banding(count: int, threshold: float, miss_rate: float) -> Banding:
    """Choose LSH parameters with a false negative rate of ``miss_rate`` at ``threshold``.

    The rate is lower for more similar pairs. Bits per band grow with the number of vectors to
    keep random collisions per vector low.
    """
    mismatch_prob = math.acos(threshold) / math.pi
    bits_per_band = min(count.bit_length() + 2, 48)
    num_bands = math.ceil(-math.log(miss_rate) / (1 - mismatch_prob) ** bits_per_band)
    stddev = math.sqrt(_SKETCH_BITS * mismatch_prob * (1 - mismatch_prob))
    return Banding(
        num_bands, bits_per_band, math.ceil(_SKETCH_BITS * mismatch_prob + 4 * stddev)
    )


def find_similar_pairs(
    vectors: Vectors,
    name: str,
    threshold: float,
    miss_rate: float = 0.01,
    tile_size: int = TILE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return pairs of names, with ``a`` < ``b``, whose ``similarity`` is at least ``threshold``.

    Each returned value is the exact cosine similarity. Zero vectors are excluded.
    """
    banding = choose_banding(vectors.count, threshold, miss_rate)
    hashed_df = materialize(
        _hash_vectors(vectors, name, banding, seed), "hashed-vectors"
    )
    hashed_df = hashed_df.where(col("length") > 0)
    vector_lookup = LookupTable(hashed_df.select("name", "vector", "length"), ["name"])
    pairs_df = _find_candidate_pairs(hashed_df, banding, tile_size)
    for side in ("a", "b"):
        pairs_df = vector_lookup.join(
            pairs_df.withColumnRenamed(side, "name")
        ).withColumnsRenamed(
            {"name": side, "vector": f"vector_{side}", "length": f"length_{side}"}
        )
    products = zip_with("vector_a", "vector_b", lambda a, b: a * b)
    dot_product = aggregate(products, lit(0.0), lambda acc, x: acc + x)
    cosine = dot_product / col("length_a") / col("length_b")
    return select_with_pushdown_barrier(pairs_df, "a", "b", similarity=cosine).where(
        col("similarity") >= threshold
    )


def _hash_vectors(
    vectors: Vectors, name: str, banding: Banding, seed: int
) -> DataFrame:
    """Compute each vector's L2 norm (``length``), LSH band keys (``bands``) and ``sketch``."""
    num_dims = vectors.width
    num_bands = banding.bands
    bits_per_band = banding.bits

    @pandas_udf("length double, bands array<bigint>, sketch array<bigint>")
    def hash_vectors(batch: pd.Series) -> pd.DataFrame:
        planes = np.random.default_rng(seed).standard_normal(
            (num_dims, _SKETCH_BITS + num_bands * bits_per_band)
        )
        results = []
        for start in range(0, len(batch), _MATMUL_BATCH_ROWS):
            matrix = np.stack(batch.to_numpy()[start : start + _MATMUL_BATCH_ROWS])
            sign_bits = matrix @ planes > 0
            sketches = np.packbits(sign_bits[:, :_SKETCH_BITS], axis=1).view(np.int64)
            band_keys = sign_bits[:, _SKETCH_BITS:].reshape(
                -1, num_bands, bits_per_band
            ) @ (1 << np.arange(bits_per_band))
            results += zip(np.linalg.norm(matrix, axis=1), band_keys, sketches)
        return pd.DataFrame(results, columns=["length", "bands", "sketch"])

    hashed_df = vectors.rows.withColumn("hashes", hash_vectors("vector"))
    return hashed_df.select(col(name).alias("name"), "vector", "hashes.*")


def _find_candidate_pairs(
    hashed_df: DataFrame, banding: Banding, tile_size: int
) -> DataFrame:
    """Return distinct pairs that share a bucket and whose sketches are close in Hamming distance.

    Singleton buckets are dropped before the self-join. Large buckets are tiled, never truncated.
    """
    members_df = hashed_df.select(
        "name", "sketch", posexplode("bands").alias("band", "key")
    ).select("name", "sketch", xxhash64("band", "key").alias("bucket"))
    bucket_sizes_df = members_df.groupBy("bucket").count().where(col("count") > 1)
    tile_counts_df = bucket_sizes_df.select(
        "bucket", ceil(col("count") / tile_size).cast("int").alias("tiles")
    )
    members_df = materialize(
        LookupTable(tile_counts_df, ["bucket"]).join(members_df, "inner"),
        "bucket-members",
    )
    tile_index = pmod(F.hash("name"), "tiles")
    all_tile_indices = explode(sequence(lit(0), col("tiles") - 1))
    join_keys = ["bucket", "row", "column"]
    left_df = members_df.select(
        "bucket", tile_index, all_tile_indices, "name", "sketch"
    ).toDF(*join_keys, "a", "sketch_a")
    right_df = members_df.select(
        "bucket", all_tile_indices, tile_index, "name", "sketch"
    ).toDF(*join_keys, "b", "sketch_b")
    hamming_distance = sum(
        bit_count(col("sketch_a")[word].bitwiseXOR(col("sketch_b")[word]))
        for word in range(_SKETCH_WORDS)
    )
    is_candidate = (col("a") < col("b")) & (
        hamming_distance <= banding.most_differing_bits
    )
    return (
        left_df.join(right_df.hint("merge"), join_keys)
        .where(is_candidate)
        .select("a", "b")
        .distinct()
    )
