"""Estimate the dominant common factor in symbol returns."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pandas_udf, try_divide

from marketlake.operators.vectors import Vectors, build_return_vectors
from marketlake.session import cached

# Up to this many dates, the dates-by-dates Gram matrix takes at most 32 MiB.
MAX_GRAM_DIMENSION = 2_048


def compute_exposures(
    history: DataFrame, min_days: int = 30, widest_gram: int = MAX_GRAM_DIMENSION
) -> DataFrame:
    """Compute each symbol's factor ``loading`` and the share of its squared returns ``explained``.

    The factor is the first right singular vector of the symbols-by-dates matrix of returns. Its
    sign is chosen so that the sum of the loadings is non-negative.
    """
    vectors = build_return_vectors(history, min_days)
    solver = (
        _factor_by_gram_matrix if vectors.width <= widest_gram else _factor_by_lanczos
    )
    factor = solver(vectors) if vectors.count else np.zeros(0)

    @pandas_udf("loading double, energy double")
    def project(returns: pd.Series) -> pd.DataFrame:
        matrix = np.stack(returns)
        return pd.DataFrame(
            {"loading": matrix @ factor, "energy": np.square(matrix).sum(axis=1)}
        )

    explained = try_divide(F.pow("onto.loading", 2), "onto.energy").alias("explained")
    projected = vectors.rows.withColumn("onto", project("vector"))
    return projected.select("stock_id", "days", "onto.loading", explained)


def _factor_by_gram_matrix(vectors: Vectors) -> np.ndarray:
    """Sum outer products into the Gram matrix in one pass, then decompose it on the driver."""
    num_dates = vectors.width

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The extra last row holds the sum of the vectors, which determines the factor's sign.
        sums = np.zeros((num_dates + 1, num_dates))
        for batch in batches:
            matrix = np.stack(batch["vector"])
            sums += np.vstack([matrix.T @ matrix, matrix.sum(axis=0)])
        yield pd.DataFrame({"place": range(num_dates + 1), "sums": list(sums)})

    partial_sums = vectors.rows.select("vector").mapInPandas(
        compute_partial_sums, "place int, sums array<double>"
    )
    rows = dict(
        partial_sums.groupBy("place")
        .agg(Summarizer.sum(array_to_vector("sums")))
        .collect()
    )
    gram = np.stack([rows[index].toArray() for index in range(num_dates)])
    return _align_sign(
        np.linalg.eigh(gram).eigenvectors[:, -1], rows[num_dates].toArray()
    )


def _factor_by_lanczos(vectors: Vectors) -> np.ndarray:
    """Compute the factor with MLlib's Lanczos iteration, which scales to long histories."""
    with cached(
        vectors.rows.select(array_to_vector("vector").alias("vector"))
    ) as vectors_df:
        (vector_sum,) = vectors_df.agg(Summarizer.sum(col("vector"))).first()
        svd = RowMatrix(MLUtils.convertVectorColumnsFromML(vectors_df)).computeSVD(1)
    singular_vectors = svd.V.toArray()
    return _align_sign(singular_vectors[:, 0], vector_sum.toArray())


def _align_sign(factor: np.ndarray, vector_sum: np.ndarray) -> np.ndarray:
    return factor if factor @ vector_sum >= 0 else -factor
