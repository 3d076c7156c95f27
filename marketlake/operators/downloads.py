"""Validation and summaries of file downloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    isnull,
    octet_length,
    when,
    xxhash64,
)

from marketlake.operators.joins import lookup
from marketlake.operators.replies import is_successful


def validate_downloads(attempts_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Add ``received_bytes`` and ``problem`` to each download. ``problem`` is null if complete.

    A download can be truncated even with status 200, so the total size of its lines is checked
    against the content length reported by the server.
    """
    received_bytes = F.sum(octet_length("line_text") + 1).alias("received_bytes")
    problem = (
        when(~is_successful(), "failed")
        .when(isnull("received_bytes"), "empty")
        .when(col("received_bytes") != col("content_length"), "incomplete")
    )
    with_size_df = attempts_df.join(
        lines_df.groupBy("file_id").agg(received_bytes), "file_id", "left"
    )
    return with_size_df.withColumn("problem", problem)


def assign_content_file_ids(lines_df: DataFrame) -> DataFrame:
    """Replace each download's ``file_id`` with a deterministic hash of its ``url`` and lines.

    Downloading an unchanged file again yields the same id, while a corrected file gets a new one.
    """
    content_hash = bit_xor(xxhash64("url", "line_no", "line_text")).alias("content_id")
    hashed_df = lookup(
        lines_df, lines_df.groupBy("file_id").agg(content_hash), ["file_id"]
    )
    return hashed_df.select(col("content_id").alias("file_id"), "line_no", "line_text")


def summarize_downloads_by_url(validated_df: DataFrame) -> DataFrame:
    """Return each URL's ``downloads`` and ``unusable`` counts and its latest complete ``file_id``.

    ``is_current`` is false if there is no complete download or a later one failed, since the
    file may have been corrected in the meantime.
    """
    latest_complete_id = F.max(when(isnull("problem"), col("file_id")))
    return validated_df.groupBy("url").agg(
        count("*").alias("downloads"),
        count("problem").alias("unusable"),
        latest_complete_id.alias("file_id"),
        latest_complete_id.eqNullSafe(F.max("file_id")).alias("is_current"),
    )
