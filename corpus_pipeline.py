"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory containing the labels. All stages but the last preserve the input
schema. Every stage returns no rows for empty input and passes through extra columns of any name.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from marketlake.llm import jaccard, language, mixing, packing, recipe, toxicity
from marketlake.llm.memory import release_freed_memory
from marketlake.llm.tokens import read_vocabulary
from marketlake.operators.shaping import repartition_small_input
from marketlake.storage import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_memory_release(stage: Stage) -> Stage:
    """Release memory freed by model fitting and query planning before and after a stage runs."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        release_freed_memory(spark)
        result = stage(spark, docs, sf_dir)
        release_freed_memory(spark)
        return result

    return wrapper


@_with_memory_release
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the labels. Null text counts as empty."""
    labels = recipe.read_table(spark, sf_dir, "labels")
    return toxicity.fit_filter(docs, labels, recipe.TOXICITY_THRESHOLD).keep_clean(
        repartition_small_input(docs, "doc_id")
    )


@_with_memory_release
def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null text, no letters, or no confident match to a corpus language."""
    return language.fit_identifier(docs).keep_identified(
        docs, recipe.MIN_LANGUAGE_SCORE
    )


@_with_memory_release
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per group."""
    return jaccard.deduplicate_documents(docs)


@_with_memory_release
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample whole documents to the target weights. Null is its own category."""
    sized_docs = recipe.prepare_for_mixing(docs, struct("*").alias("document"))
    return mixing.mix_whole_documents(sized_docs, recipe.MIXTURE).select("document.*")


@_with_memory_release
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every document chunk into a sequence, once per occurrence of the document."""
    vocabulary = read_vocabulary(recipe.TOKENIZER_FILE)
    return packing.pack_documents(
        docs, vocabulary, recipe.SEQUENCE_TOKENS, recipe.EOS_TOKEN_ID
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unidentified),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
