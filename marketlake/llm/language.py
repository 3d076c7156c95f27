"""Language identification: predict the language whose sample encodes a text in the fewest bits."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    octet_length,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
)

from marketlake.llm.arrays import chunk_by_bytes
from marketlake.llm.automaton import PhraseCounter, split_into_blocks, normalise
from marketlake.llm.memory import use_small_batches
from marketlake.llm.sampling import uniform
from marketlake.llm.words import sanitise_text
from marketlake.operators.joins import lookup
from marketlake.storage import materialize

UNDETERMINED = "und"
_CHUNK_BYTES = 4 * 2**20
_DOCUMENTS_PER_LANGUAGE = 1_000
_PASSAGE_PATTERN = r"(?s).{1,200}\S{0,40}"
# Saving this many bits doubles a language's odds. Phrases are strongly correlated, so using a
# single bit would overstate the confidence.
_BITS_PER_DOUBLING = 6


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with one phrase counter per trained language, sorted by name."""

    counters: dict[str, PhraseCounter]

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based on the full ``text``.

        Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the
        model has no languages. Ties go to the first language by name. Preserves all rows and
        overwrites existing output columns.
        """
        prediction = self._guess("text")
        return documents.withColumns(
            {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
        )

    def keep_identified(self, documents: DataFrame, min_score: float) -> DataFrame:
        """Filter to rows whose language is identified with a score of at least ``min_score``.

        If the model has no languages to score against, only texts without letters are dropped.
        """
        if not self.counters:
            return documents.filter(_has_letter("text"))
        score = self._guess("text")["score"]
        return documents.filter((score > 0) & (score >= min_score))

    def bits(self, texts: pa.Array) -> np.ndarray:
        """Return the encoding cost (phrase count times bits per phrase) per text and language."""
        bits = np.empty((len(texts), len(self.counters)))
        for chunk in chunk_by_bytes(texts, _CHUNK_BYTES):
            blocks, text_indices = split_into_blocks(texts[chunk])
            for language_idx, counter in enumerate(self.counters.values()):
                phrase_counts = np.bincount(
                    text_indices, counter.count(blocks), chunk.stop - chunk.start
                )
                bits[chunk, language_idx] = phrase_counts * counter.bits_per_phrase
        return bits

    def _guess(self, text_col: str) -> Column:
        if not self.counters:
            return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))

        @arrow_udf("lang_pred string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            bits = self.bits(texts)
            odds = np.exp2(
                (bits.min(axis=1, keepdims=True) - bits) / _BITS_PER_DOUBLING
            )
            has_letter = pc.match_substring_regex(texts, r"\pL")
            predictions = pa.array(list(self.counters)).take(bits.argmin(axis=1))
            fields = (
                pc.if_else(has_letter, predictions, UNDETERMINED),
                pc.if_else(has_letter, 1 / odds.sum(axis=1), 0.0),
            )
            return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

        return predict(sanitise_text(text_col))


def fit_identifier(
    labelled_df: DataFrame,
    bytes_per_language: int = 32_000,
    sample_bytes: int = 384_000,
) -> LanguageIdentifier:
    """Fit an identifier on passages sampled per language from (``doc_id``, ``text``, ``lang``).

    Each language's sample is about ``bytes_per_language`` bytes, or smaller if the total would
    exceed ``sample_bytes``. Passages are deduplicated and sampled from any position in up to about
    1,000 documents per language. Rows with a null language or no letters are ignored.
    """
    use_small_batches(labelled_df.sparkSession)
    texts = labelled_df.select("doc_id", "lang", sanitise_text("text").alias("text"))
    valid_df = texts.filter(isnotnull("lang") & _has_letter("text"))
    doc_counts = materialize(valid_df.groupBy("lang").count(), "languages")
    byte_budget = min(bytes_per_language, sample_bytes // max(doc_counts.count(), 1))
    sampled_df = lookup(valid_df, doc_counts, ["lang"], "inner").filter(
        uniform("doc_id", "text") * col("count") < _DOCUMENTS_PER_LANGUAGE
    )
    passage = explode(regexp_extract_all("text", lit(_PASSAGE_PATTERN), 0)).alias(
        "passage"
    )
    passages = (
        sampled_df.select("lang", passage).filter(_has_letter("passage")).distinct()
    )
    size = octet_length("passage")
    sort_key = xxhash64("passage")
    byte_offset = (
        F.sum(size).over(Window.partitionBy("lang").orderBy(sort_key, "passage")) - size
    )
    selected_df = passages.withColumn("before", byte_offset).filter(
        col("before") <= byte_budget
    )
    sorted_passages = sort_array(collect_list(struct("before", "passage")))["passage"]
    samples = (
        selected_df.groupBy("lang").agg(array_join(sorted_passages, " ")).collect()
    )
    return LanguageIdentifier(
        {
            language: PhraseCounter.of(normalise(pa.array([sample]))[0].tobytes())
            for language, sample in sorted(samples)
        }
    )


def _has_letter(text_col: str) -> Column:
    return col(text_col).rlike(r"\p{L}")
