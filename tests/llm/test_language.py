import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from marketlake.llm.automaton import BLOCK_BYTES, PhraseCounter, split_into_blocks
from marketlake.llm.language import fit_identifier
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    make_df,
    prose,
    to_sorted_tuples,
)


def count_greedy_phrases(text: bytes, sample: bytes) -> int:
    phrase_count, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and end % BLOCK_BYTES and text[start : end + 1] in sample:
            end += 1
        phrase_count, start = phrase_count + 1, end
    return phrase_count


@settings(deadline=None)
@given(st.text("abé", max_size=60), st.lists(st.text("abéz", max_size=40), max_size=4))
def test_phrase_counts_match_greedy_search(sample, texts):
    texts = [text * repeats for text in texts for repeats in (1, 20)]
    blocks, text_indices = split_into_blocks(pa.array(texts, pa.string()))
    counts = np.bincount(
        text_indices, PhraseCounter.of(sample.encode()).count(blocks), len(texts)
    )
    assert counts.tolist() == [
        count_greedy_phrases(text.encode(), sample.encode()) for text in texts
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    sample_sizes = {"aa": 2_000, "bb": 40, "cc": 5}
    rows = [
        (n, prose(n, 30, lang), lang)
        for lang, size in sample_sizes.items()
        for n in range(size)
    ]
    rows += [
        (None, "ka", "tiny"),
        (1, None, "blank"),
        (2, "123", "blank"),
        (3, "qqq", None),
    ]
    return fit_identifier(make_df(spark, DOCUMENTS_SCHEMA, rows))


def test_identifies_unseen_texts_despite_class_imbalance(spark, identifier):
    rows = [
        (n, prose(n, 8, lang).upper(), lang)
        for lang in SYLLABLES
        for n in range(5_000, 5_050)
    ]
    predictions_df = identifier.identify(make_df(spark, DOCUMENTS_SCHEMA, rows))
    assert list(identifier.counters) == ["aa", "bb", "cc", "tiny"]
    assert predictions_df.filter(
        "lang_pred = lang AND score BETWEEN 0.9 AND 1"
    ).count() == len(rows)


def test_identifier_handles_edge_case_rows(spark, identifier):
    mixed_language_text = prose(1, 20_000, "aa") + " " + prose(1, 200_000, "bb")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 — ²"),
        (4, mixed_language_text),
        (5, "語語語"),
    ]
    rows.append((None, "rami lotu"))
    documents_df = make_df(spark, DOCUMENTS_SCHEMA, rows + rows[-1:]).withColumn(
        "score", lit("clash")
    )
    predictions = to_sorted_tuples(
        identifier.identify(documents_df).select(
            "doc_id", "lang_pred", F.round("score")
        )
    )
    assert predictions[:6] == [(None, "aa", 1)] * 2 + [
        (n, "und", 0) for n in (1, 2, 3)
    ] + [(4, "bb", 1)]
    assert predictions[6][1] in identifier.counters
    filtered_df = identifier.keep_identified(documents_df.filter("doc_id < 5"), 0.5)
    assert to_sorted_tuples(filtered_df.select("doc_id", "score")) == [(4, "clash")]


def test_breaks_ties_alphabetically(spark):
    documents_df = make_df(
        spark, DOCUMENTS_SCHEMA, [(1, "same words", "yy"), (2, "same words", "xx")]
    )
    predictions_df = fit_identifier(documents_df).identify(documents_df)
    assert (
        to_sorted_tuples(predictions_df.select("lang_pred", "score"))
        == [("xx", 0.5)] * 2
    )


@pytest.mark.parametrize("rows", [[], [(1, "words", None, None)]])
def test_predicts_undetermined_and_keeps_all_rows_without_labels(spark, rows):
    documents_df = make_df(spark, DOCUMENTS_SCHEMA, rows)
    untrained_identifier = fit_identifier(documents_df)
    assert [
        row.lang_pred for row in untrained_identifier.identify(documents_df).collect()
    ] == ["und"] * len(rows)
    assert (
        to_sorted_tuples(untrained_identifier.keep_identified(documents_df, 0.5))
        == rows
    )
